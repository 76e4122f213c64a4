"""Documents that hold test items of a benchmark, found by greedy string tiling.

A tile is a run of at least five words that a document shares with a test item; an item
of three or four words is a tile only as a whole. In scripts that put no blanks between words
each character is a word. The longest tiles are marked first and never overlap; the share of the item's words that
they cover tells how much of it leaked, also when its passages were reordered.

Tiles consist of shared five-word seeds, so only words of a document that lie in a seed of
some test item matter. Tasks look seeds up in a filter of fixed size, whatever the size
of the benchmark, and pass on just the runs of words that seeds cover. A join on the
seeds then names the items, and tiling compares an item with a document's few runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 5
LEAST_WORDS = 3
COVERAGE = 0.5
FILTER_BITS = 24
WORDS = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORDS_OR_CHARACTERS = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")
PRIME = (1 << 61) - 1
BASE = 1_000_003
MEMO_WORDS = 1_000_000


def words_of(text: str) -> list[str]:
    """The lower-case words of a text."""
    text = text.lower()
    mixed = not text.isascii() and HAS_UNSPACED.search(text)
    return (WORDS_OR_CHARACTERS if mixed else WORDS).findall(text)


class Seeds:
    """Hashes of the runs of words of a text."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def of_words(self, words: list[str]) -> np.ndarray:
        if len(self.known) > MEMO_WORDS:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    @staticmethod
    def of_runs(each: np.ndarray, size: int) -> np.ndarray:
        """One hash for every run of ``size`` words, from the hashes of the words."""
        seeds = np.zeros(max(len(each) - size + 1, 0), np.uint64)
        for i in range(size):
            seeds = (seeds ^ each[i:i + len(seeds)]) * np.uint64(0x9E3779B97F4A7C15)
            seeds ^= seeds >> np.uint64(29)
        return seeds


def slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each seed in the filter."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return seeds & mask, (seeds >> np.uint64(32)) & mask


def item_seeds(benchmark: DataFrame) -> DataFrame:
    """``(seed, item_id, words)`` of ``(item_id, item)``; a seed has five words, or all of a
    shorter item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = Seeds()
        for batch in batches:
            items = [words_of(t.as_py()) for t in batch.column(1)]
            sizes = [min(len(words), SEED_WORDS) for words in items]
            found = [np.unique(seeds.of_runs(seeds.of_words(words), size))
                     if size >= LEAST_WORDS else np.empty(0, np.uint64)
                     for words, size in zip(items, sizes)]
            each = list(map(len, found))
            rows = np.repeat(np.arange(len(found)), each)
            hashes = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), batch.column(0).take(pa.array(rows)),
                 pa.array(np.repeat(sizes, each), pa.int32())], ["seed", "item_id", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.mapInArrow(run, f"seed long, item_id {kind}, words int")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """One byte for every place, set where a seed falls; joined from each task's own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            for at in slots(batch.column(0).to_numpy().view(np.uint64)):
                table[at] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(table))], ["slot"])

    table = np.zeros(1 << FILTER_BITS, bool)
    table[[r.slot for r in seeds.select("seed").mapInArrow(run, "slot long").distinct().collect()]] \
        = True
    return table


def seeded_runs(docs: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """``(doc_id, run, seeds)``: the runs of words that seeds cover, from ``(doc_id, text)``.

    ``sizes`` lists how many words the seeds have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seeds = np.unpackbits(shared.value).astype(bool), Seeds()
        for batch in batches:
            rows, runs, hashes = [], [], []
            for row, text in enumerate(batch.column(1)):
                words = words_of(text.as_py())
                each = seeds.of_words(words)
                for size in sizes:
                    found = seeds.of_runs(each, size)
                    one, two = slots(found)
                    hits = np.flatnonzero(table[one] & table[two])
                    if not len(hits):
                        continue
                    for part in np.split(hits, np.flatnonzero(np.diff(hits) > size) + 1):
                        rows.append(row)
                        runs.append(" ".join(words[part[0]:part[-1] + size]))
                        hashes.append(np.unique(found[part]).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(runs, pa.string()),
                 pa.array(hashes, pa.list_(pa.int64()))], ["doc_id", "run", "seeds"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, run string, seeds array<long>")


def tiles(item: list[str], runs: list[list[str]], least: int = SEED_WORDS) -> list[tuple[int, int]]:
    """``(start, size)`` in ``item`` of its longest non-overlapping matches with ``runs``.

    Matches of each length are found by rolling hashes of the words still free on both
    sides. A shared window of a length implies shorter ones, so the longest length is
    found by halving.
    """
    numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(item))}
    text = [numbers.get(w, 0) for run in runs for w in (*run, "")]
    sides = [[numbers[w] for w in item], text]
    free = [[True] * len(item), [w > 0 for w in text]]

    def windows(side: int, size: int) -> Iterator[tuple[int, int]]:
        top, value, length = pow(BASE, size, PRIME), 0, 0
        for at, word in enumerate(sides[side]):
            if not free[side][at]:
                value = length = 0
                continue
            value = (value * BASE + word) % PRIME
            length += 1
            if length > size:
                value = (value - sides[side][at - size] * top) % PRIME
            if length >= size:
                yield value, at - size + 1

    def matches(size: int) -> list[tuple[int, int]]:
        places: dict[int, list[int]] = {}
        for value, at in windows(0, size):
            places.setdefault(value, []).append(at)
        return [(a, b) for value, b in windows(1, size) for a in places.get(value, ())
                if sides[0][a:a + size] == sides[1][b:b + size]]

    found, most = [], min(len(item), max(map(len, runs), default=0))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if matches(middle) else (low, middle - 1)
        if low < least:
            break
        for a, b in matches(low):
            if all(free[0][a:a + low]) and all(free[1][b:b + low]):
                free[0][a:a + low] = free[1][b:b + low] = [False] * low
                found.append((a, low))
        most = low
    return sorted(found)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, coverage)`` where a document holds enough of a test item.

    Letter case and punctuation do not count. Rows of one table with equal ids count as
    one text in parts. Null ids, null texts and items of one or two words, which ordinary
    texts hold too, match nothing. Other columns are not read.
    """
    items = (benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item"))
             .where(F.col("item_id").isNotNull() & F.col("item").isNotNull()))
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()))
    seeds = item_seeds(items)
    sizes = [r.words for r in seeds.select("words").distinct().collect()]  # three at most
    runs = seeded_runs(texts, seed_filter(seeds), sizes)
    shared = (runs.select("doc_id", "run", F.explode("seeds").alias("seed")).join(seeds, "seed")
              .groupBy("doc_id", "item_id").agg(F.collect_set("run").alias("runs")))
    whole = items.groupBy("item_id").agg(F.sort_array(F.collect_set("item")).alias("items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for texts_of, found in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                parts = [r.split(" ") for r in found]
                each = [words_of(i) for i in texts_of]
                covered = sum(size for item in each if len(item) >= LEAST_WORDS
                              for _, size in tiles(item, parts, min(SEED_WORDS, len(item))))
                shares.append(covered / sum(map(len, each)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shares, pa.float64())],
                                             ["doc_id", "item_id", "coverage"])

    kinds = [t[id_].dataType.simpleString() for t, id_ in ((texts.schema, "doc_id"),
                                                           (items.schema, "item_id"))]
    return (shared.join(whole, "item_id").select("doc_id", "item_id", "items", "runs")
            .mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double")
            .where(F.col("coverage") >= coverage))


def drop_overlapping(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that do not hold a test item; rows without an id stay."""
    found = (benchmark_overlap(docs, benchmark, coverage, id_col, text_col)
             .select(F.col("doc_id").alias("_test_id")).distinct())
    return docs.join(found, docs[id_col] == found["_test_id"], "left_anti")
