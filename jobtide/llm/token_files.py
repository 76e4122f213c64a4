"""Token-id files with canonical, length-limited Huffman codes.

A token file set is two Parquet tables below one folder, so any store that Spark can
write holds it:

* ``codebook``: one row per token id with its code length (at most 16 bits, or a
  few more where the corpus uses over 65,536 ids). Codes are canonical: they follow from the lengths alone, shorter codes first, then by id.
* ``blocks``: the documents in ascending id order, cut into blocks of whole documents.
  A block has its part and place, the ids and token counts of its documents, the number
  of tokens before it in its part, the code bits, and the bit offset of every 128th
  token. Each block decodes on its own, and within it all stretches decode side by side.

Code lengths come from the counts of all ids in the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.session import scratch_dir, stored

MAX_CODE_BITS = 16
STRETCH = 128
BLOCK_TOKENS = 1 << 18
MEMO_WORDS = 600_000
BATCH_BYTES = 8_000_000
# Letters of other scripts, which a tokenizer may split one by one.
BEYOND_LATIN = re.compile("[^\\x00-\\u024f]")
# A full stop or comma that ends a word is a word of its own to the tokenizer.
MARK_AFTER_WORD = ("([A-Za-zÀ-ÖØ-öø-ÿ])([.,])( |$)", r"\1 \2\3")
BLOCK_SCHEMA = ("part int, block long, before long, doc_ids array<long>, counts array<int>, "
                "offsets array<long>, bits binary")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, one word at a time.

    Such a tokenizer gives each word, between blanks or line feeds, the same ids
    wherever it stands, so a word is encoded once and remembered.
    A tokenizer that keeps white space encodes whole texts.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.last_of_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last_of_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        one, two = (self.encode([t])[0] for t in ("bad", "word"))
        self.by_word = self.encode([" bad \n word ", "bad,", "word."]) == [
            one + two, one + self.encode([","])[0], two + self.encode(["."])[0]]
        self.clear()

    def clear(self) -> None:
        # Words by number; a number's ids lie one after another.
        self.words: dict[str, int] = {}
        self.ids_of = np.empty(0, np.int32)
        self.start = np.empty(0, np.int64)
        self.size = np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` and each word's number of ids.

        Words of letters only are encoded many at a time, as the tokenizer marks the last
        id of each. A word whose end is not in the vocabulary lacks its mark, and then each
        is encoded by itself.
        """
        if letters:
            lines = [" ".join(words[at:at + 200]) for at in range(0, len(words), 200)]
            ids = np.concatenate([np.array(i, np.int32) for i in self.encode(lines)])
            ends = np.flatnonzero(self.last_of_word[ids])
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=-1)
        found = self.encode(words)
        return (np.array([i for each in found for i in each], np.int32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> range:
        """Remember ids under new numbers."""
        first = len(self.size)
        self.start = np.append(self.start, len(self.ids_of) + np.cumsum(sizes) - sizes)
        self.size = np.append(self.size, sizes)
        self.ids_of = np.append(self.ids_of, ids)
        return range(first, len(self.size))

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered numbers in one array, and the number of each one's ids."""
        sizes = self.size[numbers]
        ends = np.cumsum(sizes)
        shift = self.start[numbers] - ends + sizes
        return self.ids_of[np.repeat(shift, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes

    def learn(self, new: list[str]) -> None:
        """Encode and remember ``new`` words."""
        plain = [w for w in new if w.isalpha() and (w.isascii() or not BEYOND_LATIN.search(w))]
        for words, letters in ((plain, True), (list(set(new).difference(plain)), False)):
            if words:
                self.words.update(zip(words, self.add(*self.encode_words(words, letters))))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of each text's ids."""
        if not self.by_word:
            found = self.encode(texts.to_pylist())
            return (np.array([i for ids in found for i in ids], np.int32),
                    np.fromiter(map(len, found), np.int64, len(found)))
        if len(self.words) > MEMO_WORDS:
            self.clear()
        spaced = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), *MARK_AFTER_WORD)
        split = pc.split_pattern(spaced, " ")
        found = split.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in words if w not in self.words]:
            self.learn(new)
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        ids, sizes = self.gather(numbers[found.indices.to_numpy()])
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(pc.list_value_length(split)))]
        return ids, np.diff(ends)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def id_type(tokenizer: str, end_id: int | None) -> str:
    """The narrowest unsigned integers, of 16 or 32 bits, that hold every id."""
    top = max(len(encoder(tokenizer).last_of_word) - 1, end_id or 0)
    return "<u2" if top < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer: str, end_id: int | None, width: str = "<u4",
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` with the ids as little-endian unsigned integers of type ``width``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = [] if end_id is None else [end_id]
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            ends = np.cumsum(pc.binary_length(texts), dtype=np.int64)
            at = done = 0
            while at < len(texts):
                stop = max(at + 1, int(np.searchsorted(ends, done + BATCH_BYTES, "right")))
                ids, counts = encoder(tokenizer).ids(texts.slice(at, stop - at))
                parts = np.split(ids.astype(width), np.cumsum(counts)[:-1])
                tail = np.array(end, width).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, stop - at),
                     pa.array([p.tobytes() + tail for p in parts], pa.binary())], ["doc_id", "ids"])
                at, done = stop, int(ends[stop - 1])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, ids binary"))


def count_ids(tokens: DataFrame, width: str = "<u4") -> DataFrame:
    """``(id, n)`` over all documents, summed within each task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), width))
                if len(found) > len(total):
                    total, found = found, total
                total[:len(found)] += found
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return (tokens.select("ids").mapInArrow(run, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def code_lengths(counts: list[int], limit: int = MAX_CODE_BITS) -> list[int]:
    """Best code lengths of at most ``limit`` bits, by merging packages of coins.

    Where so many ids do not fit the limit, it is two bits more than equal codes need.
    """
    if len(counts) > 1 << limit:
        limit = (len(counts) - 1).bit_length() + 2
    if len(counts) < 2:
        return [1] * len(counts)
    order = np.argsort(np.array(counts, np.int64), kind="stable")
    coins = np.array(counts, np.int64)[order]
    # How many single coins stand before each place of every level's sorted list.
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(limit):
        merged = np.concatenate((coins, packages))
        by = np.argsort(merged, kind="stable")
        levels.append(np.concatenate(([0], np.cumsum(by < len(coins)))))
        merged = merged[by]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    lengths = np.zeros(len(coins), np.int64)
    take = 2 * len(coins) - 2
    for singles in reversed(levels):
        lengths[: singles[take]] += 1
        take = 2 * (take - singles[take])
    out = np.empty_like(lengths)
    out[order] = lengths
    return out.tolist()


def code_width(lengths: np.ndarray) -> int:
    """Bits that hold every code of these lengths."""
    return int(lengths.max(initial=MAX_CODE_BITS))


def canonical_codes(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in code order and, for each, the code aligned to the code width."""
    order = np.lexsort((ids, lengths))
    steps = np.int64(1) << (code_width(lengths) - lengths[order])
    return order, np.cumsum(steps) - steps


def words_of_code(width: int) -> int:
    """16-bit words that hold a code of ``width`` bits wherever in the first it begins."""
    return (width + 30) // 16


def pack(ids: np.ndarray, code: np.ndarray, length: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The code bits of ``ids`` and the bit offset of every stretch."""
    width = code_width(length)
    span = words_of_code(width)
    bits = length[ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    word = starts >> 4
    value = code[ids] << (16 * span - width - (starts & 15))
    size = int(ends[-1] >> 4) + span if len(ids) else 0
    # Codes do not overlap, so adding them is the same as or-ing them.
    total = np.zeros(size)
    for place in range(span):
        total += np.bincount(word + place, (value >> 16 * (span - 1 - place)) & 0xFFFF, size)
    return total.astype(">u2").tobytes(), starts[::STRETCH]


def decoding_table(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The id whose code any bits of the code width begin with, and below it the code's length."""
    order, _ = canonical_codes(ids, lengths)
    width = code_width(lengths)
    table = np.ones(1 << width, np.int64)
    entries = np.repeat((ids[order] << 5) | lengths[order], 1 << (width - lengths[order]))
    table[:len(entries)] = entries
    return table


def unpack(data: bytes, offsets: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """The ids of a block; every stretch decodes in step with the others."""
    out = np.empty((STRETCH, len(offsets)), np.uint32)
    width = len(table).bit_length() - 1
    span = words_of_code(width)
    # Past the end, places read zeros for up to a stretch of the longest codes.
    words = np.append(np.frombuffer(data, ">u2").astype(np.int64),
                      np.zeros(STRETCH * width // 16 + span, np.int64))
    spans = words[:len(words) - span + 1]
    for place in range(1, span):
        spans = (spans << 16) | words[place:len(words) - span + 1 + place]
    at = np.array(offsets, np.int64)
    for step in range(STRETCH):
        entry = table[(spans[at >> 4] >> (16 * span - width - (at & 15))) & (len(table) - 1)]
        out[step] = entry >> 5
        at += entry & 31
    return out.T.reshape(-1)[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the token file set to ``path``.

    ``path`` must not exist. Ids are whole numbers; text ids must hold one. Null and empty texts hold only the end id, or nothing
    without one. Repeated ids are written one after another; rows without an id come
    first. An empty table gives an empty file set. Other columns are not read.
    """
    spark = docs.sparkSession
    width = id_type(tokenizer, end_id)
    tokens = stored(tokenize(docs, tokenizer, end_id, width, id_col, text_col), "token-ids")
    # The codebook is as long as the tokenizer's vocabulary, whatever the corpus.
    counts = count_ids(tokens, width).orderBy("id").collect()
    ids = np.array([r.id for r in counts], np.int64)
    lengths = np.array(code_lengths([r.n for r in counts]), np.int64)
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length long") \
        .coalesce(1).write.parquet(f"{path}/codebook")
    order, codes = canonical_codes(ids, lengths)
    top = int(ids.max()) + 1 if len(ids) else 1
    code, length = np.zeros(top, np.int64), np.zeros(top, np.int64)
    code[ids[order]], length[ids] = codes, lengths

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, before = TaskContext.get().partitionId(), 0, 0
        names, parts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal names, parts, size, block, before
            data, offsets = pack(np.concatenate(parts), code, length)
            row = pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "before": before, "doc_ids": names,
                  "counts": list(map(len, parts)), "offsets": offsets.tolist(), "bits": data}],
                schema=layout)
            before, block = before + size, block + 1
            names, parts, size = [], [], 0
            return row

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                parts.append(np.frombuffer(ids.as_py(), width))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS:
                    yield flush()
        if names:
            yield flush()

    layout = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("before", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                        ("offsets", pa.list_(pa.int64())), ("bits", pa.binary())])
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document of a token file set.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/codebook").orderBy("id").collect()
    ids, lengths = (np.array([r[k] for r in book], np.int64) for k in ("id", "length"))
    table = decoding_table(ids, lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                found = unpack(row["bits"], row["offsets"], int(counts.sum()), table)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first"] + ends - counts, pa.int64()),
                     pa.array([found[b - n:b].astype("<u4").tobytes()
                               for n, b in zip(counts.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # One total per written part: as many rows as the write had tasks.
    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    firsts, total = [], 0
    for row in sizes.orderBy("part").collect():
        firsts.append((row.part, total))
        total += row.n
    starts = F.broadcast(spark.createDataFrame(firsts, "part int, ahead long"))
    return (blocks.join(starts, "part").withColumn("first", F.col("ahead") + F.col("before"))
            .select("first", "doc_ids", "counts", "offsets", "bits")
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int | None = None,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write a token file set to a fresh folder and read it back."""
    path = scratch_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer, end_id, id_col, text_col)
    return read_token_files(docs.sparkSession, path)
