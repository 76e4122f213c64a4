"""Language identification by cross-parsing against labelled text.

Each language is a suffix automaton of sample text. A text is parsed greedily into the
longest phrases that occur in the sample: text in the sample's language falls into few
long phrases, other text into many short ones. The language that needs the fewest
phrases a character wins.

The automata are small dense tables, and texts are parsed in stretches that move side by
side, one symbol of each at a time. Every character of every text is parsed. The most
frequent letters are one symbol each and all others are sequences of symbols, so tables
stay narrow and every letter of the samples stays apart, whatever the scripts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_DOCS = 100
SAMPLE_CHARS = 30_000
SYMBOLS = 64  # 0: no letter, 1: letter seen in no sample, then LAST that end a letter
LAST = 40
STRETCH = 256
SHARPNESS = 60.0
BATCH_CHARS = 1_000_000
RESTART = np.uint32(1 << 31)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The lower-case code point of every letter, 0 for all other code points."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(char := chr(code))[0] == "L":
            table[code] = ord(char.lower()[0])
    return table


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def letter_codes(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of ``count`` letters, one row each, and how many of each row are used.

    A letter is any number of leading symbols and one that ends it, so none is the start
    of another. The first two rows are for no letter and for letters seen in no sample.
    """
    rows = [[0], [1]]
    for number in range(count):
        lead, last = divmod(number, LAST)
        row = [2 + last]
        while lead:
            lead, symbol = divmod(lead - 1, SYMBOLS - 2 - LAST)
            row.insert(0, 2 + LAST + symbol)
        rows.append(row)
    sizes = np.array([len(row) for row in rows])
    codes = np.zeros((len(rows), sizes.max()), np.uint8)
    codes[np.arange(sizes.max()) < sizes[:, None]] = np.concatenate(rows)
    return codes, sizes


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``text``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            follow = steps[at][symbol]
            if length[follow] == length[at] + 1:
                link[new] = follow
            else:
                copy = len(steps)
                steps.append(dict(steps[follow]))
                length.append(length[at] + 1)
                link.append(link[follow])
                while at >= 0 and steps[at].get(symbol) == follow:
                    steps[at][symbol] = copy
                    at = link[at]
                link[follow] = link[new] = copy
        last = new
    return steps


class LanguageModel:
    """Cross-parsing tables of several languages, in alphabetical order."""

    def __init__(self, samples: dict[str, list[str]], sample_chars: int = SAMPLE_CHARS) -> None:
        self.languages = sorted(samples)
        texts = {}
        for language in self.languages:
            found = letters()[code_points([" ".join(samples[language])])][:sample_chars]
            gap = (found[1:] == 0) & (found[:-1] == 0)  # one blank for any run of others
            texts[language] = found[np.concatenate(([True], ~gap))] if len(found) else found
        seen, counts = np.unique(np.concatenate([*texts.values(), [0]]), return_counts=True)
        seen = seen[np.argsort(-counts, kind="stable")]
        seen = seen[seen > 0]
        self.codes, self.code_sizes = letter_codes(len(seen))
        number = np.ones(sys.maxunicode + 1, np.min_scalar_type(len(seen) + 1))
        number[0] = 0
        number[seen] = np.arange(len(seen)) + 2
        self.letter = number[letters()]
        tables, self.roots = [], []
        for language in self.languages:
            steps = suffix_automaton(self.symbols(number[texts[language]]).tolist())
            root = sum(map(len, tables))
            table = np.full((len(steps), SYMBOLS), root * SYMBOLS, np.uint32)
            for symbol, state in steps[0].items():
                table[:, symbol] = (root + state) * SYMBOLS
            table |= RESTART
            for state, moves in enumerate(steps):
                for symbol, to in moves.items():
                    table[state, symbol] = (root + to) * SYMBOLS
            tables.append(table)
            self.roots.append(root * SYMBOLS)
        self.table = np.concatenate(tables).reshape(-1) if tables else np.zeros(0, np.uint32)

    def symbols(self, found: np.ndarray) -> np.ndarray:
        """The symbols of some letters, given by number, in a row."""
        if self.codes.shape[1] == 1:
            return self.codes[:, 0][found]
        return self.codes[found][np.arange(self.codes.shape[1]) < self.code_sizes[found][:, None]]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text in each language, and each text's number of letters."""
        found = self.letter[code_points(texts)]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        owner = np.repeat(np.arange(len(texts)), sizes)
        keep = np.ones(len(found), bool)
        keep[1:] = (found[1:] > 0) | (found[:-1] > 0) | (owner[1:] != owner[:-1])
        found, owner = found[keep], owner[keep]
        letters_in = np.bincount(owner, found > 0, len(texts)).astype(np.int64)
        sizes = np.bincount(owner, self.code_sizes[found], len(texts)).astype(np.int64)
        symbols = self.symbols(found)
        # Stretches never span texts; the longest come first, so those that still run
        # at any step are the first ones.
        stretches = -(-sizes // STRETCH)
        text_of = np.repeat(np.arange(len(texts)), stretches)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = (np.cumsum(sizes) - sizes)[text_of] + nth * STRETCH
        length = np.minimum(sizes[text_of] - nth * STRETCH, STRETCH)
        order = np.argsort(-length, kind="stable")
        start, text_of, length = start[order], text_of[order], length[order]
        running = np.searchsorted(-length, -np.arange(STRETCH), side="left")
        counts = np.zeros((len(self.languages), len(texts)))
        for number, root in enumerate(self.roots):
            state = np.full(len(start), root, np.uint32)
            found = np.ones(len(start), np.uint32)
            for step in range(STRETCH):
                n = running[step]
                if not n:
                    break
                to = self.table[state[:n] + symbols[start[:n] + step]]
                found[:n] += to >> 31
                state[:n] = to & ~RESTART
            counts[number] = np.bincount(text_of, found, len(texts))
        return counts, letters_in

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """(language, confidence from 0 to 1) of every text."""
        out, at = [], 0
        while at < len(texts):
            stop, chars = at, 0
            while stop < len(texts) and (stop == at or chars + len(texts[stop]) <= BATCH_CHARS):
                chars += len(texts[stop])
                stop += 1
            out += self.predict_batch(texts[at:stop])
            at = stop
        return out

    def predict_batch(self, texts: list[str]) -> list[tuple[str, float]]:
        counts, letters_in = self.phrases(texts)
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        rate = counts / np.maximum(letters_in, 1)
        best = rate.argmin(0)
        weight = np.exp((rate.min(0) - rate) * SHARPNESS)
        score = 1 / weight.sum(0)
        return [(self.languages[b], float(s)) if n else (UNDETERMINED, 0.0)
                for b, s, n in zip(best, score, letters_in)]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
        sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model from a bounded sample: ``sample_docs`` documents a language, by text hash,
    and no more than ``sample_chars`` characters of each.

    Sample documents that a first model assigns to another language are left out of the
    second, which is returned: wrong labels do not teach. Rows without text or label are
    not read; an empty table gives a model that determines nothing.
    """
    pick = Window.partitionBy("lang").orderBy("pick", "text")
    rows = (docs.select(F.col(lang_col).alias("lang"), F.left(text_col, F.lit(sample_chars)).alias("text"))
            .where(F.col("lang").isNotNull() & (F.length("text") > 0))
            .withColumn("pick", F.xxhash64("text"))
            .withColumn("place", F.row_number().over(pick))
            .where(F.col("place") <= sample_docs).orderBy("lang", "place").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.text)
    first = LanguageModel(samples, sample_chars // 3)
    agreed = {}
    for language, texts in samples.items():
        own = [t for t, (found, _) in zip(texts, first.predict(texts)) if found == language]
        agreed[language] = own or texts
    return LanguageModel(agreed, sample_chars)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, repeated rows included.

    Texts that are null or have no letter are ``und`` with score 0. Null ids stay null;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = shared.value.predict([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {kind}, lang_pred string, score double"))


def held_out(id_col: str = "doc_id") -> F.Column:
    """One document in five, by checksum of its id, takes no part in training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    lang_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in a language; ``und`` texts go.

    The rows pass through with all their columns, whatever their names. If ``lang_col``
    names one of them, it holds the language found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)
    lang_place = docs.columns.index(lang_col) if lang_col else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = shared.value.predict([t or "" for t in part.column(place).to_pylist()])
                if lang_place is not None:
                    part = part.set_column(lang_place, lang_col, pa.array([f[0] for f in found], pa.string()))
                yield part.filter(pa.array([f[0] != UNDETERMINED for f in found]))

    return docs.mapInArrow(run, docs.schema)
