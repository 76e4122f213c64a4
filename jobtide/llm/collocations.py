"""Phrases whose words occur together far more often than each on its own.

The corpus is a weighted de Bruijn graph: each run of ``max_words`` words is an edge between
the two runs, one word shorter, that begin and end it. Only edges are counted. What flows out
of a node is the count of its shorter phrase, once the pieces that end in the node are added:
every word begins one run, which is shorter where its piece ends. So all shorter counts follow
from the counted edges. Most runs of a corpus are rare; runs are cut short where they
become rare, which keeps every count that matters and leaves few rows to shuffle.

Where a node lets all its flow through from one edge to one other, the two are parts of a
longer fixed passage. Such unbranched paths are joined, so that a phrase cut out of a repeated
passage can be told from a term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jobtide.llm.token_alignment import slices
from jobtide.session import stored

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is left out if a longer one holds this share of its occurrences, in percent.
ABSORBED_PERCENT = 50
NO_LANG = "und"
# Texts whose runs are counted together, in bytes.
SLICE_BYTES = 8 << 20
PIECE_ENDS = "[.,;:!?\n-\r]"

# Cells in which runs of words are counted before their text is looked at. Runs that share a
# cell only look more frequent than they are, which costs time and never changes a count.
CELLS = 1 << 27


@dataclass
class Words:
    """The words of some texts, one after the other."""

    known: pa.StringArray
    code: np.ndarray
    lang: pa.StringArray
    # Hash of each word, with and without its language, and whether its piece goes on.
    first: np.ndarray
    hashed: np.ndarray
    joined: np.ndarray

    def cells(self, length: int, n_cells: int) -> np.ndarray:
        """The cell of the run of ``length`` words that begins at each word."""
        run = self.first
        for k in range(1, length):
            run = run * np.uint64(0x9E3779B97F4A7C15) + np.roll(self.hashed, -k)
        return (run % np.uint64(n_cells)).astype(np.int64)

    def reached(self, frequent: list[np.ndarray]) -> list[np.ndarray]:
        """Where a run of 2, 3, ... words begins that may be frequent.

        ``frequent`` has one bit for each cell, for runs of 2 words and on. The last mask is
        for one more word: both runs without an outer word have to be frequent.
        """
        masks, on = [], self.joined
        for length, bits in enumerate(frequent, 2):
            cell = self.cells(length, 8 * len(bits))
            on = on & (bits[cell >> 3] >> (cell & 7) & 1).astype(bool)
            masks.append(on)
            on = on & np.roll(on, -1)
        return [*masks, on]


def words_of(texts: pa.Array, langs: pa.Array) -> Words:
    pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), PIECE_ENDS)
    words = pc.ascii_split_whitespace(pieces.flatten())
    word = words.flatten()
    filled = pc.not_equal(word, "")
    coded = word.filter(filled).dictionary_encode()
    code = coded.indices.to_numpy()
    piece = pc.list_parent_indices(words).filter(filled)
    lang = langs.take(pc.list_parent_indices(pieces).take(piece)).dictionary_encode()

    def hashes(values: pa.Array) -> np.ndarray:
        return np.array([xxh3_64_intdigest(v) for v in values.to_pylist()], np.uint64)

    hashed = hashes(coded.dictionary)[code]
    piece = piece.to_numpy()
    return Words(coded.dictionary, code, lang,
                 hashed ^ hashes(lang.dictionary)[lang.indices.to_numpy()], hashed,
                 np.append(piece[1:] == piece[:-1], False)[:len(code)])


def map_texts(docs: DataFrame, lang_col: str, text_col: str, schema: str,
              count: Callable[[Words], pa.Table]) -> DataFrame:
    """``count`` applied to the words of about ``SLICE_BYTES`` of text at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1, SLICE_BYTES):
                counted = count(words_of(rows.column(1), rows.column(0)))
                yield from counted.combine_chunks().to_batches(max_chunksize=1 << 16)

    return docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANG)).alias("lang"),
                       F.col(text_col).alias("text")).mapInArrow(run, schema)


def frequent_cells(docs: DataFrame, lang_col: str, text_col: str, min_count: int, n_cells: int,
                   shorter: list[np.ndarray]) -> np.ndarray:
    """One bit for each cell: whether its runs occur often enough, taken together.

    The runs have one word more than those that the last bits of ``shorter`` are for. The
    bits have a fixed size (16 MB) however large the corpus is.
    """
    known = docs.sparkSession.sparkContext.broadcast(shorter)

    def count(words: Words) -> pa.Table:
        cell = words.cells(len(known.value) + 2, n_cells)[words.reached(known.value)[-1]]
        cell, n = np.unique(cell, return_counts=True)
        return pa.table({"cell": cell, "n": n})

    cells = (map_texts(docs, lang_col, text_col, "cell long, n long", count)
             .groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    # Spark's bitmaps number their values from 1.
    value = F.col("cell") + 1
    blocks = cells.groupBy(F.bitmap_bucket_number(value).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    bits = np.zeros(n_cells // 8, np.uint8)
    for row in blocks.toLocalIterator():
        block = np.frombuffer(row.bits, np.uint8)
        bits[(row.block - 1) * len(block):row.block * len(block)] = block
    return bits


def runs_of(docs: DataFrame, lang_col: str, text_col: str, max_words: int, min_count: int,
            n_cells: int) -> DataFrame:
    """``(lang, run, n)``: the run of up to ``max_words`` words that begins at each word.

    A run is cut short where its piece ends, or before the word that makes it rare. No frequent
    phrase holds that word there, and the shorter run still counts towards the node it came to.
    """
    frequent: list[np.ndarray] = []
    for _ in range(1, max_words):
        frequent.append(frequent_cells(docs, lang_col, text_col, min_count, n_cells, frequent))
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(words: Words) -> pa.Table:
        columns = {"lang": words.lang.indices, "w0": words.code}
        for k, on in enumerate(words.reached(known.value)[:-1], 1):
            columns[f"w{k}"] = pa.array(np.roll(words.code, -k), mask=~on)
        runs = pa.table(columns).group_by(list(columns), use_threads=False) \
            .aggregate([([], "count_all")]).combine_chunks()
        parts = [words.known.take(runs[w].combine_chunks()) for w in list(columns)[1:]]
        return pa.table({"lang": words.lang.dictionary.take(runs["lang"].combine_chunks()),
                         "run": pc.binary_join_element_wise(*parts, " ", null_handling="skip"),
                         "n": runs["count_all"]})

    return map_texts(docs, lang_col, text_col, "lang string, run string, n long", count)


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                  max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  n_cells: int = CELLS) -> DataFrame:
    """``(lang, phrase, words, a)``: every word, and every phrase that occurs often enough.

    Counts are exact and include overlaps. ``n_cells`` is a multiple of 32,768.
    """
    flow = stored(runs_of(docs, lang_col, text_col, max_words, min_count, n_cells)
                  .groupBy("lang", F.col("run").alias("phrase")).agg(F.sum("n").alias("a")), "runs")
    levels = []
    for k in range(max_words, 0, -1):
        if k < max_words:
            flow = (flow.groupBy("lang", F.substring_index("phrase", " ", k).alias("phrase"))
                    .agg(F.sum("a").alias("a")))
        words = F.size(F.split("phrase", " "))
        levels.append(flow.withColumn("words", words).where(
            (words == k) & ((words == 1) | (F.col("a") >= min_count))))
    return reduce(DataFrame.unionByName, levels).select("lang", "phrase", "words", "a")


def part_of(phrase: Column, start: Column, length: Column) -> Column:
    """``length`` words of a phrase from word ``start`` (counted from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, words, a, l, r, score)`` of all phrases of two words or more.

    A phrase is cut in two wherever it can be; ``l`` and ``r`` count its parts, and ``score``
    is a * a / (l * r) in millionths, rounded down, of the cut where that is least (of equal
    ones the first). The products are decimals of 38 digits, exact for counts up to 10**15.
    """
    phrase, cut, words = F.col("phrase"), F.col("cut"), F.col("words")
    cuts = (counts.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), words - 1)).alias("cut"))
            .withColumns({"left": part_of(phrase, F.lit(1), cut),
                          "right": part_of(phrase, cut + 1, words - cut)}))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    exact = {c: f"CAST({c} AS DECIMAL(15, 0))" for c in "alr"}
    score = F.expr("CAST(1000000 * {a} * {a} AS DECIMAL(38, 0)) DIV ({l} * {r})".format(**exact))
    return (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .groupBy("lang", "phrase", "words", "a")
            .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w"))
            .select("lang", "phrase", "words", "a", "w.l", "w.r", "w.score"))


def absorbed(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, within)``: phrases inside longer ones, with the most frequent one's count."""
    phrase, words = F.col("phrase"), F.col("words")
    longer = counts.where("words > 2").select(
        "lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(2), words - 1)).alias("size"))
    inner = longer.select("lang", "phrase", "a", "size", F.explode(
        F.sequence(F.lit(1), words - F.col("size") + 1)).alias("start"))
    return (inner.groupBy("lang", part_of(phrase, F.col("start"), F.col("size")).alias("phrase"))
            .agg(F.max("a").alias("within")))


def fixed_passages(counts: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``(lang, phrase, passage_end, passage_words)`` of phrases that are always read on.

    An edge goes on to the next one if all flow of the node between them is theirs. Every
    edge jumps to the end of its path, in steps that double: a passage of n words takes log n
    rounds. An edge that ends its path has no row. ``passage_words`` counts the words from the
    phrase's first to the end of the passage.
    """
    phrase, size = F.col("phrase"), F.lit(max_words - 1)
    edges = counts.where(F.col("words") == max_words)
    nodes = counts.where(F.col("words") == max_words - 1).select("lang", F.col("phrase").alias("node"), "a")
    whole = [edges.withColumn("node", part_of(phrase, F.lit(start), size)).join(nodes, ["lang", "node", "a"])
             for start in (2, 1)]
    jumps = stored(whole[0].select("lang", "node", "phrase").join(
        whole[1].select("lang", "node", phrase.alias("at")), ["lang", "node"])
        .select("lang", "phrase", "at", F.lit(1).cast("long").alias("steps"), F.lit(True).alias("moved")),
        "passages")
    while not jumps.where("moved").isEmpty():
        on = jumps.select("lang", phrase.alias("at"), F.col("at").alias("to"), F.col("steps").alias("more"))
        jumps = stored(jumps.join(on, ["lang", "at"], "left").select(
            "lang", "phrase", F.coalesce("to", "at").alias("at"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("to").isNotNull().alias("moved")), "passages")
    return jumps.select("lang", "phrase", F.col("at").alias("passage_end"),
                        (F.col("steps") + max_words).alias("passage_words"))


def collocations(docs: DataFrame, top: int, lang_col: str = "lang", text_col: str = "text",
                 max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` strongest phrases of each language, by the score of their weakest cut.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
    the two parts), ``n`` (all words of the language), ``score`` and ``passage_words``, which is
    above the phrase's own length if it is always followed by the rest of a fixed passage.

    Texts are lower-cased (A to Z), pieces end at ``.,;:!?`` and line breaks, and words at blanks
    and tabs. Phrases that mostly stand in one longer phrase are left out. A null language is
    ``und``, a null text is empty; repeated rows count each time; without texts there are no
    rows. Equal scores are ordered by occurrences, then by the phrase's bytes.
    """
    counts = stored(phrase_counts(docs, lang_col, text_col, max_words, min_count), "phrase-counts")
    kept = (weakest_cuts(counts.where(F.col("a") >= min_count))
            .join(absorbed(counts), ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (100 * F.col("within") < ABSORBED_PERCENT * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    n = counts.where("words = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    passages = fixed_passages(counts, max_words).drop("passage_end")
    return best.join(n, "lang").join(passages, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score",
        F.coalesce("passage_words", F.col("words").cast("long")).alias("passage_words"))
