"""Document fingerprints by weighted SimHash, and a search within a Hamming radius.

The terms of a text are its pairs of neighbouring words, weighted by their length in
characters (long words carry the subject, short ones the grammar). Every term's 64-bit
hash votes on each bit with its weight, for or against; the sign of the sum is the bit.

For the search, the 64 bits are cut into six blocks. Fingerprints within three bits
agree on at least three blocks, so there is one table for every choice of three blocks,
keyed by them, and an equal key is checked by counting the differing bits.

Everything here is column expressions: Spark runs it without leaving the JVM.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RADIUS = 3
BLOCKS = 6
BLANKS = r"[\x20\x09-\x0D]+"
PAIR_OF_COUNTERS = 0x0000000100000001


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)``: one signed 64-bit fingerprint for every row of ``docs``.

    Equal texts have equal fingerprints; texts that are null or without words have 0.
    Letter case is ignored. Repeated rows stay repeated, null ids stay null, and other
    columns are not read.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(text_col, F.lit("")),
                                                               BLANKS, " "))), " ").alias("w"))
    pairs = F.arrays_zip(F.col("w").alias("a"), F.slice("w", F.lit(2), F.size("w")).alias("b"))
    terms = rows.select("row", "doc_id", F.explode(pairs).alias("t")).select(
        "row", "doc_id", F.xxhash64("t.a", "t.b").alias("h"),
        F.least(F.length("t.a") + F.coalesce(F.length("t.b"), F.lit(0)), F.lit(255))
        .cast("long").alias("weight"))
    # One sum counts two bits, 32 apart, in the halves of a 64-bit number.
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(PAIR_OF_COUNTERS))
                  * F.col("weight")).alias(f"s{i}") for i in range(32)]
    votes = terms.groupBy("row", "doc_id").agg(F.sum("weight").alias("all"), *sums)
    bits = [(F.shiftrightunsigned(f"s{i % 32}", 32) if i >= 32
             else F.col(f"s{i}").bitwiseAND(F.lit(0xFFFFFFFF))) * 2 > F.col("all")
            for i in range(64)]
    value = F.lit(0).cast("long")
    for i, bit in enumerate(bits):
        one = (1 << i) - (1 << 64 if i == 63 else 0)
        value = value.bitwiseOR(F.when(bit, F.lit(one)).otherwise(F.lit(0)).cast("long"))
    return votes.select("doc_id", value.alias("fp"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(64.0)


def block_keys(fp: str) -> Column:
    """One key for every choice of half the blocks: the table's number and the blocks."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - RADIUS)):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        mask -= (1 << 64) if mask >> 63 else 0
        keys.append(F.struct(F.lit(number).alias("tab"),
                             F.col(fp).bitwiseAND(F.lit(mask)).alias("blocks")))
    return F.explode(F.array(*keys))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(query, fp)``: all pairs within ``radius`` bits, of distinct values of each side.

    Both tables have a column ``fp``. A null matches nothing. The result has a pair for
    every match, so pass the fingerprints asked about, not the whole corpus, as queries.

    The join is always a sort-merge join: Spark's size estimate leaves out that every
    fingerprint has twenty keys, so it would send a whole large index to each machine.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"radius must be 0 to {RADIUS}")
    asked = (queries.select(F.col("fp").alias("query")).distinct()
             .select("query", block_keys("query").alias("key")))
    index = prints.select("fp").distinct().select("fp", block_keys("fp").alias("key"))
    apart = F.bit_count(F.col("query").bitwiseXOR(F.col("fp")))
    return asked.join(index.hint("merge"), "key").where(apart <= radius).select("query", "fp").distinct()


def count_near(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(fp, n_near)``: rows of ``prints`` within ``radius`` bits of each queried value."""
    held = prints.groupBy("fp").agg(F.count("*").alias("n"))
    return (near_fingerprints(queries, held, radius).join(held, "fp")
            .groupBy(F.col("query").alias("fp")).agg(F.sum("n").alias("n_near")))
