"""Mixing sources to target weights by systematic sampling.

A source's target is a share of all words; the ratio of target to size is the number
of copies that each of its documents is expected to have in the mix. Adding up the
expected copies along the source gives every document an interval; shifted by one random
offset, the document is taken once for every whole number in it. Along the source the
documents stand in order of size, so each size is taken in proportion and the words
taken come close to the target.

A document's place along its source is the number of documents in the slices before its
own plus its place within the slice. Slices are equal sizes split further by a hash, so
neither a large source nor a large group of copies is numbered in one task. All sums
are whole numbers, and the offset follows from the seed: reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.session import stored

MAX_COPIES = 3
UNIT = 1 << 24  # one expected copy
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    """Words of a text: runs without blanks, tabs or line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame | None = None,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row a source.

    Targets share the total by weight, and none exceeds ``max_copies`` times its source:
    the excess goes to the others by weight. ``weights (source, weight)`` may be given;
    otherwise sources weigh 1, 2, 3, 1, ... in code-point order, null last. The windows
    here run over one row per source.
    """
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        weighted = sizes.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))
    else:
        w = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        weighted = sizes.join(w, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # Sources reach their caps in order of cap over weight. Sharing what the capped ones
    # leave among the others lifts the level until the first source stays below its cap.
    cap = F.col("source_size") * F.lit(float(max_copies))
    by_need = Window.orderBy(cap / F.col("weight"), "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = (weighted.withColumn("level", left / F.sum("weight").over(after))
             .withColumn("level", F.max("level").over(everything)))
    target = F.least(cap, F.col("level") * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def documents_before(counts: DataFrame, group: list[str], order: str) -> DataFrame:
    """``counts`` with the sum of the counts before each row of its group, as ``before``."""
    rows = (Window.partitionBy(*group).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("before", F.coalesce(F.sum("count").over(rows), F.lit(0)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_copies: int = MAX_COPIES) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row of ``docs``.

    ``copies`` is how often the mix takes the document, 0 to ``max_copies``. Null texts
    have size 0, a null source is a source, repeated rows are documents of their own and
    rows without an id take part like any other. Sources without words have target 0.
    With ``weights``, documents of unnamed sources are left out of the mix and the result.
    Other columns are not read.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    narrow = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                word_count(text_col).alias("size"))
                    .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))), "sizes")
    key = ["source", "size", "slice"]
    # A window over a source has a row for each size of document, one over a size a row
    # for each slice: neither grows with the number of documents.
    smaller = documents_before(narrow.groupBy("source", "size").count(), ["source"], "size")
    within = documents_before(narrow.groupBy(*key).count(), ["source", "size"], "slice")
    smaller = smaller.select(F.col("source").alias("_source"), F.col("size").alias("_size"),
                             F.col("before").alias("smaller"))
    counts = (within.join(smaller, F.col("source").eqNullSafe(F.col("_source"))
                          & (F.col("size") == F.col("_size")))
              .select(*key, (F.col("before") + F.col("smaller")).alias("before")))
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT))
    step = F.when(F.col("source_size") > 0,
                  F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    plan = counts.alias("c").join(
        source_targets(sizes, weights, max_copies)
        .select(F.col("source").alias("_source"), "source_size", "target", step.alias("step"),
                offset.alias("offset")), F.col("source").eqNullSafe(F.col("_source"))) \
        .select(*(F.col(k).alias(f"_{k}") for k in key), "before", "source_size", "target",
                "step", "offset")
    numbered = narrow.withColumn("place", F.row_number().over(
        Window.partitionBy(*key).orderBy("doc_id")) - 1)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    start = (F.col("before") + F.col("place")) * F.col("step") + F.col("offset")
    copies = F.expr("shiftright(s + step, 24) - shiftright(s, 24)")
    return (numbered.join(plan, same).withColumn("s", start)
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")))


def take_mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them.

    Rows with equal ids and sources share their copies as evenly as whole copies allow.
    """
    columns = docs.columns
    copies = (mix_sources(docs, weights, seed, id_col, text_col, source_col)
              .groupBy(F.xxhash64("doc_id", "source").alias("_key"))
              .agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
              .where(F.col("_copies") > 0))
    place = F.row_number().over(Window.partitionBy("_key").orderBy(F.xxhash64(text_col)))
    own = F.floor((F.col("_copies") + F.col("_rows") - place) / F.col("_rows")).cast("int")
    return (docs.withColumn("_key", F.xxhash64(id_col, source_col)).join(copies, "_key")
            .withColumn("_own", own).where(F.col("_own") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_own"))))
            .select(*columns))
