"""The states that postings went through, and what the job data held at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators.cleaning import latest_per_key
from jobtide.operators.timeline import as_of

STATE_COLUMNS = [c for c in schemas.FEED_COLUMNS if c not in schemas.RAW_KEY]


def posting_history(postings: DataFrame) -> DataFrame:
    """One row per version of a posting, with the time it held and what changed.

    Successive deliveries that agree in every feed field form one version; a state
    that returns later is a new one. ``changed`` names the fields that differ from the
    version before, and ``valid_to`` is null for the last version. A repeated delivery
    counts once. All windows share one shuffle on the posting's id.
    """
    in_time = Window.partitionBy("id").orderBy("fetched_at", "fetch_id")
    before = F.lag(F.struct(*STATE_COLUMNS)).over(in_time)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(STATE_COLUMNS)]))
    deliveries = (postings.dropDuplicates(["id", "fetch_id"])
                  .withColumns({"_n": F.row_number().over(in_time), "_before": before,
                                "_all": F.count("*").over(Window.partitionBy("id"))})
                  .withColumn("changed", F.when(F.col("_n") == 1, F.array().cast("array<string>"))
                              .otherwise(changed)))
    versions = deliveries.where((F.col("_n") == 1) | (F.size("changed") > 0))
    following = F.coalesce(F.lead("_n").over(in_time), F.col("_all") + 1)
    return versions.select(
        "id", F.row_number().over(in_time).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        (following - F.col("_n")).cast("long").alias("num_deliveries"), "changed", *STATE_COLUMNS)


def jobs_as_of_runs(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """What the job data held when each run started, so that old report figures can be explained.

    ``runs`` has pipeline_name, run_id and started_at; runs without a start are left out. Each
    delivery becomes the change that it made to the counts, and a run adds up the changes
    before its start. Later deliveries never alter a run's row.
    """
    states = latest_per_key(postings.select("id", "remote", *schemas.DELIVERY_ORDER),
                            ["id", "fetched_at"], ["fetch_id", "page"])
    in_time = Window.partitionBy("id").orderBy("fetched_at")
    before = F.lag("remote").over(in_time)

    def change(value: bool) -> Column:
        return (F.col("remote").eqNullSafe(F.lit(value)).cast("long")
                - before.eqNullSafe(F.lit(value)).cast("long"))

    changes = (states.select(F.col("fetched_at").alias("time"),
                             (F.row_number().over(in_time) == 1).cast("long").alias("num_jobs"),
                             change(True).alias("num_remote"), change(False).alias("num_office"))
               .groupBy("time").agg(*[F.sum(c).alias(c) for c in ("num_jobs", "num_remote", "num_office")])
               .withColumn("latest_delivery", F.col("time")))
    started = runs.where(F.col("started_at").isNotNull()).select("pipeline_name", "run_id", "started_at")
    figures = as_of(started.select(F.col("started_at").alias("time")), changes,
                    {"num_jobs": "sum", "num_remote": "sum", "num_office": "sum", "latest_delivery": "max"})
    return started.join(figures.withColumnRenamed("time", "started_at"), "started_at").select(
        "pipeline_name", "run_id", "started_at", "num_jobs", "num_remote", "num_office", "latest_delivery")
