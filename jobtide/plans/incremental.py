"""A scheduled run that takes in only what has landed since the last one.

Posting deliveries and feed pages land as files in two folders. Structured
Streaming remembers which files a run has read, so a late delivery is taken like
any other new one: no time mark decides what is new. A run cleans its new
deliveries, lets them wait beside the job table, merges them in one write, and tells
which jobs that added or changed. What a stopped run left behind is merged by the
next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.operators import cleaning, loading
from jobtide.operators.runlog import RunLog
from jobtide.plans import pipelines
from jobtide.sources import feed
from jobtide.sources.warehouse import Warehouse

JOB_TABLE, REJECTED, FAILED_PAGES = "jobs", "jobs_rejected", "quarantined_pages"
CHANGE_COLUMNS = [*schemas.JOBS_KEY, "change", "location_status", "resolved_city",
                  "resolved_country"]


def take_new_files(wh: Warehouse, folder: str, schema: T.StructType, progress: str,
                   take: Callable[[DataFrame, str], None]) -> None:
    """Pass the rows of all files that ``progress`` does not list yet to ``take``.

    The rows come with a name, by which a replayed batch can replace what it wrote before.
    """
    (wh.spark.readStream.schema(schema).parquet(folder).writeStream
     .foreachBatch(lambda rows, epoch: take(rows, f"{progress.rsplit('/', 1)[1]}-{epoch}")).option("checkpointLocation", progress)
     .trigger(availableNow=True).start().awaitTermination())


def write_beside(wh: Warehouse, name: str, rows: DataFrame, label: str) -> None:
    """Write rows that are reported and never merged, once for each batch."""
    run = wh.pending_path(JOB_TABLE).rsplit("/", 1)[1]
    rows.write.mode("overwrite").parquet(f"{wh.table_path(name)}/{run}-{label}")


def write_deliveries(wh: Warehouse, deliveries: DataFrame, gazetteer: DataFrame, label: str) -> None:
    """Write cleaned deliveries to wait for the merge, and those without a key apart."""
    has_key = F.col("id").isNotNull() & F.col("role").isNotNull()
    write_beside(wh, REJECTED, deliveries.where(~has_key).select(
        "id", "role", *schemas.LANDING_COLUMNS, F.lit("null_key").alias("reason")), label)
    cleaning.clean_jobs(deliveries.where(has_key), gazetteer, keep_order_columns=True).write.mode(
        "overwrite").parquet(f"{wh.pending_path(JOB_TABLE)}/{label}")


def job_changes(before: DataFrame | None, after: DataFrame, keys: DataFrame) -> DataFrame:
    """Jobs among ``keys`` that are new in ``after`` or differ from ``before`` in any column.

    Nulls equal each other and keywords compare in order. Rows of other keys are
    dropped before the comparison, so a run's cost follows its own deliveries.
    """
    keys = keys.select(*schemas.JOBS_KEY).distinct()
    row = F.struct(*[c for c in schemas.JOBS_COLUMNS if c not in schemas.JOBS_KEY])
    new = (after.join(keys, schemas.JOBS_KEY, "left_semi")
           .select(*schemas.JOBS_KEY, row.alias("new")))
    if before is None:
        changed = new.withColumn("change", F.lit("inserted"))
    else:
        old = (before.join(keys, schemas.JOBS_KEY, "left_semi")
               .select(*schemas.JOBS_KEY, row.alias("old")))
        changed = (new.join(old, schemas.JOBS_KEY, "left").where(~F.col("new").eqNullSafe(F.col("old")))
                   .withColumn("change", F.when(F.col("old").isNull(), "inserted")
                               .otherwise("updated")))
    return changed.select(*schemas.JOBS_KEY, "change", "new.location_status",
                          "new.resolved_city", "new.resolved_country")


def incremental_run(wh: Warehouse, log: RunLog, postings_folder: str, pages_folder: str,
                    gazetteer: DataFrame, clean_pop: DataFrame, progress: str) -> DataFrame:
    """Merge the deliveries that no earlier run has taken; return the jobs this changed.

    ``progress`` is the folder that holds what earlier runs have read. Failed pages
    and deliveries without an id or title are written beside their tables and never
    merged. The serving tables and the flagship report are rebuilt after the merge;
    a run that finds nothing new writes no table.
    """
    def take_postings(rows: DataFrame, label: str) -> None:
        write_deliveries(wh, pipelines.posting_deliveries(rows), gazetteer, label)

    def take_pages(pages: DataFrame, label: str) -> None:
        write_beside(wh, FAILED_PAGES, feed.quarantined_pages(pages), label)
        write_deliveries(wh, pipelines.page_deliveries(pages), gazetteer, label)

    def body() -> tuple[DataFrame, str]:
        take_new_files(wh, postings_folder, schemas.POSTINGS, f"{progress}/postings", take_postings)
        take_new_files(wh, pages_folder, schemas.FEED_PAGES, f"{progress}/feed_pages", take_pages)
        waiting = wh.pending(JOB_TABLE)
        if waiting is None:
            nothing = wh.spark.createDataFrame([], ", ".join(f"{c} string" for c in CHANGE_COLUMNS))
            return nothing, "no new deliveries"
        before = wh.read(JOB_TABLE) if wh.exists(JOB_TABLE) else None
        loading.load_upsert(wh, JOB_TABLE, waiting, schemas.JOBS_KEY,
                            order=pipelines.JOB_TABLE_ORDER, keep_newer=True)
        after = wh.read(JOB_TABLE)
        loading.create_table_as(wh, "job_changes", job_changes(before, after, waiting))
        pipelines.serve_tables(wh, pipelines.job_view(after), clean_pop)
        return wh.read("job_changes"), "merged the new deliveries"

    return pipelines.logged_run(log, pipelines.JOBS_ETL, {"pages": "new"}, body)
