"""Structured Streaming upserts of postings into the job table.

Postings are read as a file stream. ``foreachBatch`` cleans each micro-batch and
writes it to a folder of its own, which a replayed batch overwrites; one merge at the
end of the run takes in all of them, so a batch costs its own rows, not the table's. The
merge keeps, per key, the newest delivery of table and batch together, so it is idempotent
and independent of how the stream is split: a batch merged twice changes nothing and
a late row never replaces a later delivery. Stream progress lives in the
checkpoint location, so a stopped query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.operators import loading
from jobtide.operators.cleaning import clean_jobs, latest_per_key, null_role_rows
from jobtide.plans import reports
from jobtide.sources.warehouse import Warehouse

JOB_TABLE = "jobs"


def postings_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Posting files under ``path`` (a folder or glob) as a stream, declared schema."""
    reader = spark.readStream.schema(schemas.POSTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(wh: Warehouse, batch: DataFrame, gazetteer: DataFrame, label: str,
                table: str = JOB_TABLE) -> None:
    """Write one cleaned batch to wait for the merge, and its untitled rows to a table beside.

    ``label`` names the batch within its run; the same batch written again replaces itself.
    """
    pending = wh.pending_path(table)
    clean_jobs(batch, gazetteer, keep_order_columns=True).write.mode("overwrite").parquet(
        f"{pending}/{label}")
    null_role_rows(batch).write.mode("overwrite").parquet(
        f"{wh.table_path(table)}_rejected/{pending.rsplit('/', 1)[1]}-{label}")


def current_jobs(wh: Warehouse, table: str = JOB_TABLE) -> DataFrame | None:
    """The job table with the waiting batches merged in; none if there is neither."""
    waiting = wh.pending(table)
    if not wh.exists(table):
        return waiting and latest_per_key(waiting, schemas.JOBS_KEY, schemas.DELIVERY_ORDER)
    if waiting is None:
        return wh.read(table)
    return loading.upsert_frame(wh.read(table), waiting, schemas.JOBS_KEY,
                                schemas.DELIVERY_ORDER, keep_newer=True)


def merge_batches(wh: Warehouse, table: str = JOB_TABLE) -> None:
    """Merge all waiting batches, also those of a stopped run, in one write of the table."""
    if wh.pending(table) is not None:
        wh.commit(table, current_jobs(wh, table), schemas.JOBS_KEY, unique_keys=True)


def stream_upsert(spark: SparkSession, source_path: str, gazetteer: DataFrame,
                  wh: Warehouse, checkpoint: str, max_files_per_trigger: int | None = None,
                  table: str = JOB_TABLE) -> DataFrame:
    """Run the stream over everything available now and return the job table."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        write_batch(wh, batch, gazetteer, f"batch-{epoch_id}", table)

    query = (postings_stream(spark, source_path, max_files_per_trigger).writeStream
             .foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    merge_batches(wh, table)
    return wh.read(table).select(*schemas.JOBS_COLUMNS)


def stream_jobs_per_location(spark: SparkSession, source_path: str, gazetteer: DataFrame,
                             serving_pop: DataFrame, wh: Warehouse, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the flagship report current while postings stream in.

    After each batch the report is rebuilt from the job table and the batches
    written since, so a posting delivered twice counts once and a moved location
    moves its count. The table itself is written once, when the run ends.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        write_batch(wh, batch, gazetteer, f"batch-{epoch_id}")
        jobs = current_jobs(wh).select(*schemas.JOBS_COLUMNS)
        loading.create_table_as(wh, "jobs_per_location",
                                reports.jobs_per_location(reports.serving_jobs(jobs), serving_pop))

    query = (postings_stream(spark, source_path, max_files_per_trigger).writeStream
             .foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    merge_batches(wh)
    if not wh.exists("jobs_per_location"):
        empty = spark.createDataFrame([], reports.jobs_per_location(
            reports.serving_jobs(spark.createDataFrame([], schemas.JOBS)), serving_pop).schema)
        loading.create_table_as(wh, "jobs_per_location", empty)
    return wh.read("jobs_per_location")
