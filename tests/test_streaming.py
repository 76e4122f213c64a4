"""Streaming upserts equal the batch job for any split, restart and replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of_spark
from jobtide import jobs, schemas
from jobtide.plans import reports
from jobtide.sources import tables
from jobtide.sources.warehouse import Warehouse
from jobtide.streaming import jobs_stream


def land_in_parts(spark, postings, folder, parts):
    """Write the postings as ``parts`` files, in a shuffled arrival order."""
    bucket = F.abs(F.xxhash64("id", "fetch_id")) % parts
    for i in range(parts):
        postings.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_for_any_split(spark, sf_small, scratch):
    postings = tables.postings(spark, sf_small)
    gaz = tables.gazetteer(spark, sf_small)
    expected = rows_of_spark(jobs.clean_job_rows(spark, sf_small))
    for parts in (1, 3):
        landing = f"{scratch}/landing-{parts}"
        land_in_parts(spark, postings, landing, parts)
        got = jobs_stream.stream_upsert(spark, landing, gaz, Warehouse(spark, f"{scratch}/wh-{parts}"),
                                        f"{scratch}/ck-{parts}", max_files_per_trigger=1)
        assert rows_of_spark(got) == expected
        assert len(Warehouse(spark, f"{scratch}/wh-{parts}").versions("jobs")) == 1


def test_restart_and_replay_change_nothing(spark, sf_small, scratch):
    postings = tables.postings(spark, sf_small)
    gaz = tables.gazetteer(spark, sf_small)
    expected = rows_of_spark(jobs.clean_job_rows(spark, sf_small))
    landing, wh = f"{scratch}/landing", Warehouse(spark, f"{scratch}/wh")
    first_half = F.col("fetched_at") < F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    postings.where(~first_half).write.parquet(f"{landing}/later")
    jobs_stream.stream_upsert(spark, f"{landing}/*", gaz, wh, f"{scratch}/ck")
    # The late, older deliveries arrive after a stop; the query resumes from its progress.
    postings.where(first_half).write.parquet(f"{landing}/earlier")
    got = jobs_stream.stream_upsert(spark, f"{landing}/*", gaz, wh, f"{scratch}/ck")
    assert rows_of_spark(got) == expected
    # Merging every delivery again, from a batch that is written twice, changes nothing.
    for _ in range(2):
        jobs_stream.write_batch(wh, postings, gaz, "again")
    jobs_stream.merge_batches(wh)
    assert rows_of_spark(wh.read("jobs").select(*schemas.JOBS_COLUMNS)) == expected


def test_stream_report_equals_batch_report(spark, sf_small, scratch):
    expected = rows_of_spark(jobs.jobs_per_location(spark, sf_small))
    landing = f"{scratch}/landing"
    land_in_parts(spark, tables.postings(spark, sf_small), landing, 2)
    s_pop = reports.serving_population(jobs.clean_population_rows(spark, sf_small))
    got = jobs_stream.stream_jobs_per_location(
        spark, landing, tables.gazetteer(spark, sf_small), s_pop,
        Warehouse(spark, f"{scratch}/wh"), f"{scratch}/ck", max_files_per_trigger=1)
    assert rows_of_spark(got) == expected
