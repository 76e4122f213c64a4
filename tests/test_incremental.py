"""Runs over newly landed files only, against cleaning everything at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows_of_spark
from jobtide import jobs, schemas
from jobtide.operators import cleaning
from jobtide.operators.runlog import RunLog
from jobtide.plans import incremental, pipelines
from jobtide.sources import tables
from jobtide.sources.warehouse import Warehouse


def by_key(df):
    return {(r.job_id, r.job_title): r for r in df.select(*schemas.JOBS_COLUMNS).collect()}


def test_runs_take_only_new_files(spark, sf_small, scratch):
    postings, pages = tables.postings(spark, sf_small), tables.feed_pages(spark, sf_small)
    gazetteer = tables.gazetteer(spark, sf_small)
    wh, log = Warehouse(spark, f"{scratch}/wh"), RunLog(spark, f"{scratch}/log")
    # A made-up result without an id, which must be reported and not merged.
    no_id = pages.where("size(results) > 0 and status_code = 200").limit(1).withColumn(
        "results", F.transform("results", lambda r: r.withField("id", F.lit(None).cast("string"))))

    def run():
        return incremental.incremental_run(
            wh, log, f"{scratch}/postings", f"{scratch}/pages", gazetteer,
            jobs.clean_population_rows(spark, sf_small), f"{scratch}/progress")

    def land(odd):
        part = F.col("fetch_id") % 2 == odd
        postings.where(part).write.mode("append").parquet(f"{scratch}/postings")
        pages.where(part).unionByName(no_id).write.mode("append").parquet(f"{scratch}/pages")

    land(1)
    first = run()
    before = by_key(wh.read("jobs"))
    assert {r.change for r in first.collect()} == {"inserted"} and first.count() == len(before)
    land(0)
    changes = {(r.job_id, r.job_title): r for r in run().collect()}
    after = by_key(wh.read("jobs"))
    everything = cleaning.clean_jobs(pipelines.all_deliveries(postings, pages), gazetteer)
    assert rows_of_spark(wh.read("jobs").select(*schemas.JOBS_COLUMNS)) == rows_of_spark(everything)
    want = {k: "updated" if k in before else "inserted"
            for k, r in after.items() if before.get(k) != r}
    assert {k: r.change for k, r in changes.items()} == want
    assert set(want.values()) == {"inserted", "updated"}
    assert all(r.resolved_city == after[k].resolved_city for k, r in changes.items())

    rejected = spark.read.parquet(f"{wh.table_path('jobs_rejected')}/*")
    assert rejected.where("id is null").count() == 2 * no_id.select(F.explode("results")).count()
    failed = spark.read.parquet(f"{wh.table_path('quarantined_pages')}/*")
    assert failed.count() == pages.where("status_code <> 200 or results is null").count()

    versions = [wh.versions(t) for t in ("jobs", "jobs_per_location")]
    assert run().count() == 0
    assert [wh.versions(t) for t in ("jobs", "jobs_per_location")] == versions
    assert log.read().groupBy("status").count().orderBy("status").collect() == [
        ("start", 3), ("success", 3)]
