"""End-to-end flows: reruns change nothing, failures are logged then raised."""

from __future__ import annotations

import pytest

from compare import rows_of_spark
from jobtide import jobs
from jobtide.operators import runlog
from jobtide.plans import pipelines, sql_model
from jobtide.sources import tables
from jobtide.sources.files import scan_csv, sink_csv
from jobtide.sources.warehouse import Warehouse
from jobtide import schemas


def inputs(spark, d):
    return (tables.postings(spark, d), tables.feed_pages(spark, d),
            tables.city_population(spark, d), tables.gazetteer(spark, d))


def test_run_jobs_etl_rerun_changes_nothing(spark, sf_small, scratch):
    wh, log = Warehouse(spark, f"{scratch}/wh"), runlog.RunLog(spark, f"{scratch}/log")
    log.seed(tables.run_log(spark, sf_small))
    first = rows_of_spark(pipelines.run_jobs_etl(spark, wh, log, *inputs(spark, sf_small), scratch))
    snapshot = {t: rows_of_spark(wh.read(t)) for t in
                ("jobs_raw", "jobs", "population", "serving_jobs", "serving_population",
                 "jobs_per_location")}
    second = rows_of_spark(pipelines.run_jobs_etl(spark, wh, log, *inputs(spark, sf_small), scratch))
    assert first == second
    for table, before in snapshot.items():
        assert rows_of_spark(wh.read(table)) == before, table
    history = {(r.pipeline_name, r.run_id): r.final_status
               for r in runlog.run_history(log.read()).collect()}
    before_max = max(r.run_id for r in tables.run_log(spark, sf_small).collect()
                     if r.pipeline_name == "jobs_etl")
    assert history[("jobs_etl", before_max + 1)] == "success"
    assert history[("jobs_etl", before_max + 2)] == "success"


def test_failed_run_is_logged_then_raised(spark, sf_small, scratch):
    log = runlog.RunLog(spark, f"{scratch}/log")
    postings, pages, pop, gaz = inputs(spark, sf_small)
    broken = pop.withColumnRenamed("city", "town")
    with pytest.raises(Exception):
        pipelines.run_jobs_etl(spark, Warehouse(spark, f"{scratch}/wh"), log, postings, pages,
                               broken, gaz, scratch)
    events = log.read().collect()
    assert [e.status for e in sorted(events, key=lambda e: e.timestamp)] == ["start", "fail"]
    assert events[0].run_id == 1 and all(e.config.startswith("{") for e in events)


def test_flagship_from_etl_counts_feed_deliveries_once(spark, sf_small, scratch):
    wh, log = Warehouse(spark, f"{scratch}/wh"), runlog.RunLog(spark, f"{scratch}/log")
    report = pipelines.run_jobs_etl(spark, wh, log, *inputs(spark, sf_small), scratch)
    resolved = wh.read("jobs").where("location_status = 'resolved'").count()
    pairs = report.dropDuplicates(["city", "country"])
    assert pairs.groupBy().sum("num_of_jobs").first()[0] <= resolved


def test_replicate_and_report_rerun(spark, sf_small, scratch):
    replica, log = Warehouse(spark, f"{scratch}/replica"), runlog.RunLog(spark, f"{scratch}/log")
    args = (jobs.clean_job_rows(spark, sf_small), jobs.clean_population_rows(spark, sf_small))
    first = rows_of_spark(pipelines.replicate_and_report(spark, replica, log, *args))
    tables_before = {t: rows_of_spark(replica.read(t)) for t in ("replica_jobs", "replica_population")}
    assert rows_of_spark(pipelines.replicate_and_report(spark, replica, log, *args)) == first
    for t, before in tables_before.items():
        assert rows_of_spark(replica.read(t)) == before
    replica_jobs = replica.read("replica_jobs")
    assert replica_jobs.where("source IS NOT NULL OR location_status IS NOT NULL").count() == 0


def test_incremental_replica_returns_nothing_new_on_repeat(spark, sf_small, scratch):
    replica = Warehouse(spark, scratch)
    all_jobs = jobs.clean_job_rows(spark, sf_small)
    first = pipelines.incremental_replica(replica, all_jobs).count()
    assert first == all_jobs.count()
    assert pipelines.incremental_replica(replica, all_jobs).count() == 0


def test_population_csv_round_trip(spark, sf_small, scratch):
    clean = jobs.clean_population_rows(spark, sf_small)
    sink_csv(clean, f"{scratch}/pop")
    assert rows_of_spark(scan_csv(spark, f"{scratch}/pop", schemas.CLEAN_POPULATION)) == \
        rows_of_spark(clean)
    # Made-up awkward texts: commas, quotes, apostrophes, accents, line breaks, blanks.
    odd = spark.createDataFrame(
        [(1, 1, None, ' "Quoted", city ', "L'Île\nnord", 0.5, "w", 7),
         (2, 2, 2, "", "  ", None, None, 8)], schemas.CITY_POPULATION)
    sink_csv(odd, f"{scratch}/odd")
    assert rows_of_spark(scan_csv(spark, f"{scratch}/odd")) == \
        rows_of_spark(odd.toDF(*[c.lower() for c in odd.columns]))


def test_sql_models(spark, sf_small, scratch):
    s_jobs, s_pop = jobs.serving_inputs(spark, sf_small)
    built = sql_model.build_models(
        spark, Warehouse(spark, scratch), {"serving_jobs": s_jobs, "serving_population": s_pop},
        {"jobs_table": "serving_jobs", "population_table": "serving_population", "min_jobs": 1})
    counts = {r.model: r.num_rows for r in built.collect()}
    assert counts["jobs_by_city"] == jobs.jobs_per_location(spark, sf_small).count()
    assert counts["busiest_cities"] == counts["jobs_by_city"]
