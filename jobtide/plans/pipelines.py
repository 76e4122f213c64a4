"""The scheduled flows: ingest and serve, prepare the population, replicate and report.

Each flow writes keyed tables through a :class:`Warehouse` (new snapshot per
load, committed only on success) and records its run in a :class:`RunLog`:
a ``start`` row under the pipeline's next run id, then ``success``, or
``fail`` with the error text, after which the error is raised again.
Rerunning a flow over the same inputs leaves every table unchanged, because
every load is an overwrite or an idempotent upsert.
"""

from __future__ import annotations

import traceback
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import cleaning, loading, locations
from jobtide.operators.runlog import FAIL, SUCCESS, RunLog
from jobtide.plans import reports
from jobtide.session import stored
from jobtide.sources import extract as extracts
from jobtide.sources import feed
from jobtide.sources.files import sink_csv
from jobtide.sources.warehouse import Warehouse

JOBS_ETL, JOBS_REPLICATE, POPULATION_PREP = "jobs_etl", "jobs_replicate", "population_prep"

# Order of deliveries when landed postings and fresh feed results meet: the
# later fetch wins, then the later run, page and place on the page. Landed
# postings have no place and lose a tie with a feed result.
DELIVERY_ORDER = schemas.DELIVERY_ORDER + ["position"]
JOB_TABLE_ORDER = DELIVERY_ORDER


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps from separate threads and return their results.

    Each step submits its own Spark jobs; the scheduler runs them side by side
    on the cluster instead of one after another. The first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def logged_run(log: RunLog, pipeline: str, config: dict,
               body: Callable[[], tuple[DataFrame, str]]) -> DataFrame:
    """Run ``body`` between a ``start`` row and a ``success``/``fail`` row."""
    run_id = log.start(pipeline, config)
    try:
        result, message = body()
    except Exception as exc:
        log.append(pipeline, run_id, FAIL, config,
                   f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}")
        raise
    log.append(pipeline, run_id, SUCCESS, config, message)
    return result


def posting_deliveries(postings: DataFrame) -> DataFrame:
    """Landed posting rows in the columns of all deliveries; they have no place on a page."""
    return postings.select(*schemas.FEED_COLUMNS, *schemas.LANDING_COLUMNS,
                           F.lit(None).cast("int").alias("position"))


def page_deliveries(pages: DataFrame) -> DataFrame:
    """The results of successful feed pages.

    They take their page's ``fetch_id``, ``page`` and ``fetched_at`` and keep
    their place on the page.
    """
    return feed.feed_deliveries(pages).select(*schemas.FEED_COLUMNS, *schemas.LANDING_COLUMNS,
                                              "position")


def all_deliveries(postings: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed posting rows plus the results of successful feed pages."""
    return posting_deliveries(postings).unionByName(page_deliveries(pages))


def latest_raw(postings: DataFrame) -> DataFrame:
    """The raw table as landed: each id's latest delivery, feed fields only."""
    return cleaning.latest_per_key(postings, schemas.RAW_KEY, schemas.DELIVERY_ORDER).select(
        *schemas.FEED_COLUMNS)


def ingest_feed_pages(wh: Warehouse, pages: DataFrame, raw_table: str = "jobs_raw",
                      quarantine_table: str = "quarantined_pages") -> DataFrame:
    """Upsert the postings of landed pages into the raw table keyed by id.

    The page schema is declared by the reader (no inference). Pages with a
    failed status or no results are written to the quarantine table with
    their page_id and status and never merged. Within the batch the last
    occurrence of an id wins (fetched_at, then page, then place on the page);
    a batch row replaces the whole raw row, nulls included. Rerunning with
    the same pages changes nothing.
    """
    batch = feed.feed_deliveries(pages).select(*schemas.FEED_COLUMNS, "fetched_at", "page",
                                               "position")
    ordered = cleaning.latest_per_key(batch, schemas.RAW_KEY, ["fetched_at", "page", "position"])
    run_concurrently(
        lambda: loading.create_table_as(wh, quarantine_table, feed.quarantined_pages(pages)),
        lambda: loading.load_upsert(wh, raw_table, ordered.select(*schemas.FEED_COLUMNS),
                                    schemas.RAW_KEY, unique_batch=True))
    return wh.read(raw_table)


def clean_into_job_table(wh: Warehouse, deliveries: DataFrame, gazetteer: DataFrame,
                         table: str = "jobs", rejects_table: str = "jobs_rejected") -> DataFrame:
    """Clean deliveries and upsert them into the keyed job table.

    Deliveries without a title (a null key) are written to the rejects
    table. The job table keeps the delivery order columns, so a delivery
    only replaces a row that is not newer; the public view drops them.
    """
    order = [c for c in JOB_TABLE_ORDER if c in deliveries.columns]
    cleaned = cleaning.clean_jobs(deliveries, gazetteer, keep_order_columns=True)
    run_concurrently(
        lambda: loading.create_table_as(wh, rejects_table, cleaning.null_role_rows(deliveries)),
        lambda: loading.load_upsert(wh, table, cleaned, schemas.JOBS_KEY, order=order,
                                    keep_newer=True))
    return job_view(wh.read(table))


def clean_valid_postings(wh: Warehouse, postings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Write the deliveries that fail a check to a table of their own and clean the others.

    Returns the written quarantine rows: id, fetch_id, page and the first failed check.
    """
    loading.create_table_as(wh, "quarantined_postings", cleaning.validate_postings(postings))
    clean_into_job_table(wh, cleaning.valid_postings(postings), gazetteer)
    return wh.read("quarantined_postings")


def job_view(stored: DataFrame) -> DataFrame:
    return stored.select(*schemas.JOBS_COLUMNS)


def prepare_population(city_population: DataFrame, gazetteer: DataFrame,
                       out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Resolve the raw listing, write it as headed CSV and list the failures.

    Returns the cleaned rows and the failed location keys; both are written
    below ``out_dir`` (``population_clean`` as CSV, ``population_failures``
    as Parquet).
    """
    clean = locations.clean_population(city_population, gazetteer)
    failures = locations.unresolved_population_locations(city_population, gazetteer)
    sink_csv(clean, f"{out_dir}/population_clean")
    failures.write.mode("errorifexists").parquet(f"{out_dir}/population_failures")
    return clean, failures


def load_population(wh: Warehouse, clean_pop: DataFrame, table: str = "population") -> DataFrame:
    """Replace the population table with the cleaned listing keyed by rank.

    A repeated or null rank fails before anything is written.
    """
    loading.check_keys(clean_pop.select(*schemas.POPULATION_KEY), schemas.POPULATION_KEY)
    loading.load_overwrite(wh, table, clean_pop, schemas.POPULATION_KEY)
    return wh.read(table)


def serve_tables(wh: Warehouse, jobs: DataFrame, clean_pop: DataFrame) -> DataFrame:
    """Rebuild serving_jobs and serving_population, then jobs_per_location from both."""
    run_concurrently(
        lambda: loading.create_table_as(wh, "serving_jobs", reports.serving_jobs(jobs)),
        lambda: loading.create_table_as(wh, "serving_population",
                                        reports.serving_population(clean_pop)))
    report = reports.jobs_per_location(wh.read("serving_jobs"), wh.read("serving_population"))
    loading.create_table_as(wh, "jobs_per_location", report)
    return sorted_report(wh.read("jobs_per_location"))


def sorted_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("population").asc_nulls_last(),
                          F.col("num_of_jobs").desc_nulls_first(), "rank")


def run_jobs_etl(spark: SparkSession, wh: Warehouse, log: RunLog, postings: DataFrame,
                 pages: DataFrame, city_population: DataFrame, gazetteer: DataFrame,
                 work_dir: str, config: dict | None = None) -> DataFrame:
    """The whole scheduled ingest-and-serve run; returns the flagship report."""
    config = config or {"pages": "all landed", "failed_pages": "quarantined_pages"}

    def body() -> tuple[DataFrame, str]:
        deliveries = all_deliveries(postings, pages)
        raw = cleaning.latest_per_key(deliveries, schemas.RAW_KEY, DELIVERY_ORDER)
        out_dir = f"{work_dir}/population-{uuid.uuid4().hex[:12]}"

        def population_step() -> DataFrame:
            clean_pop, _ = prepare_population(city_population, gazetteer, out_dir)
            return load_population(wh, clean_pop)

        _, _, jobs, population = run_concurrently(
            lambda: loading.create_table_as(wh, "quarantined_pages",
                                            feed.quarantined_pages(pages)),
            lambda: loading.load_upsert(wh, "jobs_raw", raw.select(*schemas.FEED_COLUMNS),
                                        schemas.RAW_KEY, unique_batch=True),
            lambda: clean_into_job_table(wh, deliveries, gazetteer),
            population_step)
        report = serve_tables(wh, jobs, population)
        return report, "jobs table, population and serving tables rebuilt"

    return logged_run(log, JOBS_ETL, config, body)


# Reports rebuilt from the replicas, computed as the replica-based reports
# have always computed them (squared city counts, text-compared buckets).
REPLICA_REPORTS = {
    "city_with_most_jobs_legacy": lambda rj, rp: reports.city_with_most_jobs_legacy(rj, rp),
    "common_employment_type": lambda rj, rp: reports.common_employment_type(rj),
    "job_location_type": lambda rj, rp: reports.job_location_type(rj),
    "job_yearly_comparison_legacy": lambda rj, rp: reports.job_yearly_comparison_legacy(rj),
}


def replicate_and_report(spark: SparkSession, replica: Warehouse, log: RunLog,
                         jobs: DataFrame, clean_pop: DataFrame,
                         config: dict | None = None) -> DataFrame:
    """Copy narrowed job and population tables to the reporting store, then
    rebuild the four report tables from the replicas.

    Returns one row per report with its row count.
    """
    config = config or {"extract_type": "full"}

    def body() -> tuple[DataFrame, str]:
        run_concurrently(
            lambda: loading.replicate_table(jobs, reports.replica_jobs(jobs), replica,
                                            "replica_jobs", schemas.JOBS_KEY),
            lambda: loading.replicate_table(clean_pop, reports.replica_population(clean_pop),
                                            replica, "replica_population",
                                            schemas.POPULATION_KEY))
        r_jobs, r_pop = replica.read("replica_jobs"), replica.read("replica_population")

        def rebuild(name: str, build) -> tuple[str, int]:
            loading.create_table_as(replica, name, build(r_jobs, r_pop))
            return name, replica.read(name).count()

        counts = run_concurrently(*[
            (lambda n=name, b=build: rebuild(n, b)) for name, build in REPLICA_REPORTS.items()])
        summary = spark.createDataFrame(counts, "report string, num_rows bigint")
        return summary, f"replicated and rebuilt {len(counts)} reports"

    return logged_run(log, JOBS_REPLICATE, config, body)


def incremental_replica(replica: Warehouse, jobs: DataFrame,
                        table: str = "replica_jobs") -> DataFrame:
    """Copy only the cleaned jobs posted after the replica's latest posting date.

    The mark is read from the replica as a value and bound as a typed
    literal; with no replica yet every row is copied. Returns the rows
    selected by this run, after upserting them.
    """
    source = reports.replica_jobs(jobs)
    mark = (extracts.high_water_mark_value(replica.read(table), "date_posted")
            if replica.exists(table) else None)
    selected = extracts.extract(source, "incremental", "date_posted", mark)
    loading.replicate_table(jobs, selected, replica, table, schemas.JOBS_KEY)
    return selected


def repair_replica(replica: Warehouse, jobs: DataFrame, table: str = "replica_jobs") -> DataFrame:
    """Find and mend the replica rows that copying by latest posting date leaves wrong.

    Such a copy misses jobs that arrive late and changes to jobs already copied.
    Returns the keys that were wrong; only their rows are written.
    """
    source = reports.replica_jobs(jobs)
    wrong = stored(reports.replica_differences(source, replica.read(table)), "replica-differences")
    rows = source.join(wrong.select(*schemas.JOBS_KEY), schemas.JOBS_KEY, "left_semi")
    loading.replicate_table(jobs, rows, replica, table, schemas.JOBS_KEY)
    return wrong


def close_ended_jobs(wh: Warehouse, deliveries: DataFrame, openings: DataFrame, gazetteer: DataFrame,
                     clean_pop: DataFrame) -> DataFrame:
    """Mark the jobs that the feed no longer lists, and report on the open ones only.

    The job table gains ``ended_at`` and loses no row; the serving tables and the city report
    are rebuilt without ended jobs. Returns ``openings``.
    """
    openings = stored(openings, "openings")
    clean_into_job_table(wh, deliveries, gazetteer)
    ends = openings.select(F.col("id").alias("job_id"), "ended_at")
    wh.commit("jobs", wh.read("jobs").join(ends, "job_id", "left"), schemas.JOBS_KEY, unique_keys=True)
    serve_tables(wh, job_view(wh.read("jobs").where(F.col("ended_at").isNull())), clean_pop)
    return openings
