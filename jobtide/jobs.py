"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding ``postings``,
``feed_pages``, ``city_population``, ``gazetteer`` and ``run_log`` (one
Parquet file or folder each) and returns a DataFrame. Jobs that write tables
do so in a fresh folder below the session's checkpoint directory, so runs
never collide and every executor sees the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import (
    cleaning, clusters, history, loading, locations, named_places, openings, runlog, sketches,
    text_search)
from jobtide.plans import pipelines, reports, sql_model
from jobtide.session import scratch_dir
from jobtide.sources import extract as extracts
from jobtide.sources import feed, tables
from jobtide.sources.files import scan_csv, sink_csv
from jobtide.sources.warehouse import Warehouse
from jobtide.streaming import jobs_stream

# Pipelines whose next run id the run-id job reports.
RUN_ID_PIPELINES = ["jobs_etl", "jobs_replicate", "population_prep", "backfill"]
# Search of the landed feed read by the page-scan and search jobs.
FEED_SEARCH_QUERY = "data engineer"
FEED_PAGE_RANGE = (1, 5)
TOP_N = 10


# -- shared inputs -----------------------------------------------------------

def clean_job_rows(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_jobs(tables.postings(spark, d), tables.gazetteer(spark, d))


def clean_population_rows(spark: SparkSession, d: str) -> DataFrame:
    return locations.clean_population(tables.city_population(spark, d), tables.gazetteer(spark, d))


def serving_inputs(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return (reports.serving_jobs(clean_job_rows(spark, d)),
            reports.serving_population(clean_population_rows(spark, d)))


def replica_inputs(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return (reports.replica_jobs(clean_job_rows(spark, d)),
            reports.replica_population(clean_population_rows(spark, d)))


def warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, purpose))


def location_map_rows(spark: SparkSession, d: str) -> DataFrame:
    return locations.location_map(tables.postings(spark, d), tables.gazetteer(spark, d))


# -- joins ---------------------------------------------------------------------

def join_city_country(spark: SparkSession, d: str) -> DataFrame:
    return reports.join_city_country(*serving_inputs(spark, d))


def join_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.join_city(*replica_inputs(spark, d))


def self_join_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.self_join_city(*replica_inputs(spark, d))


def join_location_map(spark: SparkSession, d: str) -> DataFrame:
    return locations.join_location_map(tables.postings(spark, d), tables.gazetteer(spark, d))


def join_map_population(spark: SparkSession, d: str) -> DataFrame:
    return locations.join_map_population(location_map_rows(spark, d),
                                         clean_population_rows(spark, d))


# -- aggregations and windows ---------------------------------------------------

def group_count(spark: SparkSession, d: str) -> DataFrame:
    return reports.group_count(clean_job_rows(spark, d))


def group_max(spark: SparkSession, d: str) -> DataFrame:
    return reports.group_max(clean_job_rows(spark, d))


def high_water_mark(spark: SparkSession, d: str) -> DataFrame:
    return extracts.high_water_mark(tables.postings(spark, d), "fetched_at")


def next_run_id(spark: SparkSession, d: str) -> DataFrame:
    return runlog.next_run_id(tables.run_log(spark, d), RUN_ID_PIPELINES)


def dedupe_by_key(spark: SparkSession, d: str) -> DataFrame:
    latest = cleaning.latest_per_key(tables.postings(spark, d), schemas.RAW_KEY,
                                     schemas.DELIVERY_ORDER)
    return latest.select("id", "fetch_id", "page", "fetched_at", "role", "location")


def largest_per_city(spark: SparkSession, d: str) -> DataFrame:
    return locations.largest_per_city(clean_population_rows(spark, d))


def running_count(spark: SparkSession, d: str) -> DataFrame:
    return reports.running_count(clean_job_rows(spark, d))


def partition_count(spark: SparkSession, d: str) -> DataFrame:
    return reports.partition_count(clean_job_rows(spark, d))


# -- locations -------------------------------------------------------------------

def triage_location(spark: SparkSession, d: str) -> DataFrame:
    return locations.triage_locations(tables.postings(spark, d))


def gazetteer_lookup(spark: SparkSession, d: str) -> DataFrame:
    return locations.gazetteer_lookup(tables.postings(spark, d), tables.gazetteer(spark, d))


def parse_address(spark: SparkSession, d: str) -> DataFrame:
    return locations.parse_address(tables.gazetteer(spark, d))


def string_tests(spark: SparkSession, d: str) -> DataFrame:
    return locations.string_tests(tables.gazetteer(spark, d))


def location_map(spark: SparkSession, d: str) -> DataFrame:
    return location_map_rows(spark, d)


def clean_population(spark: SparkSession, d: str) -> DataFrame:
    return clean_population_rows(spark, d)


def clean_population_by_city(spark: SparkSession, d: str) -> DataFrame:
    return locations.clean_population_by_city(tables.city_population(spark, d),
                                              tables.gazetteer(spark, d))


def unresolved_locations(spark: SparkSession, d: str) -> DataFrame:
    return locations.unresolved_locations(tables.postings(spark, d),
                                          tables.city_population(spark, d),
                                          tables.gazetteer(spark, d))


def fuzzy_location_match(spark: SparkSession, d: str) -> DataFrame:
    gaz = tables.gazetteer(spark, d)
    unmatched = locations.unresolved_posting_locations(tables.postings(spark, d), gaz)
    return locations.fuzzy_location_match(unmatched, gaz)


# -- projections, filters, labels -------------------------------------------------

def rename_columns(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.rename_columns(tables.postings(spark, d))


def lowercase_headers(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.lowercase_headers(tables.city_population(spark, d))


def conform_schema(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.conform_jobs(cleaning.rename_columns(tables.postings(spark, d)))


def serving_jobs(spark: SparkSession, d: str) -> DataFrame:
    return reports.serving_jobs(clean_job_rows(spark, d))


def serving_population(spark: SparkSession, d: str) -> DataFrame:
    return reports.serving_population(clean_population_rows(spark, d))


def replica_jobs(spark: SparkSession, d: str) -> DataFrame:
    return reports.replica_jobs(clean_job_rows(spark, d))


def replica_population(spark: SparkSession, d: str) -> DataFrame:
    return reports.replica_population(clean_population_rows(spark, d))


def filter_has_location(spark: SparkSession, d: str) -> DataFrame:
    return reports.filter_has_location(clean_job_rows(spark, d))


def filter_onsite(spark: SparkSession, d: str) -> DataFrame:
    return reports.filter_onsite(tables.postings(spark, d))


def filter_resolved(spark: SparkSession, d: str) -> DataFrame:
    return reports.filter_resolved(clean_job_rows(spark, d))


def label_work_mode(spark: SparkSession, d: str) -> DataFrame:
    return reports.label_work_mode(clean_job_rows(spark, d))


def label_year_bucket(spark: SparkSession, d: str) -> DataFrame:
    return reports.label_year_bucket(clean_job_rows(spark, d))


def label_year_bucket_legacy(spark: SparkSession, d: str) -> DataFrame:
    return reports.label_year_bucket_legacy(clean_job_rows(spark, d))


def lowercase_values(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.lowercase_values(tables.postings(spark, d)).select(*schemas.FEED_COLUMNS)


def lowercase_values_legacy(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.lowercase_values_legacy(tables.postings(spark, d))


def parse_timestamp(spark: SparkSession, d: str) -> DataFrame:
    from jobtide.functions.text import parse_posting_date
    return (tables.postings(spark, d).select("date_posted").distinct()
            .select("date_posted", parse_posting_date("date_posted").alias("parsed")))


def date_parts(spark: SparkSession, d: str) -> DataFrame:
    return reports.date_parts(clean_job_rows(spark, d))


def concat_keys(spark: SparkSession, d: str) -> DataFrame:
    return reports.concat_keys(clean_job_rows(spark, d))


def union_pages(spark: SparkSession, d: str) -> DataFrame:
    landed = tables.postings(spark, d).select("id", "role", "location", "fetch_id")
    paged = feed.flatten_results(tables.feed_pages(spark, d)).select("id", "role", "location",
                                                                     "page_id")
    return landed.unionByName(paged, allowMissingColumns=True).select(
        "id", "role", "location", "fetch_id", "page_id")


# -- reports ---------------------------------------------------------------------

def jobs_per_location(spark: SparkSession, d: str) -> DataFrame:
    return reports.jobs_per_location(*serving_inputs(spark, d))


def order_by(spark: SparkSession, d: str) -> DataFrame:
    return reports.order_by(reports.jobs_per_location(*serving_inputs(spark, d)))


def top_by_stored_rank(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_by_stored_rank(reports.serving_population(clean_population_rows(spark, d)),
                                      TOP_N)


def city_with_most_jobs(spark: SparkSession, d: str) -> DataFrame:
    return reports.city_with_most_jobs(*serving_inputs(spark, d), n=TOP_N)


def city_with_most_jobs_legacy(spark: SparkSession, d: str) -> DataFrame:
    return reports.city_with_most_jobs_legacy(*replica_inputs(spark, d), n_top=TOP_N)


def city_job_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.city_job_counts(*serving_inputs(spark, d))


def city_job_counts_legacy(spark: SparkSession, d: str) -> DataFrame:
    return reports.city_job_counts_legacy(*replica_inputs(spark, d))


def common_employment_type(spark: SparkSession, d: str) -> DataFrame:
    return reports.common_employment_type(clean_job_rows(spark, d))


def job_location_type(spark: SparkSession, d: str) -> DataFrame:
    return reports.job_location_type(clean_job_rows(spark, d))


def job_yearly_comparison(spark: SparkSession, d: str) -> DataFrame:
    return reports.job_yearly_comparison(clean_job_rows(spark, d))


def job_yearly_comparison_legacy(spark: SparkSession, d: str) -> DataFrame:
    return reports.job_yearly_comparison_legacy(clean_job_rows(spark, d))


def employment_timeline(spark: SparkSession, d: str) -> DataFrame:
    return reports.employment_timeline(clean_job_rows(spark, d))


def remote_trend(spark: SparkSession, d: str) -> DataFrame:
    return reports.remote_trend(clean_job_rows(spark, d))


def remote_share_trend(spark: SparkSession, d: str) -> DataFrame:
    return reports.remote_share_trend(reports.remote_trend(clean_job_rows(spark, d)))


def common_roles(spark: SparkSession, d: str) -> DataFrame:
    return reports.common_roles(clean_job_rows(spark, d), TOP_N)


def top_cities_population(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_cities_population(clean_job_rows(spark, d),
                                         clean_population_rows(spark, d), TOP_N)


def jobs_per_capita(spark: SparkSession, d: str) -> DataFrame:
    return reports.jobs_per_capita(clean_job_rows(spark, d), clean_population_rows(spark, d))


# -- feed sources ------------------------------------------------------------------

def scan_paged_feed(spark: SparkSession, d: str) -> DataFrame:
    first, last = FEED_PAGE_RANGE
    return feed.scan_paged_feed(tables.feed_pages(spark, d), FEED_SEARCH_QUERY, None, first, last)


def flatten_results(spark: SparkSession, d: str) -> DataFrame:
    return feed.flatten_results(tables.feed_pages(spark, d))


def feed_search(spark: SparkSession, d: str) -> DataFrame:
    return feed.feed_search(tables.postings(spark, d), FEED_SEARCH_QUERY)


def bootstrap_or_refresh(spark: SparkSession, d: str) -> DataFrame:
    raw = warehouse(spark, "bootstrap")
    return feed.bootstrap_or_refresh(tables.feed_pages(spark, d),
                                     target_exists=raw.exists("jobs_raw"), refresh_pages=1)


def validate_feed_pages(spark: SparkSession, d: str) -> DataFrame:
    return feed.validate_feed_pages(tables.feed_pages(spark, d))


def fetch_completeness(spark: SparkSession, d: str) -> DataFrame:
    return feed.fetch_completeness(tables.feed_pages(spark, d))


def ingest_feed_pages(spark: SparkSession, d: str) -> DataFrame:
    wh = warehouse(spark, "ingest")
    loading.load_overwrite(wh, "jobs_raw", pipelines.latest_raw(tables.postings(spark, d)),
                           schemas.RAW_KEY)
    return pipelines.ingest_feed_pages(wh, tables.feed_pages(spark, d))


def validate_postings(spark: SparkSession, d: str) -> DataFrame:
    wh = warehouse(spark, "validate")
    return pipelines.clean_valid_postings(wh, tables.postings(spark, d), tables.gazetteer(spark, d))


# -- extracts and loads --------------------------------------------------------------

def extract_full(spark: SparkSession, d: str) -> DataFrame:
    return extracts.extract(reports.replica_jobs(clean_job_rows(spark, d)), "full")


def extract_incremental(spark: SparkSession, d: str) -> DataFrame:
    target = warehouse(spark, "extract")
    mark = (extracts.high_water_mark_value(target.read("postings"), "fetched_at")
            if target.exists("postings") else None)
    rows = extracts.extract(tables.postings(spark, d), "incremental", "fetched_at", mark)
    return rows.select("id", "fetch_id", "page", "fetched_at")


def load_overwrite(spark: SparkSession, d: str) -> DataFrame:
    wh = warehouse(spark, "overwrite")
    rows = cleaning.lowercase_headers(tables.city_population(spark, d))
    loading.load_overwrite(wh, "population", rows)
    return wh.read("population")


def create_table_as(spark: SparkSession, d: str) -> DataFrame:
    wh = warehouse(spark, "create")
    loading.create_table_as(wh, "serving_jobs", reports.serving_jobs(clean_job_rows(spark, d)))
    return wh.read("serving_jobs")


def replicate_table(spark: SparkSession, d: str) -> DataFrame:
    replica = warehouse(spark, "replica")
    jobs = clean_job_rows(spark, d)
    loading.replicate_table(jobs, reports.replica_jobs(jobs), replica, "replica_jobs",
                            schemas.JOBS_KEY)
    return replica.read("replica_jobs")


def sink_csv_job(spark: SparkSession, d: str) -> DataFrame:
    path = f"{scratch_dir(spark, 'csv')}/population_clean"
    sink_csv(clean_population_rows(spark, d), path)
    return scan_csv(spark, path, schemas.CLEAN_POPULATION)


def incremental_replica(spark: SparkSession, d: str) -> DataFrame:
    return pipelines.incremental_replica(warehouse(spark, "replica"), clean_job_rows(spark, d))


def clean_jobs(spark: SparkSession, d: str) -> DataFrame:
    wh = warehouse(spark, "clean")
    return pipelines.clean_into_job_table(wh, tables.postings(spark, d),
                                          tables.gazetteer(spark, d))


def clean_jobs_legacy(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_jobs_legacy(tables.postings(spark, d), tables.gazetteer(spark, d))


# -- flows -----------------------------------------------------------------------------

def prepare_population(spark: SparkSession, d: str) -> DataFrame:
    out = scratch_dir(spark, "population")
    clean, _ = pipelines.prepare_population(tables.city_population(spark, d),
                                            tables.gazetteer(spark, d), out)
    return clean


def load_population(spark: SparkSession, d: str) -> DataFrame:
    return pipelines.load_population(warehouse(spark, "population"),
                                     clean_population_rows(spark, d))


def serve_tables(spark: SparkSession, d: str) -> DataFrame:
    return pipelines.serve_tables(warehouse(spark, "serve"), clean_job_rows(spark, d),
                                  clean_population_rows(spark, d))


def run_log_of(spark: SparkSession, d: str, purpose: str) -> runlog.RunLog:
    log = runlog.RunLog(spark, f"{scratch_dir(spark, purpose)}/run_log")
    log.seed(tables.run_log(spark, d))
    return log


def run_jobs_etl(spark: SparkSession, d: str) -> DataFrame:
    work = scratch_dir(spark, "etl")
    return pipelines.run_jobs_etl(
        spark, Warehouse(spark, f"{work}/warehouse"), run_log_of(spark, d, "etl-log"),
        tables.postings(spark, d), tables.feed_pages(spark, d),
        tables.city_population(spark, d), tables.gazetteer(spark, d), work)


def replicate_and_report(spark: SparkSession, d: str) -> DataFrame:
    return pipelines.replicate_and_report(
        spark, warehouse(spark, "reporting"), run_log_of(spark, d, "replicate-log"),
        clean_job_rows(spark, d), clean_population_rows(spark, d))


def sql_models(spark: SparkSession, d: str) -> DataFrame:
    s_jobs, s_pop = serving_inputs(spark, d)
    return sql_model.build_models(
        spark, warehouse(spark, "models"),
        {"serving_jobs": s_jobs, "serving_population": s_pop},
        {"jobs_table": "serving_jobs", "population_table": "serving_population",
         "min_jobs": 2})


# -- run log -----------------------------------------------------------------------------

def run_history(spark: SparkSession, d: str) -> DataFrame:
    """Record a run of reading the history, and return that of the runs before it."""
    log = run_log_of(spark, d, "history-log")
    before = tables.run_log(spark, d).select("pipeline_name", "run_id").distinct()
    return pipelines.logged_run(log, "read_history", {}, lambda: (
        runlog.run_history(log.read()).join(before, ["pipeline_name", "run_id"], "left_semi"),
        "history read"))


def run_health(spark: SparkSession, d: str) -> DataFrame:
    return runlog.run_health(runlog.run_history(tables.run_log(spark, d)))


# -- streaming ---------------------------------------------------------------------------

def stream_upsert(spark: SparkSession, d: str) -> DataFrame:
    work = scratch_dir(spark, "stream")
    return jobs_stream.stream_upsert(spark, tables.stream_path(d, "postings"),
                                     tables.gazetteer(spark, d), Warehouse(spark, f"{work}/wh"),
                                     f"{work}/progress")


def stream_jobs_per_location(spark: SparkSession, d: str) -> DataFrame:
    work = scratch_dir(spark, "stream-report")
    s_pop = reports.serving_population(clean_population_rows(spark, d))
    return jobs_stream.stream_jobs_per_location(
        spark, tables.stream_path(d, "postings"), tables.gazetteer(spark, d), s_pop,
        Warehouse(spark, f"{work}/wh"), f"{work}/progress")


# -- clusters and sketches -------------------------------------------------------------

def repost_clusters(spark: SparkSession, d: str) -> DataFrame:
    return clusters.repost_clusters(tables.postings(spark, d))


def repost_lag(spark: SparkSession, d: str) -> DataFrame:
    postings = tables.postings(spark, d)
    return clusters.repost_spans(postings, clusters.repost_clusters(postings))


def keyword_demand(spark: SparkSession, d: str) -> DataFrame:
    return reports.keyword_demand(clean_job_rows(spark, d))


def company_share(spark: SparkSession, d: str) -> DataFrame:
    return reports.company_share(clean_job_rows(spark, d))


def skill_pairs(spark: SparkSession, d: str) -> DataFrame:
    return reports.skill_pairs(clean_job_rows(spark, d))


def report_coverage(spark: SparkSession, d: str) -> DataFrame:
    return reports.report_coverage(
        clean_job_rows(spark, d), reports.serving_population(clean_population_rows(spark, d)))


def posting_history(spark: SparkSession, d: str) -> DataFrame:
    return history.posting_history(tables.postings(spark, d))


def jobs_as_of_run(spark: SparkSession, d: str) -> DataFrame:
    return history.jobs_as_of_runs(tables.postings(spark, d),
                                   runlog.run_history(tables.run_log(spark, d)))


def search_openings(spark: SparkSession, d: str) -> DataFrame:
    """When each job was first and last seen, and since when the feed no longer lists it."""
    pages = tables.feed_pages(spark, d)
    searched = pages.where((F.col("search_query") == FEED_SEARCH_QUERY) & F.col("location_param").isNull())
    return openings.job_openings(pipelines.all_deliveries(tables.postings(spark, d), searched), pages,
                                 FEED_SEARCH_QUERY)


def close_ended_jobs(spark: SparkSession, d: str) -> DataFrame:
    deliveries = pipelines.all_deliveries(tables.postings(spark, d), tables.feed_pages(spark, d))
    return pipelines.close_ended_jobs(warehouse(spark, "openings"), deliveries, search_openings(spark, d),
                                      tables.gazetteer(spark, d), clean_population_rows(spark, d))


def open_roles_by_day(spark: SparkSession, d: str) -> DataFrame:
    return openings.open_roles_by_day(search_openings(spark, d))


def role_survival(spark: SparkSession, d: str) -> DataFrame:
    return openings.role_survival(search_openings(spark, d))


def ranked_job_search(spark: SparkSession, d: str) -> DataFrame:
    return text_search.ranked_job_search(tables.postings(spark, d), tables.feed_pages(spark, d), TOP_N)


def company_aliases(spark: SparkSession, d: str) -> DataFrame:
    return text_search.company_aliases(tables.postings(spark, d))


def demand_totals(spark: SparkSession, d: str) -> DataFrame:
    return reports.demand_totals(clean_job_rows(spark, d))


def named_city_jobs(spark: SparkSession, d: str) -> DataFrame:
    return named_places.named_city_jobs(clean_job_rows(spark, d), tables.city_population(spark, d))


def remote_job_countries(spark: SparkSession, d: str) -> DataFrame:
    return named_places.remote_job_countries(clean_job_rows(spark, d),
                                             tables.city_population(spark, d))


def approx_distinct_companies(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_companies(clean_job_rows(spark, d))


def approx_top_locations(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_top_locations(tables.postings(spark, d))


def approx_posting_lag_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_posting_lag_quantiles(tables.postings(spark, d))

