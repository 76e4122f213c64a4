"""Serving views and job-market reports over the cleaned job and population tables.

Reports aggregate before they join: postings are counted per city (or per
bucket, type, title) with partial aggregation on every executor, and only
those small counts meet the population listing. Totals that a report puts
back on every row (bucket totals, running counts) are computed without
funnelling a low-cardinality group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.locations import RESOLVED
from jobtide.functions.text import lookup_key, year_month_label
from jobtide.operators.locations import largest_per_city
from jobtide.session import sized_broadcast, stored

# Year buckets: June 2023 to June 2024 is the current year, June 2022 to May
# 2023 the last year (both ends inclusive, earlier bucket wins on overlap).
CURRENT_YEAR = ((2023, 6), (2024, 6))
LAST_YEAR = ((2022, 6), (2023, 6))
# The same bounds as unpadded year-month text, compared character by character.
CURRENT_YEAR_TEXT = ("2023-6", "2024-6")
LAST_YEAR_TEXT = ("2022-6", "2023-6")


# -- serving and replica views ----------------------------------------------

def serving_jobs(jobs: DataFrame) -> DataFrame:
    """Eleven job columns; the resolved pair becomes ``city`` and ``country``."""
    return jobs.select("date_posted", "job_id", "remote",
                       F.col("resolved_city").alias("city"),
                       F.col("resolved_country").alias("country"),
                       "company_name", "employment_type", "job_title", "job_description",
                       "job_location", "keywords")


def serving_population(clean_pop: DataFrame) -> DataFrame:
    """Eight population columns; the resolved pair becomes ``city`` and ``country``."""
    return clean_pop.select("population", "pop2024", "pop2023",
                            F.col("resolved_city").alias("city"),
                            F.col("resolved_country").alias("country"),
                            "growthrate", "type", "rank")


def replica_jobs(jobs: DataFrame) -> DataFrame:
    """Nine job columns for the reporting replica; the resolved city stands in
    for the location text."""
    return jobs.select("date_posted", "job_id", "remote", "company_name", "employment_type",
                       "job_title", "job_description",
                       F.col("resolved_city").alias("job_location"), "keywords")


def replica_population(clean_pop: DataFrame) -> DataFrame:
    """Eight population columns: the resolved city but the listing's own country."""
    return clean_pop.select("population", "pop2024", "pop2023",
                            F.col("resolved_city").alias("city"), "country", "growthrate",
                            "type", "rank")


# -- labels ----------------------------------------------------------------

def work_mode(remote: str | Column = "remote") -> Column:
    """``remote work`` for true, ``office work`` for false, null otherwise."""
    r = F.col(remote) if isinstance(remote, str) else remote
    return F.when(r, F.lit("remote work")).when(~r, F.lit("office work"))


def year_bucket(ts: str = "date_posted") -> Column:
    """``current_year`` / ``last_year`` by calendar month, null outside both."""
    ym = F.year(ts) * 12 + F.month(ts)

    def month_index(y_m: tuple[int, int]) -> int:
        return y_m[0] * 12 + y_m[1]

    (c_lo, c_hi), (l_lo, l_hi) = CURRENT_YEAR, LAST_YEAR
    return (F.when(ym.between(month_index(c_lo), month_index(c_hi)), F.lit("current_year"))
            .when(ym.between(month_index(l_lo), month_index(l_hi)), F.lit("last_year")))


def year_bucket_legacy(label: Column) -> Column:
    """The bucket of an unpadded ``year-month`` label compared as text.

    Text order puts ``2023-10`` before ``2023-6``, so October to December land
    in the wrong bucket; rows outside both get the text ``null``.
    """
    (c_lo, c_hi), (l_lo, l_hi) = CURRENT_YEAR_TEXT, LAST_YEAR_TEXT
    return (F.when((label >= c_lo) & (label <= c_hi), F.lit("current_year"))
            .when((label >= l_lo) & (label <= l_hi), F.lit("last_year"))
            .otherwise(F.lit("null")))


def label_work_mode(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_id", "job_title", work_mode().alias("work_location"))


def label_year_bucket(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_id", "job_title", "date_posted", year_bucket().alias("yr"))


def label_year_bucket_legacy(jobs: DataFrame) -> DataFrame:
    label = year_month_label("date_posted")
    return jobs.select("job_id", "job_title", label.alias("job_year_month"),
                       year_bucket_legacy(label).alias("yr"))


def date_parts(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_id", "job_title",
                       F.year("date_posted").alias("job_post_year"),
                       F.month("date_posted").alias("job_post_month"))


def concat_keys(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_id", "job_title",
                       year_month_label("date_posted").alias("job_year_month"))


# -- totals put back on rows -----------------------------------------------

def with_group_total(df: DataFrame, group_col: str, total_col: str) -> DataFrame:
    """Add the row count of each row's ``group_col`` value (null is a group).

    A window partitioned by a label with a handful of values would send each
    whole group to one task. Instead the counts are aggregated (partially, on
    every executor) to one row per value and broadcast back; the label's
    value set is fixed by its definition, so the broadcast side is bounded.
    """
    totals = df.groupBy(group_col).agg(F.count("*").alias(total_col))
    totals = F.broadcast(totals.withColumnRenamed(group_col, "_grp"))
    return (df.join(totals, df[group_col].eqNullSafe(totals["_grp"]), "left")
            .drop("_grp"))


def partition_count(jobs: DataFrame) -> DataFrame:
    """Every job with its year bucket and that bucket's total."""
    labelled = label_year_bucket(jobs).select("job_id", "job_title", "yr")
    return with_group_total(labelled, "yr", "bucket_total")


def running_count(jobs: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Cumulative postings per employment type in posting-date order.

    Order: date ascending with nulls last, then job_id, then job_title. The
    rows are range-partitioned on (type, order) so each task holds one slice
    of the order; the per-slice counts give each slice its offset, and a
    window over (type, slice) counts within it. No task ever holds more than
    its slice, however many rows one employment type has.
    """
    spark = jobs.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("date_posted").asc_nulls_last(), F.col("job_id").asc_nulls_last(),
             F.col("job_title").asc_nulls_last()]
    rows = jobs.select("employment_type", "date_posted", "job_id", "job_title")
    # The slices come from sampled bounds; written once, every later step sees the same.
    sliced = stored(rows.repartitionByRange(n, F.col("employment_type").asc_nulls_first(), *order)
                    .withColumn("_slice", F.spark_partition_id()), "date-slices")
    per_slice = sliced.groupBy("employment_type", "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("employment_type").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        F.col("employment_type").alias("_type"), F.col("_slice").alias("_s"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("employment_type", "_slice").orderBy(*order)
    counted = sliced.withColumn("_local", F.row_number().over(within))
    offsets = F.broadcast(offsets)  # one row per slice and type in it
    joined = counted.join(offsets,
                          counted["employment_type"].eqNullSafe(offsets["_type"])
                          & (counted["_slice"] == offsets["_s"]), "left")
    return joined.select("employment_type", "date_posted", "job_id", "job_title",
                         (F.col("_offset") + F.col("_local")).cast("bigint").alias("running"))


# -- reports -----------------------------------------------------------------

def _pair_counts(s_jobs: DataFrame, name: str) -> DataFrame:
    return (s_jobs.where(F.col("city").isNotNull() & F.col("country").isNotNull())
            .groupBy("city", "country").agg(F.count("*").alias(name)))


def jobs_per_location(s_jobs: DataFrame, s_pop: DataFrame) -> DataFrame:
    """Postings per listed city with its population figures; cities without
    postings are absent. A pair listed under several ranks gives each rank
    the pair's full count. Ordered by population ascending, then count
    descending."""
    counts = _pair_counts(s_jobs, "num_of_jobs")
    pop = sized_broadcast(s_pop)
    return (counts.join(pop, ["city", "country"], "inner")
            .select("population", "pop2024", "pop2023", "city", "country", "growthrate",
                    "type", "rank", "num_of_jobs")
            .orderBy(F.col("population").asc_nulls_last(),
                     F.col("num_of_jobs").desc_nulls_first()))


def order_by(report: DataFrame) -> DataFrame:
    """Place of each flagship row in population-ascending, count-descending order.

    The report has at most one row per population rank, so the single
    ordered window runs over a bounded table.
    """
    w = Window.orderBy(F.col("population").asc_nulls_last(),
                       F.col("num_of_jobs").desc_nulls_first(), F.col("rank").asc_nulls_last())
    return report.select("rank", "population", "num_of_jobs",
                         F.row_number().over(w).cast("bigint").alias("position"))


def top_by_stored_rank(s_pop: DataFrame, n: int = 10) -> DataFrame:
    return s_pop.where(F.col("rank") <= n).select("rank", "city", "country", "population")


def city_with_most_jobs(s_jobs: DataFrame, s_pop: DataFrame, n: int = 10) -> DataFrame:
    """Postings in each of the ``n`` most populous listed cities, highest first."""
    counts = _pair_counts(s_jobs, "num_of_job")
    top = F.broadcast(top_by_stored_rank(s_pop, n))
    return (counts.join(top, ["city", "country"], "inner")
            .select("city", "rank", "num_of_job")
            .orderBy(F.col("num_of_job").desc_nulls_first(), F.col("rank")))


def city_job_counts(s_jobs: DataFrame, s_pop: DataFrame) -> DataFrame:
    """Postings per listed city and country, once per job however many ranks."""
    counts = _pair_counts(s_jobs, "num_of_job")
    pairs = sized_broadcast(s_pop.select("city", "country").distinct())
    return (counts.join(pairs, ["city", "country"], "left_semi")
            .select("city", "country", "num_of_job")
            .orderBy(F.col("num_of_job").desc_nulls_first(), "city", "country"))


def _city_name_counts(r_jobs: DataFrame, r_pop: DataFrame) -> tuple[DataFrame, DataFrame]:
    n = (r_jobs.where(F.col("job_location").isNotNull())
         .groupBy(F.col("job_location").alias("city")).agg(F.count("*").alias("n")))
    m = r_pop.where(F.col("city").isNotNull()).groupBy("city").agg(F.count("*").alias("m"))
    return n, m


def join_city(r_jobs: DataFrame, r_pop: DataFrame) -> DataFrame:
    """Each replica job with every replica population row of the same city name."""
    pop = sized_broadcast(r_pop.select("city", "country", "rank", "population"))
    return (r_jobs.where(F.col("job_location").isNotNull())
            .join(pop, r_jobs["job_location"] == pop["city"], "inner")
            .select("job_id", "job_title", "city", "country", "rank", "population"))


def join_city_country(s_jobs: DataFrame, s_pop: DataFrame) -> DataFrame:
    """Each serving job with every serving population row of its city and country."""
    pop = sized_broadcast(s_pop.select("city", "country", "rank", "population"))
    return (s_jobs.join(pop, ["city", "country"], "inner")
            .select("job_id", "job_title", "city", "country", "rank", "population"))


def self_join_city(r_jobs: DataFrame, r_pop: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Row count of the city match joined to itself on city, per city and rank.

    With ``n`` jobs and ``m`` population rows named ``c``, the match has
    ``n`` rows for each rank of ``c`` and ``n*m`` rows for ``c``, so each
    (city, rank) yields ``n * n * m``. It is computed from the counts; the
    quadratic join is never built. ``max_rank`` keeps only ranks up to it.
    """
    n, m = _city_name_counts(r_jobs, r_pop)
    ranks = r_pop.where(F.col("city").isNotNull())
    if max_rank is not None:
        ranks = ranks.where(F.col("rank") <= max_rank)
    listed = sized_broadcast(ranks.select("city", "rank").join(m, "city"))
    return (n.join(listed, "city")
            .select("city", "rank",
                    (F.col("n") * F.col("n") * F.col("m")).cast("bigint").alias("num_of_job")))


def city_with_most_jobs_legacy(r_jobs: DataFrame, r_pop: DataFrame, n_top: int = 10) -> DataFrame:
    """The city report as its many-to-many self-join counts it: ``n*n*m`` per top rank."""
    return (self_join_city(r_jobs, r_pop, max_rank=n_top)
            .orderBy(F.col("num_of_job").desc_nulls_first(), "rank"))


def city_job_counts_legacy(r_jobs: DataFrame, r_pop: DataFrame) -> DataFrame:
    """The older city report's squared counts: ``(n*m)^2`` per city name."""
    n, m = _city_name_counts(r_jobs, r_pop)
    return (n.join(sized_broadcast(m), "city")
            .select("city", ((F.col("n") * F.col("m")) * (F.col("n") * F.col("m")))
                    .cast("bigint").alias("num_of_job"))
            .orderBy(F.col("num_of_job").desc_nulls_first(), "city"))


def common_employment_type(jobs: DataFrame) -> DataFrame:
    """Postings per employment type, null being one group."""
    return (jobs.groupBy("employment_type").agg(F.count("*").alias("num_of_job"))
            .orderBy(F.col("num_of_job").desc(), "employment_type"))


def job_location_type(jobs: DataFrame) -> DataFrame:
    """Remote against office postings by the remote flag alone."""
    return (jobs.groupBy(work_mode().alias("work_location"))
            .agg(F.count("*").alias("num_of_job")))


def job_yearly_comparison(jobs: DataFrame) -> DataFrame:
    """One row per job: year, month, year bucket and the bucket's total."""
    rows = jobs.select(F.year("date_posted").alias("job_post_year"),
                       F.month("date_posted").alias("job_post_month"),
                       year_bucket().alias("yr"))
    return with_group_total(rows, "yr", "num_of_yearly_job")


def job_yearly_comparison_legacy(jobs: DataFrame) -> DataFrame:
    """One row per job as stored by the text-compared report: year, the month
    under the name ``yr``, and the text bucket's total."""
    rows = jobs.select(F.year("date_posted").alias("job_post_year"),
                       F.month("date_posted").alias("yr"),
                       year_bucket_legacy(year_month_label("date_posted")).alias("_bucket"))
    return with_group_total(rows, "_bucket", "num_of_yearly_job").drop("_bucket")


def employment_timeline(jobs: DataFrame) -> DataFrame:
    """Jobs in posting-date order with year, month, type and title."""
    return (jobs.orderBy(F.col("date_posted").asc_nulls_last())
            .select(F.year("date_posted").alias("job_post_year"),
                    F.month("date_posted").alias("job_post_month"),
                    "employment_type", "job_id", "job_title"))


def remote_trend(jobs: DataFrame) -> DataFrame:
    """Monthly totals, remote counts and share, with the change from the
    previous month that has postings. The ordered window runs over one row
    per calendar month."""
    monthly = (jobs.where(F.col("date_posted").isNotNull())
               .groupBy(F.year("date_posted").alias("year"),
                        F.month("date_posted").alias("month"))
               .agg(F.count("*").alias("total"),
                    F.count_if(F.col("remote") == F.lit(True)).alias("remote")))
    share = (F.col("remote") / F.col("total")).alias("share")
    w = Window.orderBy("year", "month")
    with_share = monthly.select("year", "month", F.col("total").cast("bigint"),
                                F.col("remote").cast("bigint"), share)
    return with_share.withColumn("change", F.col("share") - F.lag("share").over(w))


def remote_share_trend(trend: DataFrame) -> DataFrame:
    """Least-squares line through the monthly remote share.

    x counts months from January 2022; a positive slope means remote work is
    growing. Slope and intercept are null with fewer than two months.
    """
    x = ((F.col("year") - 2022) * 12 + F.col("month") - 1).cast("double")
    pts = trend.select(x.alias("x"), F.col("share").alias("y"))
    return pts.agg(F.regr_slope("y", "x").alias("slope"),
                   F.regr_intercept("y", "x").alias("intercept"),
                   F.count("*").alias("n_months")).select(
        F.when(F.col("n_months") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("n_months") >= 2, F.col("intercept")).alias("intercept"),
        F.col("n_months").cast("bigint"))


def common_roles(jobs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common titles, ties by title; a top-k per task, then merged."""
    return (jobs.groupBy("job_title").agg(F.count("*").alias("num_of_job"))
            .orderBy(F.col("num_of_job").desc(), F.col("job_title").asc()).limit(k))


def _resolved_counts(jobs: DataFrame) -> DataFrame:
    return (jobs.where(F.col("location_status") == RESOLVED)
            .groupBy("resolved_city", "resolved_country").agg(F.count("*").alias("num_of_job")))


def top_cities_population(jobs: DataFrame, clean_pop: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most resolved postings and the population of each."""
    top = (_resolved_counts(jobs)
           .orderBy(F.col("num_of_job").desc(), "resolved_city", "resolved_country").limit(k))
    largest = sized_broadcast(largest_per_city(clean_pop))
    return (top.join(largest, ["resolved_city", "resolved_country"], "left")
            .select(F.col("resolved_city").alias("city"),
                    F.col("resolved_country").alias("country"), "num_of_job", "population")
            .orderBy(F.col("num_of_job").desc(), "city", "country"))


def jobs_per_capita(jobs: DataFrame, clean_pop: DataFrame) -> DataFrame:
    """Resolved postings per million inhabitants of the pair's largest listing row."""
    largest = sized_broadcast(largest_per_city(clean_pop))
    return (_resolved_counts(jobs).join(largest, ["resolved_city", "resolved_country"], "inner")
            .select(F.col("resolved_city").alias("city"),
                    F.col("resolved_country").alias("country"), "num_of_job", "population",
                    F.try_divide(F.col("num_of_job") * F.lit(1_000_000.0),
                                 F.col("population")).alias("jobs_per_million")))


def group_count(jobs: DataFrame) -> DataFrame:
    return (jobs.groupBy("resolved_city", "resolved_country")
            .agg(F.count("*").alias("num_rows"), F.count("job_id").alias("num_ids")))


def group_max(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("employment_type").agg(F.max("date_posted").alias("max_date_posted"))


def filter_has_location(jobs: DataFrame) -> DataFrame:
    return (jobs.where(F.col("job_location").isNotNull() & (F.col("job_location") != "none"))
            .select("job_id", "job_title", "job_location"))


def filter_resolved(jobs: DataFrame) -> DataFrame:
    return (jobs.where(F.col("location_status") != "unknown")
            .select("job_id", "job_title", "location_status", "resolved_city",
                    "resolved_country"))


def filter_onsite(postings: DataFrame) -> DataFrame:
    """Posting rows on site: remote flag false, a location, no 'remote' in it."""
    return (postings.where((F.col("remote") == F.lit(False)) & F.col("location").isNotNull()
                           & ~F.lower("location").contains("remote"))
            .select("id", "fetch_id", "location"))


# -- market demand -----------------------------------------------------------

def keyword_demand(jobs: DataFrame) -> DataFrame:
    """Postings per keyword per posting year, with the keyword's share of that year.

    Keywords are the lower-cased skill tags of each job row; a row counts once
    per distinct keyword, and rows without keywords add only to the year total.
    Rows whose date did not parse fall in the null year. Counts are grouped
    with partial aggregation, so a keyword on a third of all rows costs one
    row per task before the shuffle; the year totals, one row a year, are
    broadcast back.
    """
    year = F.year("date_posted").alias("year")
    totals = F.broadcast(jobs.groupBy(year).agg(F.count("*").alias("year_postings"))
                         .withColumnRenamed("year", "_year"))
    counts = (jobs.select(year, F.explode(F.array_distinct("keywords")).alias("keyword"))
              .where(F.col("keyword").isNotNull())
              .groupBy("year", "keyword").agg(F.count("*").alias("num_postings")))
    return (counts.join(totals, counts["year"].eqNullSafe(totals["_year"]), "left")
            .select("year", "keyword", F.col("num_postings").cast("bigint"),
                    F.col("year_postings").cast("bigint"),
                    (F.col("num_postings") / F.col("year_postings")).alias("share")))


def company_share(jobs: DataFrame) -> DataFrame:
    """Job rows per company name and that company's share of all job rows.

    Rows without a company form the null group. The total is a scalar
    subquery, so it reaches each task as one value without a join.
    """
    total = jobs.agg(F.count("*")).scalar()
    counts = jobs.groupBy("company_name").agg(F.count("*").alias("num_postings"))
    return counts.select("company_name", F.col("num_postings").cast("bigint"),
                         (F.col("num_postings") / total).alias("share"))


def skill_pairs(jobs: DataFrame) -> DataFrame:
    """Jobs that ask for two skills together, and how much more often than by chance.

    ``lift`` is the pair's share of the jobs with any skill over the product of both
    skills' shares. The cleaned skill lists are written once and read for the pairs,
    the single skills and the total.
    """
    skills = F.array_distinct(F.array_compact("keywords"))
    listed = stored(jobs.select(skills.alias("skills")).where(F.size("skills") > 0), "skills")
    total = listed.agg(F.count("*")).scalar()
    single = listed.select(F.explode("skills").alias("skill")).groupBy("skill").count()
    pairs = (listed.select("skills", F.explode("skills").alias("skill_a"))
             .select("skill_a", F.explode(F.filter("skills", lambda s: s > F.col("skill_a")))
                     .alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count("*").alias("num_jobs")))
    return (pairs.join(single.toDF("skill_a", "_a"), "skill_a")
            .join(single.toDF("skill_b", "_b"), "skill_b")
            .select("skill_a", "skill_b", "num_jobs",
                    (F.col("num_jobs").cast("double") * total
                     / (F.col("_a").cast("double") * F.col("_b"))).alias("lift")))


def report_coverage(jobs: DataFrame, s_pop: DataFrame) -> DataFrame:
    """Per job board, how many jobs the flagship city report counts or leaves out, and why.

    Outcomes: the location's status where it is not resolved, ``counted`` for a listed
    city and ``not_listed`` for any other. Jobs are counted per place before they meet
    the listing, and a city listed under several ranks counts a job once.
    """
    listed = sized_broadcast(s_pop.select(F.col("city").alias("resolved_city"),
                                          F.col("country").alias("resolved_country"))
                             .distinct().withColumn("_listed", F.lit(True)))
    outcome = (F.when(F.col("location_status") != RESOLVED, F.col("location_status"))
               .when(F.col("_listed"), F.lit("counted")).otherwise(F.lit("not_listed")))
    counts = (jobs.groupBy("source", "location_status", "resolved_city", "resolved_country")
              .agg(F.count("*").alias("_jobs"))
              .join(listed, ["resolved_city", "resolved_country"], "left")
              .groupBy("source", outcome.alias("outcome")).agg(F.sum("_jobs").alias("num_jobs")))
    of_source = F.sum("num_jobs").over(Window.partitionBy("source"))
    return counts.select("source", "outcome", "num_jobs",
                         (F.col("num_jobs") / of_source).alias("share"))


def replica_differences(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Keys of ``source`` that the job replica lacks (``missing``) or holds outdated (``stale``)."""
    key = ["job_id", "job_title"]
    values = [c for c in source.columns if c not in key]
    held = replica.select(*key, F.struct(*values).alias("_held"))
    differs = ~F.struct(*values).eqNullSafe(F.col("_held"))
    return (source.join(held, key, "left").where(differs)
            .select(*key, F.when(F.col("_held").isNull(), F.lit("missing"))
                    .otherwise(F.lit("stale")).alias("problem"),
                    F.col("date_posted").alias("source_date"),
                    F.col("_held.date_posted").alias("replica_date")))


# Columns of each level of the dashboard's totals, the most detailed first.
TOTAL_LEVELS = [["country", "city", "employment_type"], ["country", "city"],
                ["country", "employment_type"], ["country"], ["employment_type"], []]


def demand_totals(jobs: DataFrame) -> DataFrame:
    """Jobs and hiring companies by country, city and employment type, with all subtotals.

    ``level`` names the columns that a row's figures are broken down by; the others are null.
    Null is a value of its own, as for remote jobs' country. Company names count once however
    they are capitalised or padded. Jobs are counted by company first, so all levels come from
    one scan and a table without repeats.
    """
    names = TOTAL_LEVELS[0]
    counted = jobs.groupBy(F.col("resolved_country").alias("country"), F.col("resolved_city").alias("city"),
                           "employment_type", lookup_key("company_name").alias("company")).agg(
        F.count("*").alias("jobs"))
    # grouping_id has one bit for each column, set where the level leaves the column out.
    level = F.create_map(*[F.lit(x) for columns in TOTAL_LEVELS for x in (
        sum(1 << i for i, c in enumerate(reversed(names)) if c not in columns),
        ",".join(columns) or "total")])
    totals = counted.groupingSets(TOTAL_LEVELS, *names).agg(
        F.grouping_id().cast("int").alias("_left_out"), F.sum("jobs").alias("num_jobs"),
        F.count_distinct("company").alias("num_companies"))
    # Without jobs Spark still gives a total, of null.
    return totals.where(F.col("num_jobs").isNotNull()).select(
        level[F.col("_left_out")].alias("level"), *names, "num_jobs", "num_companies")
