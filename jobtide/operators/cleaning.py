"""Cleaning of posting deliveries into the keyed job table.

A posting is delivered again by later fetches, sometimes changed. The job
table keeps one row per ``(job_id, job_title)`` with the values of its latest
delivery, typed columns, lower-cased text and the resolved location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.functions.locations import MISSING, REMOTE, UNKNOWN
from jobtide.functions.text import (
    lower_array, parse_posting_date, python_list_text, python_text, strip_ws)
from jobtide.operators.locations import resolve_locations

# Feed text fields that the job table stores lower-cased.
LOWERED_FEED_FIELDS = ["role", "company_name", "company_num_employees", "employment_type",
                       "location", "text", "date_posted", "source"]


class DuplicateColumnError(ValueError):
    """Two column names became equal after lower-casing."""


def rename_columns(postings: DataFrame) -> DataFrame:
    """Feed names to job-table names: id, role, location and text are renamed."""
    return postings.withColumnsRenamed(schemas.JOB_RENAMES)


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name; raise if two names collide."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise DuplicateColumnError(
                f"columns {seen[low]!r} and {original!r} are both {low!r} in lower case")
        seen[low] = original
    return df.toDF(*lowered)


def conform_schema(df: DataFrame, schema: T.StructType,
                   converters: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Fit ``df`` to ``schema``: its columns, in order, with its types.

    Columns missing from ``df`` become typed nulls; extra columns are dropped.
    A column with a converter is converted by it, every other one by
    ``try_cast``, so a value that does not fit becomes null instead of failing
    the job.
    """
    converters = converters or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name in converters:
            cols.append(converters[field.name](F.col(field.name)).cast(field.dataType)
                        .alias(field.name))
        elif df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_jobs(renamed: DataFrame) -> DataFrame:
    """Renamed posting rows as job-table rows; dates parsed, location columns null."""
    return conform_schema(renamed, schemas.JOBS, {"date_posted": parse_posting_date})


def lowercase_values(postings: DataFrame) -> DataFrame:
    """Lower-case the posting text fields and keyword elements, keeping types and nulls.

    Identifiers (``id``, ``url``, ``logo``) and the remote flag are untouched;
    nothing is trimmed.
    """
    return postings.withColumns({
        **{c: F.lower(c) for c in LOWERED_FEED_FIELDS},
        "keywords": lower_array("keywords"),
    })


def lowercase_values_legacy(postings: DataFrame) -> DataFrame:
    """Every feed field as lower-case text, as a stringify-then-lower pass writes it.

    Nulls become ``none``, booleans ``true``/``false``, and keyword lists the
    Python list text ``['a', 'b']``. Identifiers are lower-cased too.
    """
    cols = []
    for name in schemas.FEED_COLUMNS:
        if name == "keywords":
            cols.append(F.lower(python_list_text("keywords")).alias(name))
        else:
            cols.append(F.lower(python_text(name)).alias(name))
    return postings.select(*cols)


def latest_per_key(df: DataFrame, key: list[str], order: list[str],
                   earliest: bool = False) -> DataFrame:
    """The row with the greatest (or, with ``earliest``, least) ``order`` per ``key``.

    ``row_number() == 1`` lets Spark cut each task's rows to its own best per
    key before the shuffle (a partial window group limit), so only one row
    per key and task crosses the network.
    """
    sort = [F.col(c).asc_nulls_last() if earliest else F.col(c).desc_nulls_last()
            for c in order]
    w = Window.partitionBy(*key).orderBy(*sort)
    return df.withColumn("_latest", F.row_number().over(w)).where("_latest = 1").drop("_latest")


def _delivery_order(df: DataFrame) -> list[str]:
    return schemas.DELIVERY_ORDER + (["position"] if "position" in df.columns else [])


def null_role_rows(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose title is missing; they cannot form a job-table key."""
    return (deliveries.where(F.col("role").isNull())
            .select("id", "fetch_id", "page", "fetched_at",
                    F.lit("null_key").alias("reason")))


def clean_jobs(deliveries: DataFrame, gazetteer: DataFrame,
               keep_order_columns: bool = False) -> DataFrame:
    """One job-table row per ``(job_id, job_title)`` from its latest delivery.

    ``job_title`` is the lower-cased role, so a retitled posting gives two
    rows; deliveries without a role are left out (see :func:`null_role_rows`).
    Text fields are lower-cased but not trimmed, the posting date is parsed
    from its original text, and the location is resolved through the
    gazetteer. With ``keep_order_columns`` the delivery order columns are
    kept, so later upserts can tell which delivery is newer.
    """
    order = _delivery_order(deliveries)
    keyed = (deliveries.where(F.col("role").isNotNull())
             .withColumn("job_title", F.lower("role")))
    latest = latest_per_key(keyed, ["id", "job_title"], order)
    jobs = latest.select(
        F.col("id").alias("job_id"), "job_title",
        F.lower("company_name").alias("company_name"),
        F.lower("company_num_employees").alias("company_num_employees"),
        F.lower("employment_type").alias("employment_type"),
        F.lower("location").alias("job_location"),
        "remote", "logo", "url",
        F.lower("text").alias("job_description"),
        parse_posting_date("date_posted").alias("date_posted"),
        lower_array("keywords").alias("keywords"),
        F.lower("source").alias("source"),
        *order)
    resolved = resolve_locations(jobs, "job_location", gazetteer)
    out = resolved.select(*schemas.JOBS_COLUMNS, *order)
    return out if keep_order_columns else out.select(*schemas.JOBS_COLUMNS)


def clean_jobs_legacy(deliveries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The job table as a stringify-and-lower-case cleaner stores it.

    Every column is lower-case text (``none`` for null, ``true``/``false``,
    list text for keywords, ``nat`` for an unparseable date); a null role
    becomes the title ``none`` and is kept. Missing and remote locations get
    ``nan`` for city and country, failed lookups ``unknown``.
    """
    order = _delivery_order(deliveries)
    keyed = deliveries.withColumns({
        "job_id": F.lower(python_text("id")),
        "job_title": F.lower(python_text("role")),
    })
    latest = latest_per_key(keyed, ["job_id", "job_title"], order)
    parsed = parse_posting_date("date_posted")
    resolved = resolve_locations(latest, "location", gazetteer)
    status = F.col("location_status")

    def place(c: str) -> Column:
        return (F.when(status.isin(MISSING, REMOTE), F.lit("nan"))
                .when(status == UNKNOWN, F.lit("unknown"))
                .otherwise(F.col(c)))

    def text(c: str) -> Column:
        return F.lower(python_text(c))

    return resolved.select(
        "job_id", "job_title", text("company_name").alias("company_name"),
        text("company_num_employees").alias("company_num_employees"),
        text("employment_type").alias("employment_type"),
        text("location").alias("job_location"),
        text("remote").alias("remote"), text("logo").alias("logo"), text("url").alias("url"),
        text("text").alias("job_description"),
        F.coalesce(F.date_format(parsed, "yyyy-MM-dd HH:mm:ss"), F.lit("nat"))
        .alias("date_posted"),
        F.lower(python_list_text("keywords")).alias("keywords"),
        text("source").alias("source"),
        place("resolved_city").alias("resolved_city"),
        place("resolved_country").alias("resolved_country"))


def validate_postings(postings: DataFrame) -> DataFrame:
    """Posting deliveries a clean load cannot take, with the first failed check.

    no_role: role null or blank; no_date: date null or empty; bad_date: the
    date does not parse; no_url: url null. Identical repeats of a delivery
    give one row.
    """
    reason = (F.when(F.col("role").isNull() | (strip_ws("role") == ""), F.lit("no_role"))
              .when(F.col("date_posted").isNull() | (F.col("date_posted") == ""),
                    F.lit("no_date"))
              .when(parse_posting_date("date_posted").isNull(), F.lit("bad_date"))
              .when(F.col("url").isNull(), F.lit("no_url")))
    return (postings.select("id", "fetch_id", "page", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["id", "fetch_id"]))


def valid_postings(postings: DataFrame) -> DataFrame:
    """Deliveries that pass every check of :func:`validate_postings`."""
    bad = validate_postings(postings).select("id", "fetch_id")
    return postings.join(bad, ["id", "fetch_id"], "left_anti")
