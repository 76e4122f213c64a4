"""Declared schemas and key columns of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, D, I = T.StringType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.IntegerType()
TS, TS_NTZ = T.TimestampType(), T.TimestampNTZType()
STR_ARRAY = T.ArrayType(S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 13 fields of one posting exactly as the job feed sends them.
FEED_FIELDS = _struct(
    ("id", S), ("role", S), ("company_name", S), ("company_num_employees", S),
    ("employment_type", S), ("location", S), ("remote", B), ("logo", S), ("url", S),
    ("text", S), ("date_posted", S), ("keywords", STR_ARRAY), ("source", S),
)
FEED_COLUMNS = [f.name for f in FEED_FIELDS]

# Landing columns added to each delivered posting.
LANDING_FIELDS = _struct(("fetch_id", L), ("page", L), ("fetched_at", TS))
LANDING_COLUMNS = [f.name for f in LANDING_FIELDS]

POSTINGS = T.StructType(FEED_FIELDS.fields + LANDING_FIELDS.fields)

# One landed response of the paged feed API.
FEED_PAGES = _struct(
    ("page_id", L), ("fetch_id", L), ("search_query", S), ("location_param", S),
    ("page", L), ("fetched_at", TS), ("status_code", I), ("next", S),
    ("results", T.ArrayType(FEED_FIELDS)),
)

# The raw world-city listing, with the export's own mixed-case header.
CITY_POPULATION = _struct(
    ("population", L), ("pop2024", L), ("pop2023", L), ("city", S), ("country", S),
    ("growthRate", D), ("type", S), ("rank", L),
)

GAZETTEER = _struct(("query", S), ("address", S))

RUN_LOG = _struct(
    ("pipeline_name", S), ("run_id", L), ("timestamp", TS), ("status", S),
    ("config", S), ("logs", S),
)

# The cleaned job table, keyed by (job_id, job_title).
JOBS = _struct(
    ("job_id", S), ("job_title", S), ("company_name", S), ("company_num_employees", S),
    ("employment_type", S), ("job_location", S), ("remote", B), ("logo", S), ("url", S),
    ("job_description", S), ("date_posted", TS_NTZ), ("keywords", STR_ARRAY), ("source", S),
    ("resolved_city", S), ("resolved_country", S), ("location_status", S),
)
JOBS_COLUMNS = [f.name for f in JOBS]
JOBS_KEY = ["job_id", "job_title"]

# Feed field -> job table column; the others keep their names.
JOB_RENAMES = {"id": "job_id", "role": "job_title", "location": "job_location",
               "text": "job_description"}

# The cleaned population table, keyed by rank.
POPULATION_COLUMNS = ["population", "pop2024", "pop2023", "city", "country", "growthrate",
                      "type", "rank"]
CLEAN_POPULATION_COLUMNS = POPULATION_COLUMNS + ["location", "resolved_city", "resolved_country"]
POPULATION_KEY = ["rank"]
CLEAN_POPULATION = _struct(
    ("population", L), ("pop2024", L), ("pop2023", L), ("city", S), ("country", S),
    ("growthrate", D), ("type", S), ("rank", L), ("location", S), ("resolved_city", S),
    ("resolved_country", S),
)

RAW_KEY = ["id"]
RUN_LOG_KEY = ["pipeline_name", "run_id", "timestamp", "status"]

# Delivery order of one posting: the latest fetch wins, then the later fetch
# run, then the later page.
DELIVERY_ORDER = ["fetched_at", "fetch_id", "page"]
