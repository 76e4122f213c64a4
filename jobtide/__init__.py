"""jobtide: job-market analytics on Apache Spark.

The library ingests postings from a paged job feed and a world-city population
listing, standardises free-text locations by joining them to a place gazetteer,
keeps keyed tables current with insert, overwrite, upsert, incremental and
streaming loads, and reports on jobs by city and population, employment type,
remote work and year.

Every operator takes and returns DataFrames, so Catalyst plans the whole chain
and data only crosses executors at shuffles and size-checked broadcasts.

Layout:

- ``functions``: column expressions (text normalisation, date parsing,
  location triage and address parsing).
- ``sources``: readers and writers (landed feed pages, CSV, parquet tables,
  versioned keyed-table snapshots).
- ``operators``: table operators (cleaning, location resolution, loading,
  run history, reposting clusters, sketches).
- ``plans``: reports and the end-to-end flows, plus SQL models.
- ``streaming``: Structured Streaming upserts and a continuously rebuilt report.
- ``jobs``: one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
