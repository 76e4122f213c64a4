"""Readers for the landed input tables, each with its declared schema.

Declaring the schema avoids inference and keeps column types stable however
the files were written; the Parquet scan still prunes columns and takes
pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas

INPUT_SCHEMAS = {
    "postings": schemas.POSTINGS,
    "feed_pages": schemas.FEED_PAGES,
    "city_population": schemas.CITY_POPULATION,
    "gazetteer": schemas.GAZETTEER,
    "run_log": schemas.RUN_LOG,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path pattern for reading one landed table as a file stream.

    A file stream source needs a folder or a glob; a one-character class on
    the last letter makes a glob that matches exactly ``<name>.parquet``,
    whether that is a single file or a folder of part files.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<tables_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "postings")


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "feed_pages")


def city_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "city_population")


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "gazetteer")


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "run_log")
