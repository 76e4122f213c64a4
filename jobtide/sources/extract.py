"""Full and incremental extracts of a table, bounded by a high-water mark."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACT_TYPES = ("full", "incremental")


def high_water_mark(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row: the greatest value of ``column`` (null only for an empty table)."""
    return df.agg(F.max(column).alias(alias or f"max_{column}"))


def high_water_mark_value(df: DataFrame | None, column: str) -> Any:
    """The mark as a Python value, or None when there is no target or no row.

    A single aggregated value reaches the driver; it is then bound into the
    next extract as a typed literal, never spliced into SQL text.
    """
    if df is None:
        return None
    return high_water_mark(df, column, "_mark").first()["_mark"]


def extract(source: DataFrame, extract_type: str = "full", column: str | None = None,
            mark: Any = None) -> DataFrame:
    """Rows of ``source`` for replication.

    ``full`` returns every row unchanged. ``incremental`` returns the rows
    whose ``column`` is strictly greater than ``mark``, or every row when
    ``mark`` is None (no target yet); rows with a null ``column`` only pass
    then. The comparison is a plain filter, so Parquet sources receive it as
    a pushed filter. Any other type is rejected.
    """
    if extract_type not in EXTRACT_TYPES:
        raise ValueError(f"unknown extract type {extract_type!r}; use one of {EXTRACT_TYPES}")
    if extract_type == "full" or mark is None:
        return source
    if column is None:
        raise ValueError("an incremental extract needs a column")
    return source.where(F.col(column) > F.lit(mark))
