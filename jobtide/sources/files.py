"""Headed CSV reading and writing for the population listing and its outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.operators.cleaning import lowercase_headers

# CSV dialect shared by the reader and the writer so that a written file reads
# back to the same rows: double quotes quote and escape, empty unquoted fields
# are nulls, and quoted fields may span lines.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An unquoted empty field is null without being told; a null marker that texts can
# hold, such as the empty one, would turn quoted empty texts into nulls as well.
NO_MARKER = "\x00null\x00"


def scan_csv(spark: SparkSession, path: str,
             schema: T.StructType = schemas.CITY_POPULATION,
             multi_line: bool = True) -> DataFrame:
    """Read a headed CSV with a declared schema and lower-cased column names.

    ``multi_line`` allows quoted line breaks; it reads each file in one task,
    which suits a listing of fixed size. Turn it off for large line-oriented
    exports so that Spark can split the files.
    """
    df = (spark.read.schema(schema).options(**CSV_OPTIONS, nullValue=NO_MARKER)
          .option("multiLine", str(multi_line).lower()).csv(path))
    return lowercase_headers(df)


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as headed CSV (no index column) in the reader's dialect.

    Each task writes its own part file with a header line, so the write stays
    parallel; reading the folder back with :func:`scan_csv` skips every header.
    """
    df.write.mode(mode).options(**CSV_OPTIONS, nullValue="").csv(path)
    return path
