"""Column expressions for text normalisation and posting dates.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text before it is used as a lookup
# key: space, tab, line feed and carriage return.
KEY_TRIM_CHARS = " \t\n\r"

# Posting dates the feed writes: an ISO date, optionally followed by 'T' or a
# space and a time, optionally followed by 'Z' or a '+hh:mm' / '-hh:mm' offset.
POSTING_DATE_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:Z|[+-]\d{2}:\d{2})?)?\z"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup_key(c: str | Column) -> Column:
    """Lower-case and drop surrounding spaces, tabs and line breaks.

    This is the form in which a text is compared with gazetteer queries.
    Accents are not folded: composed and decomposed forms stay different.
    """
    return F.btrim(F.lower(col_of(c)), F.lit(KEY_TRIM_CHARS))


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_posting_date(c: str | Column) -> Column:
    """Posting-date text to a zone-less timestamp; null when it does not parse.

    The wall-clock time is kept as written and any offset is dropped, not
    applied. A bare date gives midnight. Anything outside the accepted forms,
    including impossible calendar dates, gives null rather than an error.
    """
    text = col_of(c)
    day = F.regexp_extract(text, POSTING_DATE_PATTERN, 1)
    clock = F.regexp_extract(text, POSTING_DATE_PATTERN, 2)
    normal = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(text.rlike(POSTING_DATE_PATTERN), normal.try_cast("timestamp_ntz"))


def year_month_label(ts: str | Column) -> Column:
    """Unpadded ``year-month`` label such as ``2023-6``; null parts are skipped."""
    t = col_of(ts)
    return F.concat_ws("", F.year(t).cast("string"), F.lit("-"), F.month(t).cast("string"))


def epoch_micros_ntz(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            col_of(ts))


def lower_array(c: str | Column) -> Column:
    """Lower-case every element of a text array; null arrays stay null."""
    return F.transform(col_of(c), lambda x: F.lower(x))


def python_text(c: str | Column) -> Column:
    """A scalar as Python's ``str`` writes it, null as ``None``."""
    v = col_of(c)
    return F.coalesce(v.cast("string"), F.lit("None"))


def python_list_text(c: str | Column) -> Column:
    """A text array as Python writes a list: ``['a', 'b']``, ``[]``, or ``None``.

    Elements are quoted with single quotes, or double quotes when the element
    holds a single quote and no double quote, as Python's ``repr`` does.
    """
    def quote(x: Column) -> Column:
        double = x.contains("'") & ~x.contains('"')
        return (F.when(x.isNull(), F.lit("None"))
                .when(double, F.concat(F.lit('"'), x, F.lit('"')))
                .otherwise(F.concat(F.lit("'"), F.replace(x, F.lit("'"), F.lit("\\'")),
                                    F.lit("'"))))

    arr = col_of(c)
    return F.when(arr.isNull(), F.lit("None")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(arr, quote), ", "), F.lit("]")))
