"""Column expressions that triage location texts and parse gazetteer addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import col_of, strip_ws

# Location statuses.
MISSING, REMOTE, LOOKUP, RESOLVED, UNKNOWN = "missing", "remote", "lookup", "resolved", "unknown"

# Texts that mean "no location", compared upper-cased and untrimmed.
MISSING_TEXTS = ["NA", "NONE"]

# Words that mark a settlement in an address part, matched as case-insensitive
# substrings: city, town, village, municipality.
SETTLEMENT_WORDS = ["city", "town", "village", "municipality"]
SETTLEMENT_PATTERN = "(?i)(" + "|".join(SETTLEMENT_WORDS) + ")"


def triage_status(location: str | Column) -> Column:
    """``missing``, ``remote`` or ``lookup`` for a raw location text.

    Missing: null, or exactly ``NA`` / ``NONE`` in any letter case with nothing
    trimmed. Remote: contains ``remote`` anywhere, in any case (so
    "Hamburg (or remote EU)" is remote). Everything else needs a lookup.
    """
    loc = col_of(location)
    return (F.when(loc.isNull() | F.upper(loc).isin(MISSING_TEXTS), F.lit(MISSING))
            .when(F.lower(loc).contains("remote"), F.lit(REMOTE))
            .otherwise(F.lit(LOOKUP)))


def address_parts(address: str | Column) -> Column:
    """The comma-separated parts of an address, each stripped of white space."""
    return F.transform(F.split(col_of(address), ","), strip_ws)


def country_from_parts(parts: Column) -> Column:
    """Country of an address given its parts: the last part."""
    return F.element_at(parts, -1)


def city_from_parts(parts: Column) -> Column:
    """City of an address given its parts.

    The first part, unless the address has more than two parts: then the
    third-last part if it names a settlement, else the second-last part if
    that does. A one-part address is its own city.
    """
    n = F.size(parts)
    third_last = F.try_element_at(parts, F.lit(-3))
    second_last = F.try_element_at(parts, F.lit(-2))
    return (F.when((n > 2) & third_last.rlike(SETTLEMENT_PATTERN), third_last)
            .when((n > 2) & second_last.rlike(SETTLEMENT_PATTERN), second_last)
            .otherwise(F.element_at(parts, 1)))


def address_country(address: str | Column) -> Column:
    """Country of an address: its last part."""
    return country_from_parts(address_parts(address))


def address_city(address: str | Column) -> Column:
    """City of an address (see :func:`city_from_parts`)."""
    return city_from_parts(address_parts(address))


def has_settlement_word(part: Column) -> Column:
    return part.rlike(SETTLEMENT_PATTERN)
