"""Column expressions: location triage, address parsing, dates, list text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobtide.functions.locations import address_city, address_country, triage_status
from jobtide.functions.text import (
    lookup_key, parse_posting_date, python_list_text, year_month_label)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_triage(spark):
    cases = {
        None: "missing", "NA": "missing", "na": "missing", "None": "missing", "NONE": "missing",
        " NA": "lookup", "N/A": "lookup", "": "lookup",
        "Remote (Europe, US)": "remote", "Remote, US": "remote",
        "Hamburg, Germany (or remote EU)": "remote", "remote-first": "remote",
        "New York (NYC)": "lookup", "Berlin, Germany": "lookup", "Canada": "lookup",
        "London, UK (Hybrid)": "lookup", "Amsterdam, Berlin, Ghent (EU) On-site/hybrid": "lookup",
    }
    got = one_col(spark, list(cases), triage_status)
    assert dict(zip(cases, got)) == cases


def test_address_parsing(spark):
    cases = {
        "Canada": ("Canada", "Canada"),
        "New York, United States": ("New York", "United States"),
        "Maplewood, Ramsey County, Minnesota, United States": ("Maplewood", "United States"),
        "Ward 1, Alpha City, Province, Utopia": ("Alpha City", "Utopia"),
        "Ward 1, Town of Beta, Utopia": ("Town of Beta", "Utopia"),
        "Ward 1, Georgetown, Delta Village, Utopia": ("Georgetown", "Utopia"),
        "  Spaced ,\tTabbed  ": ("Spaced", "Tabbed"),
    }
    cities = one_col(spark, list(cases), address_city)
    countries = one_col(spark, list(cases), address_country)
    assert dict(zip(cases, zip(cities, countries))) == cases


def test_posting_dates(spark):
    cases = {
        "2023-01-17T08:06:47-05:00": dt.datetime(2023, 1, 17, 8, 6, 47),
        "2024-02-03T03:06:25Z": dt.datetime(2024, 2, 3, 3, 6, 25),
        "2024-04-13T09:11:31+01:00": dt.datetime(2024, 4, 13, 9, 11, 31),
        "2022-08-14 20:14:08": dt.datetime(2022, 8, 14, 20, 14, 8),
        "2024-09-07": dt.datetime(2024, 9, 7),
        "16/09/2022": None, "": None, "n/a": None, "yesterday": None, None: None,
        "2023-02-30": None, "2023-06-15T10:00:00.123Z": None, " 2023-06-15": None,
    }
    got = one_col(spark, list(cases), parse_posting_date)
    assert dict(zip(cases, got)) == cases


def test_lookup_key_and_labels(spark):
    assert one_col(spark, [" \tBerlin, GERMANY\n", None], lookup_key) == ["berlin, germany", None]
    stamps = [dt.datetime(2023, 6, 1), dt.datetime(2024, 11, 5), None]
    assert one_col(spark, stamps, year_month_label, "timestamp_ntz") == ["2023-6", "2024-11", "-"]


def test_python_list_text(spark):
    df = spark.createDataFrame([(["py", "sql"],), ([],), (None,), (["it's"],)], "v array<string>")
    got = [r[0] for r in df.select(python_list_text("v")).collect()]
    assert got == ["['py', 'sql']", "[]", "None", '["it\'s"]']
