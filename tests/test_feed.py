"""Landed feed pages: flattening, scans, completeness, validation, page choice, ingest."""

from __future__ import annotations

import datetime as dt

import pytest

from jobtide import schemas
from jobtide.operators import loading
from jobtide.plans import pipelines
from jobtide.sources.warehouse import Warehouse

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def result(pid, role="Data Engineer", location="Berlin"):
    return (pid, role, "Acme", None, "Full Time", location, False, None, None, "text", None,
            ["py"], "board")


def page(page_id, fetch_id, page_no, status=200, nxt="more", results=(), query="data engineer",
         loc=None, minutes=0):
    res = None if results is None else [result(*r) if isinstance(r, tuple) else result(r)
                                        for r in results]
    return (page_id, fetch_id, query, loc, page_no, T0 + dt.timedelta(minutes=minutes), status,
            nxt, res)


@pytest.fixture()
def pages(spark):
    # Made-up landed responses: a complete fetch with a retried page, a fetch
    # that stopped after page 2, a failed reply and an empty last page.
    return spark.createDataFrame([
        page(1, 10, 1, results=["a", "b"]),
        page(2, 10, 2, results=["c"]),
        page(3, 10, 2, results=["c"]),            # retried landing of page 2
        page(4, 10, 3, nxt=None, results=[]),     # empty last page
        page(5, 11, 1, results=["a"], minutes=5),
        page(6, 11, 2, results=[("b", "Lead")], minutes=5),
        page(7, 12, 1, status=429, nxt=None, results=None, minutes=9),
        page(8, 13, 2, nxt=None, results=["d"], minutes=9),
        page(9, 13, 1, results=[("", "x")], minutes=9),
    ], schemas.FEED_PAGES)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_is_idempotent_and_quarantines(spark, pages, scratch):
    wh = Warehouse(spark, scratch)
    first = rows(pipelines.ingest_feed_pages(wh, pages))
    assert {r[0]: r[1] for r in first}["b"] == "Lead"
    assert rows(wh.read("quarantined_pages").select("page_id", "status_code")) == [(7, 429)]
    assert rows(pipelines.ingest_feed_pages(wh, pages)) == first


def test_load_population_rejects_repeated_rank(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([(1, "a"), (1, "b")], "rank long, city string")
    with pytest.raises(loading.DuplicateKeyError):
        pipelines.load_population(wh, df)
    assert not wh.exists("population")
