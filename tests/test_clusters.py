"""Reposting clusters against a brute-force union-find."""

from __future__ import annotations

import datetime as dt
import re

from jobtide.operators.clusters import repost_clusters, repost_spans
from jobtide.schemas import POSTINGS
from jobtide.sources import tables


def brute_force(rows):
    latest = {}
    for r in rows:
        order = (r["fetched_at"], r["fetch_id"], r["page"])
        if r["id"] not in latest or order > latest[r["id"]][0]:
            latest[r["id"]] = (order, r)
    parent = {i: i for i in latest}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def lk(x):
        return None if x is None else x.lower().strip(" \t\n\r")

    ids = sorted(latest)
    for a in ids:
        for b in ids:
            if a >= b:
                continue
            ra, rb = latest[a][1], latest[b][1]
            same_text = ra["text"] is not None and ra["text"] == rb["text"]
            ta = (lk(ra["company_name"]), lk(ra["role"]), lk(ra["location"]))
            tb = (lk(rb["company_name"]), lk(rb["role"]), lk(rb["location"]))
            same_triple = None not in ta and ta == tb
            if same_text or same_triple:
                parent[find(a)] = find(b)
    comps = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


def posting(pid, text, company, role, location, fetched=1):
    at = dt.datetime(2024, 1, fetched, tzinfo=dt.timezone.utc)
    return (pid, role, company, None, None, location, None, None, None, text, None, None, None,
            fetched, 1, at)


def test_built_rows(spark):
    # Made-up postings: a chain linked alternately by text and by triple,
    # a blank-padded triple, an update that unlinks an id, and singletons.
    rows = [
        posting("1", "same text", "Acme", "DE", "Berlin"),
        posting("2", "same text", "Other", "DE", "Paris"),
        posting("3", "t3", " other ", "de", "PARIS\t"),
        posting("4", "t4", None, "de", "paris"),
        posting("5", None, "X", "Y", "Z"),
        posting("6", "same text", "Q", "R", "S", fetched=1),
        posting("6", "moved on", "Q", "R", "S", fetched=2),
        posting("7", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, POSTINGS)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in repost_clusters(df).collect()}
    assert got == brute_force([r.asDict() for r in df.collect()])
    assert got["3"] == ("1", 3) and got["6"] == ("6", 1)


def test_sample_table(spark, sf_small):
    postings = tables.postings(spark, sf_small)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in repost_clusters(postings).collect()}
    assert got == brute_force([r.asDict() for r in postings.collect()])


DATE_FORM = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:Z|[+-]\d{2}:\d{2})?)?")


def parsed_date(text):
    m = DATE_FORM.fullmatch(text or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(f"{m.group(1)} {m.group(2) or '00:00:00'}",
                                    "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_spans(rows):
    clusters = brute_force(rows)
    dates = {}
    for r in rows:
        d = parsed_date(r["date_posted"])
        if d is not None:
            dates.setdefault(r["id"], []).append(d)
    members = {}
    for i, (cid, size) in clusters.items():
        if size > 1:
            members.setdefault((cid, size), []).extend(dates.get(i, []))
    out = {}
    for (cid, size), ds in members.items():
        first, last = (min(ds), max(ds)) if ds else (None, None)
        span = None if first is None else round((last - first).total_seconds() / 86400, 6)
        out[cid] = (size, first, last, span)
    return out


def spans_of(df):
    return {r.cluster_id: (r.cluster_size, r.first_posted, r.last_posted,
                           None if r.span_days is None else round(r.span_days, 6))
            for r in df.collect()}


def test_spans_built_rows(spark):
    # Made-up postings: a text-linked pair posted twelve and a half days
    # apart, a pair whose dates never parse, and a singleton that has no span.
    def dated(pid, text, date_posted, fetched=1):
        row = list(posting(pid, text, None, None, None, fetched))
        row[10] = date_posted
        return tuple(row)

    rows = [
        dated("a", "same", "2024-01-01T00:00:00Z"),
        dated("b", "same", "2024-01-13 12:00:00"),
        dated("b", "same", "2024-01-02", fetched=2),
        dated("c", "other", "2024-02-30"),
        dated("d", "other", "not a date"),
        dated("e", "alone", "2024-03-01"),
    ]
    df = spark.createDataFrame(rows, POSTINGS)
    got = spans_of(repost_spans(df, repost_clusters(df)))
    assert got == brute_spans([r.asDict() for r in df.collect()])
    assert got["a"] == (2, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 13, 12), 12.5)
    assert got["c"] == (2, None, None, None) and "e" not in got


def test_spans_sample_table(spark, sf_small):
    postings = tables.postings(spark, sf_small)
    got = spans_of(repost_spans(postings, repost_clusters(postings)))
    assert got == brute_spans([r.asDict() for r in postings.collect()])
