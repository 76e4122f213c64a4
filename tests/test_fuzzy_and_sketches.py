"""Fuzzy gazetteer matches against brute force; sketches against exact figures."""

from __future__ import annotations

from collections import Counter

from jobtide import jobs
from jobtide.operators import locations
from jobtide.sources import tables


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_fuzzy(texts, gaz):
    out = {}
    for t in texts:
        best = None
        for q, addr in gaz:
            d = levenshtein(t, q)
            if d <= 2 and (best is None or (d, q) < (best[1], best[0])):
                best = (q, d, addr)
        if best:
            out[t] = best
    return out


def test_fuzzy_built_rows(spark):
    gaz = spark.createDataFrame([("berlin", "Berlin, DE"), ("bern", "Bern, CH"),
                                 ("paris", "Paris, FR"), ("a", "A, X")], "query string, address string")
    texts = ["berln", "bernn", "pariss", "prais", "zzzzzz", "", "b", "bérlin"]
    unmatched = spark.createDataFrame([(t,) for t in texts], "location string")
    got = {r.location: (r.query, r.distance, r.address)
           for r in locations.fuzzy_location_match(unmatched, gaz).collect()}
    assert got == brute_fuzzy(texts, [tuple(r) for r in gaz.collect()])


def test_fuzzy_sample_table(spark, sf_small):
    got = {r.location: (r.query, r.distance, r.address)
           for r in jobs.fuzzy_location_match(spark, sf_small).collect()}
    gaz = tables.gazetteer(spark, sf_small)
    unmatched = locations.unresolved_posting_locations(tables.postings(spark, sf_small), gaz)
    want = brute_fuzzy([r.location for r in unmatched.collect()],
                       [tuple(r) for r in gaz.collect()])
    assert got == want


def test_distinct_companies_within_five_percent(spark, sf_mid):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_companies(spark, sf_mid).collect()}
    exact = Counter()
    seen = set()
    for r in jobs.clean_job_rows(spark, sf_mid).collect():
        if r.location_status == "resolved" and r.company_name is not None:
            key = (r.resolved_city, r.resolved_country, r.company_name.strip(" \t\n\r"))
            if key not in seen:
                seen.add(key)
                exact[key[:2]] += 1
    for pair, approx in got.items():
        assert abs(approx - exact[pair]) <= 0.05 * max(exact[pair], 1)
