"""Named places and posting versions against plain versions on small and landed rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from compare import norm, rows_of_spark
from jobtide import jobs, schemas
from jobtide.operators import history, named_places
from jobtide.sources import tables


def named(text: str, names: set[str]) -> set[str]:
    word = r"[^\W_]|[̀-ͯ]"
    spans = [(m.start(), m.start() + len(n), n) for n in names
             for m in re.finditer(f"(?={re.escape(n)})", text)
             if not re.match(word, text[m.start() - 1:m.start()] or " ")
             and not re.match(word, text[m.start() + len(n):] or " ")]
    return {n for a, b, n in spans
            if not any(c <= a and b <= d and d - c > b - a for c, d, _ in spans)}


def test_names_in_texts(spark):
    names = {"york", "new york", "são paulo", "'s-gravenhage", "bonn", "a"}
    texts = ["new york or york", "new york", "anew york", "bonn/são paulo", "bonń bonn2", "",
             "in 's-gravenhage, bonn", "😀bonn😀", "a a", "yorkshire", None]
    got = {r.t: set(r.names or []) for r in named_places.named_in(
        spark.createDataFrame([(t,) for t in texts], "t string"), "t",
        spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    assert got == {t: named(t or "", names) for t in texts}


def test_named_places_of_landed_jobs(spark, sf_mid):
    key = lambda s: s.lower().strip(" \t\n\r")
    listing = [r for r in tables.city_population(spark, sf_mid).collect()]
    rows = jobs.clean_job_rows(spark, sf_mid).select("job_location", "location_status").collect()
    for job, status, column in ((jobs.named_city_jobs, "unknown", "city"),
                                (jobs.remote_job_countries, "remote", "country")):
        names = {key(r[column]) for r in listing} - {""}
        want = Counter()
        for text, count in Counter(r.job_location for r in rows
                                   if r.location_status == status).items():
            for name in named(text, names) or {None}:
                want[name] += count
        if column == "city":
            want.pop(None, None)
        got = job(spark, sf_mid).collect()
        assert {r[column]: r.num_jobs for r in got} == dict(want) and len(got) == len(want)


def test_posting_history(spark, sf_small):
    source = tables.postings(spark, sf_small)
    per_id: dict[str, dict] = {}
    for r in source.collect():
        per_id.setdefault(r.id, {})[r.fetched_at, r.fetch_id] = r
    want = Counter()
    for name, found in per_id.items():
        versions = []
        for order in sorted(found):
            state = {c: found[order][c] for c in history.STATE_COLUMNS}
            if versions and versions[-1]["state"] == state:
                versions[-1]["n"] += 1
                continue
            changed = [c for c in sorted(state) if versions and versions[-1]["state"][c] != state[c]]
            versions.append({"state": state, "n": 1, "from": order[0], "changed": changed})
        ends = [v["from"] for v in versions[1:]] + [None]
        for i, (v, end) in enumerate(zip(versions, ends), 1):
            want[tuple(norm(x) for x in (name, i, v["from"], end, v["n"], v["changed"],
                                         *v["state"].values()))] += 1
    assert rows_of_spark(history.posting_history(source)) == want


def test_history_of_a_returning_state(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("x", "made-up role", 1, day(1)), ("x", None, 2, day(2)), ("x", None, 2, day(2)),
            ("x", "made-up role", 3, day(3))]
    full = [tuple({"id": i, "role": r, "fetch_id": f, "page": 1, "fetched_at": t}.get(c)
                  for c in schemas.POSTINGS.names) for i, r, f, t in rows]
    got = history.posting_history(spark.createDataFrame(full, schemas.POSTINGS)).orderBy("version")
    assert [(r.version, r.num_deliveries, r.changed) for r in got.collect()] == [
        (1, 1, []), (2, 1, ["role"]), (3, 1, ["role"])]
