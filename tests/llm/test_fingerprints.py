"""Weighted SimHash and the search by blocks, against plain forms."""

from __future__ import annotations

import random

from jobtide.llm import fingerprints as fp


def test_fingerprints(spark):
    rnd = random.Random(3)
    base = [f"word{rnd.randrange(10**6)}" for _ in range(400)]
    near = [*base[:200], "changed", *base[201:]]
    other = [f"term{rnd.randrange(10**6)}" for _ in range(400)]
    rows = [(1, " ".join(base)), (2, "\n ".join(base).upper()), (3, " ".join(near)), (4, " ".join(other)),
            (5, None), (6, ""), (7, " \n"), (8, "one"), (8, "one"), (None, "a b " * 70000)]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, row int")
    got = fp.fingerprint_texts(docs)
    assert got.count() == len(rows)
    prints = {r.doc_id: r.fp for r in got.collect()}
    apart = lambda a, b: ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count()
    assert prints[1] == prints[2] and apart(1, 3) <= 6 and apart(1, 4) > 16
    assert prints[5] == prints[6] == prints[7] == 0 != prints[8]
    assert fp.fingerprint_texts(docs.limit(0)).collect() == []
    assert "Python" not in got._jdf.queryExecution().toString()


def test_search_finds_all_within_the_radius(spark):
    rnd = random.Random(4)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    values = [rnd.getrandbits(64) for _ in range(150)]
    for v in values[:100]:
        for bit in rnd.sample(range(64), rnd.randrange(6)):
            v ^= 1 << bit
        values.append(v)
    prints = spark.createDataFrame([(signed(v),) for v in values] + [(signed(values[0]),), (None,)], "fp long")
    asked = spark.createDataFrame([(signed(v),) for v in values[:60]], "fp long")
    for radius in (0, 3):
        want = {(signed(a), signed(b)) for a in values[:60] for b in values
                if (a ^ b).bit_count() <= radius}
        assert {tuple(r) for r in fp.near_fingerprints(asked, prints, radius).collect()} == want
    near = {r.fp: r.n_near for r in fp.count_near(asked, prints).collect()}
    assert near[signed(values[1])] == sum((values[1] ^ v).bit_count() <= 3 for v in values)


def test_search_does_not_broadcast_the_index(spark):
    prints = spark.range(1000).selectExpr("xxhash64(id) AS fp")
    found = fp.near_fingerprints(prints.limit(10), prints)
    assert len(found.collect()) == 10
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "Broadcast" not in plan
