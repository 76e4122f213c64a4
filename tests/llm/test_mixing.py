"""Source mixing: targets by repeated resharing, words taken near the targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from jobtide.llm import mixing


def reshared(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(order)
    while free:
        total = sum(weight[s] for s in free)
        share = {s: left * weight[s] / total for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
        free -= full
    return target


def corpus(spark):
    rnd = random.Random(7)
    rows = []
    for source, n in {"a": 900, "b": 40, "Z": 300, "é": 20, None: 200, "empty": 5}.items():
        for _ in range(n):
            words = 0 if source == "empty" else rnd.choice([0, 1, 5, 5, 5, 30, 200])
            rows.append((len(rows), " \t".join(["w"] * words) or None, source, 9))
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_mix_meets_the_targets(spark):
    rows, docs = corpus(spark)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = reshared(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - want[s]) <= 400 for s in want), (taken, want)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_taken_rows_keep_their_columns(spark):
    _, docs = corpus(spark)
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect() if r.copies}
    assert Counter(r.doc_id for r in mixed.collect()) == copies


def test_repeated_rows_get_their_own_copies(spark):
    docs = spark.createDataFrame([(1, "a b", "x")] * 2 + [(None, "c d", "x")] * 3 + [(2, "e " * 99, "y")],
                                 "doc_id long, text string, source string")
    mixed = Counter(r.doc_id for r in mixing.take_mix(docs).collect())
    want = Counter()
    for r in mixing.mix_sources(docs).collect():
        want[r.doc_id] += r.copies
    assert mixed == want and mixed[1] == 6 and mixed[None] == 9


def test_given_weights_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "a", "x"), (2, "c", "y"),
                                  (3, "d e", "z")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1), ("y", 1)], "source string, weight int")
    got = mixing.mix_sources(docs, weights).collect()
    assert {(r.source, r.target) for r in got} == {("x", 3.0), ("y", 3.0)} and len(got) == 4
    assert mixing.mix_sources(docs.limit(0)).collect() == []
    assert mixing.take_mix(docs.limit(0)).collect() == []
