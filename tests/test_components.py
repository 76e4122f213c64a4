"""Connected components against union-find on links the tests build."""

from __future__ import annotations

import random

from jobtide.operators.components import connected_components


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def check(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.id for r in rows})
    assert {r.id: r.component for r in rows} == union_find(
        [(a, b) for a, b in links if a is not None and b is not None])


def test_chain_star_and_random_links(spark):
    rnd = random.Random(5)
    ids = list(range(300))
    rnd.shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    star = [(1000, 1001 + i) for i in range(2000)]
    loose = [(rnd.randrange(5000, 6000), rnd.randrange(5000, 6000)) for _ in range(450)]
    check(spark, chain + star + loose)


def test_odd_links(spark):
    check(spark, [(1, 1), (2, 3), (2, 3), (3, 2), (None, 4), (5, None), (7, 6)])


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
