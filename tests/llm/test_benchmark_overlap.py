"""Greedy tiling against a plain form, and planted test items."""

from __future__ import annotations

import random

from jobtide.llm import benchmark_overlap as bo


def plain_cover(item, text, least=5):
    """Mark the longest common run of free words until none of five words is left."""
    free_i, free_t, covered = set(range(len(item))), set(range(len(text))), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n in free_i and b + n in free_t and item[a + n] == text[b + n]:
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        if best[0] < least:
            return covered
        covered += best[0]
        free_i -= set(range(best[1], best[1] + best[0]))
        free_t -= set(range(best[2], best[2] + best[0]))


def test_tiles_equal_the_plain_form():
    rnd = random.Random(1)
    item = [f"w{i}" for i in range(40)]
    for _ in range(60):
        cuts = sorted(rnd.sample(range(1, 40), 4))
        parts = [item[a:b] for a, b in zip([0, *cuts], [*cuts, 40])]
        rnd.shuffle(parts)
        text = [w for p in parts[: rnd.randrange(1, 6)] for w in [*p, *["x"] * rnd.randrange(2)]]
        found = bo.tiles(item, [text])
        assert sum(size for _, size in found) == plain_cover(item, text)
        assert all(a + n <= b for (a, n), (b, _) in zip(found, found[1:]))


def test_leaked_items_are_found(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rnd.randrange(12, 60)))) for i in range(30)]
    rows, want = [], set()
    for i in range(120):
        text = [word() for _ in range(300)]
        if i % 5 == 0:
            leak = items[i % 30][1].split()
            half = len(leak) // 2
            text[100:100] = [w.upper() + "," for w in leak[half:]] + ["so"] + leak[:half]
            want.add((i, i % 30))
        if i % 5 == 1:
            text[50:50] = items[i % 30][1].split()[:5]  # a phrase in common is no leak
        rows.append((" ".join(text), i, "x"))
    docs = spark.createDataFrame(rows + [(None, 500, "x"), ("", 501, "x"), (rows[0][0], None, "x")],
                                 "text string, doc_id long, item_id string")
    tests = spark.createDataFrame(items + [(None, items[0][1]), (99, None), (98, ""), (97, "too short")],
                                  "item_id long, text string")
    got = bo.benchmark_overlap(docs, tests).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.coverage > 0.75 for r in got)
    kept = bo.drop_overlapping(docs, tests)
    assert kept.columns == docs.columns and kept.count() == 123 - len(want)
    assert bo.benchmark_overlap(docs.limit(0), tests).collect() == []
    assert bo.benchmark_overlap(docs, tests.limit(0)).collect() == []


def test_short_items_and_scripts_without_blanks(spark):
    items = spark.createDataFrame([(1, "Name three rivers"), (2, "水的沸点是多少度?"), (3, "Why"), (4, "in 1848 he left")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "Please name three rivers, said the teacher."), (2, "问题: 水的沸点是多少度? 一百"),
                                  (3, "Why name three long rivers"), (4, "In 1848, he left."), (5, "水"), (6, "")],
                                 "doc_id long, text string")
    found = bo.benchmark_overlap(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(1, 1, 1.0), (2, 2, 1.0), (4, 4, 1.0)}
