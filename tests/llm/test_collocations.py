"""Phrase mining against a version that counts every phrase on its own."""

from __future__ import annotations

import random
import re
from collections import Counter

from jobtide.llm import collocations


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_collocations(docs: list[tuple], top: int, max_words: int, min_count: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, max_words + 1)
                         for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in often.items():
            score, k = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k)
                           for k in range(1, len(p)))
            inside = any(100 * b >= 50 * a for q, b in often.items() if len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        n = sum(a for p, a in found.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, l, r, n, -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def invented_documents() -> list[tuple]:
    """Made-up word salad with terms, a fixed passage and odd characters."""
    rng = random.Random(4)
    words = ["a", "b", "New", "York", "City", "é", "É", "x y", "\x1c", "<|s|>", "東京"]
    docs: list[tuple] = [
        (rng.choice(["en", "de", None]), "".join(
            rng.choice(words + ["New York", "deep sea fishing", "the one and only fixed passage here"])
            + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ! "]) for _ in range(60)))
        for _ in range(60)]
    return docs + [("en", None), ("en", ""), (None, " . "), ("fr", "w " * 3000), docs[0], docs[0]]


def test_phrases_equal_the_plain_version(spark):
    docs = invented_documents()
    rows = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, phrase string")
    for max_words, min_count, top in ((3, 10, 2000), (3, 2, 7), (2, 3, 50), (4, 5, 2000)):
        got = collocations.collocations(rows.repartition(5), top, max_words=max_words,
                                        min_count=min_count).drop("passage_words").collect()
        assert sorted(map(tuple, got)) == plain_collocations(docs, top, max_words, min_count)
    assert collocations.collocations(rows.limit(0), 10).collect() == []


def test_a_phrase_tells_how_far_its_passage_goes(spark):
    text = "we sell one two three four five six seven eight. " * 9 + "they sell one two three"
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    counts = collocations.phrase_counts(docs, min_count=5)
    got = {r.phrase: r.passage_words for r in collocations.fixed_passages(counts).collect()}
    assert got == {"sell one two": 4, "two three four": 7, "three four five": 6, "four five six": 5,
                   "five six seven": 4}


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 10 ** 14 + 7, 3 * 10 ** 14 + 1, 7 * 10 ** 14 + 3
    counts = spark.createDataFrame([("en", "p q", 2, a), ("en", "p", 1, l), ("en", "q", 1, r)],
                                   "lang string, phrase string, words int, a long")
    assert collocations.weakest_cuts(counts).first().score == 1000000 * a * a // (l * r)


def test_runs_that_share_a_cell_change_no_count(spark):
    words = [f"w{i * i % 997}" for i in range(30000)]
    docs = spark.createDataFrame([("en", " ".join(words))], "lang string, text string")
    few, many = (set(collocations.phrase_counts(docs, min_count=30, n_cells=n << 15).collect())
                 for n in (1, 4096))
    assert few == many and len(few) > 1000
