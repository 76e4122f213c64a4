"""Company names that are alike, against comparing every pair of invented names."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

from jobtide.operators import text_search


def plain_aliases(names: list[str]) -> dict[tuple[str, str], float]:
    words = {n: set(re.findall(r"\w+", n.lower())) for n in set(names) if n}
    words = {n: w for n, w in words.items() if w}
    held = Counter(w for ws in words.values() for w in ws)

    def weight(ws):
        return sum(math.log(1 + len(words) / held[w]) for w in ws)

    pairs = {(a, b): round(weight(words[a] & words[b]) / weight(words[a] | words[b]), 6)
             for a, b in combinations(sorted(words), 2)}
    return {pair: s for pair, s in pairs.items() if s > 0.5}


def test_aliases_equal_all_pairs(spark):
    rng = random.Random(5)
    parts = ["Acme", "acme", "ACME", "Data", "Group", "Inc", "Inc.", "Nord", "Süd", "&", "Jobs 24"]
    names = [" ".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(120)]
    names += ["Acme  Data", "Data, Acme", " - ", "", "é", "solo"]
    rows = [(n,) for n in names + names[:20]] + [(None,)]
    frame = spark.createDataFrame(rows, "company_name string").repartition(4)
    got = text_search.company_aliases(frame).collect()
    want = plain_aliases(names)
    assert {(r.name_a, r.name_b): r.similarity for r in got} == want and len(got) == len(want) > 100
    assert text_search.company_aliases(frame.limit(0)).collect() == []
