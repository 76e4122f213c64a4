"""SimHash groups against a plain fingerprint and all-pairs linking."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from jobtide.llm import near_duplicates as nd
from test_components import union_find


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_equals_the_plain_form():
    rnd = random.Random(1)
    words = ["Über", "the", "THE", "a", "naïve", "x\x1cy", "日本"]
    for n in (0, 1, 3, 4, 5, 300, 2000):
        text = "".join(rnd.choice(words) + rnd.choice([" ", "\n", "\t\t", " \r"]) for _ in range(n))
        assert nd.fingerprint(text) == plain_fingerprint(text)
    assert nd.fingerprint(None) == 0


def test_every_pair_within_four_bits_shares_a_key():
    rnd = np.random.default_rng(2)
    fps = rnd.integers(-2**63, 2**63, 5000, dtype=np.int64)
    moved = fps.copy()
    for i in range(len(fps)):
        for bit in rnd.choice(64, rnd.integers(0, 5), replace=False):
            moved[i] ^= np.int64(np.uint64(1 << int(bit)).view(np.int64))
    keys = []
    for part in (fps, moved):
        found = [set() for _ in part]
        for row, key in zip(*nd.search_keys(part)):
            found[row].add(int(key))
        keys.append(found)
    assert all(a & b for a, b in zip(*keys))


def linked(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    ids = sorted(prints)
    links = [(a, b) for a in ids for b in ids
             if a <= b and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 4]
    return union_find(links), prints


def test_groups_equal_all_pairs_linking(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    rows, doc_id = [], 0
    for _ in range(25):
        base = [rnd.choice(vocab) for _ in range(rnd.randrange(5, 250))]
        for _ in range(rnd.choice([1, 1, 3, 20])):
            text = list(base)
            for _ in range(rnd.randrange(3)):
                text[rnd.randrange(len(text))] = rnd.choice(vocab)
            rows.append((doc_id, " ".join(text)))
            doc_id += 1
    rows += [(doc_id, None), (doc_id + 1, ""), (doc_id + 2, " \n"), (doc_id + 3, "word " * 30000)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups, prints = linked(rows)
    got = nd.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fp, r.component_id) for r in got} == {
        i: (prints[i], groups[i]) for i, _ in rows}
    assert len(got) == len(rows)


def test_odd_tables(spark):
    schema = "fp string, doc_id long, text string, component_id int"
    rows = [("x", 5, "one two three", 1), ("y", 5, "one two three", 2), (None, None, "one two three", 3),
            (None, 2, "quite another text altogether here", None)]
    docs = spark.createDataFrame(rows, schema)
    assert sorted(r.component_id for r in nd.near_duplicate_groups(docs).collect()) == [2, 5, 5, 5]
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 4
    assert nd.near_duplicate_groups(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        nd.fingerprint_links(docs.select("fp"), 5)
