"""Token alignment against a version that compares all tokens of a text with each other."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from jobtide.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name)
         for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

TEXTS = [
    "The cats' unbelievable reorganisation, isn't it?", "the cats the cats THE CATS",
    "  two blanks  inside \n and a line\n", "naïve café 東京は大きい 🙂 ﬁne", "=" * 300 + " x",
    "<|endoftext|> and <s> are plain </s> text", "a▁b is not given back", "▁", " ", "\t",
    "odd blank ́mark ab\u0085 cd \x1c e f\x00g", "", None, "x" * 5000 + " " + "yz " * 2000,
    "the cats the cats THE CATS", "ab  cd   ef\n\n gh", "1 2 3 ... !! ?",
]


def plain_alignment(text: str | None) -> tuple:
    """(A ids, B ids) of each group, from whole texts encoded in one piece."""
    a, b = map(token_alignment.vocabulary, FILES)
    if not text:
        return ()
    sides = [[(i, vocab.token_bytes[i].as_py()) for i in vocab.encode([text])[0]]
             for vocab in (a, b)]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return ()
    ends = []
    for side in sides:
        place, found = 0, []
        for i, token in side:
            place += len(token)
            found.append((place, i))
        ends.append(found)
    groups, start = [], 0
    for end in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
        groups.append(tuple([i for e, i in side if start < e <= end] for side in ends))
        start = end
    return tuple(groups)


def test_alignment_equals_the_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
    got = {r.doc_id: r for r in token_alignment.with_link_support(
        token_alignment.align_tokens(docs, *FILES)).collect()}
    groups = [plain_alignment(t) for t in TEXTS]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    held = Counter(pair for found in links for pair in found)
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    assert len(got) == len(TEXTS) and sum(not g for g in groups) == 4
    for i, (g, found) in enumerate(zip(groups, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert got[i].groups == text, TEXTS[i]
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total())
        assert got[i].n_best == sum(n for p, n in found.items() if held[p] == best[p[0]])
        assert got[i].count_sum == sum(n * held[p] for p, n in found.items())


@pytest.mark.parametrize("rows", [[], [(None, None, "x"), (7, "", "y"), (7, "", "y")]])
def test_rows_without_tokens(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    got = token_alignment.with_link_support(token_alignment.align_tokens(docs, *FILES)).collect()
    assert len(got) == len(rows)
    assert all(r.n_a == r.n_links == r.n_best == r.count_sum == 0 and r.groups == "" for r in got)
