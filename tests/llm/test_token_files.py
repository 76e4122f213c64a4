"""Token files: exact round trips, best code lengths, odd tables."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm import token_files as tf

WORD = "word_bpe_49k.json"
BYTE = "byte_bpe_50k.json"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_code_lengths_are_best_and_limited():
    rnd = random.Random(4)
    for n in (2, 3, 10, 200):
        counts = [rnd.randrange(1, 1000) for _ in range(n)]
        heap, cost = list(counts), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            cost += pair
            heapq.heappush(heap, pair)
        lengths = tf.code_lengths(counts)
        assert sum(a * b for a, b in zip(counts, lengths)) == cost
    steep = [2 ** i for i in range(40)]
    lengths = tf.code_lengths(steep)
    assert max(lengths) == 16 and sum(2.0 ** -n for n in lengths) == 1
    assert tf.code_lengths([]) == [] and tf.code_lengths([7]) == [1]


def test_large_vocabularies_get_longer_codes():
    rnd = np.random.default_rng(5)
    ids = np.arange(200_000) * 3
    counts = (1e6 / (1 + ids)).astype(np.int64) + 1
    lengths = np.array(tf.code_lengths(counts.tolist()))
    assert 16 < lengths.max() <= 20 and np.sum(2.0 ** -lengths) == 1
    order, codes = tf.canonical_codes(ids, lengths)
    code, length = np.zeros(ids[-1] + 1, np.int64), np.zeros(ids[-1] + 1, np.int64)
    code[ids[order]], length[ids] = codes, lengths
    text = rnd.permutation(np.append(ids, np.zeros(9999, np.int64)))
    data, offsets = tf.pack(text, code, length)
    assert np.array_equal(tf.unpack(data, offsets, len(text), tf.decoding_table(ids, lengths)), text)


@pytest.mark.parametrize("name", [WORD, BYTE])
def test_ids_equal_the_tokenizer(name):
    texts = ["Hello, world.", "", "a  b\n\nc\t", "Ünïcode. ΣΑΣ, x.y, 'tis <|endoftext|> 12,5.", ".", ", ,",
             "́ é. \x1c　x", "word. " * 700, "É. ß, ÷. a., b.. c.\nd, 's. A<|ENDOFTEXT|>. ẖ, H̱.", "ends,"]
    enc = tf.WordEncoder(tokenizer_path(name))
    assert enc.by_word == (name == WORD)
    ids, counts = enc.ids(pa.array(texts))
    want = [e.ids for e in enc.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_round_trip(spark):
    rnd = random.Random(6)
    rows = [(i, " ".join(rnd.choice(["alpha", "Beta,", "gamma.", "δέλτα", "x9"])
                         for _ in range(rnd.choice([0, 1, 40, 600])))) for i in range(300)]
    rows += [(1000, None), (1001, "long " * 60000), (1001, "again"), (None, "no id")]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, ids int") \
        .repartition(5)
    got = tf.token_file_round_trip(docs, tokenizer_path(WORD), end_id=2).collect()
    enc = tf.WordEncoder(tokenizer_path(WORD))
    want = sorted(((i is not None, i or 0), enc.encode([t or ""])[0] + [2]) for i, t in rows)
    found = [((r.doc_id is not None, r.doc_id or 0), np.frombuffer(r.ids, "<u4").tolist(), r.start)
             for r in sorted(got, key=lambda r: (r.start, len(r.ids)))]
    assert sorted(f[:2] for f in found) == want
    assert [f[0] for f in found] == [w[0] for w in want]
    place = 0
    for _, ids, start in found:
        assert start == place
        place += len(ids)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tf.token_file_round_trip(docs, tokenizer_path(WORD), end_id=2).collect() == []
