"""Token counts against the tokenizers' own result on whole texts."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers

from jobtide.llm import token_counts as tc

TEXTS = ["", "Hello world", "a  b \n c", " lead and trail ", "<s> </s> <|endoftext|>", "naïve 日本 語 text",
         "x" * 3000, "the ethe of 12 then, an_d  " * 9000, None, "word " * 40000]


def whole_counts(path):
    texts = [t or "" for t in TEXTS]
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return [len(model.encode(t)) for t in texts]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(t, i, 0) for i, t in enumerate(TEXTS)] + [("a b", None, 1), ("a b", None, 1)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, n_tokens int")
    got = tc.count_tokens(docs, path).collect()
    assert [r.n_tokens for r in sorted(got[:-2], key=lambda r: r.doc_id)] == whole_counts(path)
    assert [r.n_bytes for r in got[:-2]] == [len((t or "").encode()) for t in TEXTS]
    assert got[-1] == got[-2] and got[-1].doc_id is None
    assert tc.count_tokens(docs.limit(0), path).collect() == []


def test_long_texts_are_cut_between_words():
    text = "ab cd  ef, gh " * 20000
    cut = list(tc.parts(text, 1))
    assert len(cut) > 3 and " ".join(cut) == text
    assert max(map(len, cut)) < tc.PART_CHARS + 20
