"""Cross-parsing against a plain greedy parse, and accuracy on held-out rows."""

from __future__ import annotations

import random

import numpy as np

from jobtide.llm import language as lg


def test_phrases_equal_a_plain_greedy_parse():
    rnd = random.Random(1)
    sample = "".join(rnd.choice("abc ") for _ in range(400)).strip()
    model = lg.LanguageModel({"x": [sample]})
    known = " ".join(sample.split())
    texts = ["".join(rnd.choice("abcd ") for _ in range(n)) for n in (1, 7, 50, 256)]
    for text, found in zip(texts, model.phrases(texts)[0][0]):
        phrases, now = 1, ""
        chars = [c for i, c in enumerate(text) if c != " " or i == 0 or text[i - 1] != " "]
        for c in chars:
            if now + c in known:
                now += c
            else:
                phrases, now = phrases + 1, c if c in known else ""
        assert found == phrases


def speech(rnd, letters, n):
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randrange(2, 5))) for _ in range(n))


def test_languages_with_many_letters_stay_apart():
    rnd = random.Random(3)
    alphabets = {"el": "αβγδεζηθικλμνξοπρστυφχψω", "en": "abcdefghijklmnopqrstuvwxyz",
                 "ru": "абвгдежзийклмнопрстуфхцчшщъыьэюя",
                 "ja": [chr(0x5000 + i) for i in range(900)], "zh": [chr(0x6000 + i) for i in range(900)]}
    model = lg.LanguageModel({k: [speech(rnd, a, 900 if len(a) > 99 else 5000)]
                              for k, a in alphabets.items()})
    texts = [(k, speech(rnd, a, 40)) for k, a in alphabets.items() for _ in range(20)]
    assert [found for found, _ in model.predict([t for _, t in texts])] == [k for k, _ in texts]
    codes, sizes = lg.letter_codes(30_000)
    assert len({bytes(c[:n]) for c, n in zip(codes, sizes)}) == 30_002 and codes.max() < lg.SYMBOLS


def test_identify(spark):
    rnd = random.Random(2)
    tongues = {"aa": ["ba", "ke", "lo"], "bb": ["ut", "iz", "ba"], "cc": ["жу", "ло", "ба"]}
    rows = [(speech(rnd, tongues[k], rnd.randrange(5, 300)), i, k, 0.0) for i in range(300)
            for k in [rnd.choice(list(tongues))]]
    rows += [(None, 900, "aa", 0.0), ("", 901, "bb", 0.0), ("12 .,", 902, "aa", 0.0),
             (speech(rnd, tongues["bb"], 60000), None, None, 0.0)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, lang string, score double")
    model = lg.fit(docs.where(~lg.held_out()))
    got = {r.doc_id: r for r in lg.identify(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    tested = [(got[i].lang_pred, k) for _, i, k, _ in rows[:300]]
    assert np.mean([a == b for a, b in tested]) > 0.98
    assert [got[i].lang_pred for i in (900, 901, 902, None)] == ["und"] * 3 + ["bb"]
    kept = lg.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == 301
    assert lg.identify(docs.limit(0), model).collect() == []
    nothing = lg.fit(docs.limit(0))
    assert {r.lang_pred for r in lg.identify(docs, nothing).collect()} == {"und"}
