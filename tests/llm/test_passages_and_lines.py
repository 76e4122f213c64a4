"""Repeated passages and line chunks on texts the tests build."""

from __future__ import annotations

import random

import numpy as np

from jobtide.llm import passages, repeated_lines


def words(rnd, n):
    return " ".join("".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randrange(2, 9)))
                    for _ in range(n))


def test_cuts_follow_the_content():
    rnd = random.Random(1)
    text = words(rnd, 2000)
    a, b = (passages.cut_points(np.frombuffer(t.encode(), np.uint8)) for t in (text, "é!" + text))
    assert set((a + 3).tolist()) >= set(b[b > 40].tolist())
    assert 18 < len(text) / len(a) < 32
    rolling = [sum(int(passages.GEAR[x]) << i for i, x in enumerate(reversed(text[max(0, e - 16):e].encode())))
               % 65536 < 65536 // 24 for e in range(1, len(text))]
    assert [i + 1 for i, hit in enumerate(rolling) if hit] == a[:-1].tolist()


def test_shared_passages_go_and_other_text_stays(spark):
    rnd = random.Random(2)
    shared = [words(rnd, 80) + " Straße 日本" for _ in range(20)]
    line = "This text may be shared under the same terms."  # an invented notice
    rows = []
    for i in range(200):
        body = [words(rnd, 80), line, words(rnd, 80)]
        if i % 4 == 0:
            body.insert(rnd.randrange(3), shared[i // 4 % 20])
        rows.append((" ".join(body), i, 7))
    rows += [(None, 900, 0), ("", 901, 0), (rows[0][0], None, 0), (rows[1][0], 1, 0)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, start int")
    got = passages.shortened_documents(docs).collect()
    texts = {i: t for t, i, _ in rows}
    first = {}
    want = {i for i in range(0, 200, 4) if first.setdefault(i // 4 % 20, i) != i}
    assert {r.doc_id for r in got} == want
    for r in got:
        source = texts[r.doc_id]
        passage = shared[r.doc_id // 4 % 20]
        cut = sum(s.size for s in r.removed)
        assert len(r.text) == len(source) - cut and 0.4 * len(passage) < cut <= len(passage) + 1
        assert all(source[s.start:s.start + s.size] in passage for s in r.removed)
        assert {s.first_doc_id for s in r.removed} == {first[r.doc_id // 4 % 20]}
    assert passages.shortened_documents(docs.limit(0)).collect() == []


def test_passages_of_few_words_go_too(spark):
    rnd = random.Random(5)
    few = words(rnd, 6).split()
    shared = [" ".join(rnd.choice(few) for _ in range(80)), (words(rnd, 9) + ". ") * 9]
    texts = {i: f"{words(rnd, 60)} {shared[i % 2]} {words(rnd, 60)}" for i in range(6)}
    texts |= {6: shared[0], 7: shared[0], 8: shared[1], 9: shared[1], 10: words(rnd, 60) + few[0] * 2}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in passages.shortened_documents(docs).collect()}
    assert set(got) == set(range(2, 10))
    for i, r in got.items():
        passage = shared[i % 2 if i < 6 else i // 8]
        cut = sum(s.size for s in r.removed)
        assert 0.6 * len(passage) < cut <= len(passage) + 1 and len(r.text) == len(texts[i]) - cut
        assert all(texts[i][s.start:s.start + s.size] in f" {passage} " for s in r.removed)
    assert got[7].text == got[9].text == ""


def test_only_what_one_earlier_text_holds_in_one_piece_goes(spark):
    rnd = random.Random(8)
    phrases = [words(rnd, 6) for _ in range(40)]
    texts = {i: " ".join(rnd.choice(phrases) for _ in range(30)) for i in range(150)}
    copied = {i: texts[i - 150][200:800] for i in range(150, 160)}
    texts |= {i: f"{words(rnd, 9)} {part} {words(rnd, 9)}" for i, part in copied.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.removed for r in passages.shortened_documents(docs).collect()}
    assert set(copied) <= set(got)
    for i, part in copied.items():
        assert sum(s.size for s in got[i]) > 0.6 * len(part)
    for i, removed in got.items():
        earlier = [t for j, t in texts.items() if j < i]
        for s in removed:
            held = [False] * s.size
            for at in range(s.size - 99):
                if any(texts[i][s.start + at:s.start + at + 100] in t for t in earlier):
                    held[at:at + 100] = [True] * 100
            assert all(held)


def test_texts_with_equal_ids_lose_only_their_own_passages(spark):
    rnd = random.Random(9)
    shared, own = words(rnd, 80), words(rnd, 160)
    docs = spark.createDataFrame([(1, shared), (2, own), (2, f"{words(rnd, 9)} {shared}"), (2, own)],
                                 "doc_id long, text string")
    left = passages.shortened_documents(docs).collect()
    assert [r.doc_id for r in left] == [2] and len(left[0].text) < 200


def lines_left(spark, texts):
    docs = spark.createDataFrame([("\n".join(t), i, 1) for i, t in texts.items()]
                                 + [(None, 9000, 1), ("", 9001, 1), ("a\nb", None, 1)],
                                 "text string, doc_id long, lines int")
    assert repeated_lines.shortened_documents(docs.limit(0)).collect() == []
    found = repeated_lines.shortened_documents(docs)
    assert "Python" not in found._jdf.queryExecution().toString()
    return {r.doc_id: (r.text, r.lines_removed) for r in found.collect()}


def after_removal(texts, left):
    return {i: left[i][0].split("\n") if i in left else lines for i, lines in texts.items()}


def test_planted_runs_are_removed_and_their_first_copy_stays(spark):
    rnd = random.Random(4)
    runs = [[words(rnd, 6) for _ in range(n)] for n in range(2, 11) for _ in range(20)]
    texts, own = {}, {}
    for i in range(3 * len(runs)):
        own[i] = [[words(rnd, 6) for _ in range(rnd.randrange(1, 4))] for _ in range(2)]
        texts[i] = own[i][0] + runs[i % len(runs)] + own[i][1]
    common = words(rnd, 6)
    texts |= {i: [words(rnd, 6), common, words(rnd, 6)] for i in range(2000, 2040)}
    left = lines_left(spark, texts)
    assert all(i >= len(runs) and i < 2000 for i in left)
    whole = sum(left.get(i) == ("\n".join(own[i][0] + own[i][1]), len(runs[i % len(runs)]))
                for i in range(len(runs), 3 * len(runs)))
    assert whole >= 0.9 * 2 * len(runs)


def test_every_removed_run_still_stands_somewhere(spark):
    rnd = random.Random(6)
    texts = {i: [rnd.choice("PQRSTUVW") for _ in range(rnd.randrange(1, 7))] for i in range(80)}
    texts |= {100: ["la"] * 3, 101: ["la"] * 6, 102: ["own", *texts[0], "end"], 103: texts[0]}
    left = lines_left(spark, texts)
    kept = ["\n" + "\n".join(lines) + "\n" for lines in after_removal(texts, left).values()]
    for i, (text, removed) in left.items():
        lines = texts[i]
        assert removed >= 2 and len(lines) - removed == len(text.split("\n") if text else [])
        # Each line that went has a neighbour that went with it, and both stand together elsewhere.
        pairs = ["\n" + "\n".join(lines[k:k + 2]) + "\n" for k in range(len(lines) - 1)]
        assert any(pair in other for pair in pairs for other in kept)
    assert lines_left(spark, {1: ["Q", "R"], 2: ["P", "Q", "R"], 3: ["P", "Q"]}) == {}


def test_blank_lines_neither_make_nor_part_a_run(spark):
    texts = {1: ["", "one", "", "two", "", "", "own"], 2: ["mine", "", "one", "", "two"],
             3: ["", "one", "", "", "more"], 4: ["two", "", "", "last", ""]}
    assert lines_left(spark, texts) == {2: ("mine\n", 3)}


def test_marked_documents_are_all_found(spark):
    docs = spark.range(-20_000, 20_000).toDF("doc_id")
    wanted = docs.where("doc_id % 7 = 0")
    found = repeated_lines.with_any(docs, wanted)
    assert wanted.join(found, "doc_id", "left_anti").isEmpty()
    assert found.count() < wanted.count() * 1.02
    assert repeated_lines.with_any(docs, wanted.limit(0)).isEmpty()
