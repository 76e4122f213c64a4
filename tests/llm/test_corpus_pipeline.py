"""All stages of the corpus pipeline in sequence, on small tables that the test builds."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(rnd, letters, n):
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rnd = random.Random(3)
    item = prose(rnd, "abcdefgh", 20)
    rows = [(i, prose(rnd, "abcdefgh" if i % 2 else "rstuvwxy", 60), "ab" if i % 2 else None if i % 8 == 0
             else "rs", "web" if i % 3 else None, "x") for i in range(120)]
    rows += [(200, rows[7][1], "ab", "web", "x"), (201, f"{prose(rnd, 'abcd', 30)} {item}", "ab", "web", "x"),
             (202, None, "ab", "web", "x"), (203, "", None, "web", "x"), (204, "12 345", "ab", "web", "x"),
             (None, prose(rnd, "abcdefgh", 60), "ab", "web", "x")]
    rows += [rows[9]] * 2
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/none/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        left.append(docs.collect())
    named, single, clean, mixed = ([r.doc_id for r in rows] for rows in left)
    assert not {202, 203, 204} & set(named) and set(range(120)) | {200, 201, None} == set(named)
    assert all(r.lang == ("ab" if r.doc_id % 2 else "rs") for r in left[0] if (r.doc_id or 0) in range(1, 120))
    assert single.count(9) == 3  # rows with one id are one document
    assert set(single) == set(named) - {200}
    assert set(single) - set(clean) == {201}
    assert set(mixed) <= set(clean) and max(mixed.count(i) for i in mixed if i not in (9, None)) <= 3


def test_the_pipeline_runs_whole_and_on_empty_tables(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and found.count() > 100
    assert corpus_pipeline.run(spark, f"{tables}/none").collect() == []
