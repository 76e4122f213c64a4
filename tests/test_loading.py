"""Keyed loads on versioned snapshots: insert, overwrite, upsert, extracts, replicas."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.operators import loading
from jobtide.sources import extract
from jobtide.sources.warehouse import Warehouse, key_of

SCHEMA = "k int, v string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def wh(spark, scratch):
    w = Warehouse(spark, scratch)
    loading.load_overwrite(w, "t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), ["k"])
    return w


def test_upsert_replaces_whole_rows_including_nulls(spark, wh):
    loading.load_upsert(wh, "t", spark.createDataFrame([(2, None), (3, "c")], SCHEMA), ["k"])
    assert rows(wh.read("t")) == [(1, "a"), (2, None), (3, "c")]
    assert key_of(wh.read("t").schema) == ["k"]


def test_upsert_rejects_repeated_and_null_keys(spark, wh):
    before = wh.versions("t")
    with pytest.raises(loading.DuplicateKeyError):
        loading.load_upsert(wh, "t", spark.createDataFrame([(3, "c"), (3, "d")], SCHEMA), ["k"])
    with pytest.raises(loading.NullKeyError):
        loading.load_upsert(wh, "t", spark.createDataFrame([(None, "c")], SCHEMA), ["k"])
    assert wh.versions("t") == before


def test_upsert_with_order_takes_latest(spark, wh):
    batch = spark.createDataFrame([(3, "c", 1), (3, "d", 2)], "k int, v string, o int")
    loading.load_upsert(wh, "t", batch.select("k", "v", "o"), ["k"], order=["o"])
    assert rows(wh.read("t").select("k", "v")) == [(1, "a"), (2, "b"), (3, "d")]


def test_ordered_upsert_still_rejects_null_keys(spark, wh):
    before = wh.versions("t")
    batch = spark.createDataFrame([(None, "c", 1), (4, "d", 2)], "k int, v string, o int")
    with pytest.raises(loading.NullKeyError):
        loading.load_upsert(wh, "t", batch, ["k"], order=["o"])
    with pytest.raises(loading.NullKeyError):
        loading.load_upsert(wh, "t", batch, ["k"], order=["o"], keep_newer=False)
    assert wh.versions("t") == before


def test_ordered_upsert_checks_repeats_of_an_unkeyed_target(spark, scratch):
    w = Warehouse(spark, scratch)
    loading.create_table_as(w, "t", spark.createDataFrame([(1, "a"), (1, "b")], SCHEMA))
    before = w.versions("t")
    batch = spark.createDataFrame([(2, "c", 1)], "k int, v string, o int")
    with pytest.raises(loading.DuplicateKeyError):
        loading.load_upsert(w, "t", batch, ["k"], order=["o"])
    assert w.versions("t") == before


def test_deduplicated_batch_still_rejects_null_keys(spark, wh):
    before = wh.versions("t")
    with pytest.raises(loading.NullKeyError):
        loading.load_upsert(wh, "t", spark.createDataFrame([(None, "c")], SCHEMA), ["k"],
                            unique_batch=True)
    assert wh.versions("t") == before
    loading.load_upsert(wh, "t", spark.createDataFrame([(2, "x"), (5, "y")], SCHEMA), ["k"],
                        unique_batch=True)
    assert rows(wh.read("t")) == [(1, "a"), (2, "x"), (5, "y")]


def test_insert_conflict_writes_nothing(spark, wh):
    before = wh.versions("t")
    with pytest.raises(loading.KeyConflictError):
        loading.load_insert(wh, "t", spark.createDataFrame([(2, "x")], SCHEMA), ["k"])
    assert wh.versions("t") == before
    loading.load_insert(wh, "t", spark.createDataFrame([(4, "x")], SCHEMA), ["k"])
    assert rows(wh.read("t")) == [(1, "a"), (2, "b"), (4, "x")]


def test_inserts_keep_the_recorded_key(spark, scratch):
    for table in range(3):
        w = Warehouse(spark, f"{scratch}/{table}")
        for i in range(3):
            batch = spark.createDataFrame([(str(i), 10 * i), ("x", 10 * i + 1)], "v string, k long")
            loading.load_insert(w, "t", batch.select("k", "v"), ["k"])
        assert w.key("t") == ["k"] and w.read("t").count() == 6


def test_overwrite_keeps_only_new_rows(spark, wh):
    loading.load_overwrite(wh, "t", spark.createDataFrame([(3, "c")], SCHEMA), ["k"])
    assert rows(wh.read("t")) == [(3, "c")]
    assert rows(wh.read("t", version=1)) == [(1, "a"), (2, "b")]


def test_incremental_extract_on_key(spark, wh):
    source = spark.createDataFrame([(2, "x"), (3, "c")], SCHEMA)
    mark = extract.high_water_mark_value(wh.read("t"), "k")
    assert rows(extract.extract(source, "incremental", "k", mark)) == [(3, "c")]
    assert rows(extract.extract(source, "incremental", "k", None)) == [(2, "x"), (3, "c")]
    with pytest.raises(ValueError):
        extract.extract(source, "delta")


def test_incremental_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/src"
    spark.createDataFrame([(i, str(i)) for i in range(10)], SCHEMA).write.parquet(path)
    plan = extract.extract(spark.read.parquet(path), "incremental", "k", 5)._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(k), GreaterThan(k,5)]" in plan


def test_replica_nulls_unselected_columns(spark, scratch):
    source = spark.createDataFrame([(1, "a", "x")], "k int, v string, w string")
    replica = Warehouse(spark, scratch)
    loading.replicate_table(source, source.select("k", "w"), replica, "r", ["k"])
    loading.replicate_table(source, source.select("k", "v"), replica, "r", ["k"])
    assert rows(replica.read("r")) == [(1, "a", None)]
    assert key_of(replica.read("r").schema) == ["k"]


def test_keys_exist(spark):
    table = spark.createDataFrame([("1", "a"), ("2", "b")], "job_id string, job_title string")
    cands = spark.createDataFrame([("1", "a"), ("2", "x"), ("3", None)],
                                  "job_id string, job_title string")
    got = rows(loading.keys_exist(cands, table, ["job_id", "job_title"]))
    assert got == [("1", "a", True), ("2", "x", False), ("3", None, False)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text(max_size=3), st.integers(0, 3)),
                max_size=12))
def test_upsert_newest_wins_and_is_idempotent(spark, tmp_path_factory, batch):
    w = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    df = spark.createDataFrame(batch, "k int, v string, o int")
    expected = {}
    for k, v, o in batch:
        if k not in expected or (o, v) > (expected[k][1], expected[k][0]):
            expected[k] = (v, o)
    for _ in range(2):
        loading.load_upsert(w, "t", df, ["k"], order=["o", "v"], keep_newer=True)
        got = {r.k: (r.v, r.o) for r in w.read("t").collect()} if w.exists("t") else {}
        assert got == expected
