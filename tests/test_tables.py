"""Versioned tables, upserts, merges and diffs on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import tables as V

SCHEMA = "order_id BIGINT, category STRING, amount DOUBLE"


def test_merge_source_wins_and_inserts(spark):
    target = spark.createDataFrame([(11, "toys", 5.5), (12, "tools", 8.0)], SCHEMA)
    source = spark.createDataFrame([(12, "garden", 0.25), (13, "toys", 9.0), (14, None, None)], SCHEMA)
    merged = {r["order_id"]: (r["category"], r["amount"], r["in_source"]) for r in V.merge_upsert(target, source, ["order_id"]).collect()}
    assert merged == {11: ("toys", 5.5, False), 12: ("garden", 0.25, True), 13: ("toys", 9.0, True), 14: (None, None, True)}


def test_merge_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    source = spark.createDataFrame([(2, "b", 3.0), (2, "b", 4.0)], SCHEMA)
    with pytest.raises(V.DuplicateKeyError):
        V.merge_upsert(target, source, ["order_id"])


def test_upsert_newest_wins_tie_goes_to_update(spark):
    s = "order_id BIGINT, status STRING, updated_at TIMESTAMP"
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    base = spark.createDataFrame([(1, "paid", t1), (2, "paid", t0), (3, "paid", t0)], s)
    updates = spark.createDataFrame([(1, "old", t0), (2, "shipped", t1), (3, "tie", t0)], s)
    out = {r["order_id"]: r["status"] for r in V.upsert_latest(base, updates, ["order_id"], "updated_at").collect()}
    assert out == {1: "paid", 2: "shipped", 3: "tie"}


def test_snapshots_history_and_time_travel(spark, tmp_path):
    table = str(tmp_path / "orders")
    with pytest.raises(V.VersionError):
        V.read_snapshot(spark, table)
    v0 = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    v1 = V.append_rows(v0, spark.createDataFrame([(4, "d", 20.0)], SCHEMA))
    assert V.publish_snapshot(v0, table, "CREATE") == 0
    assert V.publish_snapshot(v1, table, "APPEND") == 1
    assert V.read_snapshot(spark, table).count() == 2
    assert V.read_snapshot(spark, table, 0).count() == 1
    with pytest.raises(V.VersionError):
        V.read_snapshot(spark, table, 7)
    hist = sorted((r["version"], r["operation"], r["row_count"]) for r in V.read_history(spark, table).collect())
    assert hist == [(0, "CREATE", 1), (1, "APPEND", 2)]


def test_diff_is_null_safe(spark):
    s = "order_id BIGINT, status STRING"
    old = spark.createDataFrame([(1, "paid"), (2, None), (3, None), (4, "paid"), (5, "x")], s)
    new = spark.createDataFrame([(1, "refunded"), (2, "paid"), (3, None), (4, "paid"), (6, "y")], s)
    got = sorted(tuple(r) for r in V.snapshot_diff(old, new, "order_id", "status").collect())
    assert got == [(1, "paid", "refunded"), (2, None, "paid")]
