"""Versioned tables that share files, order state in buckets, and the sales mart kept from a stream."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F
from basketry.operators.tables import VersionError
from basketry.plans import tables
from basketry.sources import catalog
from basketry.sources.versions import VersionedTable
from basketry.streaming import sales
from conftest import assert_same, duck


def new_name(spark) -> str:
    catalog.ensure_namespace(spark, "test_versions")
    return f"test_versions.t_{uuid.uuid4().hex[:12]}"


def files_of(frame) -> set[str]:
    return {r[0] for r in frame.select(F.col("_metadata.file_path")).distinct().collect()}


def test_versions_share_files_and_stay_readable(spark):
    table = VersionedTable.create(spark, new_name(spark), spark.range(0).schema)
    with pytest.raises(VersionError):
        table.read()
    assert [table.append(spark.range(5)), table.append(spark.range(5, 8)), table.restore(0)] == [0, 1, 2]
    ids = lambda v=None: sorted(r[0] for r in table.read(v).collect())
    assert ids(0) == ids(2) == ids() == list(range(5)) and ids(1) == list(range(8))
    held = files_of(spark.table(table.name))
    for call in (table.read, table.restore):
        with pytest.raises(VersionError):
            call(9)
    assert files_of(spark.table(table.name)) == held and table.history().count() == 3
    table.remove_before(2)
    assert ids() == list(range(5)) and files_of(spark.table(table.name)) < held


def test_undone_append_equals_sql(spark, small):
    assert_same(tables.orders_append_rollback(spark, small), duck(small, tables.ORDERS_APPEND_ROLLBACK_SQL))


def envelope(event: str, order: int, op: str, at: int, status: str | None) -> str:
    """One change event as a line of JSON, made up for the test."""
    image = {"order_id": order, "user_id": 1, "status": status, "payment_method": "card"}
    time = f"2026-01-01T00:00:{at:02d}Z"
    return json.dumps({"event_id": event, "entity": "orders", "entity_id": str(order), "op": op, "event_ts": time, "ingest_ts": time,
                       "before": image if op == "delete" else None, "after": None if op == "delete" else image, "batch_no": 1})
