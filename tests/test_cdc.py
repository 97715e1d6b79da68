"""Change data capture on hand-built event logs, including late, repeated and deleted events."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.operators import cdc
from basketry.schemas import ORDER_CHANGES, ORDER_ENVELOPES


def _t(minute: int) -> str:
    return f"2026-05-05T{9 + minute // 60:02d}:{minute % 60:02d}:00Z"


# Made-up change log, one case per order: 7 is deleted and opened again, 8 gets
# an old payment after it was shipped, 9 an old edit after its deletion, and 11
# is known from one update only.
FLAT = [
    (0, "open-7", 7, "c", "created", 18.5, "Lyon", 3, 3),
    (0, "drop-7", 7, "d", None, None, "Lyon", 21, 22),
    (1, "again-7", 7, "c", "created", 44.0, "Porto", 33, 34),
    (0, "open-8", 8, "c", "created", 90.25, "Porto", 5, 6),
    (2, "ship-8", 8, "u", "shipped", 90.25, "Porto", 31, 32),
    (2, "pay-8", 8, "u", "paid", 95.0, "Porto", 12, 48),
    (1, "open-9", 9, "c", "created", 7.0, "Lyon", 35, 36),
    (1, "drop-9", 9, "d", None, None, "Lyon", 36, 37),
    (3, "edit-9", 9, "u", "paid", 7.5, "Lyon", 35, 55),
    (1, "only-11", 11, "u", "delivered", 12.0, "Lyon", 14, 15),
]


def flat_events(spark, rows=FLAT):
    data = [(e, o, 500 + o, op, st, amt, city, _t(ev).replace("Z", "+00:00") if i % 2 else _t(ev),
             _t(ing), b) for i, (b, e, o, op, st, amt, city, ev, ing) in enumerate(rows)]
    return spark.createDataFrame(data, ORDER_CHANGES)


def test_current_state_ignores_late_event_and_applies_delete(spark):
    state = {r["order_id"]: r["status"] for r in cdc.current_orders(flat_events(spark)).collect()}
    assert state == {7: "created", 8: "shipped", 11: "delivered"}


def test_state_is_independent_of_arrival_order_and_redelivery(spark):
    rows = list(FLAT)
    random.Random(3).shuffle(rows)
    redelivered = [(9, r[1], *r[2:8], 40) for r in rows[:4]]  # same event, later ingest
    expected = sorted(cdc.current_orders(flat_events(spark)).collect())
    got = sorted(cdc.current_orders(flat_events(spark, rows + redelivered)).collect())
    assert got == expected


def test_city_status_mart_and_windows(spark):
    mart = {(r[0], r[1]): (r[2], r[3]) for r in cdc.state_city_status(cdc.current_orders(flat_events(spark))).collect()}
    assert mart == {("Porto", "created"): (1, 44.0), ("Porto", "shipped"): (1, 90.25), ("Lyon", "delivered"): (1, 12.0)}
    windows = cdc.event_windows(cdc.parse_event_times(flat_events(spark)))
    got = sorted((r["window_start"].minute, r["events_cnt"], r["amount_sum"]) for r in windows.collect())
    assert got == [(0, 2, 108.75), (10, 2, 107.0), (30, 4, 148.75)]


def _image(order_id, status):
    return (order_id, order_id - 100, status, "card")


def envelopes(spark, rows):
    data = [(e, "orders", str(o), op, _t(ev), _t(ing), before, after, b)
            for e, o, op, ev, ing, before, after, b in rows]
    return spark.createDataFrame(data, ORDER_ENVELOPES)


# Made-up envelope log: order 201 is deleted and then receives a stale update;
# order 202 is deleted and re-created; order 203 gets a late payment retry.
ENVELOPES = [
    ("v1", 201, "create", 1, 2, None, _image(201, "created"), 0),
    ("v2", 201, "update", 5, 6, _image(201, "created"), _image(201, "paid"), 0),
    ("v3", 201, "delete", 9, 10, _image(201, "paid"), None, 1),
    ("v4", 201, "update", 7, 30, _image(201, "paid"), _image(201, "shipped"), 2),
    ("v5", 202, "create", 1, 2, None, _image(202, "created"), 0),
    ("v6", 202, "delete", 3, 4, _image(202, "created"), None, 0),
    ("v7", 202, "create", 8, 9, None, _image(202, "created"), 1),
    ("v8", 203, "create", 1, 2, None, _image(203, "created"), 0),
    ("v9", 203, "update", 20, 21, _image(203, "created"), _image(203, "shipped"), 1),
    ("v10", 203, "update", 2, 50, _image(203, "created"), _image(203, "payment_retry"), 2),
    ("v9", 203, "update", 20, 45, _image(203, "created"), _image(203, "shipped"), 2),
]


def test_envelope_state(spark):
    state = {r["order_id"]: r["status"] for r in cdc.envelope_state(envelopes(spark, ENVELOPES)).collect()}
    assert state == {202: "created", 203: "shipped"}
    checks = cdc.state_checks(cdc.envelope_state(envelopes(spark, ENVELOPES)),
                              cdc.envelope_events(envelopes(spark, ENVELOPES)), "entity_id", "order_id",
                              "delete", ["status"], "envelope")
    assert all(r["passed"] for r in checks.collect())


def test_state_check_catches_a_stale_state(spark):
    stale = cdc.envelope_state(envelopes(spark, ENVELOPES[:2]))
    checks = {r["check_name"]: r["violations"] for r in cdc.state_checks(
        stale, cdc.envelope_events(envelopes(spark, ENVELOPES)), "entity_id", "order_id", "delete",
        ["status"], "envelope").collect()}
    assert checks["deletes_applied"] == 1


def test_overlay_marks_deleted_orders(spark):
    silver = spark.createDataFrame([(201, "paid"), (202, "paid"), (203, "paid"), (204, "paid")],
                                   "order_id BIGINT, status STRING")
    env = envelopes(spark, ENVELOPES)
    out = {r["order_id"]: (r["status_after"], r["deleted"])
           for r in cdc.overlay_orders(silver, env, cdc.envelope_state(env)).collect()}
    assert out == {201: (None, True), 202: ("created", False), 203: ("shipped", False), 204: ("paid", False)}
    assert F is not None


def test_state_check_notices_a_state_of_old_events(spark):
    events = cdc.dedup_events(cdc.parse_event_times(flat_events(spark)))
    oldest = events.groupBy("order_id").agg(F.min_by(F.struct("status", "amount"), "event_ts").alias("s")).select("order_id", "s.*")
    report = cdc.state_checks(oldest, events, "order_id", "order_id", "d", ["status", "amount"], "flat")
    found = {r["check_name"]: r["violations"] for r in report.collect()}
    # Orders 7 and 8 have changed since; 9 is deleted; 11 has one event only.
    assert found == {"late_events_ignored": 2, "deletes_applied": 1, "one_row_per_key": 0}
