"""Change data capture: redelivery removal, current state, windows and checks.

Two event shapes are handled: flat events carrying the full new row
(``op`` c/u/d) and envelopes with ``before``/``after`` images (``op``
create/update/delete). For both, the current state of a key is its newest
event by (event time, ingest time, event id), and the order of steps is
*rank first, then drop deletes*: filtering deletes first would let an older
event resurrect a deleted key. A late event with an old event time simply
loses the ranking, whenever it arrives, so the state does not depend on
arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import money_sum
from basketry.functions.times import parse_iso_utc
from basketry.operators.keys import latest_per_key



def newest_first() -> list:
    """Ordering that puts a key's newest event first."""
    return [F.col("event_ts").desc(), F.col("ingest_ts").desc(), F.col("event_id").desc()]


FLAT_EVENT_COLUMNS = ["event_id", "order_id", "user_id", "op", "status", "amount", "city",
                      "event_ts", "ingest_ts", "batch_no"]
FLAT_STATE_COLUMNS = ["order_id", "user_id", "op", "status", "amount", "city", "event_id",
                      "event_ts", "ingest_ts"]
ENVELOPE_STATE_COLUMNS = ["order_id", "user_id", "status", "payment_method", "op", "event_id",
                          "event_ts", "ingest_ts"]


def parse_event_times(events: DataFrame) -> DataFrame:
    """ISO text times (``Z`` or ``+00:00``) to UTC timestamps."""
    return (events.withColumn("event_ts", parse_iso_utc("event_ts"))
                  .withColumn("ingest_ts", parse_iso_utc("ingest_ts")))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the earliest-ingested copy (copies share their payload)."""
    return latest_per_key(events, ["event_id"], [F.col("ingest_ts").asc()])


def newest_per_key(events: DataFrame, key: str) -> DataFrame:
    """Each key's newest event by (event time, ingest time, event id)."""
    return latest_per_key(events, [key], newest_first())


def current_orders(changes: DataFrame) -> DataFrame:
    """Live orders from flat change events: newest event per order unless it is a delete."""
    events = dedup_events(parse_event_times(changes))
    return newest_per_key(events, "order_id").where(F.col("op") != "d").select(*FLAT_STATE_COLUMNS)


def history_periods(events: DataFrame, values: tuple[str, ...] = ("status", "amount", "city")) -> DataFrame:
    """From when to when each order had which values, by its deduplicated events.

    Of events at the same time only the last counts. Adjoining periods with
    equal values are one; a delete ends a period and has none of its own.
    ``valid_to`` is null while the period still holds. Both windows share one
    shuffle and sort by order.
    """
    by_time = Window.partitionBy("order_id").orderBy("event_ts", "ingest_ts", "event_id")
    counting = events.withColumn("valid_to", F.lead("event_ts").over(by_time)).where(
        F.col("valid_to").isNull() | (F.col("valid_to") != F.col("event_ts")))
    same = F.lag("op").over(by_time) != "d"
    for value in values:
        same &= F.lag(value).over(by_time).eqNullSafe(F.col(value))
    opens = ~F.coalesce(same, F.lit(False)) | (F.col("op") == "d")
    numbered = counting.withColumn("_opens", opens).withColumn("_period", F.count_if("_opens").over(by_time))
    periods = numbered.where("op != 'd'").groupBy("order_id", "_period").agg(
        *[F.first(v).alias(v) for v in values], F.min("event_ts").alias("valid_from"),
        F.max_by("valid_to", "event_ts").alias("valid_to"))
    return periods.select("order_id", *values, "valid_from", "valid_to")


def envelope_events(envelopes: DataFrame) -> DataFrame:
    """Deduplicated envelopes flattened to their image (after, or before for deletes)."""
    events = dedup_events(parse_event_times(envelopes))
    image = F.coalesce(F.col("after"), F.col("before"))
    return events.select("event_id", "entity_id", "op", "event_ts", "ingest_ts", "batch_no",
                         F.col("after.status").alias("after_status"),
                         image.getField("order_id").alias("order_id"),
                         image.getField("user_id").alias("user_id"),
                         image.getField("status").alias("status"),
                         image.getField("payment_method").alias("payment_method"))


def envelope_state_with_tombstones(events: DataFrame) -> DataFrame:
    """Newest flattened envelope per entity, deletes kept as tombstones."""
    return newest_per_key(events, "entity_id")


def envelope_state(envelopes: DataFrame) -> DataFrame:
    """Live orders from change envelopes."""
    state = envelope_state_with_tombstones(envelope_events(envelopes))
    return state.where(F.col("op") != "delete").select(*ENVELOPE_STATE_COLUMNS)


def state_city_status(state: DataFrame) -> DataFrame:
    """Current orders and their exact amount per city and status."""
    return (state.groupBy("city", "status")
                 .agg(F.count(F.lit(1)).alias("orders_cnt"), money_sum("amount").alias("amount_sum")))


def event_windows(events: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Non-delete events and their amounts per tumbling event-time window ``[start, end)``."""
    live = events.where(F.col("op") != "d")
    return (live.groupBy(F.window("event_ts", size).alias("w"))
                .agg(F.count(F.lit(1)).alias("events_cnt"), money_sum("amount").alias("amount_sum"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "events_cnt", "amount_sum"))


def state_checks(state: DataFrame, events: DataFrame, rank_key: str, join_key: str,
                 delete_op: str, image_cols: list[str], source: str) -> DataFrame:
    """Check a current-state table against each key's newest event.

    The newest event is found by a maximum, not by the ranking that builds the state.

    * ``late_events_ignored``: live keys whose values differ from the newest event;
    * ``deletes_applied``: keys present although their newest event is a delete;
    * ``one_row_per_key``: surplus rows per key.
    """
    image = F.struct(*dict.fromkeys([join_key, "op", *image_cols]))
    newest = events.groupBy(rank_key).agg(
        F.max_by(image, F.struct("event_ts", "ingest_ts", "event_id")).alias("_newest")).select(
        F.col(f"_newest.{join_key}"), F.col("_newest.op").alias("_newest_op"),
        *[F.col(f"_newest.{c}").alias(f"_n_{c}") for c in image_cols])
    joined = state.join(newest, join_key, "left")
    differs = None
    for c in image_cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_n_{c}"))
        differs = d if differs is None else (differs | d)
    is_delete = F.coalesce(F.col("_newest_op") == delete_op, F.lit(False))
    names = ["late_events_ignored", "deletes_applied", "one_row_per_key"]
    wide = joined.agg(
        F.count_if(~is_delete & differs).cast("bigint").alias(names[0]),
        F.count_if(is_delete).cast("bigint").alias(names[1]),
        (F.count(F.lit(1)) - F.countDistinct(join_key)).cast("bigint").alias(names[2]))
    return (wide.unpivot([], names, "check_name", "violations")
                .select(F.lit(source).alias("source"), "check_name", "violations",
                        (F.col("violations") == 0).alias("passed")))


def overlay_orders(silver: DataFrame, envelopes: DataFrame, state: DataFrame) -> DataFrame:
    """Silver orders with CDC state laid over them.

    Orders named by an envelope take the CDC status, or are marked deleted
    when the CDC state no longer holds them; other orders keep their silver
    status. Envelope orders missing from silver are ignored. Output per
    silver order: ``status_before``, ``status_after`` and ``deleted``.
    """
    touched = envelopes.select(F.col("entity_id").try_cast("bigint").alias("order_id")).distinct() \
                       .withColumn("_touched", F.lit(True))
    live = state.select("order_id", F.col("status").alias("_cdc_status")).withColumn("_live", F.lit(True))
    joined = (silver.select("order_id", F.col("status").alias("status_before"))
                    .join(touched, "order_id", "left")
                    .join(live, "order_id", "left"))
    touched_flag = F.coalesce(F.col("_touched"), F.lit(False))
    live_flag = F.coalesce(F.col("_live"), F.lit(False))
    return joined.select(
        "order_id", "status_before",
        F.when(touched_flag & live_flag, F.col("_cdc_status"))
         .when(touched_flag, F.lit(None).cast("string"))
         .otherwise(F.col("status_before")).alias("status_after"),
        (touched_flag & ~live_flag).alias("deleted"))
