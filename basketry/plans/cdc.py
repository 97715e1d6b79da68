"""Batch change-data-capture jobs and the marts that lay CDC state over silver orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.money import EXACT_TYPE, exact_sum, money
from basketry.operators import cdc
from basketry.plans.layers import SHOP_LAYERS_SQL, ShopLayers
from basketry.session import run_dir

# DuckDB rendering of the CDC layers over the raw change tables.
CDC_LAYERS_SQL = """
, changes AS (
  SELECT event_id, order_id, user_id, op, status, amount, city,
         timezone('UTC', CAST(event_ts AS TIMESTAMPTZ)) AS event_ts,
         timezone('UTC', CAST(ingest_ts AS TIMESTAMPTZ)) AS ingest_ts, batch_no
  FROM order_changes
),
dedup_changes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM changes) AS c
  WHERE rn = 1
),
current_orders AS (
  SELECT order_id, user_id, op, status, amount, city, event_id, event_ts, ingest_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY event_ts DESC, ingest_ts DESC, event_id DESC) AS rn
    FROM dedup_changes) AS r
  WHERE rn = 1 AND op <> 'd'
),
envelope_events AS (
  SELECT event_id, entity_id, op, event_ts, ingest_ts, after.status AS after_status,
         coalesce(after, before).order_id AS order_id, coalesce(after, before).user_id AS user_id,
         coalesce(after, before).status AS status,
         coalesce(after, before).payment_method AS payment_method
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn
        FROM (SELECT * REPLACE (timezone('UTC', CAST(event_ts AS TIMESTAMPTZ)) AS event_ts,
                                timezone('UTC', CAST(ingest_ts AS TIMESTAMPTZ)) AS ingest_ts)
              FROM order_envelopes) AS p) AS d
  WHERE rn = 1
),
envelope_state AS (
  SELECT order_id, user_id, status, payment_method, op, event_id, event_ts, ingest_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id
                                 ORDER BY event_ts DESC, ingest_ts DESC, event_id DESC) AS rn
    FROM envelope_events) AS r
  WHERE rn = 1 AND op <> 'delete'
),
overlay AS (
  SELECT s.order_id, s.status AS status_before,
         CASE WHEN t.order_id IS NULL THEN s.status ELSE e.status END AS status_after,
         (t.order_id IS NOT NULL AND e.order_id IS NULL) AS deleted
  FROM silver_shop_orders AS s
  LEFT JOIN (SELECT DISTINCT TRY_CAST(entity_id AS BIGINT) AS order_id FROM order_envelopes) AS t
    ON t.order_id = s.order_id
  LEFT JOIN envelope_state AS e ON e.order_id = s.order_id
)
"""


def with_cdc_layers(select_sql: str) -> str:
    return SHOP_LAYERS_SQL + CDC_LAYERS_SQL + select_sql


def cdc_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Change events without redeliveries: one row per event id, earliest ingest kept."""
    changes = ShopLayers(spark, root).raw("order_changes")
    return cdc.dedup_events(cdc.parse_event_times(changes)).select(*cdc.FLAT_EVENT_COLUMNS)


CDC_DEDUP_EVENTS_SQL = with_cdc_layers("SELECT * FROM dedup_changes")


def cdc_current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every live order from flat change events, written as a silver table."""
    state = cdc.current_orders(ShopLayers(spark, root).raw("order_changes"))
    path = f"{run_dir(spark, 'cdc_current_orders')}/orders_current"
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CDC_CURRENT_ORDERS_SQL = with_cdc_layers("SELECT * FROM current_orders")


def cdc_state_city_status(spark: SparkSession, root: str) -> DataFrame:
    """Current orders and amounts per city and status."""
    return cdc.state_city_status(cdc.current_orders(ShopLayers(spark, root).raw("order_changes")))


CDC_STATE_CITY_STATUS_SQL = with_cdc_layers("""
SELECT city, status, count(*) AS orders_cnt,
       CAST(round(sum(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS amount_sum
FROM current_orders GROUP BY city, status""")


def cdc_event_windows(spark: SparkSession, root: str) -> DataFrame:
    """Non-delete change events per ten-minute event-time window (copies count)."""
    changes = cdc.parse_event_times(ShopLayers(spark, root).raw("order_changes"))
    return cdc.event_windows(changes, "10 minutes")


CDC_EVENT_WINDOWS_SQL = with_cdc_layers("""
SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_ts) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS events_cnt,
       CAST(round(sum(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS amount_sum
FROM changes WHERE op <> 'd' GROUP BY 1, 2""")


def cdc_envelope_state(spark: SparkSession, root: str) -> DataFrame:
    """Current order state from before/after change envelopes."""
    return cdc.envelope_state(ShopLayers(spark, root).raw("order_envelopes"))


CDC_ENVELOPE_STATE_SQL = with_cdc_layers("SELECT * FROM envelope_state")


def cdc_state_check(spark: SparkSession, root: str) -> DataFrame:
    """Both CDC states checked against each key's newest event."""
    layers = ShopLayers(spark, root)
    flat_events = cdc.dedup_events(cdc.parse_event_times(layers.raw("order_changes")))
    flat = cdc.state_checks(cdc.current_orders(layers.raw("order_changes")), flat_events,
                            "order_id", "order_id", "d",
                            ["user_id", "status", "amount", "city", "event_id"], "flat")
    env_events = cdc.envelope_events(layers.raw("order_envelopes"))
    env = cdc.state_checks(cdc.envelope_state(layers.raw("order_envelopes")), env_events,
                           "entity_id", "order_id", "delete",
                           ["user_id", "status", "payment_method", "event_id"], "envelope")
    return flat.unionByName(env)


def _overlay(layers: ShopLayers) -> DataFrame:
    envelopes = layers.raw("order_envelopes")
    return cdc.overlay_orders(layers.silver_orders, envelopes, cdc.envelope_state(envelopes))


def mart_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders per current status after laying CDC state over silver orders."""
    overlay = _overlay(ShopLayers(spark, root))
    return (overlay.where(~F.col("deleted"))
                   .groupBy(F.col("status_after").alias("status"))
                   .agg(F.count(F.lit(1)).alias("orders_cnt")))


MART_DELIVERY_STATUS_SQL = with_cdc_layers("""
SELECT status_after AS status, count(*) AS orders_cnt FROM overlay WHERE NOT deleted GROUP BY 1""")


def _dense_rank_desc(col: str) -> F.Column:
    return F.dense_rank().over(Window.orderBy(F.col(col).desc())).cast("int")


def mart_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category revenue and rank before and after removing CDC-deleted orders.

    Ranks run over the per-category mart, one row per category.
    """
    layers = ShopLayers(spark, root)
    deleted = _overlay(layers).where(F.col("deleted")).select("order_id")
    before = layers.sales.groupBy("category").agg(exact_sum("gross_revenue").alias("_before"))
    after = (layers.sales.join(deleted, "order_id", "left_anti")
                   .groupBy("category").agg(exact_sum("gross_revenue").alias("_after")))
    zero = F.lit(0).cast(EXACT_TYPE)
    both = before.join(after, "category", "left").withColumn("_after", F.coalesce("_after", zero))
    return both.select("category", money("_before").alias("revenue_before"),
                       _dense_rank_desc("_before").alias("rank_before"),
                       money("_after").alias("revenue_after"),
                       _dense_rank_desc("_after").alias("rank_after"))


MART_TOP_CATEGORIES_SQL = with_cdc_layers("""
, b AS (SELECT category, sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r FROM sales GROUP BY category),
a AS (SELECT category, sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r FROM sales
      WHERE order_id NOT IN (SELECT order_id FROM overlay WHERE deleted) GROUP BY category),
j AS (SELECT b.category, b.r AS rb, coalesce(a.r, 0) AS ra FROM b LEFT JOIN a USING (category))
SELECT category, CAST(round(rb, 2) AS DOUBLE) AS revenue_before,
       CAST(dense_rank() OVER (ORDER BY rb DESC) AS INTEGER) AS rank_before,
       CAST(round(ra, 2) AS DOUBLE) AS revenue_after,
       CAST(dense_rank() OVER (ORDER BY ra DESC) AS INTEGER) AS rank_after
FROM j""")


def mart_cdc_impact(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per status before and after applying CDC state."""
    layers = ShopLayers(spark, root)
    revenue = layers.fact.groupBy("order_id").agg(exact_sum("gross_revenue").alias("_rev"))
    zero = F.lit(0).cast(EXACT_TYPE)
    per_order = (_overlay(layers).join(revenue, "order_id", "left")
                                 .withColumn("_rev", F.coalesce("_rev", zero)))
    before = (per_order.groupBy(F.col("status_before").alias("status"))
                       .agg(F.count(F.lit(1)).alias("orders_before"), F.sum("_rev").alias("_rb")))
    after = (per_order.where(~F.col("deleted"))
                      .groupBy(F.col("status_after").alias("status"))
                      .agg(F.count(F.lit(1)).alias("orders_after"), F.sum("_rev").alias("_ra")))
    both = before.join(after, "status", "full")
    ob = F.coalesce("orders_before", F.lit(0)).cast("bigint")
    oa = F.coalesce("orders_after", F.lit(0)).cast("bigint")
    rb = F.coalesce("_rb", zero)
    ra = F.coalesce("_ra", zero)
    return both.select("status", ob.alias("orders_before"), oa.alias("orders_after"),
                       (oa - ob).alias("orders_diff"), money(rb).alias("revenue_before"),
                       money(ra).alias("revenue_after"), money(ra - rb).alias("revenue_diff"))


MART_CDC_IMPACT_SQL = with_cdc_layers("""
, rev AS (SELECT order_id, sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r
          FROM fact_order_lines GROUP BY order_id),
po AS (SELECT o.*, coalesce(rev.r, 0) AS r FROM overlay AS o LEFT JOIN rev USING (order_id)),
b AS (SELECT status_before AS status, count(*) AS n, sum(r) AS r FROM po GROUP BY 1),
a AS (SELECT status_after AS status, count(*) AS n, sum(r) AS r FROM po WHERE NOT deleted GROUP BY 1)
SELECT coalesce(b.status, a.status) AS status,
       CAST(coalesce(b.n, 0) AS BIGINT) AS orders_before, CAST(coalesce(a.n, 0) AS BIGINT) AS orders_after,
       CAST(coalesce(a.n, 0) - coalesce(b.n, 0) AS BIGINT) AS orders_diff,
       CAST(round(coalesce(b.r, 0), 2) AS DOUBLE) AS revenue_before,
       CAST(round(coalesce(a.r, 0), 2) AS DOUBLE) AS revenue_after,
       CAST(round(coalesce(a.r, 0) - coalesce(b.r, 0), 2) AS DOUBLE) AS revenue_diff
FROM b FULL OUTER JOIN a ON a.status IS NOT DISTINCT FROM b.status""")


FUNNEL_STAGES = ("created", "paid", "shipped", "delivered")


def mart_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many orders ever reached each status stage, with step conversion.

    Counts are distinct orders per after-image status; the four stages form
    a fixed four-row table, so the step conversion runs over four rows.
    """
    events = cdc.envelope_events(ShopLayers(spark, root).raw("order_envelopes"))
    reached = (events.where(F.col("after_status").isin(*FUNNEL_STAGES))
                     .groupBy(F.col("after_status").alias("stage"))
                     .agg(F.countDistinct("entity_id").alias("orders_cnt")))
    stages = spark.createDataFrame([(i + 1, s) for i, s in enumerate(FUNNEL_STAGES)],
                                   "stage_no INT, stage STRING")
    funnel = (stages.join(F.broadcast(reached), "stage", "left")
                    .withColumn("orders_cnt", F.coalesce("orders_cnt", F.lit(0)).cast("bigint")))
    prev = F.lag("orders_cnt").over(Window.orderBy("stage_no"))
    return funnel.select("stage_no", "stage", "orders_cnt",
                         F.try_divide(F.col("orders_cnt").cast("double"), prev.cast("double"))
                          .alias("conversion"))


MART_STATUS_FUNNEL_SQL = with_cdc_layers("""
, stages AS (SELECT * FROM (VALUES (1, 'created'), (2, 'paid'), (3, 'shipped'), (4, 'delivered'))
             AS v(stage_no, stage)),
r AS (SELECT after_status AS stage, count(DISTINCT entity_id) AS n FROM envelope_events GROUP BY 1),
f AS (SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(coalesce(n, 0) AS BIGINT) AS orders_cnt
      FROM stages LEFT JOIN r USING (stage))
SELECT stage_no, stage, orders_cnt,
       CASE WHEN lag(orders_cnt) OVER (ORDER BY stage_no) = 0 THEN NULL
            ELSE orders_cnt * 1.0 / lag(orders_cnt) OVER (ORDER BY stage_no) END AS conversion
FROM f""")


STREAM_STATE_TO_GOLD_SQL = with_cdc_layers("SELECT status, count(*) AS orders_cnt FROM envelope_state GROUP BY status")


def order_history_periods(spark: SparkSession, root: str) -> DataFrame:
    """Which status, amount and city each order had from when to when; written as a silver table."""
    events = cdc.dedup_events(cdc.parse_event_times(ShopLayers(spark, root).raw("order_changes")))
    path = f"{run_dir(spark, 'order_history')}/silver/order_history"
    cdc.history_periods(events).write.parquet(path)
    return spark.read.parquet(path)


ORDER_HISTORY_PERIODS_SQL = """
WITH events AS (
  SELECT order_id, op, status, amount, city, CAST(event_ts AS TIMESTAMPTZ) AS event_at
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS copy FROM order_changes)
  WHERE copy = 1
  QUALIFY row_number() OVER (PARTITION BY order_id, event_at ORDER BY CAST(ingest_ts AS TIMESTAMPTZ) DESC, event_id DESC) = 1
),
marked AS (
  SELECT *, CASE WHEN op <> 'd' AND lag(op) OVER w <> 'd' AND lag(status) OVER w IS NOT DISTINCT FROM status
                  AND lag(amount) OVER w IS NOT DISTINCT FROM amount AND lag(city) OVER w IS NOT DISTINCT FROM city
                 THEN 0 ELSE 1 END AS opens
  FROM events WINDOW w AS (PARTITION BY order_id ORDER BY event_at)
),
changes AS (
  SELECT *, lead(event_at) OVER (PARTITION BY order_id ORDER BY event_at) AS valid_to FROM marked WHERE opens = 1
)
SELECT order_id, status, amount, city, timezone('UTC', event_at) AS valid_from, timezone('UTC', valid_to) AS valid_to
FROM changes WHERE op <> 'd'"""
