"""Table jobs: silver publication, snapshots and time travel, upserts, merges,
appends, diffs, partitioned layouts, compaction, storage statistics and the
CSV enrichment load."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.money import money_sum
from basketry.operators import cdc, cleaning, quality
from basketry.operators import tables as V
from basketry.plans.layers import ShopLayers, with_layers
from basketry.schemas import SHOP_ORDERS, SILVER_ORDER_COLUMNS
from basketry.session import run_dir
from basketry.sources import catalog, files
from basketry.sources.versions import VersionedTable

log = logging.getLogger(__name__)

# Cut-off between the base export and the late updates of the snapshot jobs.
SNAPSHOT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
APPEND_CUTOFF = dt.date(2026, 4, 1)
# The day the sales channel column was added to the order export.
CHANNEL_ADDED = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)

LINE_COLUMNS = ["line_id", "order_id", "product_id", "quantity", "discount_pct"]


def _staged(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def silver_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean order export into one current row per order whose user is known.

    Written as Parquet; unique ``order_id`` is audited on the written table
    before it is handed out.
    """
    layers = ShopLayers(spark, root)
    silver = _staged(layers.silver_orders, f"{run_dir(spark, 'silver')}/shop_orders")
    quality.gate(quality.table_checks(silver, "silver_shop_orders",
                                      {"unique_order_id": quality.surplus_rows(["order_id"])}))
    return silver


SILVER_SHOP_ORDERS_SQL = with_layers("SELECT * FROM silver_shop_orders")


def silver_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean order lines, written as Parquet."""
    layers = ShopLayers(spark, root)
    base = run_dir(spark, "silver")
    orders = _staged(layers.silver_orders, f"{base}/shop_orders")
    lines = cleaning.silver_lines(layers.raw("order_lines"), layers.raw("products"), orders)
    return _staged(lines, f"{base}/order_lines")


SILVER_ORDER_LINES_SQL = with_layers("SELECT * FROM silver_order_lines")


def _silver_before(layers: ShopLayers, cutoff: dt.datetime) -> DataFrame:
    early = layers.raw("shop_orders").where(F.col("updated_at") < F.lit(cutoff))
    return cleaning.silver_orders(early, layers.raw("shoppers"))


def _upserted_silver(layers: ShopLayers, cutoff: dt.datetime) -> DataFrame:
    """Silver orders as an upsert of the late rows into the early rows' newest versions."""
    raw = layers.raw("shop_orders").where(F.col("user_id").isNotNull())
    base = cleaning.newest_orders(raw.where(F.col("updated_at") < F.lit(cutoff)))
    updates = raw.where(F.col("updated_at") >= F.lit(cutoff))
    merged = V.upsert_latest(base, updates, ["order_id"], "updated_at")
    known = merged.join(layers.raw("shoppers").select("user_id"), "user_id", "left_semi")
    return known.withColumn("order_date", F.to_date("order_ts")).select(*SILVER_ORDER_COLUMNS)


def publish_order_snapshots(spark: SparkSession, root: str) -> str:
    """Version 0: silver of the rows before the cut-off; version 1: the upsert of the rest."""
    layers = ShopLayers(spark, root)
    table = f"{run_dir(spark, 'snapshots')}/orders"
    V.publish_snapshot(_silver_before(layers, SNAPSHOT_CUTOFF), table, "CREATE",
                       "silver orders updated before the cut-off")
    V.publish_snapshot(_upserted_silver(layers, SNAPSHOT_CUTOFF), table, "MERGE",
                       "late updates upserted, newest updated_at wins")
    return table


def orders_snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """History of the published order snapshots, one row per version."""
    return V.read_history(spark, publish_order_snapshots(spark, root))


def orders_snapshot_read(spark: SparkSession, root: str, version: int | None = 0) -> DataFrame:
    """Time travel: one version of the order snapshots (the newest when ``version`` is None)."""
    table = publish_order_snapshots(spark, root)
    return V.read_snapshot(spark, table, version)


ORDERS_SNAPSHOT_READ_SQL = """
SELECT order_id, user_id, timezone('UTC', order_ts) AS order_ts,
       CAST(timezone('UTC', order_ts) AS DATE) AS order_date, status, payment_method, channel, city,
       amount, discount, timezone('UTC', updated_at) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
      FROM shop_orders
      WHERE user_id IS NOT NULL AND updated_at < TIMESTAMPTZ '2026-04-01 00:00:00+00') AS newest
WHERE rn = 1 AND user_id IN (SELECT user_id FROM shoppers)"""


def order_status_diff(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status differs between snapshot versions 0 and 1."""
    table = publish_order_snapshots(spark, root)
    return V.snapshot_diff(V.read_snapshot(spark, table, 0), V.read_snapshot(spark, table, 1),
                           "order_id", "status")


def orders_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Late order updates upserted into the base table, published as version 1."""
    layers = ShopLayers(spark, root)
    raw = layers.raw("shop_orders").where(F.col("user_id").isNotNull())
    cutoff = F.lit(SNAPSHOT_CUTOFF)
    base = cleaning.newest_orders(raw.where(F.col("updated_at") < cutoff))
    table = f"{run_dir(spark, 'upsert')}/orders"
    V.publish_snapshot(base, table, "CREATE", "base orders")
    stored_base = V.read_snapshot(spark, table, 0)
    merged = V.upsert_latest(stored_base, raw.where(F.col("updated_at") >= cutoff),
                             ["order_id"], "updated_at")
    V.publish_snapshot(merged, table, "UPSERT", "late updates, newest updated_at wins")
    return V.read_snapshot(spark, table, 1).select(*SHOP_ORDERS.fieldNames())


ORDERS_UPSERT_LATEST_SQL = """
SELECT order_id, user_id, timezone('UTC', order_ts) AS order_ts, status, payment_method, channel,
       city, amount, discount, timezone('UTC', updated_at) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
      FROM shop_orders WHERE user_id IS NOT NULL) AS r
WHERE rn = 1"""

MERGE_COLUMNS = ["order_id", "user_id", "status", "amount", "city"]


def order_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """CDC current order images merged into silver orders; the source wins."""
    layers = ShopLayers(spark, root)
    table = f"{run_dir(spark, 'merge')}/orders"
    V.publish_snapshot(layers.silver_orders.select(*MERGE_COLUMNS), table, "CREATE", "silver orders")
    target = V.read_snapshot(spark, table, 0)
    source = cdc.current_orders(layers.raw("order_changes")).select(*MERGE_COLUMNS)
    V.publish_snapshot(V.merge_upsert(target, source, ["order_id"]), table, "MERGE",
                       "change feed current images")
    return V.read_snapshot(spark, table, 1)


def append_orders(spark: SparkSession, root: str) -> VersionedTable:
    """A catalog table of silver orders: those before the cut-off as version 0, the rest appended as version 1."""
    silver = ShopLayers(spark, root).silver_orders
    catalog.ensure_namespace(spark, "shop")
    table = VersionedTable.create(spark, f"shop.orders_{uuid.uuid4().hex[:12]}", silver.schema)
    early = F.col("order_date") < F.lit(APPEND_CUTOFF)
    table.append(silver.where(early), "CREATE")
    table.append(silver.where(~early))
    return table


def orders_table_append(spark: SparkSession, root: str) -> DataFrame:
    """A catalog table of silver orders built by one create and one append, with two versions."""
    return append_orders(spark, root).read()


def orders_append_rollback(spark: SparkSession, root: str) -> DataFrame:
    """All versions of the orders table after an append was undone by restoring version 0."""
    table = append_orders(spark, root)
    table.restore(0)
    versions = [table.read(v).select(F.lit(v).alias("version"), *SILVER_ORDER_COLUMNS) for v in range(3)]
    return versions[0].unionByName(versions[1]).unionByName(versions[2])


ORDERS_APPEND_ROLLBACK_SQL = with_layers("""
SELECT v.version, s.* FROM silver_shop_orders AS s
JOIN (VALUES (0), (1), (2)) AS v(version) ON v.version = 1 OR s.order_date < DATE '2026-04-01'""")


def order_file_compaction(spark: SparkSession, root: str, small_files: int = 48,
                          max_files: int = 4) -> DataFrame:
    """Order lines written as many small files, then rewritten into at most ``max_files``."""
    base = run_dir(spark, "compaction")
    src, dst = f"{base}/small", f"{base}/compacted"
    ShopLayers(spark, root).raw("order_lines").repartition(small_files).write.mode("overwrite").parquet(src)
    return files.compact(spark, src, dst, max_files).select(*LINE_COLUMNS)


def storage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, partitions and rows of silver orders as CSV and as date-partitioned Parquet."""
    silver = ShopLayers(spark, root).silver_orders
    base = run_dir(spark, "storage")
    csv_path, pq_path = f"{base}/orders_csv", f"{base}/orders_parquet"
    files.write_csv(silver, csv_path)
    files.partitioned_write(silver, pq_path, ["order_date"])
    csv_schema = silver.schema
    return (files.storage_profile(spark, csv_path, "csv", "orders_csv", schema=csv_schema,
                                  options=files.CSV_FORMAT)
                 .unionByName(files.storage_profile(spark, pq_path, "parquet", "orders_parquet",
                                                    partition_key="order_date")))


def write_partitioned_orders(spark: SparkSession, root: str) -> str:
    path = f"{run_dir(spark, 'partitioned')}/orders_by_date"
    files.partitioned_write(ShopLayers(spark, root).silver_orders, path, ["order_date"])
    return path


def partitioned_orders_write(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders written one folder per order date, read back by partition discovery."""
    back = spark.read.parquet(write_partitioned_orders(spark, root))
    return back.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"),
                                          money_sum("amount").alias("amount_sum"))


PARTITIONED_ORDERS_WRITE_SQL = with_layers("""
SELECT order_date, count(*) AS rows,
       CAST(round(sum(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS amount_sum
FROM silver_shop_orders GROUP BY order_date""")

SCAN_DAY = dt.date(2026, 3, 15)


def one_day_orders(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """Orders and amount per status of one day of a date-partitioned dataset.

    The day filter is on the partition column, so only that folder is
    listed and read; only ``status`` and ``amount`` are decoded.
    """
    day_rows = spark.read.parquet(path).where(F.col("order_date") == F.lit(day)).select("status", "amount")
    return day_rows.groupBy("status").agg(F.count(F.lit(1)).alias("orders_cnt"),
                                          money_sum("amount").alias("amount_sum"))


def one_day_orders_scan(spark: SparkSession, root: str, day: dt.date = SCAN_DAY) -> DataFrame:
    """One day of the date-partitioned orders, aggregated per status."""
    return one_day_orders(spark, write_partitioned_orders(spark, root), day)


ONE_DAY_ORDERS_SCAN_SQL = with_layers(f"""
SELECT status, count(*) AS orders_cnt,
       CAST(round(sum(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS amount_sum
FROM silver_shop_orders WHERE order_date = DATE '{SCAN_DAY.isoformat()}' GROUP BY status""")


def orders_schema_union(spark: SparkSession, root: str) -> DataFrame:
    """Order files from before and after the channel column existed, read with merged schemas."""
    silver = ShopLayers(spark, root).silver_orders
    path = f"{run_dir(spark, 'schema_union')}/orders"
    old = silver.where(F.col("order_ts") < F.lit(CHANNEL_ADDED)).drop("channel")
    new = silver.where(F.col("order_ts") >= F.lit(CHANNEL_ADDED))
    old.write.mode("overwrite").parquet(f"{path}/batch=old")
    new.write.mode("overwrite").parquet(f"{path}/batch=new")
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    return merged.select("order_id", "status", "channel", F.col("batch").cast("string").alias("batch"))


ORDERS_SCHEMA_UNION_SQL = with_layers("""
SELECT order_id, status,
       CASE WHEN order_ts < TIMESTAMP '2026-02-15 00:00:00' THEN NULL ELSE channel END AS channel,
       CASE WHEN order_ts < TIMESTAMP '2026-02-15 00:00:00' THEN 'old' ELSE 'new' END AS batch
FROM silver_shop_orders""")


ENRICHED_ORDERS_SCHEMA = "order_id BIGINT, user_id BIGINT, amount DOUBLE, status STRING, " \
                         "created_at TIMESTAMP, name STRING"


def order_enrich_load(spark: SparkSession, root: str) -> DataFrame:
    """Orders with an amount, enriched with the user's name and loaded as headered CSV.

    Rows whose user has no name are kept; their number is counted on the
    written file (a one-column scan) and logged as a warning.
    """
    layers = ShopLayers(spark, root)
    names = layers.users.select("user_id", "name")
    enriched = (layers.raw("shop_orders").where(F.col("amount").isNotNull())
                      .join(names, "user_id", "left")
                      .select("order_id", "user_id", "amount", "status",
                              F.col("order_ts").alias("created_at"), "name"))
    path = f"{run_dir(spark, 'enrich_load')}/out/orders_enriched"
    files.write_csv(enriched, path)
    loaded = files.read_csv(spark, path, schema=ENRICHED_ORDERS_SCHEMA)
    missing = loaded.where(F.col("name").isNull()).count()
    if missing:
        log.warning("%d loaded orders have no user name", missing)
    return loaded


ORDER_ENRICH_LOAD_SQL = with_layers("""
SELECT o.order_id, o.user_id, o.amount, o.status, timezone('UTC', o.order_ts) AS created_at, u.name
FROM shop_orders AS o LEFT JOIN user_dim AS u ON u.user_id = o.user_id
WHERE o.amount IS NOT NULL""")
