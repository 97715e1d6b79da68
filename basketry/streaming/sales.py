"""Upkeep of the daily sales mart from the stream of order changes.

Sales are kept per order (lines, revenue, whether the order counts) in a table
partitioned by order date. A batch of events changes the mart only through
orders that start or stop to count as sales; their dates are rewritten, all
other dates keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.money import exact_sum, money, money_ratio
from basketry.operators.cleaning import NON_SALE_STATUSES
from basketry.sources import catalog
from basketry.sources.versions import VersionedTable
from basketry.streaming.changes import Publish


def counts_as_sale(status: Column) -> Column:
    """Whether an order of this status has revenue; one without a status has."""
    return F.coalesce(~status.isin(*NON_SALE_STATUSES), F.lit(True))


def order_sales(fact: DataFrame) -> DataFrame:
    """One row per order of the line fact: date, lines, exact net revenue and whether it counts as a sale."""
    return fact.groupBy("order_id", "order_date").agg(
        F.count(F.lit(1)).alias("items_cnt"), exact_sum("net_revenue").alias("revenue"),
        F.bool_and(counts_as_sale(F.col("status"))).alias("is_sale"))


def daily_sales(orders: DataFrame) -> DataFrame:
    """The daily sales mart from rows per order."""
    revenue, items = F.sum("revenue"), F.sum("items_cnt")
    return orders.where("is_sale").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders_cnt"), items.alias("items_cnt"),
        money(revenue).alias("revenue"), money_ratio(revenue, items).alias("avg_item_revenue"))


def refresh_daily_sales(spark: SparkSession, orders: str, mart: str) -> Publish:
    """Update the tables ``orders`` (rows of :func:`order_sales`) and ``mart`` after each batch.

    The mart is written first: a replay after a failure then still finds the
    orders that changed.
    """

    def publish(batch_id: int, state: VersionedTable, newest: DataFrame) -> None:
        sale = (F.col("op") != "delete") & counts_as_sale(F.col("status"))
        now = newest.select(F.col("entity_id").try_cast("bigint").alias("order_id"), sale.alias("_now"))
        stored = spark.table(orders)
        changed = stored.join(now, "order_id").where("is_sale != _now").select("order_id", "order_date", "_now").persist()
        try:
            dates = [r[0] for r in changed.select("order_date").distinct().collect()]
            if not dates:
                return
            rows = stored.where(F.col("order_date").isin(dates)).join(changed.drop("order_date"), "order_id", "left")
            rows = rows.withColumn("is_sale", F.coalesce("_now", "is_sale")).drop("_now").persist()
            try:
                catalog.replace_dates(daily_sales(rows), mart, "order_date", dates)
                catalog.replace_dates(rows, orders, "order_date", dates)
            finally:
                rows.unpersist()
        finally:
            changed.unpersist()

    return publish
