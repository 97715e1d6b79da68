"""Order-level analytics over silver orders: the sales projection and its reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import EXACT_TYPE, exact, exact_sum, money, money_ratio, money_sum

# Size buckets of an order amount: upper bounds (exclusive) and their labels;
# anything else, a missing amount included, is the last label.
AMOUNT_BUCKETS = ((100, "small"), (500, "medium"), (1000, "large"))
TOP_BUCKET = "xlarge"

# Sales channels of the order export, in report column order.
SALES_CHANNELS = ("web", "ios_app", "android_app", "marketplace")


def case_bucket(col: Column, bounds=AMOUNT_BUCKETS, otherwise: str = TOP_BUCKET) -> Column:
    """Label of the first bound the value is below; ``otherwise`` for the rest and null."""
    expr = None
    for bound, label in bounds:
        cond = col < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def size_projection(silver: DataFrame) -> DataFrame:
    """Non-cancelled orders with net amount (exact, rounded) and size bucket."""
    net = money(exact("amount") - exact("discount"))
    return (silver.where(F.col("status") != "cancelled")
                  .select("order_id", "user_id", "city", "channel", "status", "order_date",
                          "amount", "discount", net.alias("net_amount"),
                          case_bucket(F.col("amount")).alias("amount_bucket")))


def city_channel_metrics(proj: DataFrame) -> DataFrame:
    return (proj.groupBy("city", "channel")
                .agg(F.count(F.lit(1)).alias("orders_cnt"),
                     exact_sum("net_amount").alias("_gmv"),
                     F.count("net_amount").alias("_n"))
                .select("city", "channel", "orders_cnt", money("_gmv").alias("gmv"),
                        money_ratio(F.col("_gmv"), F.col("_n")).alias("avg_check")))


def city_channel_pivot(proj: DataFrame, channels: Sequence[str] = SALES_CHANNELS) -> DataFrame:
    """City rows by channel columns of net revenue; 0 where a city has none.

    The channel list is fixed, so Spark pivots without a job to find values.
    """
    grid = (proj.where(F.col("channel").isin(*channels))
                .groupBy("city").pivot("channel", list(channels))
                .agg(exact_sum("net_amount")))
    zero = F.lit(0).cast(EXACT_TYPE)
    return grid.select("city", *[money(F.coalesce(F.col(c), zero)).alias(c) for c in channels])


def city_day_revenue(proj: DataFrame) -> DataFrame:
    """Every order with its city's net revenue on the same day (null city is its own group).

    The per-(city, day) totals are a partial aggregation joined back, so a
    busy city-day is summed on every task instead of buffered in one
    window partition; the totals table is small and broadcast when Spark's
    size estimate allows.
    """
    totals = (proj.groupBy("city", "order_date").agg(exact_sum("net_amount").alias("_rev"))
                  .select(F.col("city").alias("_city"), F.col("order_date").alias("_date"), "_rev"))
    cond = F.col("city").eqNullSafe(F.col("_city")) & (F.col("order_date") == F.col("_date"))
    return (proj.join(totals, cond)
                .select("order_id", "city", "order_date", "net_amount",
                        money("_rev").alias("daily_city_revenue")))


def top_per_group(df: DataFrame, group: str, order: Column, n: int, rank_name: str) -> DataFrame:
    """Rows whose dense rank within the group is at most ``n`` (ties kept).

    Spark applies the rank limit per task before the shuffle, so a large
    group sends at most its top rows across the network.
    """
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn(rank_name, F.dense_rank().over(w)).where(F.col(rank_name) <= n)


def top_orders_per_city(proj: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_per_group(proj, "city", F.col("net_amount").desc_nulls_last(), n, "city_rank")
    return ranked.select("city", "order_id", "order_date", "net_amount",
                         F.col("city_rank").cast("int").alias("city_rank"))


def segment_country_revenue(proj: DataFrame, users: DataFrame) -> DataFrame:
    joined = proj.join(users.select("user_id", "segment", "country"), "user_id")
    return (joined.groupBy("segment", "country")
                  .agg(F.count(F.lit(1)).alias("orders_cnt"), money_sum("net_amount").alias("revenue")))


TOP_CITY_SEGMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY exact_revenue DESC, city ASC NULLS FIRST,
                                        segment ASC NULLS FIRST) AS INT) AS rank,
       city, segment, orders_cnt, CAST(round(exact_revenue, 2) AS DOUBLE) AS revenue
FROM (
  SELECT p.city, u.segment, count(*) AS orders_cnt,
         sum(CAST(p.net_amount AS DECIMAL(18,6))) AS exact_revenue
  FROM order_size_projection AS p
  JOIN user_segments AS u ON u.user_id = p.user_id
  GROUP BY p.city, u.segment
  ORDER BY exact_revenue DESC, city ASC NULLS FIRST, segment ASC NULLS FIRST
  LIMIT {k}
) AS top_groups
"""


def top_city_segments(proj: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (city, segment) groups with most net revenue, asked in Spark SQL.

    The inner ``ORDER BY ... LIMIT`` is a distributed top-k; the row number
    then runs over at most ``k`` rows.
    """
    spark = proj.sparkSession
    proj.createOrReplaceTempView("order_size_projection")
    users.select("user_id", "segment").createOrReplaceTempView("user_segments")
    return spark.sql(TOP_CITY_SEGMENTS_SQL.format(k=int(k)))
