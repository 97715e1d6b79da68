"""Gold marts over the line fact and silver orders.

Every mart is a ``DataFrame -> DataFrame`` function. Money is summed exactly
(see :mod:`basketry.functions.money`) and rounded once at the end. Distinct
counts over orders are taken after a first aggregation to order grain where a
mart needs several of them, so Spark runs plain partial aggregations instead
of expanding rows per distinct column.

Ranks over a whole mart (``dense_rank`` without a partition) run on the
aggregated mart, whose size is bounded by its dimension values (brands,
categories, dates), never on fact rows. Top users are cut with a distributed
top-k of distinct revenues first, so only a bounded set is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import EXACT_TYPE, exact, exact_sum, money, money_ratio, money_sum
from basketry.functions.times import iso_weekday, week_start
from basketry.operators.keys import latest_per_key


def with_single_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame, such as a global aggregate, to every row.

    The row is joined by broadcast, so no row of ``df`` moves.
    """
    one = F.lit(1).alias("_one")
    return df.select("*", one).join(F.broadcast(row.select("*", one)), "_one").drop("_one")


def with_grand_total(df: DataFrame, col: str, name: str) -> DataFrame:
    """Attach the column's total over all rows."""
    return with_single_row(df, df.agg(F.sum(col).alias(name)))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


# --- marts of the batch assignment -------------------------------------------------------

def daily_sales(sales: DataFrame) -> DataFrame:
    """Per order date: distinct orders, lines, net revenue and mean net revenue per line."""
    return (sales.groupBy("order_date")
                 .agg(F.countDistinct("order_id").alias("orders_cnt"),
                      F.count(F.lit(1)).alias("items_cnt"),
                      exact_sum("net_revenue").alias("_rev"))
                 .select("order_date", "orders_cnt", "items_cnt", money("_rev").alias("revenue"),
                         money_ratio(F.col("_rev"), F.col("items_cnt")).alias("avg_item_revenue")))


def category_sales(sales: DataFrame) -> DataFrame:
    """Per order date and category: distinct orders, net revenue, units."""
    return (sales.groupBy("order_date", "category")
                 .agg(F.countDistinct("order_id").alias("orders_cnt"),
                      money_sum("net_revenue").alias("revenue"),
                      F.sum("quantity").cast("bigint").alias("items_qty")))


def daily_category(kept: DataFrame) -> DataFrame:
    """Per date and category: distinct orders, units and gross revenue."""
    return (kept.groupBy(F.col("order_date").alias("date"), "category")
                .agg(F.countDistinct("order_id").alias("orders_cnt"),
                     F.sum("quantity").cast("bigint").alias("items_cnt"),
                     money_sum("gross_revenue").alias("revenue")))


def daily_country(kept: DataFrame) -> DataFrame:
    """Per date and user country: orders, buyers, units and gross revenue.

    Lines are first collapsed to order grain (an order has one date, user and
    country), so both distinct counts become plain counts.
    """
    per_order = (kept.groupBy("order_date", "country", "order_id", "user_id")
                     .agg(F.sum("quantity").alias("_units"), exact_sum("gross_revenue").alias("_rev")))
    return (per_order.groupBy(F.col("order_date").alias("date"), "country")
                     .agg(F.count(F.lit(1)).alias("orders_cnt"),
                          F.countDistinct("user_id").alias("buyers_cnt"),
                          F.sum("_units").cast("bigint").alias("items_cnt"),
                          money(F.sum("_rev")).alias("revenue")))


USER_SALES_SQL = """
SELECT user_id,
       max(country) AS country,
       count(DISTINCT order_id) AS orders_cnt,
       CAST(round(sum(CAST(gross_revenue AS DECIMAL(18,6))), 2) AS DOUBLE) AS revenue,
       min(order_ts) AS first_order_ts,
       max(order_ts) AS last_order_ts
FROM kept_orders
GROUP BY user_id
"""


def user_sales(kept: DataFrame) -> DataFrame:
    """Per user: country, orders, gross revenue, first and last order time, in Spark SQL."""
    spark = kept.sparkSession
    kept.createOrReplaceTempView("kept_orders")
    return spark.sql(USER_SALES_SQL)


# --- marts of the course project ---------------------------------------------------------

def country_sales(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("country")
                 .agg(F.countDistinct("order_id").alias("orders_cnt"),
                      money_sum("gross_revenue").alias("revenue")))


def _order_flags(fact: DataFrame, by: str) -> DataFrame:
    """Per (``by``, order): its status flags and its sales revenue."""
    is_sale = ~F.col("status").isin("cancelled", "returned")
    return (fact.groupBy(by, "order_id")
                .agg(F.max((F.col("status") == "cancelled").cast("int")).alias("_cancelled"),
                     F.max((F.col("status") == "returned").cast("int")).alias("_returned"),
                     F.sum(F.when(is_sale, exact("gross_revenue"))).alias("_rev")))


def category_cancellations(fact: DataFrame) -> DataFrame:
    per = _order_flags(fact, "category")
    return (per.groupBy("category")
               .agg(F.count(F.lit(1)).alias("orders_cnt"),
                    F.sum("_cancelled").cast("bigint").alias("cancelled_cnt"),
                    F.sum("_rev").alias("_rev"))
               .select("category", "orders_cnt", "cancelled_cnt",
                       _share(F.col("cancelled_cnt"), F.col("orders_cnt")).alias("cancel_share"),
                       money(F.coalesce(F.col("_rev"), F.lit(0).cast(EXACT_TYPE))).alias("revenue")))


def category_returns(fact: DataFrame) -> DataFrame:
    per = _order_flags(fact, "category")
    return (per.groupBy("category")
               .agg(F.count(F.lit(1)).alias("orders_cnt"),
                    F.sum("_returned").cast("bigint").alias("returned_cnt"))
               .withColumn("return_share", _share(F.col("returned_cnt"), F.col("orders_cnt"))))


def user_sales_loss(raw_orders: DataFrame, silver: DataFrame, sales: DataFrame) -> DataFrame:
    """Per raw user value (null is its own row): raw orders, kept orders, kept revenue."""
    raw = raw_orders.groupBy("user_id").agg(F.countDistinct("order_id").alias("raw_orders"))
    kept = silver.groupBy("user_id").agg(F.count(F.lit(1)).alias("kept_orders"))
    rev = sales.groupBy("user_id").agg(exact_sum("gross_revenue").alias("_rev"))
    return (raw.join(kept, "user_id", "left").join(rev, "user_id", "left")
               .select("user_id", "raw_orders",
                       F.coalesce("kept_orders", F.lit(0)).cast("bigint").alias("kept_orders"),
                       money(F.coalesce(F.col("_rev"), F.lit(0).cast(EXACT_TYPE))).alias("revenue")))


def payment_revenue(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("payment_method").agg(exact_sum("gross_revenue").alias("_rev"))
    return (with_grand_total(per, "_rev", "_total")
            .select("payment_method", money("_rev").alias("revenue"),
                    _share(F.col("_rev"), F.col("_total")).alias("revenue_share")))


def channel_revenue(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("marketing_channel")
                 .agg(F.countDistinct("user_id").alias("buyers_cnt"),
                      exact_sum("gross_revenue").alias("_rev"))
                 .select("marketing_channel", "buyers_cnt", money("_rev").alias("revenue"),
                         money_ratio(F.col("_rev"), F.col("buyers_cnt")).alias("revenue_per_buyer")))


def brand_sales(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("brand")
                 .agg(F.sum("quantity").cast("bigint").alias("units"),
                      money_sum("gross_revenue").alias("revenue")))


def country_avg_check(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("country")
                 .agg(F.countDistinct("order_id").alias("orders_cnt"),
                      exact_sum("gross_revenue").alias("_rev"))
                 .select("country", "orders_cnt",
                         money_ratio(F.col("_rev"), F.col("orders_cnt")).alias("avg_check")))


def weekly_revenue(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(week_start("order_date").alias("week_start"))
                 .agg(F.countDistinct("order_id").alias("orders_cnt"),
                      money_sum("gross_revenue").alias("revenue")))


def top_users(sales: DataFrame, n: int) -> DataFrame:
    """Users whose dense revenue rank is at most ``n`` (ties may give more users).

    The ``n`` highest distinct revenues are found with a distributed top-k;
    ranking those ``n`` values and joining them back by broadcast avoids
    ranking every user in one task.
    """
    per_user = sales.groupBy("user_id").agg(exact_sum("gross_revenue").alias("_rev"))
    top_values = per_user.select("_rev").distinct().orderBy(F.col("_rev").desc()).limit(n)
    ranked_values = top_values.withColumn(
        "user_rank", F.dense_rank().over(Window.orderBy(F.col("_rev").desc())))
    return (per_user.join(F.broadcast(ranked_values), "_rev")
                    .select("user_id", money("_rev").alias("revenue"),
                            F.col("user_rank").cast("int").alias("user_rank")))


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Active products (any row active) with no sales row.

    Sold products are reduced to distinct ids before the anti join, so a
    product on a large share of lines costs one row per task.
    """
    return (products.where(F.col("is_active"))
                    .join(sales.select("product_id").distinct(), "product_id", "left_anti")
                    .select("product_id", "category", "brand"))


def daily_avg_check(sales: DataFrame) -> DataFrame:
    """Average check per date and its change from the nearest earlier date.

    The window runs over the per-date mart, one row per calendar day.
    """
    per_day = (sales.groupBy("order_date")
                    .agg(F.countDistinct("order_id").alias("orders_cnt"),
                         exact_sum("gross_revenue").alias("_rev"))
                    .withColumn("_avg", F.round(F.col("_rev") / F.col("orders_cnt").cast("decimal(20,0)"), 2)))
    prev = F.lag("_avg").over(Window.orderBy("order_date"))
    return per_day.select("order_date", "orders_cnt", F.col("_avg").cast("double").alias("avg_check"),
                          (F.col("_avg") - prev).cast("double").alias("change"))


def daily_cancellations(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("order_date")
                  .agg(F.count(F.lit(1)).alias("orders_cnt"),
                       F.count_if(F.col("status") == "cancelled").alias("cancelled_cnt"))
                  .withColumn("cancel_share", _share(F.col("cancelled_cnt"), F.col("orders_cnt"))))


def order_totals(sales: DataFrame) -> DataFrame:
    """Sales collapsed to order grain with the order's exact gross revenue."""
    return (sales.groupBy("order_id", "user_id", "order_ts", "order_date")
                 .agg(exact_sum("gross_revenue").alias("_rev")))


def first_purchases(sales: DataFrame) -> DataFrame:
    """Per date: users whose first sales order (least time, then id) is on it, and its revenue."""
    firsts = latest_per_key(order_totals(sales), ["user_id"], ["order_ts", "order_id"])
    return (firsts.groupBy("order_date")
                  .agg(F.count(F.lit(1)).alias("users_cnt"), money(F.sum("_rev")).alias("revenue")))


def payment_usage(silver: DataFrame) -> DataFrame:
    per = silver.groupBy("payment_method").agg(F.count(F.lit(1)).alias("orders_cnt"))
    return (with_grand_total(per, "orders_cnt", "_total")
            .select("payment_method", "orders_cnt",
                    _share(F.col("orders_cnt"), F.col("_total")).alias("share")))


def weekday_sales(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(iso_weekday("order_date").alias("iso_weekday"))
                 .agg(F.countDistinct("order_id").alias("orders_cnt"),
                      money_sum("gross_revenue").alias("revenue")))


def large_orders(sales: DataFrame, threshold: float) -> DataFrame:
    return (order_totals(sales)
            .where(F.col("_rev") > F.lit(threshold).cast(EXACT_TYPE))
            .select("order_id", "user_id", "order_date", money("_rev").alias("order_total")))


def brand_category(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("brand", "category").agg(exact_sum("gross_revenue").alias("_rev"))
    rank = F.dense_rank().over(Window.orderBy(F.col("_rev").desc()))
    return per.select("brand", "category", money("_rev").alias("revenue"),
                      rank.cast("int").alias("pair_rank"))


def repeat_purchases(sales: DataFrame) -> DataFrame:
    per_user = sales.groupBy("user_id").agg(F.countDistinct("order_id").alias("_orders"))
    return (per_user.agg(F.count(F.lit(1)).alias("buyers"),
                         F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"))
                    .withColumn("repeat_share", _share(F.col("repeat_buyers"), F.col("buyers"))))


def dimension_lookup(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("country", "category")
                 .agg(F.countDistinct("order_id").alias("orders_cnt"),
                      money_sum("gross_revenue").alias("revenue")))


def daily_category_rank(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("order_date", "category").agg(exact_sum("gross_revenue").alias("_rev"))
    rank = F.dense_rank().over(Window.partitionBy("order_date").orderBy(F.col("_rev").desc()))
    return per.select("order_date", "category", money("_rev").alias("revenue"),
                      rank.cast("int").alias("day_rank"))


def warehouse_rows(sales: DataFrame) -> DataFrame:
    """Flat date-country-category mart with orders, units and gross revenue."""
    return (sales.groupBy("order_date", "country", "category")
                 .agg(F.countDistinct("order_id").alias("orders_cnt"),
                      F.sum("quantity").cast("bigint").alias("units"),
                      money_sum("gross_revenue").alias("revenue")))


def revenue_by(sales: DataFrame, key: str, name: str = "_rev") -> DataFrame:
    """Exact gross revenue per ``key``."""
    return sales.groupBy(key).agg(exact_sum("gross_revenue").alias(name))

