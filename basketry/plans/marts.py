"""Jobs that answer one business question each from the shop's raw tables.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the raw
Parquet tables, and returns the mart as a lazy DataFrame. The ``*_SQL``
constants state the same marts in DuckDB SQL over the raw tables, as an
independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import marts
from basketry.plans.layers import ShopLayers, exact_ratio_sql, with_layers

MONEY = "CAST(round(sum(CAST({c} AS DECIMAL(18,6))), 2) AS DOUBLE)"
GROSS = MONEY.format(c="gross_revenue")


def silver_shop_orders_frame(spark: SparkSession, root: str) -> DataFrame:
    return ShopLayers(spark, root).silver_orders


def fact_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain fact: clean lines with their order, product and user attributes."""
    return ShopLayers(spark, root).fact


FACT_ORDER_LINES_SQL = with_layers("SELECT * FROM fact_order_lines")


def mart_country_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per user country."""
    return marts.country_sales(ShopLayers(spark, root).sales)


MART_COUNTRY_SALES_SQL = with_layers(f"""
SELECT country, count(DISTINCT order_id) AS orders_cnt, {GROSS} AS revenue
FROM sales GROUP BY country""")


def mart_category_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Per category: orders, cancelled orders, their share and sales revenue."""
    return marts.category_cancellations(ShopLayers(spark, root).fact)


MART_CATEGORY_CANCELLATIONS_SQL = with_layers("""
SELECT category, count(DISTINCT order_id) AS orders_cnt,
       count(DISTINCT CASE WHEN status = 'cancelled' THEN order_id END) AS cancelled_cnt,
       count(DISTINCT CASE WHEN status = 'cancelled' THEN order_id END) * 1.0
         / count(DISTINCT order_id) AS cancel_share,
       CAST(round(coalesce(sum(CASE WHEN status NOT IN ('cancelled', 'returned')
                                    THEN CAST(gross_revenue AS DECIMAL(18,6)) END), 0), 2)
            AS DOUBLE) AS revenue
FROM fact_order_lines GROUP BY category""")


def mart_category_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per category: orders, returned orders and return share."""
    return marts.category_returns(ShopLayers(spark, root).fact)


MART_CATEGORY_RETURNS_SQL = with_layers("""
SELECT category, count(DISTINCT order_id) AS orders_cnt,
       count(DISTINCT CASE WHEN status = 'returned' THEN order_id END) AS returned_cnt,
       count(DISTINCT CASE WHEN status = 'returned' THEN order_id END) * 1.0
         / count(DISTINCT order_id) AS return_share
FROM fact_order_lines GROUP BY category""")


def mart_user_sales_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per raw user value: raw orders, orders kept by cleaning and their revenue."""
    layers = ShopLayers(spark, root)
    return marts.user_sales_loss(layers.raw("shop_orders"), layers.silver_orders, layers.sales)


MART_USER_SALES_LOSS_SQL = with_layers("""
, raw AS (SELECT user_id, count(DISTINCT order_id) AS raw_orders FROM shop_orders GROUP BY user_id),
kept AS (SELECT user_id, count(*) AS kept_orders FROM silver_shop_orders GROUP BY user_id),
rev AS (SELECT user_id, sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r FROM sales GROUP BY user_id)
SELECT raw.user_id, raw.raw_orders, CAST(coalesce(kept.kept_orders, 0) AS BIGINT) AS kept_orders,
       CAST(round(coalesce(rev.r, 0), 2) AS DOUBLE) AS revenue
FROM raw LEFT JOIN kept ON raw.user_id = kept.user_id LEFT JOIN rev ON raw.user_id = rev.user_id""")


def mart_payment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and revenue share per payment method."""
    return marts.payment_revenue(ShopLayers(spark, root).sales)


MART_PAYMENT_REVENUE_SQL = with_layers("""
, per AS (SELECT payment_method, sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r
          FROM sales GROUP BY payment_method)
SELECT payment_method, CAST(round(r, 2) AS DOUBLE) AS revenue,
       CAST(r AS DOUBLE) / CAST(sum(r) OVER () AS DOUBLE) AS revenue_share
FROM per""")


def mart_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, revenue and revenue per buyer per acquisition channel."""
    return marts.channel_revenue(ShopLayers(spark, root).sales)


MART_CHANNEL_REVENUE_SQL = with_layers(f"""
SELECT marketing_channel, count(DISTINCT user_id) AS buyers_cnt, {GROSS} AS revenue,
       {exact_ratio_sql("sum(CAST(gross_revenue AS DECIMAL(18,6)))", "count(DISTINCT user_id)")}
         AS revenue_per_buyer
FROM sales GROUP BY marketing_channel""")


def mart_brand_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per brand."""
    return marts.brand_sales(ShopLayers(spark, root).sales)


MART_BRAND_SALES_SQL = with_layers(f"""
SELECT brand, CAST(sum(quantity) AS BIGINT) AS units, {GROSS} AS revenue
FROM sales GROUP BY brand""")


def mart_country_avg_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders and average check per country."""
    return marts.country_avg_check(ShopLayers(spark, root).sales)


MART_COUNTRY_AVG_CHECK_SQL = with_layers(f"""
SELECT country, count(DISTINCT order_id) AS orders_cnt,
       {exact_ratio_sql("sum(CAST(gross_revenue AS DECIMAL(18,6)))", "count(DISTINCT order_id)")}
         AS avg_check
FROM sales GROUP BY country""")


def mart_weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per Monday-started week."""
    return marts.weekly_revenue(ShopLayers(spark, root).sales)


MART_WEEKLY_REVENUE_SQL = with_layers(f"""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       count(DISTINCT order_id) AS orders_cnt, {GROSS} AS revenue
FROM sales GROUP BY 1""")


TOP_USERS_N = 10


def mart_top_users(spark: SparkSession, root: str, n: int = TOP_USERS_N) -> DataFrame:
    """Users ranked by revenue, dense rank at most ``n``."""
    return marts.top_users(ShopLayers(spark, root).sales, n)


MART_TOP_USERS_SQL = with_layers(f"""
, per AS (SELECT user_id, sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r FROM sales GROUP BY user_id),
ranked AS (SELECT user_id, r, dense_rank() OVER (ORDER BY r DESC) AS user_rank FROM per)
SELECT user_id, CAST(round(r, 2) AS DOUBLE) AS revenue, CAST(user_rank AS INTEGER) AS user_rank
FROM ranked WHERE user_rank <= {TOP_USERS_N}""")


def mart_unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products that never sold."""
    layers = ShopLayers(spark, root)
    return marts.unsold_products(layers.products, layers.sales)


MART_UNSOLD_PRODUCTS_SQL = with_layers("""
SELECT product_id, category, brand FROM product_dim
WHERE is_active AND product_id NOT IN (SELECT product_id FROM sales)""")


def mart_daily_avg_check(spark: SparkSession, root: str) -> DataFrame:
    """Average check per day and its change from the previous day."""
    return marts.daily_avg_check(ShopLayers(spark, root).sales)


MART_DAILY_AVG_CHECK_SQL = with_layers(f"""
, per AS (SELECT order_date, count(DISTINCT order_id) AS orders_cnt,
                 CAST({exact_ratio_sql("sum(CAST(gross_revenue AS DECIMAL(18,6)))", "count(DISTINCT order_id)")}
                      AS DECIMAL(18,2)) AS a
          FROM sales GROUP BY order_date)
SELECT order_date, orders_cnt, CAST(a AS DOUBLE) AS avg_check,
       CAST(a - lag(a) OVER (ORDER BY order_date) AS DOUBLE) AS change
FROM per""")


def mart_daily_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Orders, cancellations and cancellation share per day."""
    return marts.daily_cancellations(ShopLayers(spark, root).silver_orders)


MART_DAILY_CANCELLATIONS_SQL = with_layers("""
SELECT order_date, count(*) AS orders_cnt, CAST(count_if(status = 'cancelled') AS BIGINT) AS cancelled_cnt,
       count_if(status = 'cancelled') * 1.0 / count(*) AS cancel_share
FROM silver_shop_orders GROUP BY order_date""")


def mart_first_purchases(spark: SparkSession, root: str) -> DataFrame:
    """First-time buyers and the revenue of their first orders per date."""
    return marts.first_purchases(ShopLayers(spark, root).sales)


MART_FIRST_PURCHASES_SQL = with_layers("""
, per_order AS (SELECT order_id, user_id, order_ts, order_date,
                       sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r
                FROM sales GROUP BY ALL),
firsts AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_ts, order_id) AS rn
           FROM per_order)
SELECT order_date, count(*) AS users_cnt, CAST(round(sum(r), 2) AS DOUBLE) AS revenue
FROM firsts WHERE rn = 1 GROUP BY order_date""")


def mart_payment_usage(spark: SparkSession, root: str) -> DataFrame:
    """Orders and share of orders per payment method."""
    return marts.payment_usage(ShopLayers(spark, root).silver_orders)


MART_PAYMENT_USAGE_SQL = with_layers("""
SELECT payment_method, count(*) AS orders_cnt,
       count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM silver_shop_orders GROUP BY payment_method""")


def mart_weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per ISO weekday."""
    return marts.weekday_sales(ShopLayers(spark, root).sales)


MART_WEEKDAY_SALES_SQL = with_layers(f"""
SELECT CAST(isodow(order_date) AS INTEGER) AS iso_weekday, count(DISTINCT order_id) AS orders_cnt,
       {GROSS} AS revenue
FROM sales GROUP BY 1""")


LARGE_ORDER_THRESHOLD = 1000.0


def mart_large_orders(spark: SparkSession, root: str,
                      threshold: float = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """Sales orders whose gross total exceeds ``threshold``."""
    return marts.large_orders(ShopLayers(spark, root).sales, threshold)


MART_LARGE_ORDERS_SQL = with_layers(f"""
SELECT order_id, user_id, order_date,
       CAST(round(sum(CAST(gross_revenue AS DECIMAL(18,6))), 2) AS DOUBLE) AS order_total
FROM sales GROUP BY order_id, user_id, order_date
HAVING sum(CAST(gross_revenue AS DECIMAL(18,6))) > {LARGE_ORDER_THRESHOLD}""")


def mart_brand_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and rank of each brand-category pair."""
    return marts.brand_category(ShopLayers(spark, root).sales)


MART_BRAND_CATEGORY_SQL = with_layers("""
, per AS (SELECT brand, category, sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r
          FROM sales GROUP BY brand, category)
SELECT brand, category, CAST(round(r, 2) AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (ORDER BY r DESC) AS INTEGER) AS pair_rank
FROM per""")


def mart_repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers who bought more than once."""
    return marts.repeat_purchases(ShopLayers(spark, root).sales)


MART_REPEAT_PURCHASES_SQL = with_layers("""
, per AS (SELECT user_id, count(DISTINCT order_id) AS n FROM sales GROUP BY user_id)
SELECT count(*) AS buyers, CAST(count_if(n >= 2) AS BIGINT) AS repeat_buyers,
       count_if(n >= 2) * 1.0 / count(*) AS repeat_share
FROM per""")


def mart_dimension_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders per country and category."""
    return marts.dimension_lookup(ShopLayers(spark, root).sales)


MART_DIMENSION_LOOKUP_SQL = with_layers(f"""
SELECT country, category, count(DISTINCT order_id) AS orders_cnt, {GROSS} AS revenue
FROM sales GROUP BY country, category""")


def mart_daily_category_rank(spark: SparkSession, root: str) -> DataFrame:
    """Daily category revenue with its rank within the day."""
    return marts.daily_category_rank(ShopLayers(spark, root).sales)


MART_DAILY_CATEGORY_RANK_SQL = with_layers("""
, per AS (SELECT order_date, category, sum(CAST(gross_revenue AS DECIMAL(18,6))) AS r
          FROM sales GROUP BY order_date, category)
SELECT order_date, category, CAST(round(r, 2) AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY order_date ORDER BY r DESC) AS INTEGER) AS day_rank
FROM per""")


DAILY_SALES_SQL = with_layers(f"""
SELECT order_date, count(DISTINCT order_id) AS orders_cnt, count(*) AS items_cnt,
       CAST(round(sum(CAST(net_revenue AS DECIMAL(18,6))), 2) AS DOUBLE) AS revenue,
       {exact_ratio_sql("sum(CAST(net_revenue AS DECIMAL(18,6)))", "count(*)")} AS avg_item_revenue
FROM sales GROUP BY order_date""")

CATEGORY_SALES_SQL = with_layers("""
SELECT order_date, category, count(DISTINCT order_id) AS orders_cnt,
       CAST(round(sum(CAST(net_revenue AS DECIMAL(18,6))), 2) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS items_qty
FROM sales GROUP BY order_date, category""")

DAILY_CATEGORY_SQL = with_layers(f"""
SELECT order_date AS date, category, count(DISTINCT order_id) AS orders_cnt,
       CAST(sum(quantity) AS BIGINT) AS items_cnt, {GROSS} AS revenue
FROM kept_orders GROUP BY order_date, category""")

DAILY_COUNTRY_SQL = with_layers(f"""
SELECT order_date AS date, country, count(DISTINCT order_id) AS orders_cnt,
       count(DISTINCT user_id) AS buyers_cnt, CAST(sum(quantity) AS BIGINT) AS items_cnt,
       {GROSS} AS revenue
FROM kept_orders GROUP BY order_date, country""")

USER_SALES_CHECK_SQL = with_layers(f"""
SELECT user_id, max(country) AS country, count(DISTINCT order_id) AS orders_cnt,
       {GROSS} AS revenue, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM kept_orders GROUP BY user_id""")

WAREHOUSE_EXPORT_SQL = with_layers(f"""
SELECT order_date, country, category, count(DISTINCT order_id) AS orders_cnt,
       CAST(sum(quantity) AS BIGINT) AS units, {GROSS} AS revenue
FROM sales GROUP BY order_date, country, category""")
