"""Reports on skew, reviews and payments: the busiest product per day, ratings per
category and totals per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.money import exact_sum, money, money_sum
from basketry.plans.layers import ShopLayers, with_layers
from basketry.plans.loads import PROCESSED_TRANSACTIONS_SQL, processed_transactions


def mart_hot_product_share(spark: SparkSession, root: str) -> DataFrame:
    """The product with the most sales lines of each day, and its share of the day's lines and revenue."""
    per_product = ShopLayers(spark, root).sales.groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("gross_revenue").alias("revenue"))
    # The smallest product id wins among equals.
    busiest = F.max_by(F.struct("product_id", "lines", "revenue"), F.struct("lines", -F.col("product_id")))
    days = per_product.groupBy("order_date").agg(
        busiest.alias("top"), F.sum("lines").alias("all_lines"), F.sum("revenue").alias("all_revenue"))
    return days.select(
        "order_date", "top.product_id", F.col("top.lines").alias("lines_cnt"),
        (F.col("top.lines") / F.col("all_lines")).alias("lines_share"), money("top.revenue").alias("revenue"),
        F.try_divide(F.col("top.revenue").cast("double"), F.col("all_revenue").cast("double")).alias("revenue_share"))


HOT_PRODUCT_SHARE_SQL = with_layers("""
SELECT order_date, product_id, lines AS lines_cnt, lines / all_lines AS lines_share,
       CAST(round(revenue, 2) AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(all_revenue AS DOUBLE), 0) AS revenue_share
FROM (SELECT *, sum(lines) OVER (PARTITION BY order_date) AS all_lines,
             sum(revenue) OVER (PARTITION BY order_date) AS all_revenue,
             row_number() OVER (PARTITION BY order_date ORDER BY lines DESC, product_id) AS place
      FROM (SELECT order_date, product_id, count(*) AS lines,
                   sum(CAST(gross_revenue AS DECIMAL(18,6))) AS revenue
            FROM sales GROUP BY order_date, product_id) AS per_product) AS ranked
WHERE place = 1""")


def review_rating_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, mean rating and share of complaints per product category."""
    layers = ShopLayers(spark, root)
    # Reviews are summed per product first, so a product with very many of them joins as one row.
    tagged = F.col("label").isNotNull()
    per_product = layers.raw("reviews").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("ratings"), F.count("rating").alias("rated"),
        F.count_if(F.col("label") == 1).alias("complaints"), F.count_if(tagged).alias("tagged"))
    return per_product.join(layers.products.select("product_id", "category"), "product_id").groupBy("category").agg(
        F.sum("reviews").alias("reviews_cnt"), F.try_divide(F.sum("ratings"), F.sum("rated")).alias("avg_rating"),
        F.try_divide(F.sum("complaints"), F.sum("tagged")).alias("complaint_share"))


REVIEW_RATING_SQL = with_layers("""
SELECT category, count(*) AS reviews_cnt, sum(rating) / nullif(count(rating), 0) AS avg_rating,
       count(*) FILTER (WHERE label = 1) / nullif(count(label), 0) AS complaint_share
FROM reviews JOIN product_dim USING (product_id) GROUP BY category""")


def transaction_currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Processed transactions and their exact amount per daily file and currency."""
    _, processed = processed_transactions(spark, root)
    return spark.table(processed).groupBy("file_date", "currency").agg(
        F.count(F.lit(1)).alias("transactions_cnt"), money_sum("amount").alias("amount_sum"))


CURRENCY_TOTALS_SQL = f"""
SELECT file_date, currency, count(*) AS transactions_cnt,
       CAST(round(sum(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS amount_sum
FROM ({PROCESSED_TRANSACTIONS_SQL}) AS processed GROUP BY file_date, currency"""
