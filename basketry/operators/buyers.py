"""Reports on what buyers do over time and together: baskets, cohorts and buyer scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import exact_sum, money, money_sum
from basketry.operators.marts import with_single_row
from basketry.session import work_root

#: Products of one order that a task pairs with as many others at a time.
BASKET_BLOCK = 1000


def basket_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Each pair of different products of an order once: order_id, product_a < product_b.

    ``baskets`` has distinct (order_id, product_id). Products of a large order
    are dealt into blocks, and each two blocks meet in a task of their own.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    dealt = baskets.withColumn("_blocks", F.ceil(size / F.lit(block)).cast("int"))
    own = F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select("order_id", F.col("product_id").alias("product_a"), own.alias("_i"), every.alias("_j"))
    right = dealt.select("order_id", F.col("product_id").alias("product_b"), own.alias("_j"), every.alias("_i"))
    return left.join(right, ["order_id", "_i", "_j"]).where("product_a < product_b").select("order_id", "product_a", "product_b")


def bought_together(sales: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Orders with both products of each pair, orders with either, and the lift over chance."""
    baskets = sales.select("order_id", "product_id").distinct()
    pairs = basket_pairs(baskets, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_cnt"))
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    total = sales.agg(F.countDistinct("order_id").alias("_orders"))
    lift = F.col("orders_cnt") * F.col("_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return with_single_row(pairs, total).select("product_a", "product_b", "orders_cnt", "orders_a", "orders_b", lift.alias("lift"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Buyers and revenue of each first-purchase month in every month since, also where nobody came back."""
    number = lambda date: F.year(date) * 12 + F.month(date)
    months = sales.groupBy("user_id", F.trunc("order_date", "month").alias("month")).agg(exact_sum("gross_revenue").alias("revenue"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    active = months.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"), F.max("month").alias("month"))
    cohorts = active.where("months_since = 0").select("cohort_month", F.col("buyers").alias("cohort_size"))
    newest = active.agg(F.max("month").alias("_newest"))
    grid = with_single_row(cohorts, newest).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), number("_newest") - number("cohort_month"))).alias("months_since"))
    buyers = F.coalesce("buyers", F.lit(0))
    return grid.join(active.drop("month"), ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", buyers.alias("buyers"), (buyers / F.col("cohort_size")).alias("retention"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"))


def rows_below(df: DataFrame, column: str, name: str) -> DataFrame:
    """Per distinct value of ``column``: how many rows have a smaller one.

    Values are sorted over all tasks; each task adds up its own, and only one
    total per task is added up in one place.
    """
    work_root(df.sparkSession)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).orderBy(column)
    placed = counts.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = placed.groupBy("_part").agg(F.sum("_n").alias("_n")).select("_part", before(Window.orderBy("_part")).alias("_first"))
    inside = placed.withColumn("_before", before(Window.partitionBy("_part").orderBy("_row")))
    return inside.join(F.broadcast(parts), "_part").select(column, (F.col("_first") + F.col("_before")).alias(name))


def buyer_scores(sales: DataFrame, scores: int = 5) -> DataFrame:
    """Every buyer's last order, orders and revenue, each scored from 1 to ``scores`` by the share of buyers below.

    The buyers are stored once: every score reads them again, and must not build the sales again.
    """
    work_root(sales.sparkSession)
    buyers = sales.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_date"), F.countDistinct("order_id").alias("orders_cnt"),
        money_sum("gross_revenue").alias("revenue")).checkpoint()
    buyers = with_single_row(buyers, buyers.agg(F.count(F.lit(1)).alias("_buyers")))
    scored: dict[str, Column] = {}
    for column, score in (("last_order_date", "recency"), ("orders_cnt", "frequency"), ("revenue", "monetary")):
        buyers = buyers.join(rows_below(buyers, column, f"_{score}"), column)
        scored[f"{score}_score"] = (F.lit(1) + F.floor(F.lit(scores) * F.col(f"_{score}") / F.col("_buyers"))).cast("int")
    return buyers.select("user_id", "last_order_date", "orders_cnt", "revenue", *[c.alias(n) for n, c in scored.items()])
