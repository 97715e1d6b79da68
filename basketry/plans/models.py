"""Statistics and model jobs over clean orders and product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import ml
from basketry.plans.layers import ShopLayers, with_layers
from basketry.session import run_dir

REVIEW_BUCKETS = 1000


def order_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Numeric feature vector per clean order: amount, discount, lines, units, products."""
    layers = ShopLayers(spark, root)
    return ml.order_features(layers.silver_orders, layers.silver_lines).select("order_id", "features")


ORDER_FEATURE_VECTORS_SQL = with_layers("""
, per AS (SELECT order_id, count(*) AS n, sum(quantity) AS u, count(DISTINCT product_id) AS p
          FROM silver_order_lines GROUP BY order_id)
SELECT o.order_id,
       [CAST(o.amount AS DOUBLE), CAST(o.discount AS DOUBLE), CAST(coalesce(per.n, 0) AS DOUBLE),
        CAST(coalesce(per.u, 0) AS DOUBLE), CAST(coalesce(per.p, 0) AS DOUBLE)] AS features
FROM silver_shop_orders AS o LEFT JOIN per USING (order_id)
WHERE o.amount IS NOT NULL AND o.discount IS NOT NULL""")


def feature_pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of order features."""
    return ml.correlation_matrix(order_feature_vectors(spark, root), "pearson")


def feature_spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of every pair of order features (ties share mean ranks)."""
    return ml.correlation_matrix(order_feature_vectors(spark, root), "spearman")


def order_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of payment method and channel against returns."""
    silver = ShopLayers(spark, root).silver_orders
    data = (silver.where(F.col("payment_method").isNotNull() & F.col("channel").isNotNull())
                  .withColumn("label", (F.col("status") == "returned").cast("double")))
    return ml.chi_square(data, ["payment_method", "channel"], "label")


def cancel_logreg(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients and intercept of a logistic regression predicting cancellation."""
    feats = order_feature_vectors_with_status(spark, root)
    data = feats.withColumn("cancelled", (F.col("status") == "cancelled").cast("double"))
    model = ml.logistic_regression(data, "cancelled")
    return ml.binary_coefficients(spark, model, ml.ORDER_FEATURES)


def order_feature_vectors_with_status(spark: SparkSession, root: str) -> DataFrame:
    layers = ShopLayers(spark, root)
    return ml.order_features(layers.silver_orders, layers.silver_lines)


def status_logreg_multinomial(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient matrix and intercepts of a multinomial regression predicting order status."""
    feats = order_feature_vectors_with_status(spark, root)
    statuses = [r[0] for r in feats.select("status").distinct().orderBy("status").collect()]
    index = F.array_position(F.array(*[F.lit(s) for s in statuses]), F.col("status")) - 1
    model = ml.logistic_regression(feats.withColumn("status_idx", index), "status_idx",
                                   family="multinomial")
    return ml.multinomial_coefficients(spark, model, ml.ORDER_FEATURES, statuses)


def review_term_hashing(spark: SparkSession, root: str) -> DataFrame:
    """Hashed term counts of every review (1000 buckets)."""
    return ml.term_buckets(ShopLayers(spark, root).raw("reviews"), REVIEW_BUCKETS)


def _tagged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    reviews = ShopLayers(spark, root).raw("reviews").select("review_id", "text", "label")
    return reviews.where(F.col("label").isNotNull()), reviews.where(F.col("label").isNull())


def review_complaint_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Complaint probability and prediction for every untagged review."""
    tagged, untagged = _tagged(spark, root)
    model = ml.text_classifier(REVIEW_BUCKETS).fit(tagged)
    return ml.score(model, untagged)


def review_classifier_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Mean held-out ROC area per grid point; the best model scores the untagged reviews."""
    tagged, untagged = _tagged(spark, root)
    model, rows = ml.tune_classifier(tagged)
    ml.score(model.bestModel, untagged).write.mode("overwrite").parquet(
        f"{run_dir(spark, 'review_scores')}/untagged")
    return spark.createDataFrame(rows, "num_features INT, reg_param DOUBLE, mean_auc DOUBLE, chosen BOOLEAN")


def shopper_names_upper(spark: SparkSession, root: str) -> DataFrame:
    """Shopper names upper-cased through a vectorised user function."""
    return ml.names_upper(ShopLayers(spark, root).raw("shoppers"))
