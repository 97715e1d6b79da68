"""Statistics and models on MLlib: feature vectors, correlations, chi-square,
logistic regression and the review text classifier.

Fitting and statistics run as distributed MLlib jobs; only the fitted
summaries (a 5×5 matrix, a handful of coefficients) come to the driver, and
they are handed back as small DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.session import work_root

ORDER_FEATURES = ["amount", "discount", "lines", "units", "products"]


def order_features(silver: DataFrame, lines: DataFrame) -> DataFrame:
    """Per silver order with amount and discount: [amount, discount, lines, units, products]."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("quantity").alias("units"),
                                              F.countDistinct("product_id").alias("products"))
    orders = silver.where(F.col("amount").isNotNull() & F.col("discount").isNotNull())
    joined = orders.select("order_id", "amount", "discount", "status", "payment_method", "channel") \
                   .join(per_order, "order_id", "left")
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ORDER_FEATURES])
    return joined.select("order_id", feats.alias("features"), "status", "payment_method", "channel")


def mean_ranks(values: DataFrame, column: str) -> DataFrame:
    """Every distinct value of a column with its rank; equal values share the mean of their ranks.

    Values are counted first and cut into ranges, so a rank is the rows of
    the ranges before plus those up to the value within its own range.
    """
    work_root(values.sparkSession)
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(column).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range").agg(F.sum("_n").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    up_to = F.sum("_n").over(Window.partitionBy("_range").orderBy(column))
    return ranged.withColumn("_up_to", up_to).join(before, "_range").select(
        column, (F.col("_before") + F.col("_up_to") - (F.col("_n") - 1) / 2).alias("rank"))


def rank_features(features: DataFrame, size: int) -> DataFrame:
    """The ``features`` arrays with every value replaced by its mean rank at that position."""
    # Adding 0.0 turns -0.0 into 0.0, which is the same number.
    ranked = features.select(*[(F.col("features")[i] + F.lit(0.0)).alias(f"f{i}") for i in range(size)])
    for i in range(size):
        ranks = mean_ranks(features.select((F.col("features")[i] + F.lit(0.0)).alias(f"f{i}")), f"f{i}")
        ranked = ranked.join(ranks.withColumnRenamed("rank", f"r{i}"), f"f{i}")
    return ranked.select(F.array(*[f"r{i}" for i in range(size)]).alias("features"))


def correlation_matrix(features: DataFrame, method: str = "pearson") -> DataFrame:
    """Correlation of every pair of vector positions, as rows (i, j, r).

    NaN where a feature is constant; 1 on the diagonal otherwise. The
    ``spearman`` method correlates mean ranks.
    """
    features = features.select("features").persist()
    n = features.select(F.size("features")).first()[0]
    used = rank_features(features, n) if method == "spearman" else features
    vec = used.select(array_to_vector("features").alias("v"))
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    spread = features.agg(*[F.stddev_pop(F.col("features")[i]) for i in range(n)]).first()
    features.unpersist()
    constant = [spread[i] is None or spread[i] == 0 for i in range(n)]
    rows = [(i, j, float("nan") if constant[i] or constant[j] else float(matrix[i, j]))
            for i in range(n) for j in range(n)]
    return features.sparkSession.createDataFrame(rows, "i INT, j INT, r DOUBLE")


def chi_square(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Pearson chi-square independence test of each categorical column against ``label``."""
    spark = df.sparkSession
    indexed_cols = [f"_{c}_idx" for c in features]
    indexer = StringIndexer(inputCols=list(features), outputCols=indexed_cols,
                            stringOrderType="alphabetAsc")
    indexed = indexer.fit(df).transform(df)
    vec = VectorAssembler(inputCols=indexed_cols, outputCol="_features").transform(indexed)
    result = ChiSquareTest.test(vec.select("_features", F.col(label).cast("double").alias("_label")),
                                "_features", "_label", flatten=True).collect()
    rows = [(features[r["featureIndex"]], float(r["statistic"]), int(r["degreesOfFreedom"]),
             float(r["pValue"])) for r in result]
    return spark.createDataFrame(rows, "feature STRING, statistic DOUBLE, degrees_of_freedom INT, "
                                       "p_value DOUBLE")


def logistic_regression(df: DataFrame, label: str, family: str = "binomial",
                        max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8):
    """Fit an elastic-net logistic regression on ``features`` (an array column)."""
    data = df.select(array_to_vector("features").alias("features"), F.col(label).cast("double").alias("label"))
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
                            family=family)
    return lr.fit(data)


def binary_coefficients(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def multinomial_coefficients(spark: SparkSession, model, names: Sequence[str],
                             labels: Sequence[str]) -> DataFrame:
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for k, cls in enumerate(labels):
        for j, n in enumerate(names):
            rows.append((cls, n, float(matrix[k, j])))
        rows.append((cls, "intercept", float(intercepts[k])))
    return spark.createDataFrame(rows, "class STRING, term STRING, coefficient DOUBLE")


# --- review text ---------------------------------------------------------------------------

def tokenizer(input_col: str = "text", output_col: str = "tokens") -> RegexTokenizer:
    """Lower-cases and splits at runs of Unicode white space; punctuation stays in tokens."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=r"(?U)\s+", gaps=True,
                          toLowercase=True, minTokenLength=1)


def hashing(num_features: int, input_col: str = "tokens", output_col: str = "tf") -> HashingTF:
    """Term counts in ``num_features`` buckets: Murmur3 (x86_32, seed 42) of the UTF-8 token."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


SPARSE_VECTOR = "STRUCT<type: TINYINT, size: INT, indices: ARRAY<INT>, values: ARRAY<DOUBLE>>"


def term_buckets(reviews: DataFrame, num_features: int) -> DataFrame:
    """One row per (review, bucket) with its term count; reviews without tokens have none.

    The hashed vector is read through its JSON form, so the sparse
    entries are exploded JVM-side without densifying the vector.
    """
    tokens = tokenizer().transform(reviews.select("review_id", "text"))
    tf = hashing(num_features).transform(tokens)
    sparse = F.from_json(F.to_json(F.struct("tf")), f"STRUCT<tf: {SPARSE_VECTOR}>").getField("tf")
    entries = tf.select("review_id", sparse.alias("v")).select(
        "review_id", F.explode(F.arrays_zip(F.col("v.indices").alias("bucket"),
                                            F.col("v.values").alias("tf"))).alias("e"))
    return entries.select("review_id", F.col("e.bucket").cast("int").alias("bucket"),
                          F.col("e.tf").cast("double").alias("tf"))


def text_classifier(num_features: int = 1000, reg_param: float = 0.0, max_iter: int = 10) -> Pipeline:
    """Tokenize → hashed term counts → logistic regression."""
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, featuresCol="tf", labelCol="label")
    return Pipeline(stages=[tokenizer(), hashing(num_features), lr])


def score(model, df: DataFrame) -> DataFrame:
    """Complaint probability and 0/1 prediction (probability above one half)."""
    scored = model.transform(df)
    prob = vector_to_array("probability").getItem(1)
    return scored.select("review_id", "text", prob.alias("probability"),
                         F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def held_out_accuracy(df: DataFrame, pipeline: Pipeline, seed: int = 7) -> float:
    """Accuracy on a random 20% of ``df`` of a model fitted on the other 80%."""
    train, test = df.randomSplit([0.8, 0.2], seed=seed)
    scored = score(pipeline.fit(train), test).join(test.select("review_id", "label"), "review_id")
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def tune_classifier(df: DataFrame, num_features: Sequence[int] = (10, 100, 1000),
                    reg_params: Sequence[float] = (0.1, 0.01), folds: int = 2, seed: int = 7):
    """Cross-validate the classifier over the grid; returns (fitted model, grid rows)."""
    pipeline = text_classifier()
    hashing_stage, lr = pipeline.getStages()[1], pipeline.getStages()[2]
    grid = (ParamGridBuilder().addGrid(hashing_stage.numFeatures, list(num_features))
                              .addGrid(lr.regParam, list(reg_params)).build())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=seed)
    model = cv.fit(df)
    best = max(range(len(grid)), key=lambda k: model.avgMetrics[k])
    rows = [(int(p[hashing_stage.numFeatures]), float(p[lr.regParam]), float(m), k == best)
            for k, (p, m) in enumerate(zip(grid, model.avgMetrics))]
    return model, rows


def upper_names(names: pd.Series) -> pd.Series:
    """Full Unicode upper-casing of a batch of names; nulls stay null."""
    return names.str.upper()


def names_upper(shoppers: DataFrame) -> DataFrame:
    """Every shopper row with its name upper-cased by a vectorised (Arrow) user function."""
    to_upper = F.pandas_udf(upper_names, T.StringType())
    return shoppers.select("user_id", "name", to_upper("name").alias("name_upper"))
