"""Statistics, hashing and the review classifier: exact references and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.operators import ml
from basketry.plans import models
from basketry.schemas import REVIEWS


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86_32, written out to check the bucket of a token."""
    c1, c2, h, n = 0xCC9E2D51, 0x1B873593, seed, len(data)
    rot = lambda x, r: ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rot((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rot(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[n - n % 4:], 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        h ^= rot((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
    h ^= n
    h = ((h ^ (h >> 16)) * 0x85EBCA6B) & 0xFFFFFFFF
    h = ((h ^ (h >> 13)) * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_term_buckets_match_plain_murmur3(spark):
    text = "Parcel  ARRIVED\tlate, très late 📦 parcel"
    reviews = spark.createDataFrame([(1, 1, 1, 5, None, text, None), (2, 1, 1, 5, None, "   ", None)], REVIEWS)
    got = {r["bucket"]: r["tf"] for r in ml.term_buckets(reviews, 1000).collect()}
    expected = {}
    for token in text.lower().split():
        b = murmur3_32(token.encode("utf-8")) % 1000
        expected[b] = expected.get(b, 0.0) + 1.0
    assert got == expected


def test_correlation_constant_feature_is_nan(spark):
    df = spark.createDataFrame([([1.0, 0.0, 7.0],), ([2.0, 1.0, 7.0],), ([3.0, 0.0, 7.0],), ([4.0, 3.0, 7.0],)],
                               "features ARRAY<DOUBLE>")
    r = {(x["i"], x["j"]): x["r"] for x in ml.correlation_matrix(df, "pearson").collect()}
    assert r[(0, 0)] == 1.0 and math.isnan(r[(2, 2)]) and math.isnan(r[(0, 2)])
    assert r[(0, 1)] == pytest.approx(r[(1, 0)])
    s = {(x["i"], x["j"]): x["r"] for x in ml.correlation_matrix(df, "spearman").collect()}
    x = pd.Series([1.0, 2.0, 3.0, 4.0]).rank(method="average")
    y = pd.Series([0.0, 1.0, 0.0, 3.0]).rank(method="average")
    assert s[(0, 1)] == pytest.approx(float(np.corrcoef(x, y)[0, 1]))


def test_chi_square_of_a_dependent_and_an_independent_column(spark):
    # All four expected counts of label and paint are 4, so the statistic is 4 * 2 ** 2 / 4;
    # side is split evenly within each of the groups and depends on nothing.
    groups = {(0.0, "red"): 6, (0.0, "blue"): 2, (1.0, "red"): 2, (1.0, "blue"): 6}
    rows = [(*group, "left" if i % 2 else "right") for group, n in groups.items() for i in range(n)]
    df = spark.createDataFrame(rows, "label DOUBLE, paint STRING, side STRING")
    got = {r["feature"]: (r["statistic"], r["degrees_of_freedom"]) for r in ml.chi_square(df, ["paint", "side"], "label").collect()}
    assert got["paint"] == (pytest.approx(4.0), 1)
    assert got["side"] == (pytest.approx(0.0), 1)


def test_classifier_held_out_accuracy(spark, data_dir):
    reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/sf0.01/reviews.parquet")
    tagged = reviews.where(F.col("label").isNotNull()).select("review_id", "text", "label")
    assert tagged.count() >= 200
    assert ml.held_out_accuracy(tagged, ml.text_classifier(models.REVIEW_BUCKETS)) >= 0.8


def test_tuning_chooses_one_point(spark, small):
    rows = models.review_classifier_tuning(spark, small).collect()
    assert len(rows) == 6 and sum(r["chosen"] for r in rows) == 1


def test_names_upper(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([(1, "straße  köln"), (2, None)], "user_id BIGINT, name STRING")
    got = dict((r["user_id"], r["name_upper"]) for r in ml.names_upper(df).collect())
    assert got == {1: "STRASSE  KÖLN", 2: None}


def test_equal_values_share_their_mean_rank(spark):
    values = [3.0, 1.0, 3.0, 3.0, -2.0, 7.5, 1.0] * 9
    got = {r["v"]: r["rank"] for r in ml.mean_ranks(spark.createDataFrame([(v,) for v in values], "v double"), "v").collect()}
    ordered = sorted(values)
    assert got == {v: sum(i + 1 for i, x in enumerate(ordered) if x == v) / ordered.count(v) for v in set(values)}
