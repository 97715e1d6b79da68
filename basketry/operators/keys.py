"""Key-level operators: newest row per key, dimension collapse, dedup.

``latest_per_key`` is the workhorse of silver tables, upserts and change data
capture. It is a ``row_number`` window filtered to 1, which Spark plans with a
partial group limit before the shuffle, so at most one row per key and task
crosses the network even when a key has many versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key under ``order`` (give descending columns for newest).

    ``order`` must end in a tie-breaker that makes the choice deterministic
    unless tied rows are known to be identical.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all of the session's shuffle partitions.

    Adaptive execution merges partitions until they reach a size in compressed
    bytes; the sorts of a join or window then take many times that in memory.
    Partitions with a given count are not merged, so large tables should be
    spread before such a step.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def greatest_per_key(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per key, each attribute its greatest non-null value over the key's rows.

    Repeated dimension rows then never multiply the facts they are joined to.
    The aggregation is partial before the shuffle, so a hot key costs one
    row per task.
    """
    return df.groupBy(key).agg(*[F.max(a).alias(a) for a in attributes])
