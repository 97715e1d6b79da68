"""Versioned tables over plain Parquet: snapshots, history, upserts, merges and diffs.

A versioned table is a folder with one full snapshot per version under
``version=<n>`` and a history table under ``_history``. Data is written
first; the history row is appended only once the snapshot is complete, so a
failed write never shows up as a version. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.keys import latest_per_key

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("operation", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class VersionError(LookupError):
    """The table has no versions, or not the one asked for."""


def history_path(table: str) -> str:
    return f"{table.rstrip('/')}/_history"


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version={version}"


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Version, operation, comment, row count, path and commit time of every version."""
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(history_path(table))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], HISTORY_SCHEMA)
        raise


def _versions(spark: SparkSession, table: str) -> list[int]:
    return [r["version"] for r in read_history(spark, table).select("version").collect()]


def publish_snapshot(df: DataFrame, table: str, operation: str, comment: str = "") -> int:
    """Write ``df`` as the next full version, then record it in the history."""
    spark = df.sparkSession
    # An empty append creates the history on the first commit and adds nothing later.
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("append").parquet(history_path(table))
    versions = _versions(spark, table)
    version = max(versions) + 1 if versions else 0
    path = version_path(table, version)
    df.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).count()
    record = spark.createDataFrame(
        [(version, operation, comment, rows, path, dt.datetime.now(dt.timezone.utc))], HISTORY_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(history_path(table))
    return version


def read_snapshot(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The newest version, or the given one; unknown versions raise :class:`VersionError`."""
    versions = _versions(spark, table)
    if not versions:
        raise VersionError(f"table {table} has no committed versions")
    if version is None:
        version = max(versions)
    if version not in versions:
        raise VersionError(f"table {table} has no version {version}; versions: {sorted(versions)}")
    return spark.read.parquet(version_path(table, version))


def upsert_latest(base: DataFrame, updates: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Union of base and updates keeping the newest ``order_col`` per key; a tie goes to the update."""
    both = (base.withColumn("_from_update", F.lit(0))
                .unionByName(updates.withColumn("_from_update", F.lit(1))))
    return latest_per_key(both, keys, [F.col(order_col).desc(), F.col("_from_update").desc()]) \
        .drop("_from_update")


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice (only offending keys are read)."""
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if dupes:
        raise DuplicateKeyError(f"merge source repeats keys: {[tuple(r)[:-1] for r in dupes]}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched target rows take every source value (the source wins); new keys are inserted.

    Written as an anti join plus a union, which is what a merge does on a
    table format without ``MERGE INTO``. ``in_source`` marks rows from the source.
    """
    assert_unique(source, keys)
    kept = target.join(source.select(*keys), list(keys), "left_anti").withColumn("in_source", F.lit(False))
    return kept.unionByName(source.withColumn("in_source", F.lit(True)))


def append_rows(table_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union: existing rows unchanged, new rows added, nothing deduplicated."""
    return table_df.unionByName(batch)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, col: str) -> DataFrame:
    """Keys in both versions whose ``col`` changed, null-safely, with both values."""
    o = old.select(key, F.col(col).alias(f"{col}_old"))
    n = new.select(key, F.col(col).alias(f"{col}_new"))
    return o.join(n, key).where(~F.col(f"{col}_old").eqNullSafe(F.col(f"{col}_new")))

