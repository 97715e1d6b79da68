"""Catalog tables: namespaces, managed tables, bucketed storage and partition drops.

Namespaces are created at an explicit location under the shared work root,
so managed tables never land in a machine-local warehouse folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import work_root


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    location = f"{work_root(spark)}/warehouse/{namespace}.db"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")


def dated_table(df: DataFrame, name: str, by: str) -> None:
    """Save ``df`` as a table partitioned by the date column ``by``.

    Later overwrites of the table replace only the dates they hold rows of.
    """
    (df.select(*[c for c in df.columns if c != by], by).hint("rebalance", by)
       .write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "dynamic")
       .partitionBy(by).saveAsTable(name))


def partition_dates(spark: SparkSession, name: str) -> list[dt.date]:
    """Dates that a table partitioned by date holds, from the catalog (no data read)."""
    parts = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return sorted(dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in parts)


def days(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every date from ``start`` to ``end``, both included."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def replace_dates(df: DataFrame, name: str, by: str, dates: Iterable[dt.date]) -> None:
    """Make ``df`` the table's rows for the given dates; other dates keep their files.

    ``df`` holds rows of these dates only; those without any lose their
    partition. ``df`` is read twice, so it should be kept or cheap.
    """
    spark, dates = df.sparkSession, set(dates)
    held = [d for d in partition_dates(spark, name) if d in dates]
    present = {r[0] for r in df.select(by).distinct().collect()} if held else set()
    (df.select(*spark.table(name).columns).hint("rebalance", by)
       .write.mode("overwrite").insertInto(name))
    drop_partitions(spark, name, by, [d.isoformat() for d in held if d not in present])


def bucketed_table(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Save ``df`` hash-bucketed (and sorted) on ``key``; returns the table by name.

    Rows of one key live in one bucket file set, so an equality lookup on the
    key reads only that bucket, and joins on the key need no shuffle.
    """
    (df.write.mode("overwrite").format("parquet")
       .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return df.sparkSession.table(name)


def bucket_lookup(spark: SparkSession, name: str, key: str, value) -> DataFrame:
    """Rows of a bucketed table with ``key = value``; the scan prunes to one bucket."""
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return spark.table(name).where(F.col(key) == F.lit(value))


def bucket_row_counts(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Rows per hash bucket of ``key``: Murmur3 (seed 42) of the value, modulo ``buckets``.

    This is the bucket Spark's own bucketing assigns, so it shows the skew a
    bucketed table on ``key`` would have.
    """
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets)).cast("int")
    return df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def drop_partitions(spark: SparkSession, name: str, column: str, values: Sequence) -> None:
    """Drop partitions of a managed table; Spark removes their data with them."""
    if not values:
        return
    specs = ", ".join(f"PARTITION ({column} = '{v}')" for v in values)
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
