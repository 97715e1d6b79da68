"""Versioned catalog tables whose versions share their files.

A table is stored in parts (partitions of the column ``part``), and each version
is a list of parts. An append adds a part to the list, a restore records an
earlier list again, and a rewrite of some parts puts new ones in their place; no
version copies what it keeps. The data is written before the version is
recorded, so readers never see half a commit. One writer per table is assumed,
and restarts need a catalog that outlives the session.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.tables import VersionError
from basketry.sources.catalog import dated_table, drop_partitions


class VersionedTable:
    """A table by name; ``<name>_log`` holds version, operation, parts and commit time of every version."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.log_name = spark, name, f"{name}_log"

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: T.StructType) -> VersionedTable:
        """A new table without versions; fails if there is one of this name."""
        table = cls(spark, name)
        if spark.catalog.tableExists(name):
            raise ValueError(f"table {name} exists")
        dated_table(spark.createDataFrame([], schema).withColumn("part", F.lit("")), name, "part")
        spark.sql(f"CREATE TABLE {table.log_name} (version BIGINT, operation STRING, parts ARRAY<STRING>, "
                  "committed_at TIMESTAMP) USING parquet")
        return table

    def history(self) -> DataFrame:
        """One row per version; of a version that was committed again, the last commit."""
        log = self.spark.table(self.log_name)
        newest = log.groupBy("version").agg(F.max_by(F.struct("operation", "parts", "committed_at"), "committed_at").alias("c"))
        return newest.select("version", "c.*")

    def newest(self, before: int | None = None) -> int | None:
        """Number of the newest version (below ``before``, if given); None if there is none."""
        log = self.spark.table(self.log_name)
        return log.where(F.col("version") < before if before is not None else F.lit(True)).agg(F.max("version")).first()[0]

    def parts(self, version: int | None = None) -> list[str]:
        """Parts of a version, the newest by default; an unknown version raises :class:`VersionError`."""
        version = self.newest() if version is None else version
        row = self.history().where(F.col("version") == version).first() if version is not None else None
        if row is None:
            raise VersionError(f"table {self.name} has no version {'at all' if version is None else version}")
        return list(row["parts"])

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        """Rows of the given parts; no other part's files are read."""
        return self.spark.table(self.name).where(F.col("part").isin(list(parts))).drop("part")

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version, the newest by default."""
        return self.read_parts(self.parts(version))

    def commit(self, rows: DataFrame | None, operation: str, keep: Iterable[str] = (), version: int | None = None) -> int:
        """Write ``rows``, which name their ``part``, and record them with the parts kept as one version.

        Committing the same version again replaces what the first attempt wrote.
        Part names must be new to the table otherwise. ``rows`` is read twice, so it
        should be kept or cheap.
        """
        if version is None:
            newest = self.newest()
            version = 0 if newest is None else newest + 1
        parts = list(keep)
        if rows is not None:
            rows = rows.select(*self.spark.table(self.name).columns)
            parts += [r["part"] for r in rows.select("part").distinct().collect()]
            rows.write.mode("overwrite").insertInto(self.name)
        self._record(version, operation, parts)
        return version

    def _record(self, version: int, operation: str, parts: list[str]) -> None:
        listed = F.array(*map(F.lit, parts)).cast("array<string>")
        row = self.spark.range(1).select(F.lit(version).cast("bigint"), F.lit(operation), listed, F.current_timestamp())
        row.coalesce(1).write.insertInto(self.log_name)

    def append(self, rows: DataFrame, operation: str = "APPEND") -> int:
        """Add rows to the newest version, as one new part."""
        newest = self.newest()
        version = 0 if newest is None else newest + 1
        part = f"v{version}"
        rows.withColumn("part", F.lit(part)).select(*self.spark.table(self.name).columns) \
            .write.mode("overwrite").insertInto(self.name)
        self._record(version, operation, ([] if newest is None else self.parts(newest)) + [part])
        return version

    def restore(self, version: int) -> int:
        """Make an earlier version's rows the newest version; nothing is copied and no version is lost."""
        return self.commit(None, f"RESTORE {version}", keep=self.parts(version))

    def remove_before(self, version: int) -> None:
        """Drop the parts that only versions before ``version`` list; those versions can't be read in full afterwards."""
        listed = {p for r in self.history().where(F.col("version") >= version).collect() for p in r["parts"]}
        held = [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
        drop_partitions(self.spark, self.name, "part", [p for p in held if p not in listed])
