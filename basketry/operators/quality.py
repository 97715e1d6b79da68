"""Data-quality checks and the gate that blocks publication.

A check is a named count of violating rows. All checks of one table are
evaluated in a single aggregation pass and unpivoted to one row per check;
the report is tiny (one row per check), so the gate may read it on the
driver and raise before any gold table is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "violations"]


class QualityGateError(RuntimeError):
    """Raised when a check fails; nothing downstream is published."""


def null_rows(cols: Sequence[str]) -> Column:
    """Rows with a null in any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return F.count_if(cond)


def negative_rows(cols: Sequence[str]) -> Column:
    """Rows with a negative value in any of ``cols``."""
    cond = None
    for c in cols:
        cond = (F.col(c) < 0) if cond is None else (cond | (F.col(c) < 0))
    return F.count_if(F.coalesce(cond, F.lit(False)))


def surplus_rows(keys: Sequence[str]) -> Column:
    """Rows beyond one per key: rows minus distinct keys."""
    return F.count(F.lit(1)) - F.countDistinct(*[F.col(k) for k in keys])


def empty_table() -> Column:
    """1 when the table has no rows, else 0."""
    return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)


def table_checks(df: DataFrame, table_name: str, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate named violation counts over ``df`` in one pass; one row per check."""
    names = list(checks)
    wide = df.agg(*[checks[n].cast("bigint").alias(n) for n in names])
    return (wide.unpivot([], names, "check_name", "violations")
                .select(F.lit(table_name).alias("table_name"), "check_name", "violations"))


def orphan_rows(child: DataFrame, parent: DataFrame, keys: Sequence[str],
                table_name: str, check_name: str) -> DataFrame:
    """Report row counting ``child`` rows whose keys are absent from ``parent``."""
    missing = child.select(*keys).join(parent.select(*keys).distinct(), list(keys), "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"), "violations")


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def with_status(report: DataFrame, style: str = "status") -> DataFrame:
    """Add ``status`` ('pass'/'fail') or ``passed`` (boolean) from the violations."""
    if style == "passed":
        return report.withColumn("passed", F.col("violations") == 0)
    return report.withColumn("status", F.when(F.col("violations") == 0, "pass").otherwise("fail"))


def gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` if any check has violations.

    ``report`` should already be materialised (written and read back); only
    the failing checks, at most one row per check, come to the driver.
    """
    failed = report.where(F.col("violations") != 0).collect()
    if failed:
        details = ", ".join(f"{r['table_name']}.{r['check_name']}={r['violations']}" for r in failed)
        raise QualityGateError(f"quality checks failed: {details}")


def bag_difference(first: DataFrame, second: DataFrame) -> tuple[int, int]:
    """Rows only in ``first`` and only in ``second``, repeats counted (multiset difference).

    Both sides are read once: equal rows meet in one group, which holds how
    many more of them ``first`` has.
    """
    columns = [f"c{i}" for i in range(len(first.columns))]
    sides = [df.toDF(*columns).withColumn("n", F.lit(n)) for df, n in ((first, 1), (second, -1))]
    surplus = sides[0].union(sides[1]).groupBy(*columns).agg(F.sum("n").alias("n"))
    only = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0))
    row = surplus.agg(only(F.col("n")), only(-F.col("n"))).first()
    return row[0], row[1]
