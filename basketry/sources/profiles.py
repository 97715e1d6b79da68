"""Column types and counts of CSV exports that come without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.keys import spread
from basketry.sources.files import CSV_FORMAT

NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DAY, CLOCK = "[0-9]{4}-[0-9]{2}-[0-9]{2}", r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"

#: Shares that the rows are dealt into; equal values of a share are counted before they move on.
SHARES = 1 << 14

#: Types in the order they are tried, with the form of their values; a value must also convert.
FORMS = {
    "BIGINT": "[+-]?[0-9]+",
    "DOUBLE": f"{NUMBER}|NaN|[+-]?Inf(inity)?",
    "BOOLEAN": "(?i:true|false)",
    "DATE": DAY,
    "TIMESTAMP": f"{DAY}[T ]{CLOCK}(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?",
}


def profile_csv(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Type, rows, nulls and exact distinct values of every column of headered CSV files.

    A column has the first type of ``FORMS`` that fits all its values, STRING if
    none does or there are no values. Distinct values are compared as that type,
    so 1.0 and 1.00 are one number but two texts.

    Rows become (column, value) counts before anything else is worked out, first
    within small shares of the rows. So a frequent value costs one row per share,
    and a task holds few of the values at a time, however many there are.
    """
    rows = spark.read.options(**CSV_FORMAT).csv(path)
    names = rows.columns
    quoted = [F.col(f"`{n.replace('`', '``')}`") for n in names]
    cells = F.array(*[F.struct(F.lit(i).alias("i"), c.alias("value")) for i, c in enumerate(quoted)])
    shares = spread(rows.select(cells.alias("cells"), (F.monotonically_increasing_id() % SHARES).alias("share")), "share")
    counted = shares.select("share", F.inline("cells")).groupBy("share", "i", "value").agg(F.count(F.lit(1)).alias("n"))
    values = spread(counted, "i", "value").groupBy("i", "value").agg(F.sum("n").alias("n"))

    converted = {t: F.col("value").try_cast(t) for t in FORMS}
    fits = {t: F.col("value").rlike(rf"\A({form})\z") & converted[t].isNotNull() for t, form in FORMS.items()}
    kinds = values.groupBy("i").agg(*[F.bool_and(F.when(F.col("value").isNotNull(), fit)).alias(t) for t, fit in fits.items()], F.sum("n").alias("rows_cnt"))
    data_type = F.coalesce(*[F.when(F.col(t), t) for t in FORMS], F.lit("STRING"))
    typed = values.join(F.broadcast(kinds.select("i", data_type.alias("data_type"), "rows_cnt")), "i")  # one row per column

    same = F.col("value")
    for name, value in converted.items():
        plain = value + F.lit(0.0) if name == "DOUBLE" else value  # -0.0 is 0.0
        same = F.when(F.col("data_type") == name, plain.cast("string")).otherwise(same)
    column = ["i", "data_type", "rows_cnt"]
    counts = (spread(typed.select(*column, same.alias("same"), "n"), "i", "same")
                   .groupBy(*column, "same").agg(F.sum("n").alias("n"))
                   .groupBy(*column).agg(F.sum(F.when(F.col("same").isNull(), F.col("n"))).alias("nulls_cnt"),
                                         F.count("same").alias("distinct_cnt")))
    columns = spark.createDataFrame(list(enumerate(names)), "i int, column_name string")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return columns.join(counts, "i", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", F.coalesce("data_type", F.lit("STRING")).alias("data_type"),
        zero("rows_cnt"), zero("nulls_cnt"), zero("distinct_cnt"))
