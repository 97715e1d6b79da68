"""Daily loads, backfills, retention, streams and restarts on the smallest tables."""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import functions as F

from basketry.operators import quality
from basketry.session import run_dir
from basketry.sources import catalog, files


def test_replaced_range_drops_emptied_dates_and_keeps_other_files(spark):
    catalog.ensure_namespace(spark, "test_dates")
    table = f"test_dates.days_{uuid.uuid4().hex[:8]}"
    day = lambda n: dt.date(2026, 1, n)
    catalog.dated_table(spark.createDataFrame([(day(n), n) for n in (1, 2, 3, 4)], "d date, v int"), table, "d")
    held = lambda: {r["d"]: (r["v"], r["f"]) for r in spark.table(table).select("d", "v", F.col("_metadata.file_path").alias("f")).collect()}
    before = held()
    catalog.replace_dates(spark.createDataFrame([(day(3), 30)], "d date, v int"), table, "d", [day(2), day(3)])
    after = held()
    assert catalog.partition_dates(spark, table) == [day(1), day(3), day(4)]
    assert after[day(3)][0] == 30 and all(after[day(n)] == before[day(n)] for n in (1, 4))


def test_csv_gives_every_value_back(spark):
    # Texts made up to hold what CSV files tend to lose.
    texts = ["  spaces  ", "", None, 'a "quote", b', "two\nlines", "cr\r\nlf", "back\\slash", "zażółć", '"', "\\"]
    rows = [(i, t, dt.datetime(2026, 1, 2, 3, 4, 5, 678901)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, t string, at timestamp")
    path = f"{run_dir(spark, 'test_csv')}/rows"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_bag_difference_counts_repeats_and_nulls(spark):
    rows = lambda *values: spark.createDataFrame([(v, "x") for v in values], "a double, `b.c` string")
    assert quality.bag_difference(rows(1.0, 1.0, None, None, 2.0), rows(1.0, None, None, None, 3.0, 3.0)) == (2, 3)
    assert quality.bag_difference(rows(), rows()) == (0, 0)
