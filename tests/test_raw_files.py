"""CSV files without a schema and change files with broken lines; all rows are made up for the tests."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.errors import AnalysisException

from basketry.session import run_dir
from basketry.sources import catalog, files
from basketry.sources.profiles import profile_csv
from basketry.streaming import quarantine


def test_profile_finds_the_first_type_that_fits_every_value(spark):
    columns = {
        "whole": (["1", "+1", None, "-7"], ("BIGINT", 1, 2)),
        "large": (["9223372036854775808", "1", "1", "1"], ("DOUBLE", 0, 2)),
        "number": (["1.0", "1.00", "-0.0", "0"], ("DOUBLE", 0, 2)),
        "special": (["NaN", "NaN", "1e3", "1000.0"], ("DOUBLE", 0, 2)),
        "flag": (["true", "false", None, None], ("BOOLEAN", 2, 2)),
        "day": (["2026-01-31", "2026-02-01", None, None], ("DATE", 2, 2)),
        "no day": (["2026-01-31", "2026-02-30", None, None], ("STRING", 2, 2)),
        "moment": (["2026-01-31T01:02:03.000001Z", "2026-01-31T02:02:03.000001+01:00", None, None], ("TIMESTAMP", 2, 1)),
        "misfit": (["1", "2", "3", "3\n"], ("STRING", 0, 4)),
        "text": (["", " a", "a", 'x,"y"\nz'], ("STRING", 0, 4)),
        "nothing": ([None] * 4, ("STRING", 4, 0)),
    }
    rows = spark.createDataFrame(list(zip(*[v for v, _ in columns.values()])), ", ".join(f"`{c}` string" for c in columns))
    base = run_dir(spark, "test_profile")
    files.write_csv(rows.repartition(3), f"{base}/rows")
    got = {r["column_name"]: tuple(r[2:]) for r in profile_csv(spark, f"{base}/rows", "t").collect()}
    assert got == {name: (want[0], 4, *want[1:]) for name, (_, want) in columns.items()}
    files.write_csv(rows.limit(0), f"{base}/empty")
    assert {tuple(r[2:]) for r in profile_csv(spark, f"{base}/empty", "t").collect()} == {("STRING", 0, 0, 0)}
    with pytest.raises(AnalysisException):
        profile_csv(spark, f"{base}/missing", "t")


def test_broken_lines_are_set_aside_and_the_stream_goes_on(spark):
    catalog.ensure_namespace(spark, "test_quarantine")
    base = run_dir(spark, "test_quarantine")
    bronze, aside = (f"test_quarantine.{n}_{uuid.uuid4().hex[:8]}" for n in "ba")
    quarantine.new_tables(spark, bronze, aside)

    def event(event_id: str, **changed) -> str:
        time = "2026-01-01T00:00:00Z"
        return json.dumps({"event_id": event_id, "order_id": 1, "user_id": 2, "op": "u", "status": None, "amount": 1.5, "city": "x\ny",
                           "event_ts": time, "ingest_ts": time, "batch_no": 1} | changed)

    def land(batch: int, *lines: str) -> dict:
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{base}/in/batch={batch}")
        for _ in range(2):  # the second run finds nothing new
            quarantine.run_quarantine_stream(spark, f"{base}/in", bronze, aside, f"{base}/_checkpoint")
        return {r[0]: tuple(r[1:]) for r in quarantine.load_report(spark, f"{base}/in", bronze, aside).collect()}

    bad_json = [event("c")[:-1], "", "7", "null", event("t") + " x", event("w", order_id="many")]
    bad_time = [event("d", event_ts="soon"), event("e", ingest_ts=None), event("f", event_ts="2026-01-01T00:00:00")]
    assert land(1, event("a"), event("a"), *bad_json, *bad_time) == {1: (11, 2, 6, 3)}
    assert land(2, event("b", event_ts="2026-01-01T01:00:00+01:00")) == {1: (11, 2, 6, 3), 2: (1, 1, 0, 0)}
    assert sorted((r["reason"], r["line"]) for r in spark.table(aside).collect()) == sorted(
        [("bad_json", x) for x in bad_json] + [("bad_time", x) for x in bad_time])
    loaded = spark.table(bronze).selectExpr("event_id", "city", "string(event_ts)").collect()
    assert sorted(map(tuple, loaded)) == [(e, "x\ny", "2026-01-01 00:00:00") for e in "aab"]
