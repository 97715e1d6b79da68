"""Loading change files that hold unreadable lines.

A stream that parses its files directly either stops at a broken line or turns
it into nulls. Here every line is read as text first: events go to a bronze
table with parsed times, all other lines to a quarantine table with the reason
and the line as it stood, so that they can be mended and landed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.times import try_iso_utc
from basketry.operators.cdc import FLAT_EVENT_COLUMNS
from basketry.operators.quality import QualityGateError
from basketry.schemas import ORDER_CHANGES
from basketry.sources.catalog import dated_table


def landed_lines(reader, landing: str) -> DataFrame:
    """Lines of the files under ``landing`` and the number in their folder's name, ``batch=<number>``.

    ``reader`` is ``spark.read`` or ``spark.readStream``.
    """
    lines = reader.schema("value string").option("recursiveFileLookup", "true").option("lineSep", "\n").text(landing)
    batch = F.regexp_extract(F.col("_metadata.file_path"), "/batch=([0-9]+)/", 1).try_cast("int")
    return lines.select(F.col("value").alias("line"), batch.alias("file_batch"))


def parse_lines(lines: DataFrame, schema: T.StructType = ORDER_CHANGES, times: tuple[str, ...] = ("event_ts", "ingest_ts")) -> DataFrame:
    """Events of JSON lines with their times parsed, beside ``line``, ``file_batch`` and ``reason``.

    ``reason`` is null for a good line; ``bad_json`` if the line is not one whole
    object whose values have the declared types; else ``bad_time`` if one of
    ``times`` is missing or not an ISO time with a zone.
    """
    marked = T.StructType([*schema.fields, T.StructField("_unread", T.StringType())])
    event = F.from_json("line", marked, {"columnNameOfCorruptRecord": "_unread"})
    rows = lines.withColumn("_event", event)
    whole = F.col("line").rlike(r"(?s)\A\s*\{.*\}\s*\z") & F.col("_event").isNotNull() & F.col("_event._unread").isNull()
    parsed = {t: try_iso_utc(F.col(f"_event.{t}")) for t in times}
    untimed = F.lit(False)
    for time in parsed.values():
        untimed |= time.isNull()
    reason = F.when(~whole, "bad_json").when(untimed, "bad_time")
    return rows.select(*[parsed.get(c, F.col(f"_event.{c}")).alias(c) for c in schema.fieldNames()], "line", "file_batch", reason.alias("reason"))


BRONZE = [*FLAT_EVENT_COLUMNS, "file_batch"]
QUARANTINE = ["file_batch", "reason", "line"]


def new_tables(spark: SparkSession, bronze: str, quarantine: str) -> None:
    """Empty catalog tables for :func:`run_quarantine_stream`."""
    none = parse_lines(spark.createDataFrame([], "line string, file_batch int")).withColumn("load_id", F.lit(0).cast("bigint"))
    dated_table(none.select(*BRONZE, "load_id"), bronze, "load_id")
    dated_table(none.select(*QUARANTINE, "load_id"), quarantine, "load_id")


def run_quarantine_stream(spark: SparkSession, landing: str, bronze: str, quarantine: str, checkpoint: str, files_per_batch: int = 32) -> None:
    """Load newly landed change files; unreadable lines are set aside and never stop the stream.

    Both tables are partitioned by ``load_id``, the micro-batch, so one that is
    replayed after a failure replaces what its first attempt wrote.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = parse_lines(batch).withColumn("load_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            rows.where("reason is null").select(*BRONZE, "load_id").write.mode("overwrite").insertInto(bronze)
            rows.where("reason is not null").select(*QUARANTINE, "load_id").write.mode("overwrite").insertInto(quarantine)
        finally:
            rows.unpersist()

    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    query = (landed_lines(reader, landing).writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def load_report(spark: SparkSession, landing: str, bronze: str, quarantine: str) -> DataFrame:
    """Per arrival file: lines read, loaded, and set aside for each reason.

    Lines are counted in the files themselves; fails if any is in neither table.
    """
    outcome = spark.table(bronze).select("file_batch", F.lit(None).cast("string").alias("reason")).unionByName(
        spark.table(quarantine).select("file_batch", "reason"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    reason = F.col("reason")
    stored = outcome.groupBy("file_batch").agg(count(reason.isNull(), "loaded"), count(reason == "bad_json", "bad_json"),
                                               count(reason == "bad_time", "bad_time"))
    read = landed_lines(spark.read, landing).groupBy("file_batch").agg(F.count(F.lit(1)).alias("lines_read"))
    report = read.join(stored, "file_batch", "left").select(F.col("file_batch").alias("batch_no"), "lines_read", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "bad_json", "bad_time")])
    lost = report.where("lines_read != loaded + bad_json + bad_time").first()
    if lost is not None:
        raise QualityGateError(f"lines of change files are in no table: {lost}")
    return report
