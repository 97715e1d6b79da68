"""File sources and sinks: CSV, JSON lines and Parquet, partitioned layouts,
bronze ingestion, compaction and storage statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# CSV that gives every value back: quotes are doubled, null is \\N (so a text of just \\N reads
# as null), empty text stays empty, and spaces, line breaks and microseconds are kept.
CSV_FORMAT = {
    "header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV, replacing whatever was at ``path``; parent folders are created."""
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV with a declared schema, or inferred types when none is given."""
    reader = spark.read.options(**CSV_FORMAT)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, bronze: str, quarantine: str,
               keys: Sequence[str] = ()) -> DataFrame:
    """Load headered CSV into a typed bronze table and set aside rows that do not fit the schema.

    ``keys`` are 64-bit columns that exporters may write with a decimal point:
    ``7.0`` is read as 7, digit by digit, so that large keys stay exact. A row
    with a fractional or too large key, or with another value that does not
    parse, goes to ``quarantine`` with a reason and all its columns as text.
    Returns one row: rows_read, rows_loaded, rows_quarantined.
    """
    names = schema.fieldNames()
    as_read = T.StructType([T.StructField(f.name, T.StringType() if f.name in keys else f.dataType) for f in schema.fields]
                           + [T.StructField("_malformed", T.StringType())])
    rows = spark.read.options(**CSV_FORMAT, columnNameOfCorruptRecord="_malformed").schema(as_read).csv(path)
    whole = {k: F.when(F.col(k).rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.substring_index(k, ".", 1).try_cast("bigint")) for k in keys}
    reason = F.when(F.col("_malformed").isNotNull(), "malformed_value")
    for key, value in whole.items():
        reason = reason.when(F.col(key).isNotNull() & value.isNull(), f"{key}_not_whole")
    lineage = [F.col("_metadata.file_path").alias("source_file"), F.current_timestamp().alias("ingested_at")]
    marked = rows.select("*", *lineage, reason.alias("reason"))
    good = marked.where("reason is null")
    good.select(*[whole.get(n, F.col(n)).alias(n) for n in names], "source_file", "ingested_at").write.mode("append").parquet(bronze)
    marked.where("reason is not null").select(*[F.col(n).cast("string").alias(n) for n in names], F.col("_malformed").alias("line"),
                                              "source_file", "ingested_at", "reason").write.mode("append").parquet(quarantine)
    count = lambda df, name: df.agg(F.count(F.lit(1)).alias(name), F.lit(1).alias("_one"))
    read = count(spark.read.options(**CSV_FORMAT).csv(path), "rows_read")
    loaded, aside = count(spark.read.parquet(bronze), "rows_loaded"), count(spark.read.parquet(quarantine), "rows_quarantined")
    return read.join(loaded, "_one").join(aside, "_one").drop("_one")


def write_jsonl_batches(df: DataFrame, path: str, batch_col: str, mode: str = "overwrite") -> None:
    """One UTF-8 JSON-lines file per batch value, nulls written as explicit nulls.

    Files land in ``batch=<value>`` folders; the batch column stays inside
    every object too. Rows are shuffled by batch so each batch is one file.
    """
    (df.withColumn("batch", F.col(batch_col))
       .repartition("batch")
       .write.mode(mode)
       .partitionBy("batch")
       .option("ignoreNullFields", False)
       .option("encoding", "UTF-8")
       .json(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with an explicit schema (folder partition columns are dropped)."""
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())


def partitioned_write(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """One folder per value of ``by``. Rows are clustered by it first, so a small
    value becomes one file; adaptive execution splits a large one over tasks."""
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)


def with_source_columns(df: DataFrame) -> DataFrame:
    """Add bronze lineage: load time, source file and load date."""
    return df.select("*",
                     F.current_timestamp().alias("ingested_at"),
                     F.col("_metadata.file_path").alias("source_file"),
                     F.current_date().alias("load_date"))


def bronze_schema(schema: T.StructType) -> T.StructType:
    """A raw schema plus the bronze lineage columns."""
    return T.StructType(schema.fields + [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ])


def bronze_ingest(spark: SparkSession, source: str, schema: T.StructType, target: str,
                  fmt: str = "parquet") -> DataFrame:
    """Append the source's not-yet-ingested files to a bronze Parquet table.

    Raw rows are kept as they are, with ``ingested_at``, ``source_file`` and
    ``load_date``. A file already in bronze is skipped, so a rerun adds
    nothing and leaves bronze unchanged.
    """
    full = bronze_schema(schema)
    # An empty append creates the table on the first run and adds no rows later.
    spark.createDataFrame([], full).write.mode("append").parquet(target)
    seen = spark.read.schema(full).parquet(target).select("source_file").distinct()
    incoming = with_source_columns(spark.read.format(fmt).schema(schema).load(source))
    (incoming.join(seen, "source_file", "left_anti")
             .select(*full.fieldNames())
             .write.mode("append").parquet(target))
    return spark.read.schema(full).parquet(target)


def compact(spark: SparkSession, source: str, target: str, max_files: int) -> DataFrame:
    """Rewrite a dataset of many small files into at most ``max_files`` files.

    ``coalesce`` merges read tasks without a shuffle, so every row is read
    once and written once. The source is never overwritten.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a new path")
    spark.read.parquet(source).coalesce(max_files).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def compact_partitions(spark: SparkSession, source: str, target: str, by: Sequence[str]) -> DataFrame:
    """Rewrite a partitioned dataset with one file per partition folder, or a few where it is large."""
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a new path")
    partitioned_write(spark.read.parquet(source), target, by)
    return spark.read.parquet(target)


def storage_profile(spark: SparkSession, path: str, fmt: str, dataset: str,
                    partition_key: str | None = None, schema: T.StructType | None = None,
                    options: dict | None = None) -> DataFrame:
    """One row: data files, bytes, partition folders and rows of a written dataset.

    File paths and sizes come from the reader's file metadata, so hidden
    files and commit markers never count. Rows are counted per file first,
    then everything is summed in one pass.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    per_file = (reader.load(path)
                      .groupBy(F.col("_metadata.file_path").alias("file_path"),
                               F.col("_metadata.file_size").alias("file_size"))
                      .agg(F.count(F.lit(1)).alias("rows")))
    if partition_key:
        parts = F.countDistinct(F.regexp_extract("file_path", f"/{partition_key}=([^/]+)/", 1))
    else:
        parts = F.lit(0)
    return per_file.agg(F.lit(dataset).alias("dataset"),
                        F.count(F.lit(1)).cast("bigint").alias("files"),
                        F.sum("file_size").cast("bigint").alias("bytes"),
                        parts.cast("bigint").alias("partitions"),
                        F.sum("rows").cast("bigint").alias("rows"))
