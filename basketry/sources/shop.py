"""Readers for the shop's raw tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a raw table: one Parquet dataset per table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw shop table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))
