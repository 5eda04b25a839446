"""Raw tables stored as Parquet, one file or folder per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one raw table; filters and projections applied later are pushed into this scan."""
    return spark.read.parquet(table_path(base, name))
