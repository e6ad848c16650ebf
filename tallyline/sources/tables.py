"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name``, a Parquet file or a folder of them, from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
