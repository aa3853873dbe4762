"""Reading the named tables of a dataset folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
