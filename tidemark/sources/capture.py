"""Incremental capture of changed database rows.

A capture run reads the rows whose change timestamp lies after the last
captured instant ``lo`` (exclusive) and before the capture instant ``hi``
(exclusive). Rows without a change timestamp are never captured, a row
committed late with a timestamp at or below ``lo`` is missed, and deletes are
not seen: these are the semantics of timestamp-based capture. ``lo`` only
advances after the batch it produced has been committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def changed_rows(rows: DataFrame, ts_col: str, lo: Column | None, hi: Column) -> DataFrame:
    """Rows with ``lo < ts < hi`` (no lower bound when ``lo`` is None or null)."""
    ts = F.col(ts_col)
    cond = ts.isNotNull() & (ts < hi)
    if lo is not None:
        cond = cond & (lo.isNull() | (ts > lo))
    return rows.where(cond)


def read_changed_rows_jdbc(spark: SparkSession, url: str, table: str, ts_col: str, lo: str | None, hi: str,
                           properties: dict | None = None, partition_column: str | None = None,
                           lower_bound: int | None = None, upper_bound: int | None = None,
                           num_partitions: int = 1) -> DataFrame:
    """Changed rows read over JDBC, with the time range pushed into the database query.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    parallel range queries. Needs the database's JDBC driver on the classpath;
    the Parquet form (``changed_rows`` over a table) is the one tested here.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    rows = reader.load()
    lo_c = F.lit(lo).cast("timestamp") if lo else None
    return changed_rows(rows, ts_col, lo_c, F.lit(hi).cast("timestamp"))
