"""Keyed tables kept up to date from streams: the users table and the parcel status board.

Both are streaming aggregations (``max_by``/``min_by`` per key) in update
mode: Spark's state store holds one row per key, each micro-batch emits the
keys it changed, and the sink upserts them. Order within a batch follows the
aggregation's ordering (log offsets, or document time), not arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.buckets import DOC_FIELDS, latest_first_key
from tidemark.streaming.sinks import write_batch

TABLE_COLS = ("key", "value", "timestamp", "partition", "offset")


def users_table_changes(log: DataFrame, mode: str = "latest") -> DataFrame:
    """Per-key changes of the users table as records stream in (deletes flagged in latest mode)."""
    rec = F.struct(*[F.col(c) for c in TABLE_COLS])
    order = F.struct(F.col("offset"), F.col("partition"))
    keyed = log.where(F.col("key").isNotNull())
    if mode == "latest":
        agg = keyed.groupBy("key").agg(F.max_by(rec, order).alias("_r"))
    elif mode == "first":
        agg = keyed.where(F.col("value").isNotNull()).groupBy("key").agg(F.min_by(rec, order).alias("_r"))
    else:
        raise ValueError(f"mode must be 'latest' or 'first', not {mode!r}")
    return agg.select("_r.*", F.col("_r.value").isNull().alias("_deleted"))


def parcel_status_changes(docs: DataFrame) -> DataFrame:
    """Per-parcel document count and latest document as documents stream in, in any order."""
    doc = F.struct(*[F.col(c) for c in DOC_FIELDS])
    return (docs.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("doc_count"), F.min_by(doc, latest_first_key()).alias("_d"))
            .select("id", "doc_count", "_d._id", "_d._index", "_d.time", "_d.status",
                    F.lit(False).alias("_deleted")))


def upsert_writer(root: str):
    """foreachBatch function writing a batch's changed keys to the upsert table at ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
    return write


def state_store_stats(spark, checkpoint: str) -> DataFrame:
    """Keys held in a users-table stream's state store, per log partition and state partition.

    Read with Spark's state data source from the query's checkpoint: this is
    what a restart restores. Columns: partition, state_partition, keys.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return (state.groupBy(F.col("value.valueWithExtremumOrdering.partition").alias("partition"),
                          F.col("partition_id").alias("state_partition"))
            .agg(F.count(F.lit(1)).alias("keys")))
