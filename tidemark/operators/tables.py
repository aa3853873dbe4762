"""Changelog folds: turn a keyed log into a table of one value per key.

Three null rules exist side by side and are kept apart on purpose:

* ``latest_by_key`` – the last record wins and a tombstone (null value) deletes
  the key; null keys are skipped.
* ``first_by_key``  – the first non-null value wins forever; tombstones and
  null keys are ignored.
* ``key_value_snapshot`` – the last record wins and both null values and the
  null key stay as entries (a plain map fold).

All folds are ``max_by``/``min_by`` aggregations. They are idempotent on
repeated rows, so no de-duplication shuffle is needed, and Spark computes
them as a partial aggregation per map task followed by a final merge: a hot
key sends one partial row per task, never all its records, through the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_COLS = ("key", "value", "timestamp", "partition", "offset")

# Offsets per chunk when a key's records are processed in offset order
# (running maxima, ordered folds). Bounds the rows one task handles per key.
DEFAULT_OFFSET_CHUNK = 1 << 20


def _log_order() -> Column:
    # Log order of one key: offset, since a key lives in one partition; the
    # partition breaks ties should a key ever span partitions.
    return F.struct(F.col("offset"), F.col("partition"))


def latest_by_key(log: DataFrame) -> DataFrame:
    """Last value per key; a tombstone deletes the key. Columns: key, value, timestamp, partition, offset."""
    rec = F.struct(*[F.col(c) for c in RECORD_COLS])
    return (log.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.max_by(rec, _log_order()).alias("_r"))
            .select("_r.*")
            .where(F.col("value").isNotNull()))


def first_by_key(log: DataFrame) -> DataFrame:
    """First non-null value per key, never replaced. Columns: key, value, timestamp, partition, offset."""
    rec = F.struct(*[F.col(c) for c in RECORD_COLS])
    return (log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .groupBy("key")
            .agg(F.min_by(rec, _log_order()).alias("_r"))
            .select("_r.*"))


def key_value_snapshot(log: DataFrame) -> DataFrame:
    """Key to last value, keeping null values and the null key as entries.

    Keyed records follow offset order; null-key records can sit in any
    partition, so for them the order is (timestamp, partition, offset).
    """
    null_key = F.col("key").isNull()
    order = F.struct(F.when(null_key, F.col("timestamp")).alias("t"),
                     F.when(null_key, F.col("partition")).alias("p"),
                     F.col("offset").alias("o"), F.col("partition").alias("p2"))
    return (log.groupBy("key")
            .agg(F.max_by(F.col("value"), order).alias("value"))
            .select("key", "value"))


def with_effective_time(log: DataFrame, chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Adds ``eff``: the running maximum of ``timestamp`` in offset order within each key.

    A record's effective time never precedes an earlier record's, so clocks
    running backwards cannot reorder a key's history. The running maximum is
    computed per (key, offset chunk) and combined with the maximum of all
    earlier chunks of the key, so even a key holding a large share of the log
    is spread over many tasks.
    """
    keyed = log.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    w_in = (Window.partitionBy("key", "_chunk").orderBy("offset", "partition")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed.withColumn("_local", F.max("timestamp").over(w_in))
    # Taken from the windowed rows, which are already partitioned by (key, chunk): no new shuffle.
    per_chunk = local.groupBy("key", "_chunk").agg(F.max("_local").alias("_cmax"))
    w_prev = (Window.partitionBy("key").orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.select("key", "_chunk", F.max("_cmax").over(w_prev).alias("_carry"))
    return (local.join(carry, ["key", "_chunk"], "left")
            .withColumn("eff", F.greatest("_local", "_carry"))
            .drop("_chunk", "_local", "_carry"))


def version_history(log: DataFrame, chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Every version of every key with the interval during which it was current.

    Columns: key, value (null for a deletion), valid_from (the record's
    effective time), valid_to (the next record's effective time; null while
    current) and offset. A version is current at instant t when
    valid_from <= t < valid_to. The next record is found within the (key,
    offset chunk) and, at a chunk's end, from the first record of the key's
    next chunk, so no task holds a whole key.
    """
    from tidemark.sources.logs import distinct_records

    records = distinct_records(log.where(F.col("key").isNotNull()))
    versions = with_effective_time(records.select("key", "value", "timestamp", "partition", "offset"), chunk)
    versions = versions.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    w_in = Window.partitionBy("key", "_chunk").orderBy("offset", "partition")
    firsts = (versions.groupBy("key", "_chunk")
              .agg(F.min_by("eff", F.struct("offset", "partition")).alias("_first_eff")))
    w_next = Window.partitionBy("key").orderBy("_chunk")
    following = firsts.select("key", "_chunk", F.lead("_first_eff").over(w_next).alias("_next_chunk_eff"))
    return (versions.withColumn("_next", F.lead("eff").over(w_in))
            .join(following, ["key", "_chunk"], "left")
            .select("key", "value", F.col("eff").alias("valid_from"),
                    F.coalesce("_next", "_next_chunk_eff").alias("valid_to"), "offset"))


def users_as_of(log: DataFrame, at, chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Each key's value as it stood at instant ``at``: the table an event then would meet.

    Per key, the record with the greatest offset among those whose effective
    time is at or before ``at``; keys whose chosen record is a tombstone, or
    that have no record yet, are absent.
    """
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    rec = F.struct("key", "value", "timestamp", "offset")
    return (with_effective_time(log.where(F.col("key").isNotNull()), chunk)
            .where(F.col("eff") <= at_col)
            .groupBy("key")
            .agg(F.max_by(rec, _log_order()).alias("_r"))
            .select("_r.*")
            .where(F.col("value").isNotNull()))


def custom_reduce(log: DataFrame, reducer: Callable[[Column, Column], Column],
                  value_type: str = "string", combine: Callable[[Column, Column], Column] | None = None,
                  chunk: int = DEFAULT_OFFSET_CHUNK, skip_null_values: bool = True) -> DataFrame:
    """Fold each key's values strictly in log order with ``reducer(acc, next)``, starting from the first.

    ``reducer`` is a Column function, so the fold runs inside Spark's higher-order ``aggregate``.
    Any reducer will do, but as each step needs the one before, all values of a key meet in one
    task. ``combine(earlier, later)``, which joins the results of two stretches of a key's log,
    lifts that: each stretch of ``chunk`` offsets is folded by itself and then combined in order.
    An associative reducer is its own ``combine``. Columns: key, value, records.
    """
    src = log.where(F.col("key").isNotNull())
    if skip_null_values:
        src = src.where(F.col("value").isNotNull())
    src = src.dropDuplicates(["partition", "offset"])

    def fold(items: Column, step: Callable[[Column, Column], Column]) -> Column:
        ordered = F.array_sort(items)
        head = F.element_at(ordered, 1)["v"]
        rest = F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0)))
        return F.aggregate(rest, head.cast(value_type), lambda acc, x: step(acc, x["v"]).cast(value_type))

    stretch = F.floor(F.col("offset") / F.lit(chunk)) if combine else F.lit(0)
    per_chunk = (src.withColumn("_chunk", stretch).groupBy("key", "_chunk")
                 .agg(fold(F.collect_list(F.struct(F.col("offset").alias("o"), F.col("partition").alias("p"),
                                                   F.col("value").alias("v"))), reducer).alias("_part"),
                      F.count(F.lit(1)).alias("_n")))
    return (per_chunk.groupBy("key")
            .agg(fold(F.collect_list(F.struct(F.col("_chunk").alias("o"), F.col("_part").alias("v"))),
                      combine or reducer).alias("value"),
                 F.sum("_n").alias("records")))
