"""Continuous enrichment: two logs read as streams, each event matched once the users log has passed it.

Both logs are first stored as they arrive, micro-batch by micro-batch. A release step then
matches the stored events that are due with the same as-of join as the batch jobs. So it
doesn't matter how each log is cut into batches or which of them runs ahead: an event waits
until the users log has been read past its time, and meets the user current at that time.

Below ``root``: ``users`` and ``events`` hold the logs as read, ``steps`` what each release
step has decided, in one commit, and ``checkpoints`` the streams' positions.

A log's partitions are read at their own pace. The users log has been read past an instant only
once each of its partitions has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import format_message
from tidemark.operators.enrich import enrichable_events
from tidemark.streaming.sinks import consume, last_batch, read_batches, write_batch

LOOK_UP = Callable[[DataFrame, DataFrame], DataFrame]
EVENTS = "key string, value string, partition int, offset long, timestamp timestamp"
# A step's rows: events that matched, found no user or still wait, and one row whose offset is
# the last batch of events that the step has seen.
MATCHED, MISSED, WAITING, SEEN = "matched", "missed", "waiting", "seen"
STEPS = f"{EVENTS}, state string"


def run_enrichment(users: DataFrame, events: DataFrame, root: str, look_up: LOOK_UP, complete: bool = True,
                   partitions: int = 1) -> None:
    """Read what both streams have, then match the events that are due; call it again to go on.

    ``look_up(events, users)`` gives the events with ``user`` and ``matched``. With ``complete``
    the logs have been read to an agreed end and no event waits. Without it, an event waits for a
    later run until each of the users log's ``partitions`` has a record after it.
    """
    consume(users, f"{root}/users", f"{root}/checkpoints/users")
    consume(enrichable_events(events), f"{root}/events", f"{root}/checkpoints/events")
    release(users.sparkSession, root, users.schema, look_up, complete, partitions)


def without_decided(fresh: DataFrame, decided: DataFrame) -> DataFrame:
    """Fresh events without copies of records that an earlier step has decided.

    A log goes on where it ended, so mostly no decided record lies between the first and last fresh
    offset of its partition. Then there is nothing to compare, and the events needn't be shuffled.
    """
    # One row for each partition of the log
    spans = [x for x in fresh.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
             if x.low is not None]
    if not spans:
        return fresh
    # The outer bounds let the reader skip older files, the join tells the partitions apart.
    near = decided.where(F.col("offset").between(min(x.low for x in spans), max(x.high for x in spans)))
    span = F.broadcast(fresh.sparkSession.createDataFrame(spans, "partition int, low long, high long"))
    in_reach = (near.join(span, "partition").where(F.col("offset").between(F.col("low"), F.col("high")))
                .select("partition", "offset"))
    return fresh if in_reach.isEmpty() else fresh.join(in_reach, ["partition", "offset"], "left_anti").select(fresh.columns)


def release(spark: SparkSession, root: str, users_schema: T.StructType, look_up: LOOK_UP, complete: bool,
            partitions: int = 1) -> None:
    """Decide the events that are due, as one committed step; a step that fails is simply repeated."""
    columns = [x.split()[0] for x in EVENTS.split(", ")]
    last, newest = last_batch(spark, f"{root}/steps"), last_batch(spark, f"{root}/events")
    open_events = read_batches(spark, f"{root}/events", EVENTS)
    if last is None:
        open_events = open_events.where(F.col("batch") <= F.lit(newest)).select(columns)
    else:
        steps = read_batches(spark, f"{root}/steps", STEPS)
        previous = steps.where(F.col("batch") == last)
        seen = previous.where(F.col("state") == SEEN).agg(F.max("offset")).first()[0]
        fresh = (open_events.where(F.col("batch").between(F.lit(-1 if seen is None else seen + 1), F.lit(newest)))
                 .select(columns))
        open_events = (without_decided(fresh, steps.where(F.col("state") != SEEN))
                       .union(previous.where(F.col("state") == WAITING).select(columns)))
    users = read_batches(spark, f"{root}/users", users_schema).drop("batch")
    if complete:
        due = F.lit(True)
    else:
        read_to, n_read = (users.groupBy("partition").agg(F.max("timestamp").alias("at"))
                           .agg(F.min("at"), F.count("*")).first())
        due = F.coalesce(F.col("timestamp") < F.lit(read_to if n_read >= partitions else None), F.lit(False))
    value = F.when(F.col("matched"), format_message(F.col("user"), F.col("value"))).otherwise(F.col("value"))
    state = F.when(F.col("matched"), MATCHED).otherwise(MISSED)
    looked = look_up(open_events.where(due), users).withColumn("state", state).withColumn("value", value)
    mark = spark.range(1).select(
        *(F.lit(newest).alias(c) if c == "offset" else F.lit(None).alias(c)
          for c in columns), F.lit(SEEN).alias("state"))
    rows = (looked.select(*columns, "state").union(open_events.where(~due).withColumn("state", F.lit(WAITING)))
            .union(mark))
    write_batch(rows.select(*(F.col(f.name).cast(f.dataType) for f in T.StructType.fromDDL(STEPS))), f"{root}/steps",
                0 if last is None else last + 1)


def read_enriched(spark: SparkSession, root: str, state: str = MATCHED) -> DataFrame:
    """Events decided so far: the written records, or with MISSED those that found no user."""
    return read_batches(spark, f"{root}/steps", STEPS).where(F.col("state") == state).drop("batch", "state")
