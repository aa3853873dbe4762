"""Keyed logs stored as Parquet (or read from Kafka): scan, resume, publish, compact.

A log row has the columns of Spark's Kafka source: ``key``, ``value``, ``topic``,
``partition``, ``offset`` and ``timestamp`` (plus ``txn_id`` for transactional
logs). A record is identified by ``(topic, partition, offset)``; dumps taken at
least once may repeat a record as an identical row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ("topic", "partition", "offset")


def read_kafka_log(spark: SparkSession, servers: str, topic: str,
                   starting_offsets: str = "earliest") -> DataFrame:
    """Batch scan of a Kafka topic with string keys and values.

    Needs the spark-sql-kafka package on the classpath; the Parquet form above
    is the one exercised by the tests.
    """
    raw = (spark.read.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp")


def stream_kafka_log(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic read as a stream with string keys and values (needs the spark-sql-kafka package).

    The streaming checkpoint holds the consumed offsets, which replaces a
    consumer group's committed positions.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                                "topic", "partition", "offset", "timestamp")


def write_kafka_log(rows: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed rows to a Kafka topic (key and value as strings).

    Needs the spark-sql-kafka package; Spark's Kafka sink is at-least-once,
    while ``atomic_publish`` gives all-or-nothing batches on files.
    """
    (rows.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: drops repeated ``(topic, partition, offset)`` rows.

    The shuffle is keyed by the record id, which is unique, so it spreads
    evenly however skewed the message keys are.
    """
    return log.dropDuplicates(list(RECORD_ID))


def committed_records(log: DataFrame, markers: DataFrame) -> DataFrame:
    """What a read-committed consumer sees of a transactional log.

    Records written outside a transaction (``txn_id`` null) are visible;
    records of a transaction are visible only when its marker says COMMIT.
    Aborted and still-open transactions are hidden. The marker table has one
    row per finished transaction, so it is a left-semi join on ``txn_id``.
    """
    committed = markers.where(F.col("outcome") == "COMMIT").select("txn_id")
    in_txn = log.where(F.col("txn_id").isNotNull()).join(committed, "txn_id", "left_semi")
    outside = log.where(F.col("txn_id").isNull())
    return outside.unionByName(in_txn.select(*log.columns))


def transaction_state(log: DataFrame, markers: DataFrame) -> DataFrame:
    """Adds ``state``: COMMIT or ABORT from the marker, OPEN without one, NONE outside a transaction.

    Records outside a transaction never meet the markers: a join on their null
    ``txn_id`` would send all of them to a single task.
    """
    m = markers.select("txn_id", F.col("outcome").alias("_outcome"))
    in_txn = (log.where(F.col("txn_id").isNotNull()).join(m, "txn_id", "left")
              .withColumn("state", F.coalesce(F.col("_outcome"), F.lit("OPEN"))).drop("_outcome"))
    outside = log.where(F.col("txn_id").isNull()).withColumn("state", F.lit("NONE"))
    return outside.unionByName(in_txn.select(*outside.columns))


def transaction_extents(log: DataFrame, markers: DataFrame) -> DataFrame:
    """Where each transaction lies: partition, txn_id, first_offset, last_offset and ``state``.

    Records outside transactions are one row for each partition. Copies of records change nothing.
    """
    extents = log.groupBy("partition", "txn_id").agg(F.min("offset").alias("first_offset"),
                                                     F.max("offset").alias("last_offset"))
    return transaction_state(extents, markers)


def stable_offsets(extents: DataFrame) -> DataFrame:
    """How far a committed reader can advance in each partition and still miss nothing.

    ``stable_offset`` is the first record of a transaction that is still open (``txn_id``), or
    ``end_offset``, the offset behind the last record, if there is none.
    """
    is_open = F.col("state") == "OPEN"
    return (extents.groupBy("partition").agg(
        (F.max("last_offset") + 1).alias("end_offset"),
        F.min(F.when(is_open, F.struct("first_offset", "txn_id"))).alias("_open"),
        F.count_if(is_open).alias("open_transactions"))
        .select("partition", "end_offset", F.coalesce("_open.first_offset", "end_offset").alias("stable_offset"),
                "_open.txn_id", "open_transactions"))


def records_after_positions(log: DataFrame, positions: DataFrame, topic: str,
                            group_id: str) -> DataFrame:
    """Records at or past a consumer group's committed position, per partition.

    ``positions`` holds ``group_id, topic, partition, next_offset``; a partition
    with no committed position is read from its start. The position table has
    one row per (group, topic, partition), so it is small by construction.
    """
    pos = (positions.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
           .groupBy("partition").agg(F.max("next_offset").alias("_next")))
    return (log.join(F.broadcast(pos), "partition", "left")
            .where(F.col("_next").isNull() | (F.col("offset") >= F.col("_next")))
            .drop("_next"))


def next_positions(consumed: DataFrame) -> DataFrame:
    """The position to commit after a batch: greatest consumed offset + 1 per partition."""
    return consumed.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def compact(log: DataFrame, tombstone_before: Column | None = None) -> DataFrame:
    """Keep each key's last record per partition, with its original position.

    Null keys are removed. With ``tombstone_before`` (an instant), a key whose
    last record is a tombstone older than it is removed too. Computed as a
    ``max_by`` aggregation, so a hot key is pre-aggregated on the map side.
    """
    cols = log.columns
    rec = F.struct(*[F.col(c) for c in cols])
    last = (log.where(F.col("key").isNotNull())
            .groupBy("partition", "key")
            .agg(F.max_by(rec, F.col("offset")).alias("_r"))
            .select("_r.*"))
    if tombstone_before is not None:
        last = last.where(~(F.col("value").isNull() & (F.col("timestamp") < tombstone_before)))
    return last.select(*cols)


def key_partition(key: Column, n: int) -> Column:
    """Partition number for a key: a hash modulo ``n``, so a key always lands in one partition."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def partition_by_key(log: DataFrame, n: int) -> DataFrame:
    """Re-partition a log so every non-null key lives in exactly one of ``n`` partitions.

    Null-key records are spread by their old position. Each record gets a new
    offset, ``old offset * S + old partition`` with S the number of source
    partitions: unique within a new partition, increasing with the old offset
    for every key (a key came from one source partition), and computed per
    record without numbering a whole partition in one task. The old position
    stays in ``source_partition`` and ``source_offset``.
    """
    sources = log.select((F.max("partition") + 1).cast("long")).scalar()
    spread = F.pmod(F.xxhash64(F.col("partition"), F.col("offset")), F.lit(n)).cast("int")
    new_part = F.when(F.col("key").isNotNull(), key_partition(F.col("key"), n)).otherwise(spread)
    return (log.withColumn("source_partition", F.col("partition"))
            .withColumn("source_offset", F.col("offset"))
            .withColumn("partition", new_part)
            .withColumn("offset", F.col("source_offset") * sources + F.col("source_partition")))


def write_partitioned(log: DataFrame, path: str, mode: str = "append") -> None:
    """Write a log with one folder per partition number, as files that follow each other by offset."""
    (log.repartitionByRange("partition", "offset")
     .sortWithinPartitions("partition", "offset")
     .write.mode(mode).partitionBy("partition").parquet(path))


def publish(rows: DataFrame, path: str) -> None:
    """Append keyed rows to a log folder (not atomic; see ``atomic_publish``)."""
    rows.write.mode("append").parquet(path)


def atomic_publish(rows: DataFrame, log_root: str, batch_id: str | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Publish a whole batch, or none of it, into ``log_root``.

    The batch is written to its own ``batch=<id>`` folder. Spark's job commit
    writes ``_SUCCESS`` only after every task has committed; readers use
    ``read_published`` and see only committed batches. A failed batch leaves
    no ``_SUCCESS`` and is never read. Returns the batch id.
    """
    batch_id = batch_id or uuid.uuid4().hex
    rows.write.mode("errorifexists").partitionBy(partition_by or []).parquet(f"{log_root}/batch={batch_id}")
    return batch_id


def committed_batches(spark: SparkSession, log_root: str) -> list[str]:
    """Folders of batches whose commit marker exists (a listing, not a data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(log_root)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def read_published(spark: SparkSession, log_root: str, schema) -> DataFrame:
    """Read only the committed batches of an atomically published log, with their batch id."""
    dirs = committed_batches(spark, log_root)
    if not dirs:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("string"))
    # The batch id comes back as the partition column of the batch=<id> folders.
    return (spark.read.schema(schema).option("basePath", log_root).parquet(*dirs)
            .withColumn("batch", F.col("batch").cast("string")))
