"""Jobs that write: atomic batches, stored positions, idempotent sinks, rewritten logs."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tidemark.plans import log_jobs
from tidemark.sources import logs as L
from tidemark.sources import versions as V


def test_enrich_job_publishes_output_and_misses_atomically(spark, sf001, scratch):
    batch = log_jobs.run_enrich_job(spark, sf001, scratch, "latest")
    out = log_jobs.read_enriched(spark, scratch).drop("batch")
    assert_same(out, log_jobs.enrich_latest_job(spark, sf001).toPandas())
    misses = log_jobs.read_enriched(spark, scratch, matched=False).drop("batch")
    assert_same(misses, log_jobs.unmatched_events(spark, sf001, "latest").toPandas())
    assert L.committed_batches(spark, scratch)[0].endswith(f"batch={batch}")
    assert spark.table("users_latest").count() == log_jobs.latest_by_key(spark, sf001).count()


def test_failed_batch_stays_invisible(spark, scratch):
    good = spark.range(5).select(F.col("id").cast("string").alias("key"))
    L.atomic_publish(good, scratch, "ok")
    # A batch whose task fails part-way: the job raises and leaves no commit marker.
    bad = spark.range(10).select(F.when(F.col("id") < 9, F.col("id").cast("string"))
                                 .otherwise(F.raise_error(F.lit("boom"))).alias("key"))
    with pytest.raises(Exception):
        L.atomic_publish(bad.repartition(3), scratch, "broken")
    seen = L.read_published(spark, scratch, "key string")
    assert sorted(r["key"] for r in seen.collect()) == ["0", "1", "2", "3", "4"]
    assert {r["batch"] for r in seen.collect()} == {"ok"}


def test_compaction_and_partitioning_written(spark, sf001, scratch):
    log_jobs.run_compact_user_log_job(spark, sf001, f"{scratch}/compacted")
    compacted = V.read(spark, f"{scratch}/compacted")
    assert_same(compacted.select("key", "value").where("value IS NOT NULL"),
                log_jobs.latest_by_key(spark, sf001).select("key", "value").toPandas())
    log_jobs.run_partition_events_by_key_job(spark, sf001, f"{scratch}/parts", n=4)
    parts = spark.read.parquet(f"{scratch}/parts")
    per_key = parts.where("key IS NOT NULL").groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert parts.count() == spark.read.parquet(f"{sf001}/event_log.parquet").dropDuplicates(["partition", "offset"]).count()
    assert "_SUCCESS" in os.listdir(f"{scratch}/parts")
    # Offsets are unique within each new partition and keep every key's original order.
    assert parts.groupBy("partition", "offset").count().where("count > 1").count() == 0
    pdf = parts.where("key IS NOT NULL").toPandas()
    for _, g in pdf.groupby("key"):
        by_new = g.sort_values("offset")["source_offset"].tolist()
        assert by_new == sorted(by_new)


def test_snapshot_consumer_commits_positions(spark, sf001, scratch):
    snap = log_jobs.run_snapshot_consumer_job(spark, sf001, scratch)
    assert_same(snap, log_jobs.snapshot_consumer_job(spark, sf001).toPandas())
    # The log did not grow, so the resumed group consumes nothing the second time.
    assert log_jobs.run_snapshot_consumer_job(spark, sf001, scratch).count() == 0
    users = pd.read_parquet(f"{sf001}/user_log.parquet")
    ends = users.groupby("partition")["offset"].max() + 1
    own = V.read(spark, scratch, "positions").where("group_id = 'name-consumer'").collect()
    assert len(own) == len(ends) and all(r["next_offset"] <= ends[r["partition"]] for r in own)


def test_custom_joiner_drops_nulls(spark, sf001):
    from tidemark.operators import enrich as E
    from tidemark.operators import tables as T
    users, events = spark.read.parquet(f"{sf001}/user_log.parquet"), spark.read.parquet(f"{sf001}/event_log.parquet")
    looked = E.enrich(events, E.first_versions(T.first_by_key(users)), False)
    only_seven = E.enriched_records(looked, lambda u, v: F.when(F.col("key") == "7", F.concat(u, F.lit(":"), v)))
    rows = only_seven.collect()
    assert rows and all(r["key"] == "7" and ":" in r["value"] for r in rows)


def test_changed_rows_window(spark):
    import datetime as dt
    from tidemark.sources.capture import changed_rows

    t = lambda s: dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, t(10)), (2, t(20)), (3, None), (4, t(40))], "id long, updated_at timestamp")
    lo, hi = F.lit(t(10)), F.lit(t(40))
    assert sorted(r["id"] for r in changed_rows(rows, "updated_at", lo, hi).collect()) == [2]
    assert sorted(r["id"] for r in changed_rows(rows, "updated_at", None, hi).collect()) == [1, 2]


def test_publish_appends(spark, scratch):
    rows = spark.createDataFrame([("k", "v", "events", 0, 1)], "key string, value string, topic string, partition int, offset long")
    L.publish(rows, scratch)
    L.publish(rows.withColumn("offset", F.lit(2).cast("long")), scratch)
    assert sorted(r["offset"] for r in spark.read.parquet(scratch).collect()) == [1, 2]
