"""Tables and logs that are kept from run to run, while their inputs grow; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from tidemark.operators import tables as T
from tidemark.plans import log_jobs, parcel_jobs, table_jobs
from tidemark.sources import logs as L
from tidemark.sources import versions as V

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOG = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def add(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def add_users(spark, root, rows):
    """(key, value, partition, offset, txn_id)"""
    add(spark, root, "user_log", [(k, v, "users", p, o, START + dt.timedelta(seconds=o), x) for k, v, p, o, x in rows],
        f"{LOG}, txn_id long")


def add_markers(spark, root, rows):
    add(spark, root, "txn_markers", rows, "txn_id long, outcome string")


def pairs(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


def random_log(seed):
    """Stretches of records and of markers that come later, often much later, than their transactions."""
    rng = random.Random(seed)
    txns = [(i, rng.choice(["COMMIT", "COMMIT", "ABORT"])) for i in range(12)]
    stretches, offset = [], 0
    for i in range(4):
        rows = []
        for _ in range(30):
            offset += rng.randint(1, 3)
            key = rng.choice("abcdef")
            rows.append((key, rng.choice([None, f"{key}{offset}", f"{key}{offset}"]), "abcdef".index(key) % 2, offset,
                         rng.choice([None, *range(3 * i, 3 * i + 3)])))
        late = [t for t in txns if t[0] // 3 <= i and rng.random() < 0.5]
        txns = [t for t in txns if t not in late]
        stretches.append((rows, late))
    return stretches, txns


@pytest.mark.parametrize("seed", [1])
def test_late_commits_reach_table_and_consumer_once(spark, scratch, seed):
    root, stretches = f"{scratch}/in", random_log(seed)
    add(spark, root, "consumer_positions", [], "group_id string, topic string, partition int, next_offset long")
    add_markers(spark, root, [(99, "COMMIT")])
    seen = defaultdict(int)
    for rows, markers in [*stretches[0], ([], stretches[1])]:
        if rows:
            add_users(spark, root, [*rows, rows[0]])
        add_markers(spark, root, markers)
        table = table_jobs.committed_users_table_job(spark, root, f"{scratch}/table")
        assert_same(table, duck_folders(table_jobs.COMMITTED_USERS_TABLE_SQL, root))
        log_jobs.run_snapshot_consumer_job(spark, root, f"{scratch}/consumer", "late")
        positions = {r.partition: r for r in V.read(spark, f"{scratch}/consumer", "positions").collect()}
        for r in log_jobs.last_stable_offsets(spark, root).collect():
            assert positions[r.partition].next_offset == r.stable_offset
            assert positions[r.partition].read_to == r.end_offset
        for key, value in pairs(V.read(spark, f"{scratch}/consumer", "snapshot")):
            seen[key, value] += value is not None
    assert max(seen.values()) == 1
    before = V.current(spark, f"{scratch}/consumer")
    assert log_jobs.run_snapshot_consumer_job(spark, root, f"{scratch}/consumer", "late").count() == 0
    assert V.current(spark, f"{scratch}/consumer").number == before.number + 1
    assert V.read(spark, f"{scratch}/table", "deletes").count() == 0  # nothing is open any more


def duck_folders(sql, root):
    """DuckDB over tables that are folders of files."""
    import duckdb
    import os
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(root):
        con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}/*.parquet')")
    return con.execute(sql).df()


def test_record_of_a_late_transaction_is_delivered(spark, scratch):
    add(spark, scratch, "consumer_positions", [("g", "users", 0, 0)], "group_id string, topic string, partition int, next_offset long")
    add_users(spark, scratch, [("a", "late", 0, 0, 1), ("b", "now", 0, 1, None), ("c", "lost", 0, 2, 2)])
    add_markers(spark, scratch, [(2, "ABORT")])
    out = f"{scratch}/out"
    assert pairs(log_jobs.run_snapshot_consumer_job(spark, scratch, out, "g")) == [("b", "now")]
    add_markers(spark, scratch, [(1, "COMMIT")])
    add_users(spark, scratch, [("d", "new", 0, 3, None)])
    assert pairs(log_jobs.run_snapshot_consumer_job(spark, scratch, out, "g")) == [("a", "late"), ("d", "new")]
    assert pairs(log_jobs.run_snapshot_consumer_job(spark, scratch, out, "g")) == []


def test_missed_events_are_recovered_once(spark, scratch):
    def add_events(rows):
        add(spark, scratch, "event_log", [(k, f"e{o}", "events", 0, o, START + dt.timedelta(seconds=t)) for k, o, t in rows], LOG)

    add_users(spark, scratch, [("a", "Ann", 0, 50, None)])
    add_events([("a", 0, 10), ("a", 1, 60), ("b", 2, 10), ("c", 3, 10), ("a", 0, 10)])
    out = f"{scratch}/out"
    assert pairs(table_jobs.recover_missed_events_job(spark, scratch, out), "offset", "value") == [(0, "User Ann sent e0")]
    add_users(spark, scratch, [("b", "Bo", 0, 55, None)])
    add_events([("b", 4, 20), ("b", 5, 55)])
    for _ in range(2):
        found = table_jobs.recover_missed_events_job(spark, scratch, out)
        assert pairs(found, "offset", "value") == [(0, "User Ann sent e0"), (2, "User Bo sent e2"), (4, "User Bo sent e4")]
    assert pairs(V.read(spark, out, "waiting"), "key") == [("c",)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_users_leave_only_their_delete(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    erased = table_jobs.erase_deleted_users_job(spark, root, scratch)
    assert_same(erased.where("topic != 'mysql-users'"), duck(table_jobs.ERASED_LOG_RECORDS_SQL, root))
    assert erased.where("topic = 'mysql-users'").count() > 0
    markers = spark.read.parquet(f"{root}/txn_markers.parquet")
    for topic, name in table_jobs.LOGS.items():
        old, new = spark.read.parquet(f"{root}/{name}.parquet"), V.read(spark, scratch, topic)
        gone = old.join(erased.where(F.col("topic") == topic), ["partition", "offset"], "left_semi").count()
        assert gone > 0 and new.count() == old.count() - gone and new.exceptAll(old.select(new.columns)).count() == 0
    before, after = (T.latest_by_key(L.committed_records(x, markers)) for x in (
        spark.read.parquet(f"{root}/user_log.parquet"), V.read(spark, scratch, "users")))
    assert_same(after, before)
    assert table_jobs.erase_deleted_users_job(spark, root, scratch).count() == 0


def test_published_changes_bring_the_log_in_line(spark, sf001, scratch):
    changes = table_jobs.sync_users_log_job(spark, sf001, f"{scratch}/log").withColumn("offset", F.lit(1 << 40))
    log = L.committed_records(spark.read.parquet(f"{sf001}/user_log.parquet"), spark.read.parquet(f"{sf001}/txn_markers.parquet"))
    both = log.unionByName(changes, allowMissingColumns=True)
    rows = spark.read.parquet(f"{sf001}/user_rows.parquet").where("name is not null")
    assert_same(T.latest_by_key(both).select("key", "value"), rows.selectExpr("cast(id as string) key", "name value").toPandas())


def test_archive_takes_whole_parcels_once(spark, sf001, scratch):
    moved = pairs(parcel_jobs.archive_parcels_job(spark, sf001, 30, scratch), "_id")
    live, archive = V.read(spark, scratch, "live"), V.read(spark, scratch, "archive")
    assert pairs(archive, "_id") == moved and len(moved) > 0
    assert live.join(archive, "id", "left_semi").count() == 0
    docs = spark.read.parquet(f"{sf001}/parcel_docs.parquet")
    assert_same(live.unionByName(archive).select(docs.columns), docs.toPandas())
    assert parcel_jobs.archive_parcels_job(spark, sf001, 30, scratch).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timelines_match_plain_python(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    found = parcel_jobs.parcel_timelines_job(spark, root, scratch)
    assert_same(found.select("id", "status", "since", "events"), duck(parcel_jobs.PARCEL_TIMELINES_SQL, root))
    parcels = defaultdict(list)
    for r in parcel_jobs.reindex_parcels_job(spark, root).where("id is not null").collect():
        parcels[r.id].append(r)
    for r in found.collect():
        own = sorted(parcels[r.id], key=lambda x: x._id, reverse=True)
        own.sort(key=lambda x: (x.time is not None, x.time or START))
        assert [tuple(x) for x in r.history] == [(x.time, x.status) for x in own]


def test_rewritten_tables_have_one_version_for_readers(spark, sf001, scratch):
    for _ in range(2):
        log_jobs.run_compact_user_log_job(spark, sf001, f"{scratch}/log")
        parcel_jobs.run_reindex_parcels_job(spark, sf001, f"{scratch}/parcels")
    assert_same(V.read(spark, f"{scratch}/log"), log_jobs.compact_user_log_job(spark, sf001).toPandas())
    columns = ["_id", "_index", "id", "time", "status"]
    assert_same(V.read(spark, f"{scratch}/parcels").select(columns), parcel_jobs.reindex_parcels_job(spark, sf001).toPandas())
