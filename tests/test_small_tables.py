"""Jobs on small tables, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tidemark.operators import datasets, tables
from tidemark.plans import log_jobs, parcel_jobs
from tidemark.sources.logs import read_published

LOG = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{text}").replace(tzinfo=dt.timezone.utc)


def save(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_events_per_user_day(spark, scratch):
    users = [("a", "Ann", 0, "01-01T10:00"), ("a", "Anna", 1, "01-02T10:00"), ("a", None, 2, "01-03T10:00"),
             ("b", "Bo", 3, "01-03T00:00"), ("c", "lost", 4, "01-01T05:00"), ("c", "Cy", 5, "01-01T04:00")]
    save(spark, scratch, "user_log", [(k, v, "users", 0, o, at(t)) for k, v, o, t in users], LOG)
    events = [("a", "01-01T09:00"), ("a", "01-01T11:00"), ("a", "01-02T01:00"), ("a", "01-03T23:00"),
              ("a", "01-04T00:00"), ("b", "01-02T23:59"), ("b", "01-03T01:00"), ("c", "01-01T01:00"), ("d", "01-01T00:00")]
    rows = [(k, "", "events", 0, i, at(t)) for i, (k, t) in enumerate(events)]
    save(spark, scratch, "event_log", [*rows, rows[0], (None, "x", "events", 0, 90, at("01-01T00:00")),
                                       ("a", None, "events", 0, 91, at("01-01T00:00"))], LOG)
    found = log_jobs.events_per_user_day(spark, scratch).withColumn("day", F.dayofmonth("day"))
    assert rows_of(found, "key", "day", "events", "name") == [
        ("a", 1, 2, "Ann"), ("a", 2, 1, "Anna"), ("a", 3, 1, "Anna"), ("a", 4, 1, None),
        ("b", 2, 1, None), ("b", 3, 1, "Bo"), ("c", 1, 1, "Cy"), ("d", 1, 1, None)]


def test_lost_changes_are_published_again(spark, scratch):
    users = [("a", "old", 0, 1), ("a", "new", 1, 2), ("b", "x", 2, 2), ("b", "y", 3, 1), ("c", None, 4, 2),
             ("d", "open", 5, 3), ("e", "plain", 6, None), (None, "n", 7, 2)]
    save(spark, scratch, "user_log", [(k, v, "users", 0, o, at("01-01T00:00"), x) for k, v, o, x in [*users, users[1]]],
         f"{LOG}, txn_id long")
    save(spark, scratch, "txn_markers", [(1, "COMMIT"), (2, "ABORT")], "txn_id long, outcome string")
    found = log_jobs.republish_aborted_users_job(spark, scratch)
    assert rows_of(found, "key", "value", "topic", "aborted_txn_id") == [("a", "new", "users", 2), ("c", None, "users", 2)]


def test_uniform_statuses_without_repeated_events(spark, scratch):
    t = at("01-01T00:00")
    rows = [("d2", "parcels-000001", "7", t, " ready"), ("d1", "parcels-000002", "7", t, "READY "),
            ("d3", "parcels-000001", "7", t, None), ("d4", "parcels-000001", "7", t, None),
            ("d5", "parcels-000001", None, None, "on_hold\t")]
    schema = "_id string, _index string, id string, time timestamp, status string"
    save(spark, scratch, "parcel_docs", rows, schema)
    found = parcel_jobs.reindex_parcels_job(spark, scratch)
    assert rows_of(found, "_id", "_index", "status") == [
        ("d1", "parcels-000002", "READY"), ("d3", "parcels-000001", None), ("d5", "parcels-000001", "ON_HOLD\t")]


def test_top_parcels_among_very_many_with_similar_counts(spark, scratch):
    rows = spark.range(60_000).select(F.explode(F.array_repeat(F.col("id").cast("string"), 2)).alias("id"))
    busy = spark.range(20).select(F.explode(F.array_repeat(F.concat(F.lit("x"), "id"), 3)).alias("id"))
    rows.union(busy).write.parquet(f"{scratch}/parcel_docs.parquet")
    found = parcel_jobs.approx_top_parcels(spark, scratch).collect()
    assert {r["id"] for r in found} == {f"x{i}" for i in range(20)}


def test_paths_of_deeply_nested_bodies(spark):
    body = '{"k": ' * 66 + "1" + "}" * 66
    found = datasets.schema_discover(spark.createDataFrame([(body,)], "body string"))
    assert found.count() == 66


def test_schema_of_odd_bodies(spark):
    bodies = [None, "", "[1]", "{} x", "{}", '{"a": 1, "A": 1.0, "b": {"a": null}}', '{"a": -20, "b": {"a": [{"c": 1}]}}',
              '{"a": 1e3, "a.b": true, "\\ud800": "x", "n": ' + "9" * 30 + "}"]
    found = datasets.schema_discover(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {(r["path"], r["json_type"]): r["docs"] for r in found.collect()} == {
        ("a", "integer"): 2, ("A", "number"): 1, ("b", "object"): 2, ("b.a", "null"): 1, ("b.a", "array"): 1,
        ("a", "number"): 1, ("a.b", "boolean"): 1, ("?", "string"): 1, ("n", "integer"): 1}


@pytest.mark.parametrize("combine", [False, True])
def test_any_reducer_folds_in_log_order(spark, combine):
    log = spark.createDataFrame([("a", v, "users", 0, o, at("01-01T00:00")) for o, v in enumerate("wxyz")], LOG)

    def pair(acc, x):
        return F.concat(F.lit("("), acc, x, F.lit(")"))

    found = tables.custom_reduce(log, pair, combine=F.concat if combine else None, chunk=2).first()
    assert found["value"] == ("(wx)(yz)" if combine else "(((wx)y)z)")


@pytest.fixture()
def parcels(spark, scratch):
    """Parcel a has two documents at its latest time, b a null time, c an earlier delivery."""
    rows = [("d1", "g1", "a", at("01-01T00:00"), "READY"), ("d2", "g1", "a", at("01-02T00:00"), "DELIVERED"),
            ("d3", "g2", "a", at("01-02T00:00"), "ON_HOLD"), ("d4", "g1", "b", at("01-03T00:00"), "DELIVERED"),
            ("d0", "g2", "b", None, "READY"), ("d6", "g1", "c", at("01-01T00:00"), "DELIVERED"),
            ("d7", "g2", "c", at("01-04T00:00"), " DELIVERED"), ("d8", "g2", None, at("01-05T00:00"), "DELIVERED")]
    save(spark, scratch, "parcel_docs", rows, "_id string, _index string, id string, time timestamp, status string")
    return scratch


def test_time_buckets_of_parcels(spark, parcels):
    def found(job, *columns, **parameters):
        day = F.dayofmonth("time").alias("day")
        df = getattr(parcel_jobs, job)(spark, parcels, **parameters)
        return rows_of(df.select("*", day) if "time" in df.columns else df, *columns)

    assert found("nested_terms_by_key", "id", "day", "doc_count") == [("a", 2, 2), ("b", 3, 1), ("c", 4, 1)]
    assert found("nested_terms_by_key", "id", "day", "doc_count", parent_size=1, size=5) == [("a", 1, 1), ("a", 2, 2)]
    assert found("filter_bucket", "id", "day", "doc_count", "hit_count") == [("a", 2, 2, 1), ("b", 3, 1, 1), ("c", 4, 1, 0)]
    assert found("select_by_doc_count", "id", "day", "hit_count") == [("a", 2, 1), ("b", 3, 1)]
    assert found("select_by_bucket_count", "id", "doc_count", "surviving") == [("a", 3, 1), ("b", 2, 1)]
    assert found("top_hits_sorted", "id", "rank", "_id", size=2) == [
        ("a", 1, "d2"), ("a", 2, "d3"), ("b", 1, "d4"), ("b", 2, "d0"), ("c", 1, "d7"), ("c", 2, "d6")]
    assert found("top_hits_unsorted", "id", "rank", "_id") == [("a", 1, "d1"), ("b", 1, "d0"), ("c", 1, "d6")]


def test_transactions_and_committed_records(spark, scratch):
    users = [("a", "1", 0, 1), ("a", "2", 1, 2), ("b", "3", 2, 3), ("b", "4", 3, None), ("c", "5", 4, 1)]
    save(spark, scratch, "user_log", [(k, v, "users", 0, o, at("01-01T00:00"), x) for k, v, o, x in [*users, users[0]]],
         f"{LOG}, txn_id long")
    save(spark, scratch, "txn_markers", [(1, "COMMIT"), (2, "ABORT"), (9, "ABORT")], "txn_id long, outcome string")
    assert rows_of(log_jobs.read_committed(spark, scratch), "key", "value") == [("a", "1"), ("b", "4"), ("c", "5")]
    assert rows_of(log_jobs.transaction_outcome_summary(spark, scratch), "state", "transactions", "records") == [
        ("ABORT", 1, 1), ("COMMIT", 1, 2), ("NONE", 0, 1), ("OPEN", 1, 1)]


def test_lag_of_each_group(spark, scratch):
    rows = [("k", "v", "events", 0, o, at("01-01T00:00")) for o in (3, 5, 5, 8, 9)]
    save(spark, scratch, "event_log", rows, LOG)
    save(spark, scratch, "user_log", [("k", "v", "users", 1, 4, at("01-01T00:00"))], LOG)
    save(spark, scratch, "consumer_positions", [("g", "events", 0, 5), ("h", "events", 0, 20), ("i", "events", 0, 9)],
         "group_id string, topic string, partition int, next_offset long")
    found = log_jobs.consumer_lag(spark, scratch)
    assert rows_of(found, "group_id", "topic", "next_offset", "end_offset", "lag_offsets", "lag_records") == [
        ("g", "events", 5, 10, 5, 3), ("g", "users", None, 5, 1, 1), ("h", "events", 20, 10, 0, 0),
        ("h", "users", None, 5, 1, 1), ("i", "events", 9, 10, 1, 1), ("i", "users", None, 5, 1, 1)]


def test_daily_misses_of_both_tables(spark, scratch):
    save(spark, scratch, "user_log", [("a", "Ann", "users", 0, 0, at("01-01T10:00")),
                                      ("a", None, "users", 0, 1, at("01-02T10:00"))], LOG)
    events = [("a", "e", "01-01T09:00"), ("a", "e", "01-01T10:00"), ("a", "e", "01-02T11:00"), ("b", "e", "01-02T00:00"),
              (None, "e", "01-02T00:00"), ("a", None, "01-02T00:00")]
    rows = [(k, v, "events", 0, i, at(t)) for i, (k, v, t) in enumerate(events)]
    save(spark, scratch, "event_log", [*rows, rows[1]], LOG)
    found = log_jobs.enrichment_miss_summary(spark, scratch).withColumn("day", F.dayofmonth("day"))
    assert rows_of(found, "mode", "day", "events", "matched", "missed", "dropped") == [
        ("first", 1, 2, 1, 1, 0), ("first", 2, 2, 1, 1, 2), ("latest", 1, 2, 1, 1, 0), ("latest", 2, 2, 0, 2, 2)]
