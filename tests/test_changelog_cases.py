"""Small hand-built changelogs: the three null rules and the as-of join edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import enrich as E
from tidemark.operators import tables as T
from tidemark.sources import logs as L

SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def _log(spark, topic, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(k, v, topic, 0, o, base + dt.timedelta(seconds=s)) for (o, s, k, v) in rows]
    return spark.createDataFrame(data, SCHEMA)


# Users and events made up for the test: (offset, seconds, key, value).
USERS = [(0, 10, "a", "Ann"), (1, 30, "a", "Anna"), (2, 50, "a", None), (3, 70, "a", "Ada"),
         (4, 80, "b", "Bo"), (5, 90, "b", None), (6, 95, None, "Ghost"), (6, 95, None, "Ghost")]
EVENTS = [(0, 5, "a", "e0"), (1, 10, "a", "e1"), (2, 40, "a", "e2"), (3, 60, "a", "e3"), (4, 75, "a", "e4"),
          (5, 100, "b", "e5"), (6, 101, "c", "e6"), (7, 102, None, "e7"), (8, 103, "a", None),
          (4, 75, "a", "e4")]


def _as_map(df, k="key", v="value"):
    return {r[k]: r[v] for r in df.collect()}


def test_three_null_rules(spark):
    users = _log(spark, "users", USERS)
    assert _as_map(T.latest_by_key(users)) == {"a": "Ada"}
    assert _as_map(T.first_by_key(users)) == {"a": "Ann", "b": "Bo"}
    assert _as_map(T.key_value_snapshot(users)) == {"a": "Ada", "b": None, None: "Ghost"}


def _enrich(spark, mode):
    users, events = _log(spark, "users", USERS), _log(spark, "events", EVENTS)
    if mode == "latest":
        looked = E.enrich(events, E.latest_versions(users), True)
    else:
        looked = E.enrich(events, E.first_versions(T.first_by_key(users)), False)
    return {r["value"]: (r["user"] if r["matched"] else "miss") for r in looked.collect()}


def test_latest_as_of_join(spark):
    assert _enrich(spark, "latest") == {"e0": "miss", "e1": "Ann", "e2": "Anna", "e3": "miss", "e4": "Ada",
                                        "e5": "miss", "e6": "miss"}


def test_first_as_of_join(spark):
    assert _enrich(spark, "first") == {"e0": "miss", "e1": "Ann", "e2": "Ann", "e3": "Ann", "e4": "Ann",
                                       "e5": "Bo", "e6": "miss"}


def test_hot_key_split_keeps_answers(spark):
    users, events = _log(spark, "users", USERS), _log(spark, "events", EVENTS)
    whole = E.enrich(events, E.latest_versions(users), True).collect()
    split = E.enrich(events, E.latest_versions(users), True, split_rows=1).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, split))


def test_message_format(spark):
    users = _log(spark, "users", [(0, 1, "key_0", "user")])
    events = _log(spark, "events", [(0, 2, "key_0", "event")])
    out = E.enriched_records(E.enrich(events, E.latest_versions(users), True)).collect()
    assert [r["value"] for r in out] == ["User user sent event"]


def test_backward_clock_uses_running_maximum(spark):
    users = _log(spark, "users", [(0, 50, "a", "Old"), (1, 20, "a", "New")])
    events = _log(spark, "events", [(0, 30, "a", "x"), (1, 60, "a", "y")])
    got = _as_map(E.enrich(events, E.latest_versions(users), True), "value", "user")
    assert got == {"x": None, "y": "New"}


def test_compaction_keeps_last_per_key(spark):
    users = _log(spark, "users", USERS)
    compacted = L.compact(users)
    assert sorted((r["key"], r["offset"]) for r in compacted.collect()) == [("a", 3), ("b", 5)]
    cut = L.compact(users, F.lit("2030-01-01").cast("timestamp"))
    assert [r["key"] for r in cut.collect()] == ["a"]
    assert _as_map(T.latest_by_key(compacted)) == _as_map(T.latest_by_key(users))


def test_custom_reduce_folds_in_log_order(spark):
    users = _log(spark, "users", USERS)
    out = _as_map(T.custom_reduce(users, lambda acc, x: F.concat(acc, F.lit("|"), x), chunk=2))
    assert out == {"a": "Ann|Anna|Ada", "b": "Bo"}


def test_users_as_of(spark):
    users = _log(spark, "users", USERS)
    at = F.lit(dt.datetime(2024, 1, 1, 0, 0, 40, tzinfo=dt.timezone.utc))
    assert _as_map(T.users_as_of(users, at)) == {"a": "Anna"}


def test_version_history_intervals(spark):
    users = _log(spark, "users", USERS)
    rows = sorted(((r["key"], r["value"], r["offset"], r["valid_to"] is None)
                   for r in T.version_history(users, chunk=2).collect()), key=lambda t: (t[0], t[2]))
    assert rows == [("a", "Ann", 0, False), ("a", "Anna", 1, False), ("a", None, 2, False), ("a", "Ada", 3, True),
                    ("b", "Bo", 4, False), ("b", None, 5, True)]
    hist = {r["offset"]: r for r in T.version_history(users, chunk=2).collect()}
    assert hist[0]["valid_to"] == hist[1]["valid_from"]
    current = {r["key"]: r["value"] for r in hist.values() if r["valid_to"] is None and r["value"] is not None}
    assert current == _as_map(T.latest_by_key(users))


def test_snapshot_of_three_keys(spark):
    users = _log(spark, "Users", [(0, 1, "0", "x"), (1, 2, "1", "y"), (2, 3, "2", "z")])
    assert len(T.key_value_snapshot(users).collect()) == 3


def test_atomic_publish_of_five_users(spark, scratch):
    rows = spark.createDataFrame([(str(i), f"name{i}", "users") for i in range(5)], "key string, value string, topic string")
    L.atomic_publish(rows, scratch)
    seen = L.read_published(spark, scratch, "key string, value string, topic string")
    assert sorted(r["key"] for r in seen.collect()) == ["0", "1", "2", "3", "4"]
