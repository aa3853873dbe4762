"""Avro files: a reader's declared schema resolves data written with another version."""

from __future__ import annotations

import datetime as dt

from tidemark.sources.avro import read_avro, write_avro

USER_V1 = {"type": "record", "name": "user_row", "fields": [
    {"name": "id", "type": "int"},
    {"name": "name", "type": ["null", "string"], "default": None},
    {"name": "updated_at", "type": ["null", {"type": "long", "logicalType": "timestamp-millis"}], "default": None}]}
USER_V2 = {"type": "record", "name": "user_row", "fields": USER_V1["fields"] + [
    {"name": "email", "type": ["null", "string"], "default": None}]}


def test_unknown_fields_dropped_and_missing_defaulted(spark, scratch):
    write_avro(spark.createDataFrame([(1, "x")], "id int, extra string"), f"{scratch}/a")
    rows = read_avro(spark, f"{scratch}/a", USER_V1).collect()
    assert [tuple(r) for r in rows] == [(1, None, None)]


def test_versions_read_each_other(spark, scratch):
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc)
    # Made-up user rows for the test.
    v2 = spark.createDataFrame([(7, "Ann", t, "ann@example.invalid")],
                               "id int, name string, updated_at timestamp, email string")
    write_avro(v2, f"{scratch}/v2", USER_V2)
    old_reader = read_avro(spark, f"{scratch}/v2", USER_V1).collect()
    assert old_reader[0]["name"] == "Ann" and "email" not in old_reader[0].asDict()
    v1 = spark.createDataFrame([(8, None, None)], "id int, name string, updated_at timestamp")
    write_avro(v1, f"{scratch}/v1", USER_V1)
    new_reader = read_avro(spark, f"{scratch}/v1", USER_V2).collect()
    assert tuple(new_reader[0]) == (8, None, None, None)


def test_stream_avro_files(spark, scratch):
    from tidemark.sources.avro import stream_avro

    write_avro(spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"), f"{scratch}/in", USER_V1)
    q = (stream_avro(spark, f"{scratch}/in", USER_V2).writeStream.format("memory").queryName("avro_rows")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rows = sorted(tuple(r) for r in spark.table("avro_rows").collect())
    assert rows == [(1, "a", None, None), (2, "b", None, None)]
