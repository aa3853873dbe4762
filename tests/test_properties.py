"""Random changelogs and events against a plain dictionary replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tidemark.operators import enrich as E
from tidemark.operators import tables as T

SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

keys = st.sampled_from(["a", "b", "c", None])
values = st.sampled_from(["Ann", "ann", "Ann ", "Bo", None])
records = st.lists(st.tuples(keys, values, st.integers(0, 50), st.booleans()), min_size=1, max_size=25)


def _frame(spark, topic, rows):
    data, out = [], []
    for offset, (k, v, sec, dup) in enumerate(rows):
        row = (k, v, topic, 0, offset, BASE + dt.timedelta(seconds=sec))
        data.append(row)
        if dup:
            data.append(row)
        out.append(row)
    return spark.createDataFrame(data, SCHEMA), out


def _replay_latest(users):
    table = {}
    for k, v, _, _, _, _ in users:
        if k is not None:
            table[k] = v
    return {k: v for k, v in table.items() if v is not None}


def _replay_first(users):
    table = {}
    for k, v, _, _, _, ts in users:
        if k is not None and v is not None and k not in table:
            table[k] = (v, ts)
    return table


def _expected_enrich(users, events, mode):
    out = {}
    for k, v, _, _, off, ts in events:
        if k is None or v is None:
            continue
        if mode == "first":
            first = _replay_first(users).get(k)
            out[off] = first[0] if first and first[1] <= ts else None
        else:
            eff, current = None, ("missing", None)
            for uk, uv, _, _, _, uts in users:
                if uk != k:
                    continue
                eff = uts if eff is None or uts > eff else eff
                if eff <= ts:
                    current = ("found", uv)
            out[off] = current[1] if current[0] == "found" else None
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture], phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(records, records, st.sampled_from([1, 3, 1000]))
def test_folds_and_joins_match_replay(spark, user_rows, event_rows, split_rows):
    users_df, users = _frame(spark, "users", user_rows)
    events_df, events = _frame(spark, "events", event_rows)
    assert {r["key"]: r["value"] for r in T.latest_by_key(users_df).collect()} == _replay_latest(users)
    assert {r["key"]: r["value"] for r in T.first_by_key(users_df).collect()} == \
        {k: v for k, (v, _) in _replay_first(users).items()}
    snapshot = {}
    for k, v, *_ in users:
        if k is not None:
            snapshot[k] = v
    # Null-key records may sit in any partition: their last one is by time, then position.
    null_key = sorted((r for r in users if r[0] is None), key=lambda r: (r[5], r[3], r[4]))
    if null_key:
        snapshot[None] = null_key[-1][1]
    assert {r["key"]: r["value"] for r in T.key_value_snapshot(users_df).collect()} == snapshot
    for mode in ("first", "latest"):
        versions = E.first_versions(T.first_by_key(users_df)) if mode == "first" else E.latest_versions(users_df)
        looked = E.enrich(events_df, versions, mode == "latest", split_rows)
        got = {r["offset"]: (r["user"] if r["matched"] else None) for r in looked.collect()}
        assert got == _expected_enrich(users, events, mode)


doc_rows = st.lists(st.tuples(st.sampled_from(["1", "2", "10", None]), st.one_of(st.none(), st.integers(0, 5)),
                              st.sampled_from(["READY", "DELIVERED", "delivered", " READY", None])),
                    min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(doc_rows)
def test_parcel_buckets_match_sql(spark, rows):
    import duckdb

    from compare import assert_same
    from tidemark.operators import buckets as B
    from tidemark.plans import parcel_jobs as P

    data = [(f"d{i:03d}", f"parcels-{1 + i % 2:06d}", pid, None if t is None else BASE + dt.timedelta(hours=t), s)
            for i, (pid, t, s) in enumerate(rows)]
    schema = "_id string, _index string, id string, time timestamp, status string"
    docs = spark.createDataFrame(data, schema)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("parcel_docs", docs.toPandas())
    pairs = [(B.latest_event_per_entity(docs), P.LATEST_EVENT_PER_ENTITY_SQL),
             (B.entities_in_status(docs, "DELIVERED"), P.ENTITIES_IN_STATUS_SQL),
             (B.latest_hit_in_status(docs, "READY"), P.LATEST_HIT_IN_STATUS_SQL),
             (B.parcel_status_board(docs), P.PARCEL_STATUS_BOARD_SQL),
             (B.filter_bucket(docs, "DELIVERED"), P.FILTER_BUCKET_SQL),
             (B.top_hits(docs, 20, 1, sort=True), P.TOP_HITS_SORTED_SQL),
             (B.duplicate_documents(docs), P.DUPLICATE_DOCUMENTS_SQL),
             (B.status_transitions(docs, bucket_hours=2), P.PARCEL_STATUS_TRANSITIONS_SQL)]
    for got, sql in pairs:
        assert_same(got, con.execute(sql).df())


tweet_rows = st.lists(st.tuples(
    st.sampled_from(["iBrock", "IBROCK fan", "ibrock ibrock", "Alice", "A", "alan", "", None]),
    st.sampled_from(["United States", "united states", " United States", "Texas, United States", "France", None]),
    st.sampled_from([None, (1.0, 2.0), (None, None), (None, 3.0)])), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(tweet_rows)
def test_search_matches_sql(spark, rows):
    import duckdb

    from compare import assert_same
    from tidemark.plans import search_jobs as S

    # Tweets made up for the test.
    data = [(f"{i:03d}", (name, loc), None if geo is None else {"Latitude": geo[0], "Longitude": geo[1]}, "x")
            for i, (name, loc, geo) in enumerate(rows)]
    schema = ("_id string, User struct<Name: string, Location: string>, "
              "GeoLocation struct<Latitude: double, Longitude: double>, text string")
    tweets = spark.createDataFrame(data, schema)
    import tempfile
    folder = tempfile.mkdtemp(prefix="tidemark-tweets-")
    tweets.coalesce(1).write.parquet(f"{folder}/tweet_docs.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tweet_docs AS SELECT * FROM read_parquet('{folder}/tweet_docs.parquet/*.parquet')")
    for name in ["term_filter", "term_query", "match_query", "match_ranked", "exists_query", "regexp_query",
                 "match_location_terms", "bool_query", "search_top_n"]:
        got = getattr(S, name)(spark, folder)
        assert_same(got, con.execute(getattr(S, name.upper() + "_SQL")).df())


# Payload bodies made up for the test, broken ones included on purpose.
BODIES = [b'{"id": 1, "name": "Ann", "updated_at": 1704067200000}', b'{"id": 2, "name": null, "email": "x@y.invalid"}',
          b' {"id": 3} ', b'{"id": 4} x', b'{"id": 5', b'[1, 2]', b'{"id": "6"}', b'{"id": 7.5}', b'{"name": "n"}',
          b'\xff\xfe{"id": 8}', b'{"id": 9, "updated_at": "soon", "extra": [1]}', b'{"id": -10, "name": 12}']
frames = st.one_of(st.none(), st.binary(max_size=4),
                   st.tuples(st.sampled_from([0, 0, 0, 1]), st.sampled_from([1, 2, 9]), st.sampled_from(BODIES))
                   .map(lambda t: bytes([t[0]]) + t[1].to_bytes(4, "big") + t[2]))


post_kinds = st.one_of(
    st.tuples(st.just("doc"), st.sampled_from(["parcels_write", "parcels_write", "parcels-000001", "parcels-000002"]),
              st.sampled_from(['{"id": "1", "time": "2024-01-01T00:00:00Z"}', '{"id": 2}', '{"id": "3", "time": 5}',
                               '{"id": "4", "time": "2024-02-30T00:00:00Z"}', '{"id": "5"', '{"id": "6"} x'])),
    st.tuples(st.just("rollover"), st.just("parcels_write"),
              st.sampled_from(['{"conditions": {"max_docs": 1}}', '{"conditions": {"max_docs": 3}}',
                               '{"conditions": {}}', '{"conditions"'])))
