"""Queries without reference SQL, checked against plain-Python versions over the same tables."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.plans import log_jobs, parcel_jobs

FOLDERS = ["sf0.01", "odd"]


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _walk(obj: dict, prefix: str, out: set) -> None:
    for k, v in obj.items():
        out.add((prefix + k, _json_type(v)))
        if isinstance(v, dict):
            _walk(v, prefix + k + ".", out)


def _replay(posts: pd.DataFrame, accepted: set, audit: dict | None = None) -> dict:
    gen, counts, placed = 1, Counter(), {}
    for r in posts.sort_values("post_seq").itertuples():
        current = f"parcels-{gen:06d}"
        if r.kind == "rollover":
            try:
                limit = json.loads(r.body)["conditions"]["max_docs"]
            except (ValueError, KeyError, TypeError):
                limit = None
            rolled = limit is not None and counts[current] >= limit
            if audit is not None:
                audit[r.post_seq] = (current, counts[current], limit, rolled)
            if rolled:
                gen += 1
        elif r.post_seq in accepted:
            target = current if r.target == "parcels_write" else r.target
            counts[target] += 1
            placed[r.post_seq] = target
    return placed


def _exact_counts(root: str, table: str, col: str) -> Counter:
    return Counter(pd.read_parquet(f"{root}/{table}.parquet")[col].dropna())


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    phi = 0.01
    exact = _exact_counts(root, "event_log", "key")
    n = len(pd.read_parquet(f"{root}/event_log.parquet", columns=["offset"]))
    got = {r["key"]: r["count"] for r in log_jobs.approx_top_event_keys(spark, root, phi).collect()}
    for key, c in exact.items():
        if c >= phi * n:
            assert key in got
        if c < 0.9 * phi * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.1 * phi * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_parcels_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = _exact_counts(root, "parcel_docs", "id")
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))
    c20 = ranked[19][1]
    got = {r["id"]: r["doc_count"] for r in parcel_jobs.approx_top_parcels(spark, root).collect()}
    assert len(got) <= 20
    for key, c in exact.items():
        if c >= 1.02 * c20:
            assert key in got
        if c < 0.98 * c20:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.01 * exact[key]


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_all_round_trip(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    out = parcel_jobs.search_all_datasets(spark, root).toPandas()
    parcels = pd.read_parquet(f"{root}/parcel_docs.parquet").set_index("_id")
    tweets = pd.read_parquet(f"{root}/tweet_docs.parquet").set_index("_id")
    assert len(out) == len(parcels) + len(tweets)
    for r in out.to_dict("records"):
        src = json.loads(r["_source"])
        if r["_index"] == "twitter":
            t = tweets.loc[r["_id"]]
            user = t["User"] or {}
            assert src.get("User", {}).get("Name") == user.get("Name")
            assert src.get("text") == t["text"]
        else:
            p = parcels.loc[r["_id"]]
            assert r["_index"] == p["_index"]
            assert src.get("id") == p["id"] and src.get("status") == p["status"]
            if pd.isna(p["time"]):
                assert src.get("time") is None
            else:
                assert pd.Timestamp(src["time"]) == p["time"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_custom_reduce_matches_python_fold(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    users = pd.read_parquet(f"{root}/user_log.parquet")
    users = users[users["key"].notna() & users["value"].notna()].drop_duplicates(["partition", "offset"])
    expected = {k: " > ".join(g.sort_values(["offset", "partition"])["value"]) for k, g in users.groupby("key")}
    history = log_jobs.custom_reduce(spark, root, lambda acc, x: F.concat(acc, F.lit(" > "), x))
    assert {r["key"]: r["value"] for r in history.collect()} == expected
    keep_first = {r["key"]: r["value"] for r in log_jobs.custom_reduce(spark, root).collect()}
    assert keep_first == {r["key"]: r["value"] for r in log_jobs.first_by_key(spark, root).collect()}


def test_shard_stats_adds_up(spark, sf001):
    rows = parcel_jobs.shard_stats(spark, sf001).collect()
    total = len(pd.read_parquet(f"{sf001}/parcel_docs.parquet", columns=["_id"]))
    assert sum(r["docs"] for r in rows) == total
    per_gen = Counter()
    for r in rows:
        per_gen[r["_index"]] += r["share"]
        assert r["file_bytes"] > 0
    assert all(abs(v - 1.0) < 1e-9 for v in per_gen.values())


def test_source_includes_selects_matching_paths(spark, sf001):
    df = parcel_jobs.source_includes(spark, sf001, "twitter", "User.*")
    assert df.columns == ["_id", "User.Name", "User.Location"]
    df = parcel_jobs.source_includes(spark, sf001, "twitter", "*")
    assert df.columns == ["_id", "User", "GeoLocation", "text"]
    df = parcel_jobs.source_includes(spark, sf001, "parcels", "st*")
    assert df.columns == ["_id", "status"]
