"""Keys with very many events or versions, also at one instant: same matches, no large group."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import enrich as E
from tidemark.operators.tables import first_by_key

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RECORDS = "key string, value string, timestamp timestamp, partition int, offset long"


def _records(spark, key, times, prefix):
    return spark.createDataFrame([(key, f"{prefix}{i}", START + dt.timedelta(seconds=t), 0, i)
                                  for i, t in enumerate(times)], RECORDS)


# (seconds of the events, seconds of the versions)
CASES = {
    "burst of events": ([5] * 300, [1, 4, 9]),
    "few events, long history": ([0, 150, 150, 999], range(1, 301)),
    "burst of versions": ([4, 5, 6], [3] + [5] * 300 + [7]),
    "both": ([i // 3 for i in range(300)], [i // 2 for i in range(300)]),
    "no version": ([1] * 50, []),
}


@pytest.mark.parametrize("case", CASES)
def test_large_keys_are_split(spark, case):
    event_times, version_times = CASES[case]
    events, users = _records(spark, "k", event_times, "e"), _records(spark, "k", version_times, "u")
    expected = {f"e{i}": next((f"u{j}" for j in reversed(range(len(version_times))) if version_times[j] <= t), None)
                for i, t in enumerate(event_times)}
    first = min(version_times, default=None)
    for rows in (1, 20):
        # Every event twice: copies count once.
        got = E.enrich(events.union(events), E.latest_versions(users), True, rows).collect()
        assert {r["value"]: r["user"] for r in got} == expected
        assert len(got) == len(event_times)
        both = E.enrich_both(events, E.first_versions(first_by_key(users)), E.latest_versions(users), rows).collect()
        assert {r["value"]: (r["matched_first"], r["matched_latest"]) for r in both} == {
            f"e{i}": (first is not None and first <= t,) * 2 for i, t in enumerate(event_times)}


def test_slices_of_a_history_are_bounded(spark):
    # A quarter of the versions at one instant
    versions = spark.range(40_000).select(
        F.lit("k").alias("key"), F.timestamp_seconds(F.greatest("id", F.lit(10_000))).alias("eff"),
        F.struct(F.col("id").alias("offset"), F.lit(0).alias("partition")).alias("vord"), F.lit("match").alias("_set"),
        F.struct(F.lit("name").alias("name")).alias("ver"))
    cuts = E._cuts(versions, 2_000)
    found = E._slice_at(lambda cut: F.struct(cut["eff"], cut["vord"]) <= F.struct("eff", "vord"))
    sizes = (versions.join(cuts, "key").withColumn("_slice", found)
             .groupBy("_slice").count().toPandas()["count"])
    assert sizes.sum() == 40_000 and sizes.max() <= 2_000 and len(sizes) < 60
