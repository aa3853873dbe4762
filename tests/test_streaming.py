"""Streams fed in timestamp-ordered slices, restarted between slices, equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tidemark.operators.enrich import enrich_by_mode
from tidemark.streaming.enrich import EVENTS, read_enriched, without_decided

CUTS = ["2024-01-20", "2024-02-20"]


def _instant(day: str):
    return pa.scalar(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc), type=pa.timestamp("us", tz="UTC"))


def _slice_tables(src: str, dst: str, names: list[str], step: int) -> None:
    """Write the rows of time slice ``step`` of each table as one more file of the stream folder."""
    bounds = [None] + CUTS + [None]
    lo, hi = bounds[step], bounds[step + 1]
    for name in names:
        table = pq.read_table(f"{src}/{name}.parquet")
        col = table.column("timestamp")
        mask = None
        if lo:
            mask = pc.greater_equal(col, _instant(lo))
        if hi:
            m2 = pc.less(col, _instant(hi))
            mask = m2 if mask is None else pc.and_(mask, m2)
        part = table.filter(mask) if mask is not None else table
        fname = f"{name}.parquet" if step == 0 else f"{name}-{step}.parquet"
        pq.write_table(part, os.path.join(dst, fname))


def _cut(src: str, dst: str, name: str, files: int) -> None:
    """Write a table as a folder of ``files`` part files in time order."""
    os.makedirs(f"{dst}/{name}.parquet")
    table = pq.read_table(f"{src}/{name}.parquet").sort_by("timestamp")
    size = -(-table.num_rows // files)
    for i in range(files):
        pq.write_table(table.slice(i * size, size), f"{dst}/{name}.parquet/part-{i:05d}.parquet")


def _write_chunks(src: str, dst: str, name: str, step: int, parts: int = 3) -> None:
    """Write the step-th of ``parts`` row chunks of a table (arrival order, not time order)."""
    table = pq.read_table(f"{src}/{name}.parquet")
    size = -(-table.num_rows // parts)
    fname = f"{name}.parquet" if step == 0 else f"{name}-{step}.parquet"
    pq.write_table(table.slice(step * size, size), os.path.join(dst, fname))


def test_events_are_compared_only_with_decided_ones_in_reach(spark):
    # Positions made up for the test: partition 1 is behind partition 0.
    fresh = spark.createDataFrame([("a", "x", 0, 10, None), ("a", "y", 1, 5, None), ("a", "z", None, None, None)], EVENTS)

    def decided(*places):
        return spark.createDataFrame(places, "partition int, offset long")

    def values(found):
        return sorted(r["value"] for r in found.collect())

    apart = without_decided(fresh, decided((0, 5), (0, 9), (1, 4), (None, 5), (0, None)))
    assert values(apart) == ["x", "y", "z"]
    assert "Join" not in apart._jdf.queryExecution().optimizedPlan().toString()
    assert values(without_decided(fresh, decided((0, 10), (1, 4)))) == ["y", "z"]
    assert values(without_decided(fresh.where("partition is null"), decided((0, 10)))) == ["z"]


def _cut_rows(src: str, dst: str, files: int) -> None:
    os.makedirs(dst)
    table = pq.read_table(src)
    step = len(table) // files + 1
    for i in range(files):
        pq.write_table(table.slice(i * step, step), f"{dst}/part-{i}.parquet")
