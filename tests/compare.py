"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pandas as pd


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _scalar(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return int((dt.datetime(v.year, v.month, v.day) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if v != v:
            return None
        if v.is_integer():
            return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_scalar(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_scalar(x) for x in v.tolist())
    return v


def _norm(pdf: pd.DataFrame, local_zone: str | None = None) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(pdf)))
    for c in pdf.columns:
        s = pdf[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is None and local_zone:
                # Spark hands back wall-clock times in the session time zone.
                s = s.dt.tz_localize(local_zone, ambiguous="NaT", nonexistent="NaT")
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6)
        out[c] = pd.Series([_scalar(v) for v in s.astype(object)], dtype=object)
    return out


def rows(pdf: pd.DataFrame, local_zone: str | None = None) -> list[tuple]:
    n = _norm(pdf, local_zone)
    return sorted((tuple(r) for r in n.itertuples(index=False, name=None)), key=repr)


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    zone = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    g = rows(got, zone)
    e = rows(expected.toPandas(), zone) if hasattr(expected, "toPandas") else rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
