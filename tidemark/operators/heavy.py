"""Heavy hitters in bounded memory: mergeable Misra-Gries summaries.

Each Spark task folds its rows into at most ``k`` counters (Misra and Gries,
"Finding repeated elements", 1982). Summaries are mergeable (Agarwal et al.,
"Mergeable summaries", 2012): summing the per-task counters of a key
under-counts it by at most N / (k + 1) in total, whatever the number of tasks.
Only ``k`` counters per task leave the task, so a key holding a third of all
rows costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "key string, count bigint, rows bigint"


def _misra_gries(k: int):
    import pandas as pd

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf["key"].dropna().value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype(object),
                            "count": counters.to_numpy(dtype="int64"),
                            "rows": pd.Series([0] * len(counters), dtype="int64")})
        # One extra row carries the task's row count (key null).
        tail = pd.DataFrame({"key": [None], "count": pd.Series([0], dtype="int64"),
                             "rows": pd.Series([rows], dtype="int64")})
        yield pd.concat([out, tail], ignore_index=True)

    return summarize


def counters_for_error(relative_error: float) -> int:
    """Counters per task so that the total under-count is below ``relative_error * N``."""
    return int(math.ceil(1.0 / relative_error))


def misra_gries(df: DataFrame, key_col: str, k: int) -> DataFrame:
    """Merged summary: ``key``, ``count`` (a lower bound, off by < N/(k+1)) and the total ``rows`` N."""
    parts = (df.select(F.col(key_col).cast("string").alias("key"))
             .mapInPandas(_misra_gries(k), SUMMARY_SCHEMA))
    total = parts.select(F.sum("rows"))
    return (parts.where(F.col("key").isNotNull())
            .groupBy("key").agg(F.sum("count").alias("count"))
            .withColumn("rows", total.scalar()))


def heavy_hitters(df: DataFrame, key_col: str, phi: float) -> DataFrame:
    """Keys with at least ``phi`` of all rows, with counts within ``0.1 * phi * N``.

    Every key with c >= phi*N is reported and none with c < 0.9*phi*N: the
    estimate never exceeds the count and is at most 0.1*phi*N below it, and
    keys are reported when the estimate reaches 0.9*phi*N.
    """
    k = counters_for_error(0.1 * phi) + 1
    s = misra_gries(df, key_col, k)
    return (s.where(F.col("count") >= F.lit(0.9 * phi) * F.col("rows"))
            .select("key", F.col("count").cast("bigint").alias("count")))
