"""Approximate nearest neighbours by cosine with cross-polytope hashing.

A pseudo-rotation (random sign flips and fast Hadamard transforms) turns a unit vector, and
its hash is the signed axis nearest to it. Each table has its own rotations. A query looks
into the buckets of the axes that are next nearest as well, and what it finds there is
ranked by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import stored
from tidemark.llm.simhash import whole_groups

# A bucket's rows and queries meet in blocks of at most about this many.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024


class Tables(NamedTuple):
    """``tables`` hash tables whose buckets join ``hashes`` axes each; a query looks into
    ``probes`` buckets of each table. One more hash divides the buckets by twice the
    dimensions, which suits a table that is larger by that factor."""

    tables: int = 12
    hashes: int = 1
    probes: int = 8
    seed: int = 11


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and all components finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1, in double precision and safe from overflow."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of 2."""
    n, half = x.shape[1], 1
    while half < n:
        y = x.reshape(len(x), -1, 2, half)
        x = np.stack((y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]), axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def rotated(units: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Pseudo-rotation: sign flips and a Hadamard transform, three times."""
    width = 1 << (units.shape[1] - 1).bit_length()
    x = np.pad(units, ((0, 0), (0, width - units.shape[1])))
    for flips in np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, width)):
        x = hadamard(x * flips)
    return x


def buckets(units: np.ndarray, setting: Tables, table: int, probes: int) -> np.ndarray:
    """[row, probe]: the row's ``probes`` best buckets in a table, best first.

    A bucket costs the row what its axes lie further away than the nearest ones.
    """
    codes, costs = np.zeros((len(units), 1), dtype=np.int64), np.zeros((len(units), 1))
    for i in range(setting.hashes):
        x = rotated(units, (setting.seed, table, i))
        x = np.concatenate((x, -x), axis=1)
        axes = np.argsort(-x, axis=1, kind="stable")[:, :probes]
        near = np.take_along_axis(x, axes, axis=1)
        codes = (codes[:, :, None] * x.shape[1] + axes[:, None, :]).reshape(len(units), -1)
        costs = (costs[:, :, None] + (near[:, :1] - near)[:, None, :]).reshape(len(units), -1)
        best = np.argsort(costs, axis=1, kind="stable")[:, :probes]
        codes, costs = (np.take_along_axis(y, best, axis=1) for y in (codes, costs))
    return codes


def _hashed(rows: DataFrame, setting: Tables, probes: int) -> DataFrame:
    """(id, vector, bucket) for each table and probe; rows: (id, vector)."""

    def hash_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1024):
                part = frame.iloc[start:start + 1024]
                units = unit_rows(part["vector"])
                for table in range(setting.tables):
                    found = buckets(units, setting, table, probes)
                    again = np.repeat(np.arange(len(part)), found.shape[1])
                    yield pd.DataFrame({"id": part["id"].to_numpy()[again], "vector": part["vector"].to_numpy()[again],
                                        "bucket": found.ravel() * setting.tables + table})

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInPandas(hash_rows, f"id long, vector {kind}, bucket long")


def _nearest_in_blocks(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): each query's k best of every block of its buckets.

    A bucket with many rows or queries is cut into blocks, and each block of its rows meets
    each block of its queries, so no task gets a whole bucket.
    """
    sides = {"rows": (index, BLOCK_ROWS), "queries": (queries, BLOCK_QUERIES)}
    counts = [df.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
              for name, (df, most) in sides.items()]
    blocks = counts[0].join(counts[1], "bucket")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        return (df.join(blocks, "bucket")
                .select("id", "vector", "bucket", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
                .select(F.xxhash64("bucket", F.col("rows").cast("int"), F.col("queries").cast("int")).alias("block"),
                        "id", "vector", F.lit(own == "queries").alias("asks")))

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "block", BLOCK_ROWS):
            for _, group in frame.groupby("block", sort=False):
                asks = group["asks"].to_numpy()
                if asks.all() or not asks.any():
                    continue
                units, ids = unit_rows(group["vector"]), group["id"].to_numpy()
                asked, found = np.flatnonzero(asks), np.flatnonzero(~asks)
                found = found[np.argsort(ids[found], kind="stable")]
                scores = np.einsum("id,jd->ij", units[asked], units[found], optimize=True)
                near, starts = np.unique(ids[found], return_index=True)
                if len(near) < len(found):  # rows that share an id take one place of the k
                    scores = np.maximum.reduceat(scores, starts, axis=1)
                scores[ids[asked][:, None] == near[None, :]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                out = pd.DataFrame({"query_id": np.repeat(ids[asked], best.shape[1]), "vec_id": near[best.ravel()],
                                    "score": np.take_along_axis(scores, best, axis=1).ravel()})
                yield out[out["score"] > -np.inf]

    return (dealt(index, "rows", "queries").union(dealt(queries, "queries", "rows"))
            .repartition("block").sortWithinPartitions("block")
            .mapInPandas(rank, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))


def nearest(vectors: DataFrame, is_query: Column, k: int, setting: Tables = Tables(),
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k nearest rows by cosine.

    All rows but those with the query's own id are candidates; ties go to the smaller id, and
    rows that share an id count once, with their best score. Vectors without a direction and
    null ids take no part. A query that finds fewer than ``k`` rows in its buckets is compared
    with all rows, so it gets all there are if they are fewer.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull())
    index = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    queries = rows.where(is_query).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = stored(best(_nearest_in_blocks(_hashed(index, setting, 1), _hashed(queries, setting, setting.probes), k)),
                   "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = stored(queries.join(full, queries["id"] == full["query_id"], "left_anti"), "neighbours")
    if not short.isEmpty():
        everywhere = F.lit(0).cast("long").alias("bucket")
        rest = _nearest_in_blocks(index.select("*", everywhere), short.select("*", everywhere), k)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(best(rest))
    return found.select("query_id", "rank", "vec_id", "score")
