"""Near-duplicate vectors, found through randomised-rotation binary codes.

A vector is rotated at random and only the signs of the result are kept. Two numbers are
stored with this code: the correction that makes products with it unbiased estimates of the
cosine, and the length of what the code misses, which bounds the estimate's error. A pair
is computed exactly only if its estimate reaches the threshold within that bound.

Slices of the same code deal the vectors into buckets, so that only vectors that agree on a
slice are compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components, stored
from tidemark.llm.neighbours import unit_rows, usable
from tidemark.llm.simhash import forest, whole_groups

CODE_BITS = 256
# 21 slices of 12 bits: of two vectors with cosine 0.98 a slice agrees in 45% of cases, so that
# about 3 pairs in a million at the threshold agree on none.
SLICE_BITS = 12
SLICES = 21
# A bucket's vectors meet in blocks of about this many.
BLOCK_ROWS = 1024
_FOUND = "a long, b long, links long"


@lru_cache(maxsize=4)
def rotation(width: int, seed: int = 5) -> np.ndarray:
    """[width, bits]: orthonormal rows in a random direction; at least as many bits as components."""
    bits = max(CODE_BITS, width)
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, width)))
    return (q * np.sign(np.diag(r))).T


def codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors, each one's correction factor, and what its code misses."""
    turned = units @ rotation(units.shape[1])
    signs = np.where(turned >= 0, 1.0, -1.0)
    factor = 1 / np.einsum("ij,ij->i", signs, turned)
    rest = (signs * factor[:, None]) @ rotation(units.shape[1]).T - units
    return signs.astype(np.int8), factor, np.sqrt(np.einsum("ij,ij->i", rest, rest))


def slices(signs: np.ndarray) -> np.ndarray:
    """[row, slice]: the code's bits in groups of 12 as numbers."""
    bits = signs[:, :SLICES * SLICE_BITS].reshape(len(signs), SLICES, SLICE_BITS) > 0
    return bits @ (1 << np.arange(SLICE_BITS))


def _signs(packed: pd.Series) -> np.ndarray:
    """Codes as +1 and -1 from their packed bits."""
    rows = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(len(packed), -1)
    return np.unpackbits(rows, axis=1).astype(np.int8) * 2 - 1


def _links(one: pd.DataFrame, two: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in the two blocks of the pairs with a cosine of at least ``least``."""
    left, right = unit_rows(one["vector"]), unit_rows(two["vector"])
    signs, other = _signs(one["code"]), _signs(two["code"])
    factor, missed = one["factor"].to_numpy(), one["missed"].to_numpy()
    turned = (right @ rotation(right.shape[1])).astype(np.float32)
    estimate = (signs[:, :turned.shape[1]].astype(np.float32) @ turned.T) * factor[:, None]
    # The estimate is off by at most the missed part's product with what separates the pair.
    bound = least - missed * np.sqrt(1 - least * least) - 1e-4
    a, b = np.nonzero(estimate >= bound[:, None])
    # A pair that agrees on several slices is left to the first of them.
    table = one["slice"].iloc[0]
    for start in range(0, len(a), 1 << 16):
        part = slice(start, start + (1 << 16))
        same = slices(signs[a[part]]) == slices(other[b[part]])
        exact = np.einsum("ij,ij->i", left[a[part]], right[b[part]])
        keep = (same.argmax(axis=1) == table) & (exact >= least)
        a[part], b[part] = np.where(keep, a[part], -1), b[part]
    return a[a >= 0], b[a >= 0]


def near_duplicates(vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    Two rows link if their labels are equal and not null and their vectors have a cosine of at
    least ``least``. n_links counts the other rows a row links with, component_id is the smallest
    id reachable by links, and ``kept`` marks the rows that have it. Equal vectors of a label are
    grouped first and compared once. Vectors without a direction (null, zero, or with a null or
    non-finite component) link with nothing. All vectors of a label have the same length.
    """
    valid = usable(F.col(vector)) & F.col(label).isNotNull()
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(valid, F.xxhash64(label, vector)).alias("node"),
                          F.col(label).alias("label"), F.col(vector).alias("vector"))
    nodes = stored(rows.where("node is not null").groupBy("node")
                   .agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                        F.count("*").alias("n"), F.min("vec_id").alias("least_id")), "vectors")

    kind = nodes.schema["vector"].dataType.simpleString()

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1024):
                part = frame.iloc[start:start + 1024]
                signs, factor, missed = codes(unit_rows(part["vector"]))
                found, packed = slices(signs), [x.tobytes() for x in np.packbits(signs > 0, axis=1)]
                for table in range(SLICES):
                    yield part.assign(code=packed, factor=factor, missed=missed, slice=table, value=found[:, table])

    dealt = (nodes.select("node", "n", "vector", F.xxhash64("label").alias("group"))
             .mapInPandas(deal, f"node long, n long, vector {kind}, group long, code binary, factor double, "
                               "missed double, slice int, value long")
             .withColumn("bucket", F.xxhash64("group", "slice", "value")))
    # Buckets with one vector drop out. Large ones are cut into blocks and each two blocks meet once.
    sizes = (dealt.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
                                         F.count("*").alias("size")).where("size > 1"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (dealt.join(sizes, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "n", "vector", "code", "factor", "missed", "slice", "own",
                     F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "block", BLOCK_ROWS):
            for _, group in frame.groupby("block", sort=False):
                sides = [part for _, part in group.groupby("own")]
                one, two = sides[0], sides[-1]
                a, b = _links(one, two, least)
                if one is two:
                    a, b = a[a < b], b[a < b]
                if not len(a):
                    continue
                nodes = np.concatenate((one["node"].to_numpy(), two["node"].to_numpy()))
                n = np.concatenate((one["n"].to_numpy(), two["n"].to_numpy()))
                ends, others = np.concatenate((a, b + len(one))), np.concatenate((b + len(one), a))
                links = np.bincount(ends, weights=n[others], minlength=len(nodes)).astype(np.int64)
                first = forest(a, b + len(one), len(nodes))
                seen = np.flatnonzero(links)
                yield pd.DataFrame({"a": nodes[seen], "b": nodes[first[seen]], "links": links[seen]})

    found = stored(pairs.repartition("block").sortWithinPartitions("block").mapInPandas(compare, _FOUND)
                   .groupBy("a", "b").agg(F.sum("links").alias("links")), "vectors")
    groups = components(found.select("a", "b")).withColumnRenamed("component", "group")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = stored(nodes.select("node", "n", "least_id").join(groups, "node", "left").join(links, "node", "left")
                    .select("node", "least_id", F.coalesce("group", "node").alias("group"),
                            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vectors")
    first = placed.groupBy("group").agg(F.min("least_id").alias("component_id"))
    result = (rows.select("vec_id", "node").join(placed.join(first, "group"), "node", "left")
              .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
