"""Near-duplicate texts by SimHash, searched with a Gray-order hierarchical index.

Fingerprints within ``max_bits`` of each other must agree on one of ``max_bits + 1`` blocks
of bits, so blocks deal them into groups; a group that is still large is dealt again by
blocks of its other bits. In a group, fingerprints are sorted by Gray rank, which puts
similar ones side by side, and runs of them form the nodes of a tree that hold the bits
their members share. Two nodes are compared on the bits both of them share: pairs of nodes
that differ in too many are dropped whole, pairs that can't differ in too many are linked
whole, and only the others are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components, stored

BITS = 64
FANOUT = 8
# Groups above this many fingerprints are dealt again by more bits.
GROUP_ROWS = 2048
# Node pairs opened at once.
FRONTIER = 1 << 17
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the lower-cased (A-Z) text's word shingles, repeats included.

    Words are runs without ASCII white space. A text with fewer words than a shingle counts
    as one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    votes, n = np.zeros(BITS, dtype=np.int64), len(words) - k + 1
    for at in range(0, n, 1 << 16):  # a long text is hashed in pieces
        spans = zip(starts[at:min(at + (1 << 16), n)].tolist(), ends[k - 1 + at:].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each whole text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Index over several groups of fingerprints at once.

    ``levels[0]`` are the fingerprints by group and Gray rank. A node of level n covers up
    to 8 nodes of level n - 1 of one group, and each group ends in one root. ``shared`` has
    a 1 for each bit on which a node's members agree, ``pattern`` those bits' values.
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), groups))
        self.codes, groups = codes[order], groups[order]
        nodes = np.arange(len(codes))
        self.levels = [(self.codes, np.full(len(codes), ~np.uint64(0)), nodes, nodes + 1, nodes)]
        ones, zeros = self.codes, ~self.codes
        while len(groups) > len(np.unique(groups)):
            first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            place = np.arange(len(groups)) - np.repeat(first, np.diff(np.r_[first, len(groups)]))
            starts = np.flatnonzero(place % FANOUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            leaves = self.levels[-1][4][starts]
            self.levels.append((ones, ones | zeros, starts, np.r_[starts[1:], len(groups)], leaves))
            groups = groups[starts]

    def links(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` of linked fingerprints: enough links to connect all that are
        within ``max_bits`` of each other in a group, not every pair."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        todo = [(top, roots, roots, np.zeros(len(roots), dtype=np.int64), np.zeros(len(roots), dtype=np.uint64))]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while todo:
            level, a, b, differ, compared = todo.pop()
            if len(a) > FRONTIER:
                half = len(a) // 2
                todo += [(level, *(x[s] for x in (a, b, differ, compared))) for s in (slice(half), slice(half, None))]
                continue
            pattern, shared, starts, ends, leaves = self.levels[level]
            both = shared[a] & shared[b]
            # Differences add up on the way down: only bits newly shared by both nodes are compared.
            differ = differ + np.bitwise_count((pattern[a] ^ pattern[b]) & both & ~compared)
            keep = differ <= max_bits
            a, b, differ, both = a[keep], b[keep], differ[keep], both[keep]
            whole = differ + np.bitwise_count(~both) <= max_bits
            if whole.any():
                found.append(self._all_linked(level, a[whole], b[whole]))
            a, b, differ, both = (x[~whole] for x in (a, b, differ, both))
            if len(a):
                todo.append((level - 1, *self._opened(level, a, b, differ, both)))
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def _opened(self, level: int, a, b, differ, both):
        """Every pair of a child of node a and a child of node b, once."""
        _, _, starts, ends, _ = self.levels[level]
        width_b = ends[b] - starts[b]
        n = (ends[a] - starts[a]) * width_b
        pair = np.repeat(np.arange(len(a)), n)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        x, y = starts[a][pair] + place // width_b[pair], starts[b][pair] + place % width_b[pair]
        keep = (a[pair] != b[pair]) | (x <= y)
        return x[keep], y[keep], differ[pair][keep], both[pair][keep]

    def _all_linked(self, level: int, a, b) -> tuple[np.ndarray, np.ndarray]:
        """Links between the first leaf of each node and all leaves of the other."""
        leaves = np.r_[self.levels[level][4], len(self.codes)]
        ends = []
        for x, y in ((a, b), (b, a)):
            n = leaves[y + 1] - leaves[y]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            ends.append((np.repeat(leaves[x], n), np.repeat(leaves[y], n) + place))
        return tuple(np.concatenate(x) for x in zip(*ends))


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position connected to each of ``n`` positions by the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def whole_groups(frames: Iterator[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Rows that arrive sorted by ``key``, in frames of about ``rows`` rows that split no group."""
    kept: list[pd.DataFrame] = []
    for frame in frames:
        kept.append(frame)
        if sum(map(len, kept)) < rows:
            continue
        frame = pd.concat(kept, ignore_index=True)
        cut = int(frame[key].searchsorted(frame[key].iloc[-1]))
        if cut:
            yield frame.iloc[:cut]
        kept = [frame.iloc[cut:]]
    if kept and sum(map(len, kept)):
        yield pd.concat(kept, ignore_index=True)


def dealt(rows: DataFrame, blocks: int) -> DataFrame:
    """Each (code, key, used) once for each of ``blocks`` blocks of the bits not yet used, with
    a key that adds the block's bits. Codes that differ in fewer than ``blocks`` of those bits
    meet in at least one group."""

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for used, part in frame.groupby("used"):
                free = [i for i in range(BITS) if not (int(used) >> i) & 1]
                for i, bits in enumerate(np.array_split(free, blocks)):
                    mask = sum(1 << int(x) for x in bits)
                    value = part["code"].to_numpy() & np.uint64(mask).astype(np.int64)
                    yield pd.DataFrame({"code": part["code"], "key": part["key"], "block": i, "value": value,
                                        "used": np.uint64(int(np.uint64(np.int64(used))) | mask).astype(np.int64)})

    return (rows.mapInPandas(split, "code long, key long, block int, value long, used long")
            .select("code", F.xxhash64("key", "block", "value").alias("key"), "used"))


def linked_codes(codes: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``max_bits`` of each other."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "key", 20_000):
            tree = GrayTree(frame["key"].to_numpy(), frame["code"].to_numpy().view(np.uint64))
            a, b = tree.links(max_bits)
            nearest = forest(a, b, len(tree.codes))
            own = np.flatnonzero(nearest != np.arange(len(nearest)))
            codes = tree.codes.view(np.int64)
            yield pd.DataFrame({"a": codes[own], "b": codes[nearest[own]]})

    rows = codes.select("code", F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("used"))
    found = None
    while True:
        rows = stored(dealt(rows, max_bits + 1), "simhash")
        sizes = rows.groupBy("key").count()
        large = sizes.where(F.col("count") > group_rows).select("key")
        small = rows.join(large, "key", "left_anti") if (more := not large.isEmpty()) else rows
        links = (small.repartition("key").sortWithinPartitions("key")
                 .mapInPandas(search, "a long, b long").distinct())
        found = links if found is None else found.union(links)
        if not more:
            return found
        rows = rows.join(large, "key", "left_semi").select("code", "key", "used")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint, component_id, row_key, first) of every row.

    Rows link when their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest id reachable by links. Equal fingerprints are grouped first, so copies are never
    paired. Null and empty texts share fingerprint 0. A null id becomes a component's id only
    if all of its rows have one. row_key is a hash of id and text, and ``first`` marks the rows
    with the smallest id and, of these, the smallest row_key: one of each component but for
    equal rows.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"),
                              fingerprints(F.col(text), shingle_words).alias("code")), "simhash")
    codes = rows.groupBy("code").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least"))
    groups = components(linked_codes(codes.select("code"), max_bits))
    placed = stored(codes.join(groups.withColumnRenamed("node", "code"), "code", "left")
                    .select("code", "least", F.coalesce("component", "code").alias("component")), "simhash")
    least = placed.groupBy("component").agg(F.min("least").alias("least"))
    found = placed.drop("least").join(least, "component").select("code", "least")
    return (rows.join(found, "code")
            .select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
                    F.col("least.doc_id").alias("component_id"), "row_key",
                    (F.col("row_key") == F.col("least.row_key")).alias("first")))
