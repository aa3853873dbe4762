"""Removal of word passages that occur more than once, found by level-wise doubling.

A passage of ``window`` words can only repeat if the pieces it is made of repeat. So short
pieces are tested first, and only where they repeat is a piece of twice the length tested,
until the length is the window's or nothing is left.

Below the full length not every piece needs a test: of the pieces inside a window, the one
with the lowest hash stands for the window. Copies of a window hold the same pieces and so
choose the same one, and if that piece occurs once, so does the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces of about this many words, or up to twice as many, are tested first.
SHORTEST_PIECE = 12
_BASE = 0x9E3779B97F4A7C15
_NONE = ~np.uint64(0)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# A random value for each byte.
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 64, 256, dtype=np.uint64)


def lengths(window: int, shortest: int = SHORTEST_PIECE) -> list[int]:
    """Lengths to test, each at most twice the one before; the last is ``window``."""
    out = [window]
    while out[0] >= 2 * shortest:
        out.insert(0, (out[0] + 1) // 2)
    return out


@lru_cache(maxsize=None)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.array([1] + [x] * (n - 1), dtype=np.uint64))
                 for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any stretch by one subtraction; see ``stretch_hashes``."""
    up, _ = _powers(1 << max(16, len(values).bit_length()))
    return np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)))


def stretch_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hash of the values from each start up to its end: a polynomial modulo 2**64, mixed."""
    _, down = _powers(1 << max(16, (len(sums) - 1).bit_length()))
    x = (sums[ends] - sums[starts]) * down[:len(sums)][starts]
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


class Words:
    """A text's words (runs without ASCII white space) and the hash of any stretch of them."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode("utf-8", "replace")
        codes = np.frombuffer(self.data, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ~_SPACE[codes], [False]))))
        self.starts, self.ends = edges[::2], edges[1::2]
        self._word_sums = running_sums(stretch_hashes(running_sums(BYTE_CODES[codes]), self.starts, self.ends))

    def __len__(self) -> int:
        return len(self.starts)

    def pieces(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words that start at each place."""
        n = max(len(self) - length + 1, 0)
        return stretch_hashes(self._word_sums, slice(n), slice(length, length + n))

    def without(self, gone: np.ndarray) -> bytes:
        """The words that are not ``gone``, joined by one space."""
        return b" ".join(w for w, x in zip(self.data.split(), gone.tolist()) if not x)


def extreme(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over every ``width`` neighbours, by doubling."""
    at = 1
    while at < width:
        step = min(at, width - at)
        x, at = pick(x[:len(x) - step], x[step:]), at + step
    return x


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in one of the stretches of ``width`` items."""
    edges = np.zeros(n + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges[:-1]) > 0


def _open_windows(words: Words, tested: list[tuple[int, np.ndarray]], window: int) -> np.ndarray:
    """Which windows of the text are still open after the tests so far.

    tested: per length, the places of the pieces that were tested and occur only once.
    """
    is_open = np.ones(max(len(words) - window + 1, 0), dtype=bool)
    for length, lone in tested:
        if len(is_open) and len(lone):
            if length == window:
                is_open[lone] = False
                continue
            hashes = words.pieces(length)
            single = np.full(len(hashes), _NONE)
            single[lone] = hashes[lone]
            width = window - length + 1
            is_open &= extreme(hashes, width, np.minimum) != extreme(single, width, np.minimum)
    return is_open


def _pieces(words: Words, is_open: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the pieces to test at ``length``: those that stand for an open window."""
    hashes = words.pieces(length)
    width = window - length + 1
    if width == 1:
        places = np.flatnonzero(is_open)
    else:
        # A piece stands for a window that holds it if no piece of the window has a lower hash.
        low = np.where(is_open, extreme(hashes, width, np.minimum), np.uint64(0))
        edge = np.zeros(width - 1, dtype=np.uint64)
        places = np.flatnonzero(extreme(np.concatenate((edge, low, edge)), width, np.maximum) == hashes)
    return places, hashes[places]


def _tested(levels: list[int], columns: list[pa.Array], row: int) -> list[tuple[int, np.ndarray]]:
    return [(n, np.asarray(c[row].as_py() or (), dtype=np.int64)) for n, c in zip(levels, columns)]


def _lone_pieces(rows: DataFrame, text: str, done: list[int], length: int, window: int) -> DataFrame:
    """(_passages, _lone_<length>): the tested pieces of each text that occur nowhere else.

    rows: _passages, the texts' key; the texts; and _lone_<length> of each length that is done.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column("_passages"), batch.column(text)
            lone = [batch.column(f"_lone_{n}") for n in done]
            for i in range(batch.num_rows):
                words = Words(texts[i].as_py())
                is_open = _open_windows(words, _tested(done, lone, i), window)
                if is_open.any():
                    places, hashes = _pieces(words, is_open, length, window)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), pa.array(np.full(len(places), keys[i].as_py())),
                         pa.array(places, pa.int32())], ["piece", "key", "place"])

    # A piece that occurs once has one place, which max() hands back; others drop out here,
    # so a passage in very many texts is no more than one row for each task that has read it.
    return (rows.mapInArrow(emit, "piece long, key long, place int")
            .groupBy("piece").agg(F.count("*").alias("n"), F.max("key").alias("key"), F.max("place").alias("place"))
            .where("n = 1").groupBy(F.col("key").alias("_passages"))
            .agg(F.collect_list("place").alias(f"_lone_{length}")))


def without_repeats(docs: DataFrame, window: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with a column passages: struct (n_words, n_removed, kept).

    Words are runs without ASCII white space. A word is removed if it lies in a run of
    ``window`` words that starts at another place too, in the same text or another; all runs
    are judged on the given texts, first copies included. ``kept`` holds the other words
    joined by one space. A null text counts as empty, and texts shorter than the window are
    only split into words. Rows that share both id and text are copies of each other. A column
    of ``docs`` that is called passages is replaced.
    """
    levels = lengths(window)
    names = [f"_lone_{n}" for n in levels]
    rows = docs.withColumn("_passages", F.xxhash64(doc_id, text))
    for i, length in enumerate(levels):
        # Later steps take all columns, though they need few: then the texts are dealt out by key
        # once for all of them, as Spark uses an exchange again only if its columns are the same.
        lone = _lone_pieces(rows if i else rows.select("_passages", text), text, levels[:i], length, window)
        rows = rows.join(lone, "_passages", "left")

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, *lone: pa.Array) -> pa.Array:
        out = []
        for i in range(len(texts)):
            words = Words(texts[i].as_py())
            repeated = np.flatnonzero(_open_windows(words, _tested(levels, lone, i), window))
            gone = covered(repeated, window, len(words))
            out.append((len(words), int(gone.sum()), words.without(gone).decode("utf-8")))
        columns = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
            ["n_words", "n_removed", "kept"])

    own = [F.col(c) for c in docs.columns if c.lower() != "passages"]
    return rows.select(*own, cut(F.col(text), *names).alias("passages"))
