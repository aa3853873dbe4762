"""Removal of byte strings that occur more than once, without a suffix array.

Every string of ``window`` bytes is judged, but few are looked at one by one. Strings that
follow each other and hold the same lowest 64-byte piece form a run. Copies of a string hold
the same lowest piece, so four tests settle a run, each on what the one before has left:

1. Its piece occurs once: so do all its strings.
2. The stretch from its first string to its last occurs again: so do all its strings.
3. Otherwise a copy begins or ends within the run. The run is cut into blocks of a few strings,
   at fixed distances from the piece, so that copies are cut alike. If the bytes that all strings
   of a block share occur once, so do its strings; if the whole block occurs again, so do they.
4. The strings of the blocks that are left are tested one by one.

Tests 2 to 4 also look at one copy of whatever was found to repeat, if it shares a piece or a
block's common bytes with something that is still open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.substrings import BYTE_CODES, covered, extreme, running_sums, stretch_hashes

PIECE_BYTES = 64
BLOCK_STRINGS = 16
# Texts are worked on together up to about this size; a longer one is worked on alone or as the last of a part.
PART_BYTES = 1 << 20


class Blocks(NamedTuple):
    """Block i has the strings that start from ``starts[i]`` up to ``ends[i]``; they share the bytes from ``common[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    common: np.ndarray

    def of(self, starts: np.ndarray) -> Blocks:
        return Blocks(*(x[np.isin(self.starts, starts)] for x in self))


def counted(n: np.ndarray) -> np.ndarray:
    """0 up to n[0], 0 up to n[1] and so on, in one array."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def strings(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Every place from each start up to its end."""
    return np.repeat(starts, ends - starts) + counted(ends - starts)


class Runs:
    """The bytes of some texts, laid end to end, and their runs of strings.

    Text i lies from ``bounds[i]`` up to ``bounds[i + 1]``. Run i has the strings that start from
    ``starts[i]`` up to ``ends[i]`` and the piece ``lowest[i]``, which these texts hold
    ``times[i]`` times. No string or piece reaches from one text into the next.
    """

    def __init__(self, texts: list[str | None], window: int):
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        self.data, self.window = b"".join(encoded), window
        self.bounds = np.cumsum([0, *map(len, encoded)])
        self._sums = running_sums(BYTE_CODES[np.frombuffer(self.data, dtype=np.uint8)])
        self.starts = self.ends = self.times = np.zeros(0, dtype=np.int64)
        self.lowest = np.zeros(0, dtype=np.uint64)
        n = len(self.data)
        if np.diff(self.bounds).max(initial=0) < window:
            return
        width = min(PIECE_BYTES, window)
        pieces = stretch_hashes(self._sums, slice(n - width + 1), slice(width, n + 1))
        low = extreme(pieces, window - width + 1, np.minimum)
        end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        inside = np.arange(window, n + 1) <= end[:len(low)]
        new = (low[1:] != low[:-1]) | (end[1:len(low)] != end[:len(low) - 1]) | (inside[1:] != inside[:-1])
        edges = np.append(np.flatnonzero(np.concatenate(([True], new))), len(low))
        some = inside[edges[:-1]]
        self.starts, self.ends = edges[:-1][some], edges[1:][some]
        self.lowest = low[self.starts]
        # A piece that a text holds twice is a repeated one, even if both lie in one run.
        # Few pieces are as low as the highest of these, so few are looked up.
        at = np.flatnonzero(pieces <= self.lowest.max())
        at = at[(at + width <= end[at]) & np.isin(pieces[at], self.lowest)]
        self._at = at[np.argsort(pieces[at], kind="stable")]
        self._found = pieces[self._at]
        self.times = (np.searchsorted(self._found, self.lowest, "right")
                      - np.searchsorted(self._found, self.lowest)).astype(np.int64)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return stretch_hashes(self._sums, starts, ends)

    def stretches(self, some: np.ndarray) -> np.ndarray:
        """Hash of all that the runs' strings cover, with a byte more on either side to fix where they end."""
        own = self.text_of(self.starts[some])
        return self.hashes(np.maximum(self.starts[some] - 1, self.bounds[own]),
                           np.minimum(self.ends[some] + self.window, self.bounds[own + 1]))

    def blocks(self, within: np.ndarray) -> Blocks:
        """The blocks of the runs that hold the given strings.

        A string belongs to the first place of its piece in it. How far it starts before that
        place gives its block, so equal strings have equal places in their blocks.
        """
        some = np.unique(np.searchsorted(self.starts, within, "right") - 1)
        if not len(some):
            return Blocks(*(np.zeros(0, dtype=np.int64),) * 3)
        size, n = min(BLOCK_STRINGS, self.window), len(self.data)
        first = np.flatnonzero(np.concatenate(([True], self._found[1:] != self._found[:-1])))
        keys = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(self._found)))) * n + self._at
        own = np.searchsorted(self._found[first], self.lowest[some]) * n
        low = np.searchsorted(keys, own + self.starts[some])
        count = np.searchsorted(keys, own + self.ends[some] - 1) - low + 1
        nth = counted(count)
        place = np.repeat(low, count) + nth
        piece = self._at[place]
        starts = np.where(nth == 0, np.repeat(self.starts[some], count), self._at[place - 1] + 1)
        ends = np.minimum(np.repeat(self.ends[some], count), piece + 1)
        far, near = (piece - starts) // size, (piece - ends + 1) // size
        count = far - near + 1
        common = np.repeat(piece - far * size, count) + counted(count) * size
        return Blocks(np.maximum(np.repeat(starts, count), common - size + 1),
                      np.minimum(np.repeat(ends, count), common + 1), common)

    def block_hashes(self, blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all that each block covers and of the bytes that its strings would share if it were full."""
        size = min(BLOCK_STRINGS, self.window)
        return (self.hashes(blocks.starts, blocks.ends - 1 + self.window),
                self.hashes(blocks.common, blocks.common - size + 1 + self.window))


def _read(batch: pa.RecordBatch, text: str, window: int) -> Iterator[tuple[pa.RecordBatch, Runs, dict]]:
    """The batch in parts of about ``PART_BYTES``, each with its runs and the places found in it earlier.

    Short texts share the cost of each numpy call that way.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        rows = batch.slice(low, high - low)
        runs, known = Runs(rows.column(text).to_pylist(), window), {}
        for name in rows.schema.names:
            if name.startswith("_of_"):
                n = pc.fill_null(pc.list_value_length(rows.column(name)), 0).to_numpy(zero_copy_only=False)
                places = rows.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                known[name] = places + np.repeat(runs.bounds[:-1], n)
        yield rows, runs, known


def _emitted(rows: DataFrame, text: str, window: int, schema: str, arrays: Callable) -> DataFrame:
    """Rows (_bytes, place, ...) that ``arrays`` makes of the texts' runs and earlier results."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, runs, known in _read(batch, text, window):
                places, *others = arrays(runs, known)
                own = runs.text_of(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("_bytes").to_numpy()[own]), pa.array(places - runs.bounds[own], pa.int64()),
                     *(pa.array(x.view(np.int64)) for x in others)],
                    ["_bytes", "place", *(x.split()[0] for x in schema.split(", "))])

    return rows.mapInArrow(emit, f"_bytes long, place long, {schema}")


def _places(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy("_bytes").agg(F.collect_list("place").alias(name))


def _compared(found: DataFrame, name: str) -> DataFrame:
    """Per text, the places that ``found`` (_bytes, place, whole, part, times) leaves open.

    ``_of_<name>_alone``: no other whole has its part. ``_of_<name>_open``: the whole occurs once,
    but its part is in others too. ``_of_<name>_shown``: one copy of each repeated whole that
    shares its part with an open one.
    """
    # One struct keeps every use of these rows on the same columns, so that Spark makes them once.
    wholes = (found.groupBy("whole").agg(F.sum("times").alias("n"), F.max(F.struct("_bytes", "place", "part")).alias("at"))
              .select("n", "at.*"))
    parts = wholes.groupBy("part").agg(F.count("*").alias("sharing"), F.min("n").alias("least")).where("least = 1")
    once, alone = F.col("n") == 1, F.col("sharing") == 1
    return (wholes.join(parts, "part").groupBy("_bytes")
            .agg(*(F.collect_list(F.when(which, F.col("place"))).alias(f"_of_{name}_{kind}")
                   for kind, which in (("alone", alone), ("open", once & ~alone), ("shown", ~once)))))


def _open(runs: Runs, lone: np.ndarray) -> np.ndarray:
    """Runs whose piece occurs again."""
    return np.flatnonzero(~np.isin(runs.starts, lone))


def without_repeats(docs: DataFrame, window: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with a column bytes: struct (n_bytes, starts, ends, kept).

    A byte of the UTF-8 text is removed if it lies in a string of ``window`` bytes that starts
    at another place too, in the same text or another; strings are judged on the given texts,
    first copies included, and never reach across texts. ``starts`` and ``ends`` are the removed
    spans, and ``kept`` is the other bytes, which may cut a character in two. A null text counts
    as empty. Rows that share both id and text are copies of each other. A column of ``docs``
    that is called bytes is replaced.
    """
    rows = docs.withColumn("_bytes", F.xxhash64(doc_id, text))

    def pieces(runs: Runs, known: dict) -> tuple[np.ndarray, ...]:
        return runs.starts, runs.lowest, runs.times

    # A value that occurs once has one place, which max() hands back, so copies need no group.
    lone = (_emitted(rows.select("_bytes", text), text, window, "piece long, times long", pieces).groupBy("piece")
            .agg(F.sum("times").alias("n"), F.max("_bytes").alias("_bytes"), F.max("place").alias("place"))
            .where("n = 1"))
    rows = rows.join(_places(lone, "_of_pieces"), "_bytes", "left")

    def stretches(runs: Runs, known: dict) -> tuple[np.ndarray, ...]:
        some = _open(runs, known["_of_pieces"])
        return runs.starts[some], runs.stretches(some), runs.lowest[some], np.ones(len(some), dtype=np.int64)

    # All columns go along, so that Spark deals out the texts by key once for all later steps.
    compared = "whole long, part long, times long"
    rows = rows.join(_compared(_emitted(rows, text, window, compared, stretches), "runs"), "_bytes", "left")

    def blocks(runs: Runs, known: dict) -> tuple[np.ndarray, ...]:
        # A run may hold its piece twice, so one that is alone with it is open too.
        shown = known["_of_runs_shown"]
        found = runs.blocks(np.concatenate((known["_of_runs_alone"], known["_of_runs_open"], shown)))
        run = runs.starts[np.searchsorted(runs.starts, found.starts, "right") - 1]
        return found.starts, *runs.block_hashes(found), 1 + np.isin(run, shown)

    rows = rows.join(_compared(_emitted(rows, text, window, compared, blocks), "blocks"), "_bytes", "left")

    def single_strings(runs: Runs, known: dict) -> tuple[np.ndarray, ...]:
        shown = known["_of_blocks_shown"]
        some = np.concatenate((known["_of_blocks_open"], shown))
        found = runs.blocks(some).of(some)
        starts = strings(found.starts, found.ends)
        times = np.repeat(1 + np.isin(found.starts, shown), found.ends - found.starts)
        return starts, runs.hashes(starts, starts + window), times

    single = (_emitted(rows, text, window, "string long, times long", single_strings).groupBy("string")
              .agg(F.sum("times").alias("n"), F.max("_bytes").alias("_bytes"), F.max("place").alias("place"))
              .where("n = 1"))
    rows = rows.join(_places(single, "_of_strings"), "_bytes", "left")

    @F.arrow_udf("n_bytes long, starts array<long>, ends array<long>, kept binary")
    def cut(texts: pa.Array, *results: pa.Array) -> pa.Array:
        out = []
        batch = pa.RecordBatch.from_arrays([texts, *results], ["text", "_of_pieces", "_of_blocks", "_of_strings"])
        for _, runs, known in _read(batch, "text", window):
            repeated = np.zeros(len(runs.data), dtype=bool)
            some = _open(runs, known["_of_pieces"])
            repeated[strings(runs.starts[some], runs.ends[some])] = True
            found = runs.blocks(known["_of_blocks"]).of(known["_of_blocks"])
            repeated[strings(found.starts, found.ends)] = False
            repeated[known["_of_strings"]] = False
            removed = covered(np.flatnonzero(repeated), window, len(runs.data))
            codes = np.frombuffer(runs.data, dtype=np.uint8)
            for low, high in zip(runs.bounds.tolist(), runs.bounds[1:].tolist()):
                gone = removed[low:high]
                spans = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
                out.append((high - low, spans[::2], spans[1::2], codes[low:high][~gone].tobytes()))
        columns = zip(*out) if out else ((), (), (), ())
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                          ["n_bytes", "starts", "ends", "kept"])

    own = [F.col(c) for c in docs.columns if c.lower() != "bytes"]
    return rows.select(*own, cut(F.col(text), "_of_pieces", "_of_blocks_alone", "_of_strings").alias("bytes"))
