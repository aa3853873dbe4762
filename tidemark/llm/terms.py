"""Counts of a text's terms, summed up inside each task before anything is shuffled.

Terms travel as 64-bit units, a hash of the term and its group, and are written out once a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import stored
from tidemark.llm.substrings import BYTE_CODES, running_sums, stretch_hashes

LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACE, BREAK = 1, 2
# A longer text is worked on in pieces of about this many bytes, so that its length doesn't set the memory.
PIECE_BYTES = 1 << 20
# A task hands on its counts when it holds this many.
MOST_HELD = 1 << 19


def byte_kinds(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """Kind of each byte: 0 for one of a term, else SPACE, or BREAK where a piece of text ends."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = SPACE, BREAK
    return kinds


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two units in order."""
    x = first * np.uint64(0x9E3779B97F4A7C15) + (second ^ (second >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def term_units(data: bytes, kinds: np.ndarray, group: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit of each term of a lower-cased text in its group, and where the term starts and ends."""
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], kinds[codes] == 0, [False]))))
    label = running_sums(BYTE_CODES[np.frombuffer(f"{group}\0".encode("utf-8", "replace"), dtype=np.uint8)])
    label = stretch_hashes(label, np.zeros(1, dtype=np.int64), np.full(1, len(label) - 1))
    return joined(label, stretch_hashes(running_sums(BYTE_CODES[codes]), edges[::2], edges[1::2])), edges[::2], edges[1::2]


def pieces(data: bytes, kinds: np.ndarray, size: int, kind: int = SPACE) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes that end at a byte of ``kind`` or above."""
    ends, start = {i for i, k in enumerate(kinds.tolist()) if k >= kind}, 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end - 1] not in ends:
            end += 1
        yield data[start:end]
        start = end


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where in it each key begins."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), dtype=bool), keys[1:] != keys[:-1])))


def _summed(rows: np.ndarray) -> np.ndarray:
    """Rows (label, unit, n, docs) with those of one label and unit put together."""
    order, first = _runs(joined(rows[0], rows[1]))
    if not len(first):
        return rows
    return np.stack((*rows[:2, order[first]], *(np.add.reduceat(x[order], first) for x in rows[2:])))


def term_counts(docs: DataFrame, by: list[str], text: str, kinds: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Two tables: (``by``..., unit, n, docs) with the occurrences of each term in each group and the
    rows that hold it, and (unit, term).

    ``by`` are columns of text without nulls; terms have units of their own for each value of the
    first one. A-Z is put in lower case. A null text has no terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels: dict[tuple, int] = {}
        held, n_held = [], 0
        # Terms written out so far. Two that share a slot are written more than once.
        known = np.zeros(MOST_HELD, dtype=np.uint64)
        for batch in batches:
            for group, own, data, ends in _grouped(batch):
                rows = []
                for piece in pieces(data, kinds, PIECE_BYTES):
                    units, starts, stops = term_units(piece, kinds, group)
                    doc = np.searchsorted(ends, starts, "right") if len(ends) > 1 else np.zeros(len(starts), dtype=int)
                    of = np.array([labels.setdefault(x, len(labels)) for x in own], dtype=np.uint64)[doc]
                    # Terms of one document first, then documents of one label.
                    order, first = _runs(joined(doc.astype(np.uint64), units))
                    place, n = order[first], np.diff(np.append(first, len(order))).astype(np.uint64)
                    own_units = units[place]
                    rows.append(np.stack((of[place], own_units, n, np.ones_like(n))))
                    slots = (own_units & np.uint64(len(known) - 1)).astype(np.int64)
                    fresh = known[slots] != own_units
                    known[slots] = own_units
                    place = place[fresh][np.unique(own_units[fresh], return_index=True)[1]]
                    yield _batch(units[place], [piece[a:b] for a, b in zip(starts[place].tolist(), stops[place].tolist())])
                if len(rows) > 1:  # one long text
                    rows = [_summed(np.concatenate(rows, axis=1))]
                    rows[0][3] = 1
                if rows:
                    held.append(_summed(rows[0]))
                    n_held += held[-1].shape[1]
            if n_held > MOST_HELD:
                held = [_summed(np.concatenate(held, axis=1))]
                n_held = held[0].shape[1]
                if n_held > MOST_HELD // 2:
                    yield counted(held[0], labels)
                    held, n_held = [], 0
        if held:
            yield counted(_summed(np.concatenate(held, axis=1)), labels)

    def _grouped(batch: pa.RecordBatch) -> Iterator[tuple[str, list[tuple], bytes, np.ndarray]]:
        """Per value of the first column: the rows' labels, their texts in one and where each ends."""
        found: dict[str, tuple[list, list]] = {}
        for label, value in zip(zip(*(batch.column(i).to_pylist() for i in range(len(by)))), batch.column(len(by))):
            data = (value.as_py() or "").encode("utf-8", "replace").translate(LOWER_CASE)
            if len(data) > PIECE_BYTES:
                yield label[0], [label], data, np.array([len(data)])
            else:
                own = found.setdefault(label[0], ([], []))
                own[0].append(label)
                own[1].append(data)
        for group, (own, texts) in found.items():
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) < PIECE_BYTES - len(texts)):
                    size, end = size + len(texts[end]), end + 1
                ends = np.cumsum([len(x) + 1 for x in texts[start:end]])
                yield group, own[start:end], b"\n".join(texts[start:end]), ends
                start = end

    names = [*by, "unit", "n", "docs", "term"]

    def _batch(units: np.ndarray, terms: list[bytes]) -> pa.RecordBatch:
        none = [pa.nulls(len(units), pa.string())] * len(by)
        zero = pa.array(np.zeros(len(units), dtype=np.int64))
        return pa.RecordBatch.from_arrays([*none, pa.array(units.view(np.int64)), zero, zero,
                                           pa.array(terms, pa.binary()).cast(pa.string())], names)

    def counted(rows: np.ndarray, labels: dict[tuple, int]) -> pa.RecordBatch:
        # Rows of one unit side by side compress far better, on disk and in the shuffle.
        rows = rows[:, np.argsort(rows[1])]
        at = pa.array(rows[0].astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.string()).take(at) for x in zip(*labels)),
             *(pa.array(x.view(np.int64)) for x in rows[1:4]),
             pa.nulls(len(at), pa.string())], names)

    schema = ", ".join([*(f"`{x}` string" for x in by), "unit long, n long, docs long, term string"])
    found = stored(docs.select(*by, F.col(text)).mapInArrow(count, schema), "terms")
    # A task has one row for a term of a group, so even a very common one has few, and its groups may meet.
    return (found.where("term is null").repartition("unit").groupBy(*by, "unit").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
            found.where("term is not null").select("unit", "term").distinct())
