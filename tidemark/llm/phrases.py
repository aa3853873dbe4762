"""Phrases whose words keep company more often than chance, by counting pairs level by level.

The first level counts pairs of neighbouring words. Pairs that are frequent become units of the
next level, where neighbouring units share a word and so make phrases of three words, and so on.

Units are ranked by frequency at each level. Pairs of two highly ranked units fall into square
tiles of ranks. A tile that a stretch of text fills well is counted by direct address, in one array;
all other pairs are counted as sorted coordinates. Units that aren't frequent can't be part of a
frequent pair and are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import stored
from tidemark.llm.terms import BREAK, LOWER_CASE, byte_kinds, joined, pieces, term_counts, term_units

# This many units have ranks, in tiles of SIDE x SIDE; both are fixed, so memory is too.
RANKED = 8192
SIDE = 1024
# A tile is counted by direct address from one pair for this many cells on.
CELLS_A_PAIR = 64
# Bits of the filter that knows the frequent units. It only saves work: more units than
# it can tell apart let more pairs through, and the counts stay the same.
FILTER_BITS = 1 << 25
# Texts of a language are worked on together, in stretches of about this many bytes.
STRETCH_BYTES = 1 << 20
MOST_HELD_BYTES = 8 << 20
MOST_PAIRS = 1 << 19
PAIRS = "unit long, first long, second long, n long"
SCORE_UNIT = 1_000_000

_KINDS = byte_kinds(spaces=b"\x20\x09", breaks=b".,;:!?\x0A\x0B\x0C\x0D")


def word_units(data: bytes, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Unit of each word of a lower-cased text, and the number of breaks before it."""
    units, starts, _ = term_units(data, _KINDS, lang)
    return units, np.cumsum(_KINDS[np.frombuffer(data, dtype=np.uint8)] == BREAK)[starts]


@dataclass(frozen=True)
class Level:
    """The frequent units of one level: a filter for all, and ranks for the most frequent."""

    known: np.ndarray
    units: np.ndarray
    ranks: np.ndarray

    def frequent(self, units: np.ndarray) -> np.ndarray:
        at = units & np.uint64(FILTER_BITS - 1)
        return (self.known[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def ranked(self, units: np.ndarray) -> np.ndarray:
        """Rank of each unit, or -1."""
        if not len(self.units):
            return np.full(len(units), -1)
        at = np.minimum(np.searchsorted(self.units, units), len(self.units) - 1)
        return np.where(self.units[at] == units, self.ranks[at], -1)


def level_of(table: DataFrame) -> Level:
    """Filter and ranks from a table of frequent units (unit, n); what it collects has a fixed size."""
    at = F.col("unit").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (table.groupBy(F.shiftright(at, 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int")))
                  .alias("bits")).toPandas())
    known = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    known[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    top = (table.orderBy(F.desc("n"), "unit").limit(RANKED).select("unit").toPandas()["unit"]
           .to_numpy(dtype=np.int64).view(np.uint64))
    order = np.argsort(top)
    return Level(known, top[order], order)


@dataclass
class PairCounts:
    """Counts of pairs of units: full tiles by direct address, others as sorted coordinates."""

    level: Level
    tiles: dict[int, np.ndarray] = field(default_factory=dict)
    coordinates: list[np.ndarray] = field(default_factory=list)
    held: int = 0

    def add(self, first: np.ndarray, second: np.ndarray) -> None:
        a, b = self.level.ranked(first), self.level.ranked(second)
        across = RANKED // SIDE
        tile = np.where((a >= 0) & (b >= 0), a // SIDE * across + b // SIDE, across * across)
        loads = np.bincount(tile, minlength=across * across + 1)[:-1]
        full = np.flatnonzero(loads * CELLS_A_PAIR >= SIDE * SIDE)
        for t in full:
            own = tile == t
            counts = np.bincount(a[own] % SIDE * SIDE + b[own] % SIDE, minlength=SIDE * SIDE)
            self.tiles[t] = self.tiles[t] + counts if t in self.tiles else counts
        sparse = ~np.isin(tile, full)
        self._sparse(first[sparse], second[sparse], np.ones(sparse.sum(), dtype=np.uint64))

    def _sparse(self, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> None:
        self.coordinates.append(np.stack((first, second, n)))
        self.held += len(first)

    def merged(self) -> np.ndarray:
        """Rows first, second and n of the coordinates, each pair once."""
        first, second, n = np.concatenate(self.coordinates or [np.zeros((3, 0), dtype=np.uint64)], axis=1)
        order = np.lexsort((second, first))
        first, second, n = first[order], second[order], n[order]
        new = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])))[:len(n)])
        return np.stack((first[new], second[new], np.add.reduceat(n, new) if len(new) else n))

    def shrink(self) -> Iterator[pa.RecordBatch]:
        """Merge the coordinates once they are many, and hand them on if they stay so."""
        if self.held > MOST_PAIRS:
            rows = self.merged()
            self.coordinates, self.held = [rows], rows.shape[1]
            if self.held > MOST_PAIRS // 2:
                self.coordinates, self.held = [], 0
                yield _batch(rows)

    def all(self) -> Iterator[pa.RecordBatch]:
        unit_of = np.zeros(RANKED, dtype=np.uint64)
        unit_of[self.level.ranks] = self.level.units
        across = RANKED // SIDE
        for t, counts in self.tiles.items():
            cells = np.flatnonzero(counts)
            self._sparse(unit_of[t // across * SIDE + cells // SIDE], unit_of[t % across * SIDE + cells % SIDE],
                         counts[cells].astype(np.uint64))
        yield _batch(self.merged())


def _batch(rows: np.ndarray) -> pa.RecordBatch:
    columns = (joined(rows[0], rows[1]), *rows)
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["unit", "first", "second", "n"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Lower-cased texts of one language put together; a long text is cut behind a line or sentence."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            for piece in pieces((value.as_py() or "").encode("utf-8", "replace").translate(LOWER_CASE), _KINDS,
                                STRETCH_BYTES, BREAK):
                held.setdefault(lang, []).append(piece)
                sizes[lang] = sizes.get(lang, 0) + len(piece)
                if sizes[lang] >= STRETCH_BYTES:
                    yield lang, b"\n".join(held.pop(lang))
                    del sizes[lang]
            if sum(sizes.values()) > MOST_HELD_BYTES:
                yield from ((x, b"\n".join(texts)) for x, texts in held.items())
                held, sizes = {}, {}
    yield from ((x, b"\n".join(texts)) for x, texts in held.items())


def _pair_counts(docs: DataFrame, levels: list[Level]) -> DataFrame:
    """(unit, first, second, n) of neighbouring frequent units of the last level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = PairCounts(levels[-1])
        for lang, data in _stretches(batches):
            units, piece = word_units(data, lang)
            good = levels[0].frequent(units)
            for level in levels[1:]:
                # Neighbours of this level share all words but their first and last.
                good = good[:-1] & good[1:] & (piece[:-1] == piece[1:])
                units, piece = joined(units[:-1], units[1:]), piece[1:]
                good &= level.frequent(units)
            both = good[:-1] & good[1:] & (piece[:-1] == piece[1:])
            pairs.add(units[:-1][both], units[1:][both])
            yield from pairs.shrink()
        yield from pairs.all()

    return docs.mapInArrow(count, PAIRS).groupBy("unit", "first", "second").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words.

    Words lie between spaces and tabs, A-Z in lower case; a phrase doesn't reach across .,;:!? or
    a line end. ``a`` is how often the phrase occurs (at least ``least`` times), ``n`` the
    language's words. The phrase is cut in two where floor(10^6 a^2 / (l r)) is lowest, with l and r
    the counts of its parts; that is its score, and at a tie the earliest cut counts. A phrase inside a
    longer one that has ``covered_percent`` of its occurrences or more is left out. Ties in rank go
    to the greater ``a``, then by the phrase's bytes.

    A null text is empty and a null language is 'und'. Words are told apart by 64-bit hashes.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words, names = term_counts(rows, ["lang"], "text", _KINDS)
    words = stored(words, "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("all"))
    # firsts and rests: how often the first 1, 2, ... words occur, and what follows them.
    none = F.array().cast("array<long>")
    table = stored(words.where(F.col("n") >= least).join(names, "unit").select(
        "unit", "lang", F.col("term").alias("phrase"), F.col("term").alias("last"),
        "n", none.alias("firsts"), none.alias("rests")), "phrases")
    levels: list[Level] = []
    found = []
    for _ in range(longest - 1):
        levels.append(level_of(table))
        first = table.select(F.col("unit").alias("first"), "lang", "phrase", F.array_append("firsts", F.col("n")).alias("firsts"))
        second = table.select(F.col("unit").alias("second"), "last", F.array_prepend("rests", F.col("n")).alias("rests"))
        table = stored(_pair_counts(rows, levels).where(F.col("n") >= least).join(first, "first").join(second, "second")
                       .withColumn("phrase", F.concat_ws(" ", "phrase", "last")), "phrases")
        found.append(table)

    scored = None
    for phrases, longer in zip(found, [*found[1:], None]):
        if longer is not None:
            inside = F.explode(F.array_distinct(F.array("first", "second")))
            most = longer.select(inside.alias("unit"), "n").groupBy("unit").agg(F.max("n").alias("most"))
            phrases = (phrases.join(most, "unit", "left")
                       .where(F.coalesce(F.col("most"), F.lit(0)) * 100 < F.col("n") * covered_percent).drop("most"))
        scored = phrases if scored is None else scored.unionByName(phrases)
    a = F.col("n").cast("decimal(16,0)")
    cuts = F.zip_with("firsts", "rests", lambda x, y: F.struct(x.alias("l"), y.alias("r")))
    score = F.array_min(F.transform(cuts, lambda c, i: F.struct(
        F.call_function("div", F.lit(SCORE_UNIT) * a * a, c["l"].cast("decimal(16,0)") * c["r"].cast("decimal(16,0)"))
        .alias("score"), i.alias("cut"), c["l"].alias("l"), c["r"].alias("r"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", F.col("n").alias("a"), score.alias("s"))
            .select("lang", "phrase", "a", "s.l", "s.r", "s.score").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("all").alias("n"), "score"))
