"""How far sources differ in their use of terms, summed over a frequent-pattern tree.

Each term has a share in each source, and two sources are compared by summing (p - q)^2 / q over
all terms. Most terms are missing from most sources, where their share is the source's least. So
every pair starts with the sum for two least shares, and only terms that a source holds correct it.

Corrections for terms that both sources hold come from a tree. A term is a path of (source, share),
in order of source, through the sources that hold it, and paths that begin alike share nodes, which
know how many terms lie below. A node and one of the nodes above it correct their pair of sources
once for all these terms. Each task builds trees of its own terms, as corrections just add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import stored
from tidemark.llm.terms import byte_kinds, joined, term_counts

# Terms are runs of the letters a-z and of all characters beyond ASCII.
LETTERS_ONLY = byte_kinds(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
# Shares are whole numbers of this part.
UNIT = 1_000_000_000
SUM = "decimal(38,0)"
# A tree is built from the paths of terms with about this many steps in all.
TREE_STEPS = 1 << 20


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + 1) / (total + terms)), exact for any count."""
    big = [x.cast("decimal(19,0)") for x in (n + 1, total + terms)]
    return F.lit(1) + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * big[0], big[1])


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q) of two shares."""
    return F.call_function("div", (p - q) * (p - q), q)


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _tree_corrections(rows: pa.Table) -> pa.RecordBatch:
    """(lang, source, item, value) from all steps of some terms' paths (lang, unit, source, p, least)."""
    rows = rows.combine_chunks()
    langs, sources = (rows[x].combine_chunks().dictionary_encode() for x in ("lang", "source"))
    lang, source = (x.indices.to_numpy().astype(np.int64) for x in (langs, sources))
    unit, p, least = (rows[x].to_numpy() for x in ("unit", "p", "least"))
    n_sources = len(sources.dictionary)
    # A step's depth in its path, and the node it leads to: a hash of the path so far.
    at = np.arange(len(unit))
    begins = np.concatenate(([True], (unit[1:] != unit[:-1]) | (lang[1:] != lang[:-1])))
    depth = at - np.maximum.accumulate(np.where(begins, at, 0))
    path = joined(lang.view(np.uint64), joined(source.view(np.uint64), p.view(np.uint64)))
    by_depth = np.argsort(depth, kind="stable")
    for steps in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[1:]:
        path[steps] = joined(path[steps - 1], path[steps])
    _, first, node, below = np.unique(path, return_index=True, return_inverse=True, return_counts=True)
    parent = np.where(depth[first] > 0, node[first - 1], -1)
    lang, source, p, least = (x[first] for x in (lang, source, p, least))

    sums: Counter = Counter()
    low, above = np.arange(len(first)), parent
    while len(low := low[above >= 0]):
        above = above[above >= 0]
        for a, b in ((low, above), (above, low)):
            value = below[low] * (_gap(p[a], p[b]) - _gap(p[a], least[b]) - _gap(least[a], p[b]) + _gap(least[a], least[b]))
            pairs, place = np.unique((lang[low] * n_sources + source[a]) * n_sources + source[b], return_inverse=True)
            # Added up in two halves, as a sum may need more than 64 bits.
            halves = np.zeros((2, len(pairs)), dtype=np.int64)
            np.add.at(halves[0], place, value >> 32)
            np.add.at(halves[1], place, value & 0xFFFFFFFF)
            for pair, high, rest in zip(pairs.tolist(), *halves.tolist()):
                sums[pair] += (high << 32) + rest
        above = parent[above]
    pairs = np.array(list(sums), dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(pairs // n_sources**2)),
         *(sources.dictionary.take(pa.array(x % n_sources)) for x in (pairs // n_sources, pairs)),
         pa.array([Decimal(x) for x in sums.values()], pa.decimal128(38))], ["lang", "source", "item", "value"])


def _both_present(shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): corrections for terms that both sources hold."""

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(len(x) for x in held) > TREE_STEPS:
                rows = pa.concat_tables(held)
                # The last term may go on in the next batch.
                unit = rows["unit"].to_numpy()
                end = int(np.flatnonzero(unit != unit[-1])[-1]) + 1 if (unit != unit[-1]).any() else 0
                if end:
                    yield _tree_corrections(rows.slice(0, end))
                held = [rows.slice(end)]
        if sum(len(x) for x in held):
            yield _tree_corrections(pa.concat_tables(held))

    return (shares.select("lang", "unit", "source", "p", "least").repartition("unit")
            .sortWithinPartitions("lang", "unit", "source")
            .mapInArrow(correct, f"lang string, source string, item string, value {SUM}"))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): each source of a language against each other one."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("least").alias("other_least"))
    both = groups.join(other, "lang").where("source != item")
    least, other_least = F.col("least"), F.col("other_least")
    whole = (F.col("v") * distance(least, other_least)).cast(SUM)
    # Terms of one source, by share: against a source without them, and the other way round.
    single = (shares.groupBy("lang", "source", "p", "least").agg(F.count("*").alias("n"))
              .join(other, "lang").where("source != item"))
    ways = F.explode(F.array(
        F.struct("source", "item", (distance(F.col("p"), other_least) - distance(least, other_least)).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (distance(other_least, F.col("p")) - distance(other_least, least)).alias("value"))))
    single = single.select("lang", "n", ways.alias("w")).select(
        "lang", "w.source", "w.item", (F.col("w.value").cast("decimal(19,0)") * F.col("n")).cast(SUM).alias("value"))
    return (both.select("lang", "source", "item", whole.alias("value")).unionByName(single)
            .unionByName(_both_present(shares)).groupBy("lang", "source", "item")
            .agg(F.sum("value").cast("long").alias("value")))


def audited(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, text: str = "text", lang: str = "lang",
            source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` compares a source with each other source of its language, the most different
    first. Part ``term`` gives the ``top_terms`` terms that a source uses more than its language
    as a whole does. Ranks start at 1 for each part; ties go by the item's bytes.

    Terms that fewer than ``least_docs`` rows of a language hold are left out. A term's share is
    1 + floor(10^9 (n + 1) / (N + V)), with N all occurrences and V the language's terms, and two
    shares differ by floor((p - q)^2 / q). All sums are exact; terms are told apart by 64-bit hashes. A null text, language or source
    counts as empty. A source without terms has its pairs all the same, and an empty table gives
    no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts, names = term_counts(rows, ["lang", "source"], "text", LETTERS_ONLY)
    term = Window.partitionBy("lang", "unit")
    kept = stored(counts.select(
        "lang", "source", "unit", "n", F.sum("n").over(term).alias("everywhere"), F.sum("docs").over(term).alias("docs"),
        (F.row_number().over(term.orderBy("source")) == 1).alias("first")).where(F.col("docs") >= least_docs),
        "divergence-terms")
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("v"), F.sum("n").alias("total"))
    held = kept.groupBy("lang", "source").agg(F.sum("n").alias("held"))
    # One row for each source of each language, with or without terms.
    groups = stored(rows.select("lang", "source").distinct()
                    .join(held, ["lang", "source"], "left").join(langs, "lang", "left")
                    .select("lang", "source", F.coalesce("v", F.lit(0)).alias("v"),
                            F.coalesce("held", F.lit(0)).alias("held"), F.coalesce("total", F.lit(0)).alias("total"))
                    .withColumn("least", F.when(F.col("v") > 0, share(F.lit(0), F.col("held"), F.col("v")))
                                .otherwise(1)), "divergence-groups")

    shares = (kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("held"), F.col("v")))
              .withColumn("q", share(F.col("everywhere"), F.col("total"), F.col("v"))))
    value = distance(F.col("p"), F.col("q"))
    place = Window.partitionBy("lang", "source")
    # Terms are ranked by value first, so that only those near the top are looked up by name.
    top = stored(shares.where("p > q").select("lang", "source", "unit", value.alias("value"))
                 .withColumn("rank", F.rank().over(place.orderBy(F.desc("value"))))
                 .where(F.col("rank") <= top_terms).drop("rank"), "divergence-top")
    own = (top.join(names.join(top.select("unit"), "unit", "left_semi"), "unit")
           .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    pairs = _pairs(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(place.orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(own.withColumn("rank", rank).where(F.col("rank") <= top_terms))
