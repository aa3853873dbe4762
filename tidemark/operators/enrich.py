"""Stream-table enrichment in batch: each event meets its key's table value as of the event.

An event is joined to the version of its key that was current at the event's
time (an as-of join), never to the final table. Only events produce output;
later table records never revise an earlier event.

Skew: one key may hold a large share of all events, or have a very long
history. A history of more than ``split_rows`` versions is cut into slices at
the places of sampled versions, so that a burst of versions at one instant is
cut too; an event goes to the slice with the version current at its time. If
more than ``split_rows`` events meet in a slice, they are dealt at random to
several tasks, each with the slice's versions. Both tables that say how to do
so hold about (rows / split_rows) entries, which bounds their broadcasts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import format_message
from tidemark.operators.tables import DEFAULT_OFFSET_CHUNK, first_by_key, with_effective_time

DEFAULT_SPLIT_ROWS = 2_000_000
# Of every slice of a long history about this many versions are sampled to place its cuts.
SLICE_SAMPLES = 256
# A key's history has fewer than two to this power cuts.
MOST_CUTS_LOG2 = 30

EVENT_COLS = ("key", "value", "partition", "offset", "timestamp")


def latest_versions(user_log: DataFrame, chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Every keyed user record as a version, tombstones included, effective from its running-max time."""
    return (with_effective_time(user_log.where(F.col("key").isNotNull())
                                .select("key", "value", "timestamp", "partition", "offset"), chunk)
            .select("key", "eff", F.struct(F.col("offset"), F.col("partition")).alias("vord"),
                    F.struct(F.col("value").alias("name")).alias("ver")))


def first_versions(first_table: DataFrame, name_col: str = "value") -> DataFrame:
    """One version per key (its first record), effective from that record's timestamp."""
    return first_table.select("key", F.col("timestamp").alias("eff"),
                              F.struct(F.col("offset"), F.col("partition")).alias("vord"),
                              F.struct(F.col(name_col).alias("name")).alias("ver"))


def enrichable_events(event_log: DataFrame) -> DataFrame:
    """Events that take part in enrichment: non-null key and non-null value (empty counts)."""
    return (event_log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select(*EVENT_COLS))


def _keyed(event_log: DataFrame) -> DataFrame:
    # Slice sizing reads only keys and times: the payload column is never scanned for it.
    return event_log.where(F.col("key").isNotNull()).select("key", "timestamp")


def _cuts(versions: DataFrame, split_rows: int) -> DataFrame:
    """The versions (eff, vord, ver) before which long histories are cut, in order: key, _cuts.

    About ``SLICE_SAMPLES`` versions of each slice are looked at, chosen by a hash, which makes
    slices half as long as allowed on average. Short limits are kept exactly: every version counts.
    The versions themselves stay with their places: so this reads the same columns as the join, and
    Spark shuffles the log once for both.
    """
    step = max(1, split_rows // (2 * SLICE_SAMPLES))
    every = max(1, split_rows // (2 * step))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("eff", "vord"))
    return (versions.where(F.pmod(F.xxhash64("key", "vord", "_set"), F.lit(step)) == 0)
            .select("key", F.struct("eff", "vord", "ver").alias("_at"), nth.alias("_nth"))
            .where(F.col("_nth") % every == 0)
            .groupBy("key").agg(F.array_sort(F.collect_list("_at")).alias("_cuts")))


def _slice_at(reached: Callable[[Column], Column]) -> Column:
    """How many of the row's ``_cuts`` are reached, by binary search; 0 for a history that isn't cut."""
    cuts = F.col("_cuts")

    def step(low: Column, size: Column) -> Column:
        further = (low + size <= F.size(cuts)) & reached(F.get(cuts, low + size - 1))
        return F.when(further, low + size).otherwise(low)

    sizes = F.array(*(F.lit(1 << i) for i in reversed(range(MOST_CUTS_LOG2))))
    return F.when(cuts.isNull(), 0).otherwise(F.aggregate(sizes, F.lit(0), step))


def as_of_lookup(events: DataFrame, versions: DataFrame,
                 split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Attach to each distinct event the last version with ``eff <= timestamp``.

    ``events``: key, value, partition, offset, timestamp (repeated rows allowed).
    ``versions``: key, eff, vord (order among equal ``eff``), ver (non-null struct).
    Returns the event columns plus ``match``: the version struct, or null when
    the key had no version yet. On equal times the version comes first, so a
    record written at the event's instant counts.
    """
    return as_of_lookup_sets(events, {"match": versions}, split_rows, history="match")


def as_of_lookup_sets(events: DataFrame, version_sets: dict[str, DataFrame],
                      split_rows: int = DEFAULT_SPLIT_ROWS, stats_events: DataFrame | None = None,
                      history: str | None = None) -> DataFrame:
    """As ``as_of_lookup``, against several version tables at once: one output column per name.

    Plan: one shuffle of events and all versions together by (key, slice, share),
    one sort, and a running ``last(ignorenulls)`` per version set. Repeated event
    rows sort next to each other and are dropped in the same pass, so asking
    for several tables costs one pass over the events, not one per table.

    ``stats_events`` (key and timestamp are enough) tells where many events meet; any
    superset of the events will do, since every way to deal them gives the same answer.
    ``history`` names the set in which a key can have several versions; in the others a
    key has one at most.
    """
    names = list(version_sets)
    first = version_sets[names[0]]
    ver_type = first.schema["ver"].dataType
    vord_type = first.schema["vord"].dataType
    tagged = {name: versions.select("key", "eff", F.col("vord").cast(vord_type).alias("vord"),
                                    F.col("ver").cast(ver_type).alias("ver"), F.lit(name).alias("_set"))
              for name, versions in version_sets.items()}
    cuts = F.broadcast(_cuts(tagged[history], split_rows)) if history else None

    def sliced(rows: DataFrame, reached: Callable[[Column], Column]) -> DataFrame:
        if cuts is None:
            return rows.withColumn("_slice", F.lit(0))
        return rows.join(cuts, "key", "left").withColumn("_slice", _slice_at(reached))

    def by_time(rows: DataFrame, time: str = "timestamp") -> DataFrame:
        return sliced(rows, lambda cut: cut["eff"] <= F.col(time))

    n = F.count(F.lit(1))
    sized_by = (stats_events if stats_events is not None else events).select("key", "timestamp")
    shares = F.broadcast(by_time(sized_by).groupBy("key", "_slice").agg(n.alias("_n")).where(F.col("_n") > split_rows)
                         .select("key", "_slice", F.ceil(F.col("_n") / split_rows).cast("int").alias("_shares")))
    n_shares = F.coalesce("_shares", F.lit(1))

    # Copies of a record go to the same share.
    ev = (by_time(events).join(shares, ["key", "_slice"], "left")
          .select("key", "_slice", F.pmod(F.xxhash64("partition", "offset"), n_shares).cast("int").alias("_share"),
                  F.col("timestamp").alias("_t"), F.lit(2).alias("_side"),
                  F.struct(F.col("offset"), F.col("partition")).cast(vord_type).alias("_o"),
                  F.lit(None).cast("string").alias("_set"),
                  F.struct(*[F.col(c) for c in EVENT_COLS if c != "key"]).alias("_ev"),
                  F.lit(None).cast(ver_type).alias("_ver")))
    ev_type = ev.schema["_ev"].dataType

    def placed(name: str) -> DataFrame:
        # A slice of a history starts with a version, so it needs none from the slices before.
        if name == history:
            return sliced(tagged[name], lambda cut: F.struct(cut["eff"], cut["vord"]) <= F.struct("eff", "vord"))
        if cuts is None:
            return by_time(tagged[name])
        # A key's only version stays current, so it goes to all later slices too.
        later = F.sequence(F.col("_slice"), F.coalesce(F.size("_cuts"), F.lit(0)))
        return by_time(tagged[name], "eff").withColumn("_slice", F.explode(later))

    columns = ["key", "_slice", "eff", "vord", "_set", "ver"]
    known = (reduce(DataFrame.unionByName, (placed(name).select(columns) for name in names))
             .join(shares, ["key", "_slice"], "left")
             .select("key", "_slice", F.explode(F.sequence(F.lit(0), n_shares - 1)).alias("_share"),
                     F.col("eff").alias("_t"), F.lit(1).alias("_side"), F.col("vord").alias("_o"), "_set",
                     F.lit(None).cast(ev_type).alias("_ev"), F.col("ver").alias("_ver")))

    both = ev.unionByName(known)
    order = (Window.partitionBy("key", "_slice", "_share")
             .orderBy("_t", "_side", "_o"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_side = F.lag("_side").over(order)
    prev_o = F.lag("_o").over(order)
    found = [F.last(F.when(F.col("_set") == F.lit(n), F.col("_ver")), ignorenulls=True).over(running).alias(n)
             for n in names]
    out = (both.select("key", "_side", "_ev", *found,
                       ((prev_side == 2) & (prev_o == F.col("_o"))).alias("_copy"))
           .where((F.col("_side") == 2) & ~F.coalesce(F.col("_copy"), F.lit(False))))
    return out.select("key", "_ev.*", *names)


def enrich(event_log: DataFrame, versions: DataFrame, tombstones_delete: bool,
           split_rows: int = DEFAULT_SPLIT_ROWS, one_version: bool = False) -> DataFrame:
    """Events with ``user`` (the name, or null) and ``matched``.

    A match needs a version; with ``tombstones_delete`` the version must also
    hold a non-null name (a tombstone deletes the key). ``one_version`` promises that no
    key has more than one, which saves the search for long histories.
    """
    looked = as_of_lookup_sets(enrichable_events(event_log), {"match": versions}, split_rows,
                               _keyed(event_log), None if one_version else "match")
    matched = F.col("match").isNotNull()
    if tombstones_delete:
        matched = matched & F.col("match.name").isNotNull()
    return looked.select(*EVENT_COLS, F.col("match.name").alias("user"), matched.alias("matched"))


def enrich_by_mode(events: DataFrame, users: DataFrame, mode: str = "first",
                   split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Events matched to the users log's first-known ('first') or then current ('latest') names."""
    if mode == "first":
        return enrich(events, first_versions(first_by_key(users)), tombstones_delete=False, split_rows=split_rows,
                      one_version=True)
    if mode == "latest":
        return enrich(events, latest_versions(users), tombstones_delete=True, split_rows=split_rows)
    raise ValueError(f"mode must be 'first' or 'latest', not {mode!r}")


def enrich_both(event_log: DataFrame, first: DataFrame, latest: DataFrame,
                split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Events with ``matched_first`` and ``matched_latest`` from one shared pass over the events."""
    looked = as_of_lookup_sets(enrichable_events(event_log), {"_first": first, "_latest": latest}, split_rows,
                               _keyed(event_log), "_latest")
    return looked.select(*EVENT_COLS, F.col("_first").isNotNull().alias("matched_first"),
                         (F.col("_latest").isNotNull() & F.col("_latest.name").isNotNull()).alias("matched_latest"))


def enriched_records(looked: DataFrame, joiner=format_message) -> DataFrame:
    """Matched events as output records keyed like the event.

    ``joiner(user, event_value)`` is a Column function computing the output
    value ('User <name> sent <event>' by default); rows where it returns null
    are dropped. Being a Column expression, it stays inside generated code.
    """
    return (looked.where("matched")
            .select("key", joiner(F.col("user"), F.col("value")).alias("value"),
                    "partition", "offset", "timestamp")
            .where(F.col("value").isNotNull()))


def missed_records(looked: DataFrame) -> DataFrame:
    """Events that found no user, unchanged."""
    return looked.where(~F.col("matched")).select(*EVENT_COLS)
