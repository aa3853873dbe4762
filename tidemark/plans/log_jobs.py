"""Named jobs over the keyed logs: enrichment, changelog tables, positions, transactions.

Every job takes ``(spark, root, ...)``, where ``root`` is a folder holding the
tables as ``<name>.parquet``, and returns a lazy DataFrame. Jobs that also
write (outputs, compacted logs, re-partitioned logs) have a ``run_*`` form
taking an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.text import format_message
from tidemark.functions.time import MICROS_PER_DAY, utc_day
from tidemark.operators import enrich as E
from tidemark.operators import heavy
from tidemark.operators import tables as T
from tidemark.plans.tables import read
from tidemark.session import written
from tidemark.sources import logs as L
from tidemark.sources import versions as V

def _users(spark, root) -> DataFrame:
    return read(spark, root, "user_log")


def _events(spark, root) -> DataFrame:
    return read(spark, root, "event_log")


# ---------------------------------------------------------------- changelog tables

def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The users table: last value per key, tombstones delete."""
    return T.latest_by_key(_users(spark, root))


def first_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The keep-first users table the main enrichment job joins against."""
    return T.first_by_key(_users(spark, root))


def key_value_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Key-to-value map of the whole users log; null values and the null key stay."""
    return T.key_value_snapshot(_users(spark, root))


def users_as_of(spark: SparkSession, root: str, at: str = "2024-02-15T00:00:00Z") -> DataFrame:
    """The users table as it stood at instant ``at``."""
    return T.users_as_of(_users(spark, root), F.lit(at).cast("timestamp"))


def users_changed_between(spark: SparkSession, root: str, start: str = "2024-02-01T00:00:00Z",
                          end: str = "2024-03-01T00:00:00Z") -> DataFrame:
    """Users whose name at ``end`` differs from their name at ``start`` (renamed, created or deleted).

    Columns: key, name_before, name_after (null where the user did not exist
    or was deleted). Both sides are per-key as-of tables, joined on the key.
    """
    users = _users(spark, root)
    before = T.users_as_of(users, F.lit(start).cast("timestamp")).select("key", F.col("value").alias("name_before"))
    after = T.users_as_of(users, F.lit(end).cast("timestamp")).select("key", F.col("value").alias("name_after"))
    return (before.join(after, "key", "full")
            .where(~F.col("name_before").eqNullSafe(F.col("name_after")))
            .select("key", "name_before", "name_after"))


def user_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's names over time: every version with the interval it was current (deletions included)."""
    return T.version_history(_users(spark, root))


def custom_reduce(spark: SparkSession, root: str, reducer=None, combine=None) -> DataFrame:
    """Fold each user's names in log order with a reducer; by default the old value wins (keep-first).

    Pass any ``reducer(acc, next)`` Column function, for example
    ``lambda acc, x: F.concat(acc, F.lit(" > "), x)`` for a name history. If it is
    associative, pass it as ``combine`` too, so that a busy user's log is split.
    """
    def keep_first(acc, x):
        return acc

    return T.custom_reduce(_users(spark, root), reducer or keep_first, combine=combine if reducer else keep_first)


def state_stats(spark: SparkSession, root: str) -> DataFrame:
    """Keyed state the keep-first users table holds per log partition, and what a restore replays."""
    users = L.distinct_records(_users(spark, root))
    live = users.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    kept = T.first_by_key(live).groupBy("partition").agg(F.count(F.lit(1)).alias("keys"))
    per_part = live.groupBy("partition").agg(F.count(F.lit(1)).alias("updates"),
                                             F.min("offset").alias("first_offset"),
                                             F.max("offset").alias("last_offset"))
    parts = users.select("partition").distinct()
    return (parts.join(per_part, "partition", "left").join(kept, "partition", "left")
            .select("partition", F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
                    F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates"),
                    "first_offset", "last_offset"))


# ---------------------------------------------------------------- enrichment

def _looked_up(spark, root, mode: str, split_rows: int) -> DataFrame:
    return E.enrich_by_mode(_events(spark, root), _users(spark, root), mode, split_rows)


def enrich_first_job(spark: SparkSession, root: str,
                     split_rows: int = E.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Each event joined to its user's first-known name as of the event: 'User <name> sent <event>'."""
    return E.enriched_records(_looked_up(spark, root, "first", split_rows))


def enrich_latest_job(spark: SparkSession, root: str,
                      split_rows: int = E.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Each event joined to its user's name current at the event's time (tombstones delete)."""
    return E.enriched_records(_looked_up(spark, root, "latest", split_rows))


def unmatched_events(spark: SparkSession, root: str, mode: str = "first",
                     split_rows: int = E.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Events that found no user under the given enrichment mode."""
    return E.missed_records(_looked_up(spark, root, mode, split_rows))


def late_user_events(spark: SparkSession, root: str, split_rows: int = E.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Per key with misses: events missed by the keep-first enrichment, when they began, and when the user appeared.

    Columns: key, missed_events, first_missed_at, user_known_at (the first
    user record's time, null for keys never seen) and wait_hours (from the
    first missed event to the user's appearance; null when the user never
    appeared). Built from per-key aggregates, so a busy key costs one row.
    """
    misses = (E.missed_records(_looked_up(spark, root, "first", split_rows))
              .groupBy("key").agg(F.count(F.lit(1)).alias("missed_events"),
                                  F.min("timestamp").alias("first_missed_at")))
    known = T.first_by_key(_users(spark, root)).select("key", F.col("timestamp").alias("user_known_at"))
    wait = (F.unix_micros("user_known_at") - F.unix_micros("first_missed_at")) / F.lit(3_600_000_000.0)
    return (misses.join(known, "key", "left")
            .select("key", "missed_events", "first_missed_at", "user_known_at", wait.cast("double").alias("wait_hours")))


def run_enrich_job(spark: SparkSession, root: str, out_root: str, mode: str = "first",
                   split_rows: int = E.DEFAULT_SPLIT_ROWS, batch_id: str | None = None) -> str:
    """Run an enrichment job end to end and return the committed batch id.

    Written records and misses are published in one batch, so that a rerun after a
    failure repeats neither; ``read_enriched`` tells them apart. The table that the events
    met is readable as the temp view ``users_<mode>``.
    """
    users = _users(spark, root)
    (T.first_by_key(users) if mode == "first" else T.latest_by_key(users)).createOrReplaceTempView(f"users_{mode}")
    looked = _looked_up(spark, root, mode, split_rows)
    value = F.when(F.col("matched"), format_message("user", "value")).otherwise(F.col("value"))
    return L.atomic_publish(looked.withColumn("value", value).select(*E.EVENT_COLS, "matched"), out_root, batch_id)


def read_enriched(spark: SparkSession, out_root: str, matched: bool = True) -> DataFrame:
    """Records written by ``run_enrich_job``, or the events that found no user."""
    schema = "key string, value string, partition int, offset long, timestamp timestamp, matched boolean"
    return L.read_published(spark, out_root, schema).where(F.col("matched") == matched).drop("matched")


def enrich_after_compaction(spark: SparkSession, root: str,
                            split_rows: int = E.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The keep-first enrichment replayed against the compacted users log."""
    compacted = L.compact(_users(spark, root))
    versions = E.first_versions(T.first_by_key(compacted))
    looked = E.enrich(_events(spark, root), versions, tombstones_delete=False, split_rows=split_rows, one_version=True)
    return E.enriched_records(looked)


def enrichment_miss_summary(spark: SparkSession, root: str,
                            split_rows: int = E.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Per mode and UTC day: events enriched, missed, and dropped for a null key or value."""
    # Only the null tests of key and value are needed: the payload never enters the shuffle.
    events = L.distinct_records(_events(spark, root).select(
        "topic", "partition", "offset", "timestamp",
        (F.col("key").isNull() | F.col("value").isNull()).alias("_dropped")))
    dropped = (events.where(F.col("_dropped"))
               .groupBy(utc_day(F.col("timestamp")).alias("day"))
               .agg(F.count(F.lit(1)).alias("dropped")))
    users = _users(spark, root)
    both = E.enrich_both(_events(spark, root), E.first_versions(T.first_by_key(users)),
                         E.latest_versions(users), split_rows)
    per_day = (both.groupBy(utc_day(F.col("timestamp")).alias("day"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count_if(F.col("matched_first")).alias("m_first"),
                    F.count_if(F.col("matched_latest")).alias("m_latest")))
    days = per_day.join(dropped, "day", "full")
    # Both modes come out of the same rows: one row per mode and day, no second plan.
    modes = F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), F.coalesce(f"m_{m}", F.lit(0)).alias("matched"))
                                for m in ("first", "latest")]))
    events = F.coalesce("events", F.lit(0))
    return (days.select("day", events.alias("events"), F.coalesce("dropped", F.lit(0)).alias("dropped"),
                        modes.alias("_m"))
            .select(F.col("_m.mode").alias("mode"), "day", F.col("events").cast("bigint").alias("events"),
                    F.col("_m.matched").cast("bigint").alias("matched"),
                    (F.col("events") - F.col("_m.matched")).cast("bigint").alias("missed"),
                    F.col("dropped").cast("bigint").alias("dropped")))


def user_activity_with_name(spark: SparkSession, root: str) -> DataFrame:
    """Events per user key with the user's current name (null when deleted or unknown)."""
    # Only whether a value exists matters, so the payload never enters the shuffle.
    events = L.distinct_records(_events(spark, root).where(F.col("key").isNotNull())
                                .select("key", F.col("value").isNotNull().alias("_has_value"),
                                        "topic", "partition", "offset"))
    counts = events.groupBy("key").agg(F.count_if(F.col("_has_value")).cast("bigint").alias("events"))
    names = T.latest_by_key(_users(spark, root)).select("key", F.col("value").alias("current_name"))
    return counts.join(names, "key", "left").select("key", "events", "current_name")


def events_per_user_day(spark: SparkSession, root: str) -> DataFrame:
    """Events per user key and UTC day, with the last name the user had on that day.

    The name is null if the key had no user at any instant of the day.
    """
    events = L.distinct_records(_events(spark, root).where("key is not null and value is not null")
                                .select("key", "topic", "partition", "offset", "timestamp"))
    counts = events.groupBy("key", utc_day(F.col("timestamp")).alias("day")).agg(F.count("*").alias("events"))
    # A version was seen if it lasted at all. The last one with a name before the day's end counts,
    # unless it had ended before the day began.
    seen = (T.version_history(_users(spark, root))
            .where("value is not null and (valid_to is null or valid_to > valid_from)")
            .select("key", F.col("valid_from").alias("eff"),
                    F.struct("offset", F.lit(0).alias("partition")).alias("vord"),
                    F.struct(F.col("value").alias("name"), "valid_to").alias("ver")))
    start = F.unix_date("day").cast("long") * MICROS_PER_DAY
    days = counts.select("key", F.lit("").alias("value"), F.lit(0).alias("partition"),
                         F.unix_date("day").cast("long").alias("offset"),
                         F.timestamp_micros(start + (MICROS_PER_DAY - 1)).alias("timestamp"))
    lasted = F.col("match.valid_to").isNull() | (
        F.unix_micros("match.valid_to") > F.col("offset") * MICROS_PER_DAY)
    names = E.as_of_lookup(days, seen).select(
        "key", F.date_from_unix_date(F.col("offset").cast("int")).alias("day"), F.when(lasted, F.col("match.name")).alias("name"))
    return counts.join(names, ["key", "day"]).select("key", "day", "events", "name")


def first_vs_latest_divergence(spark: SparkSession, root: str, chunk: int = T.DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Users whose first-known name differs from the current one (or who were deleted).

    Records after the first are counted for each ``chunk`` of offsets, so that no task gets a busy key whole.
    """
    users = _users(spark, root)
    first = T.first_by_key(users).select("key", F.col("value").alias("first_value"),
                                         F.col("offset").alias("_first_offset"))
    latest = T.latest_by_key(users).select("key", F.col("value").alias("latest_value"))
    first_chunk = F.floor(F.col("_first_offset") / F.lit(chunk))
    begun = first.select("key", "_first_offset", first_chunk.alias("_chunk"))
    after_first = F.col("_first_offset").isNull() | (F.col("offset") > F.col("_first_offset"))
    later = (L.distinct_records(users.where(F.col("key").isNotNull()))
             .select("key", "offset", F.floor(F.col("offset") / F.lit(chunk)).alias("_chunk"))
             .join(begun, ["key", "_chunk"], "left")
             .groupBy("key", "_chunk").agg(F.count_if(after_first).alias("_n"))
             .join(first.select("key", first_chunk.alias("_first_chunk")), "key")
             .where(F.col("_chunk") >= F.col("_first_chunk"))
             .groupBy("key").agg(F.sum("_n").alias("updates")))
    return (first.join(latest, "key", "left")
            .where(F.col("latest_value").isNull() | (F.col("latest_value") != F.col("first_value")))
            .join(later, "key", "left")
            .select("key", "first_value", "latest_value",
                    F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates")))


# ---------------------------------------------------------------- log maintenance

def compact_user_log_job(spark: SparkSession, root: str, tombstone_before: str | None = None) -> DataFrame:
    """The users log compacted to each key's last record per partition."""
    cut = F.lit(tombstone_before).cast("timestamp") if tombstone_before else None
    users = _users(spark, root)
    return L.compact(users, cut).select("key", "value", "topic", "partition", "offset", "timestamp", "txn_id")


def run_compact_user_log_job(spark: SparkSession, root: str, out_path: str,
                             tombstone_before: str | None = None) -> DataFrame:
    """Publish the compacted users log as the new version of the table at ``out_path``; returns its rows."""
    rows = compact_user_log_job(spark, root, tombstone_before)
    return V.publish(V.current(spark, out_path), {"rows": rows}).read(spark, "rows")


def partition_events_by_key_job(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Records per key after re-partitioning the events log into ``n`` partitions by key hash."""
    moved = L.partition_by_key(L.distinct_records(_events(spark, root)), n)
    return (moved.where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("partition").cast("int").alias("partitions")))


def run_partition_events_by_key_job(spark: SparkSession, root: str, out_path: str, n: int = 3) -> None:
    """Write the re-partitioned events log, one folder per partition number."""
    L.write_partitioned(L.partition_by_key(L.distinct_records(_events(spark, root)), n), out_path)


def read_committed(spark: SparkSession, root: str) -> DataFrame:
    """The users log as a read-committed consumer sees it."""
    users = L.distinct_records(_users(spark, root))
    return (L.committed_records(users, read(spark, root, "txn_markers"))
            .select("key", "value", "topic", "partition", "offset", "timestamp", "txn_id"))


def republish_aborted_users_job(spark: SparkSession, root: str) -> DataFrame:
    """The last change of each user whose last change was lost in an aborted transaction.

    Once the rows are published and committed, committed readers see each user's last intended
    name; a null value publishes a delete.
    """
    last = (L.distinct_records(_users(spark, root)).where("key is not null").groupBy("key")
            .agg(F.max_by(F.struct("value", "txn_id"), F.struct("offset", "partition")).alias("r")).select("key", "r.*"))
    aborted = read(spark, root, "txn_markers").where("outcome = 'ABORT'").select("txn_id").distinct()
    return (last.where("txn_id is not null").join(aborted, "txn_id")
            .select("key", "value", F.lit("users").alias("topic"), F.col("txn_id").alias("aborted_txn_id")))


def run_republish_aborted_users_job(spark: SparkSession, root: str, log_root: str) -> str:
    """Publish the lost changes as one batch, all or nothing; returns its id."""
    return L.atomic_publish(republish_aborted_users_job(spark, root), log_root)


def transaction_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and records of the users log by outcome: COMMIT, ABORT, OPEN, NONE."""
    users = L.distinct_records(_users(spark, root).select("topic", "partition", "offset", "txn_id"))
    tagged = L.transaction_state(users, read(spark, root, "txn_markers"))
    return tagged.groupBy("state").agg(F.count_distinct("txn_id").alias("transactions"),
                                       F.count(F.lit(1)).alias("records"))


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct records and repeated rows per log partition, for all three logs."""
    frames = [read(spark, root, t).select("topic", "partition", "offset")
              for t in ("event_log", "user_log", "capture_log")]
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    per_offset = rows.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("records"))
            .withColumn("extra_rows", F.col("rows") - F.col("records")))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group and log partition: committed position, log end and lag."""
    logs = (read(spark, root, "event_log").select(F.lit("events").alias("topic"), "partition", "offset")
            .unionByName(read(spark, root, "user_log").select(F.lit("users").alias("topic"), "partition", "offset")))
    records = logs.dropDuplicates(["topic", "partition", "offset"])
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"),
                                                     F.min("offset").alias("_first"))
    positions = read(spark, root, "consumer_positions").dropDuplicates(["group_id", "topic", "partition"])
    # Every group is reported on every log partition; the partition list is bounded
    # by the logs' configuration (not their volume) and is attached as one array.
    partition_list = ends.select(F.collect_list(F.struct("topic", "partition", "end_offset", "_first")))
    pairs = (positions.select("group_id").distinct()
             .select("group_id", F.explode(partition_list.scalar()).alias("_p"))
             .select("group_id", "_p.*")
             .join(positions, ["group_id", "topic", "partition"], "left"))
    # Each record is placed once between the sorted positions of its partition, however many
    # groups there are; a group is behind by all records placed at its position or later.
    cuts = positions.groupBy("topic", "partition").agg(F.array_sort(F.collect_set("next_offset")).alias("_cuts"))
    placed = (records.join(F.broadcast(cuts), ["topic", "partition"])
              .select("topic", "partition", F.size(F.filter("_cuts", lambda c: c <= F.col("offset"))).alias("_place"))
              .groupBy("topic", "partition", "_place").agg(F.count(F.lit(1)).alias("_n")))
    behind = (positions.join(cuts, ["topic", "partition"])
              .select("group_id", "topic", "partition", F.array_position("_cuts", F.col("next_offset")).alias("_from"))
              .join(placed, ["topic", "partition"]).where(F.col("_place") >= F.col("_from"))
              .groupBy("group_id", "topic", "partition").agg(F.sum("_n").alias("_behind")))
    totals = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_all"))
    lag_offsets = F.greatest(F.col("end_offset") - F.coalesce("next_offset", "_first"), F.lit(0))
    return (pairs.join(behind, ["group_id", "topic", "partition"], "left")
            .join(totals, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "next_offset", "end_offset",
                    lag_offsets.cast("bigint").alias("lag_offsets"),
                    F.when(F.col("next_offset").isNull(), F.col("_all"))
                    .otherwise(F.coalesce("_behind", F.lit(0))).cast("bigint").alias("lag_records")))


def snapshot_consumer_job(spark: SparkSession, root: str, group_id: str = "name-consumer") -> DataFrame:
    """Resume a group on the users log, read committed records past its positions, fold to a map."""
    users = L.distinct_records(_users(spark, root))
    visible = L.committed_records(users, read(spark, root, "txn_markers"))
    consumed = L.records_after_positions(visible, read(spark, root, "consumer_positions"), "users", group_id)
    return T.key_value_snapshot(consumed)


def run_snapshot_consumer_job(spark: SparkSession, root: str, out_root: str,
                              group_id: str = "name-consumer") -> DataFrame:
    """Resume, fold, then commit: returns the map of this run's records.

    Each committed record is read by exactly one run, also if its transaction commits only after
    later records were read. The group's position (``next_offset``) stays at the first record of
    a transaction that is still open. Records behind it that are committed are read all the same:
    ``read_to`` says how far, and ``waiting`` which transactions were open then, so that the next
    run takes only these from the stretch in between. All are parts of one version of the table
    at ``out_root``, together with the map; a run that fails leaves the last version as it is.
    The first run starts from the table of consumer positions.
    """
    base = V.current(spark, out_root)
    start = (read(spark, root, "consumer_positions").where(F.col("topic") == "users")
             .groupBy("group_id", "partition").agg(F.max("next_offset").alias("next_offset"))
             .withColumn("read_to", F.col("next_offset")))
    positions = base.read(spark, "positions", start.schema) if base.number else start
    own = positions.where(F.col("group_id") == group_id).drop("group_id")
    before = base.read(spark, "waiting", "group_id string, txn_id long")
    users = (_users(spark, root).join(F.broadcast(own), "partition", "left")
             .where("next_offset is null or offset >= next_offset"))
    # What is open is settled first; a transaction that ends meanwhile is left to the next run.
    extents = written(L.transaction_extents(users, read(spark, root, "txn_markers")), "transactions")
    waiting = extents.where("state = 'OPEN'").select("txn_id").distinct()
    bounds = L.stable_offsets(extents)

    ready = (L.distinct_records(users).join(F.broadcast(bounds.select("partition", "end_offset")), "partition")
             .where("offset < end_offset"))
    new = ready.where("read_to is null or offset >= read_to")
    late = (ready.where("offset < read_to and txn_id is not null")
            .join(before.where(F.col("group_id") == group_id).select("txn_id"), "txn_id", "left_semi"))
    finished = extents.where("state = 'COMMIT'").select("txn_id", F.col("state").alias("outcome")).distinct()
    consumed = L.committed_records(new.unionByName(late.select(new.columns)), finished)
    moved = (own.join(bounds, "partition", "full").select(
        F.lit(group_id).alias("group_id"), "partition", F.coalesce("stable_offset", "next_offset").alias("next_offset"),
        F.greatest("end_offset", "read_to").alias("read_to")))
    published = V.publish(base, {
        "snapshot": T.key_value_snapshot(consumed),
        "positions": positions.where(F.col("group_id") != group_id).unionByName(moved),
        "waiting": before.where(F.col("group_id") != group_id).unionByName(waiting.select(F.lit(group_id).alias("group_id"), "txn_id"))})
    return published.read(spark, "snapshot")


def last_stable_offsets(spark: SparkSession, root: str) -> DataFrame:
    """How far committed readers can advance in each users-log partition, and which transaction holds them back."""
    users = _users(spark, root).select("topic", "partition", "offset", "txn_id")
    markers = read(spark, root, "txn_markers")
    bounds = L.stable_offsets(L.transaction_extents(users, markers))
    # One row for each partition of the log.
    waiting = (L.committed_records(L.distinct_records(users), markers)
               .join(F.broadcast(bounds.select("partition", "stable_offset")), "partition")
               .where("offset >= stable_offset").groupBy("partition").agg(F.count("*").alias("waiting_records")))
    return bounds.join(waiting, "partition", "left").select(
        "partition", "end_offset", "stable_offset", "txn_id", "open_transactions",
        F.coalesce("waiting_records", F.lit(0)).alias("waiting_records"))


# ---------------------------------------------------------------- hot keys

def top_event_keys(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The most active keys of the events log, with their share of all records."""
    records = L.distinct_records(_events(spark, root).select("key", "topic", "partition", "offset"))
    total = records.select(F.count(F.lit(1)))
    counts = records.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.desc("records"), F.asc("key")).limit(size)
    w = Window.orderBy(F.desc("records"), F.asc("key"))
    # The ranking window sees at most ``size`` rows, after the global top-k.
    return top.select("key", "records", (F.col("records") / total.scalar()).cast("double").alias("share"),
                      F.row_number().over(w).cast("int").alias("rank"))


def approx_top_event_keys(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Heavy-hitter keys of the events log (at least ``phi`` of all rows), from bounded summaries."""
    return heavy.heavy_hitters(_events(spark, root), "key", phi)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_BY_KEY_SQL = """
SELECT key, value, "timestamp", "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM user_log WHERE key IS NOT NULL) t
WHERE rn = 1 AND value IS NOT NULL
"""

FIRST_BY_KEY_SQL = """
SELECT key, value, "timestamp", "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset", "partition") AS rn
  FROM user_log WHERE key IS NOT NULL AND value IS NOT NULL) t
WHERE rn = 1
"""

KEY_VALUE_SNAPSHOT_SQL = """
SELECT key, value FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY
    CASE WHEN key IS NULL THEN "timestamp" END DESC NULLS LAST,
    CASE WHEN key IS NULL THEN "partition" END DESC NULLS LAST,
    "offset" DESC, "partition" DESC) AS rn
  FROM user_log) t
WHERE rn = 1
"""

_USERS_EFF = """
users_eff AS (
  SELECT key, value, "timestamp", "partition", "offset",
         max("timestamp") OVER (PARTITION BY key ORDER BY "offset", "partition"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff
  FROM (SELECT DISTINCT key, value, "timestamp", "partition", "offset" FROM user_log WHERE key IS NOT NULL) d
)"""

_EVENTS = """
ev AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM event_log
       WHERE key IS NOT NULL AND value IS NOT NULL)"""

_FIRST = """
first_users AS (
  SELECT key, value, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset", "partition") AS rn
    FROM user_log WHERE key IS NOT NULL AND value IS NOT NULL) t WHERE rn = 1)"""

ENRICH_LATEST_SQL = f"""
WITH {_USERS_EFF}, {_EVENTS},
cand AS (
  SELECT ev.*, u.value AS name,
         row_number() OVER (PARTITION BY ev."partition", ev."offset" ORDER BY u.eff DESC, u."offset" DESC) AS rn
  FROM ev JOIN users_eff u ON ev.key = u.key AND u.eff <= ev."timestamp")
SELECT key, 'User ' || name || ' sent ' || value AS value, "partition", "offset", "timestamp"
FROM cand WHERE rn = 1 AND name IS NOT NULL
"""

ENRICH_FIRST_SQL = f"""
WITH {_FIRST}, {_EVENTS}
SELECT ev.key, 'User ' || f.value || ' sent ' || ev.value AS value, ev."partition", ev."offset", ev."timestamp"
FROM ev JOIN first_users f ON ev.key = f.key AND f."timestamp" <= ev."timestamp"
"""

UNMATCHED_FIRST_SQL = f"""
WITH {_FIRST}, {_EVENTS}
SELECT ev.key, ev.value, ev."partition", ev."offset", ev."timestamp"
FROM ev LEFT JOIN first_users f ON ev.key = f.key AND f."timestamp" <= ev."timestamp"
WHERE f.key IS NULL
"""

USER_ACTIVITY_WITH_NAME_SQL = f"""
WITH latest AS ({LATEST_BY_KEY_SQL}),
ev AS (SELECT DISTINCT key, value, "partition", "offset" FROM event_log WHERE key IS NOT NULL)
SELECT ev.key, count(ev.value) AS events, any_value(l.value) AS current_name
FROM ev LEFT JOIN latest l ON ev.key = l.key
GROUP BY ev.key
"""

TOP_EVENT_KEYS_SQL = """
WITH d AS (SELECT DISTINCT key, "partition", "offset" FROM event_log),
c AS (SELECT key, count(*) AS records FROM d WHERE key IS NOT NULL GROUP BY key)
SELECT key, records, CAST(records AS DOUBLE) / (SELECT count(*) FROM d) AS share,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY records DESC, key) AS rank FROM c) t
WHERE rank <= 10
"""

READ_COMMITTED_SQL = """
SELECT DISTINCT u.key, u.value, u.topic, u."partition", u."offset", u."timestamp", u.txn_id
FROM user_log u LEFT JOIN txn_markers m ON u.txn_id = m.txn_id
WHERE u.txn_id IS NULL OR m.outcome = 'COMMIT'
"""

TRANSACTION_OUTCOME_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", txn_id FROM user_log),
s AS (SELECT d.*, CASE WHEN d.txn_id IS NULL THEN 'NONE' WHEN m.outcome IS NULL THEN 'OPEN'
                       ELSE m.outcome END AS state
      FROM d LEFT JOIN txn_markers m ON d.txn_id = m.txn_id)
SELECT state, count(DISTINCT txn_id) AS transactions, count(*) AS records FROM s GROUP BY state
"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT topic, "partition", "offset" FROM event_log
           UNION ALL SELECT topic, "partition", "offset" FROM user_log
           UNION ALL SELECT topic, "partition", "offset" FROM capture_log)
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS extra_rows
FROM r GROUP BY topic, "partition"
"""

STATE_STATS_SQL = """
WITH d AS (SELECT DISTINCT key, value, "partition", "offset" FROM user_log),
live AS (SELECT * FROM d WHERE key IS NOT NULL AND value IS NOT NULL),
firsts AS (SELECT key, arg_min("partition", "offset") AS p FROM live GROUP BY key)
SELECT p."partition",
       (SELECT count(*) FROM firsts f WHERE f.p = p."partition") AS keys,
       (SELECT count(*) FROM live l WHERE l."partition" = p."partition") AS updates,
       (SELECT min("offset") FROM live l WHERE l."partition" = p."partition") AS first_offset,
       (SELECT max("offset") FROM live l WHERE l."partition" = p."partition") AS last_offset
FROM (SELECT DISTINCT "partition" FROM d) p
"""

USER_NAME_HISTORY_SQL = f"""
WITH {_USERS_EFF}
SELECT key, value, eff AS valid_from,
       lead(eff) OVER (PARTITION BY key ORDER BY "offset", "partition") AS valid_to, "offset"
FROM users_eff
"""

USERS_AS_OF_SQL = f"""
WITH {_USERS_EFF}
SELECT key, value, "timestamp", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM users_eff WHERE eff <= TIMESTAMPTZ '2024-02-15 00:00:00+00') t
WHERE rn = 1 AND value IS NOT NULL
"""

FIRST_VS_LATEST_DIVERGENCE_SQL = f"""
WITH f AS ({FIRST_BY_KEY_SQL}), l AS ({LATEST_BY_KEY_SQL}),
d AS (SELECT DISTINCT key, "partition", "offset" FROM user_log WHERE key IS NOT NULL)
SELECT f.key, f.value AS first_value, l.value AS latest_value,
       (SELECT count(*) FROM d WHERE d.key = f.key AND d."offset" > f."offset") AS updates
FROM f LEFT JOIN l ON f.key = l.key
WHERE l.value IS NULL OR l.value <> f.value
"""

COMPACT_USER_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", txn_id FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
  FROM user_log WHERE key IS NOT NULL) t
WHERE rn = 1
"""

ENRICH_AFTER_COMPACTION_SQL = f"""
WITH c AS (SELECT key, value, "timestamp" FROM ({COMPACT_USER_LOG_SQL}) k WHERE value IS NOT NULL), {_EVENTS}
SELECT ev.key, 'User ' || c.value || ' sent ' || ev.value AS value, ev."partition", ev."offset", ev."timestamp"
FROM ev JOIN c ON ev.key = c.key AND c."timestamp" <= ev."timestamp"
"""

ENRICHMENT_MISS_SUMMARY_SQL = f"""
WITH evall AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM event_log),
lat AS ({ENRICH_LATEST_SQL}), fst AS ({ENRICH_FIRST_SQL}),
base AS (
  SELECT CAST((e."timestamp" AT TIME ZONE 'UTC') AS DATE) AS day,
         (e.key IS NULL OR e.value IS NULL) AS is_dropped,
         EXISTS (SELECT 1 FROM fst WHERE fst."partition" = e."partition" AND fst."offset" = e."offset") AS m_first,
         EXISTS (SELECT 1 FROM lat WHERE lat."partition" = e."partition" AND lat."offset" = e."offset") AS m_latest
  FROM evall e)
SELECT 'first' AS mode, day, count(*) FILTER (WHERE NOT is_dropped) AS events,
       count(*) FILTER (WHERE m_first) AS matched,
       count(*) FILTER (WHERE NOT is_dropped AND NOT m_first) AS missed,
       count(*) FILTER (WHERE is_dropped) AS dropped
FROM base GROUP BY day
UNION ALL
SELECT 'latest', day, count(*) FILTER (WHERE NOT is_dropped), count(*) FILTER (WHERE m_latest),
       count(*) FILTER (WHERE NOT is_dropped AND NOT m_latest), count(*) FILTER (WHERE is_dropped)
FROM base GROUP BY day
"""

PARTITION_EVENTS_BY_KEY_SQL = """
SELECT key, count(*) AS records, CAST(1 AS INTEGER) AS partitions
FROM (SELECT DISTINCT key, "partition", "offset" FROM event_log WHERE key IS NOT NULL) d GROUP BY key
"""

CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT 'events' AS topic, "partition", "offset" FROM event_log
           UNION SELECT DISTINCT 'users' AS topic, "partition", "offset" FROM user_log),
p AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, min("offset") AS first_offset, count(*) AS n
      FROM r GROUP BY topic, "partition"),
g AS (SELECT DISTINCT group_id FROM consumer_positions),
pos AS (SELECT DISTINCT group_id, topic, "partition", next_offset FROM consumer_positions)
SELECT g.group_id, p.topic, p."partition", pos.next_offset, p.end_offset,
       greatest(p.end_offset - coalesce(pos.next_offset, p.first_offset), 0) AS lag_offsets,
       CASE WHEN pos.next_offset IS NULL THEN p.n
            ELSE (SELECT count(*) FROM r WHERE r.topic = p.topic AND r."partition" = p."partition"
                  AND r."offset" >= pos.next_offset) END AS lag_records
FROM g CROSS JOIN p
LEFT JOIN pos ON pos.group_id = g.group_id AND pos.topic = p.topic AND pos."partition" = p."partition"
"""

SNAPSHOT_CONSUMER_SQL = """
WITH d AS (SELECT DISTINCT u.key, u.value, u."partition", u."offset", u."timestamp"
           FROM user_log u LEFT JOIN txn_markers m ON u.txn_id = m.txn_id
           WHERE u.txn_id IS NULL OR m.outcome = 'COMMIT'),
pos AS (SELECT "partition", max(next_offset) AS nx FROM consumer_positions
        WHERE group_id = 'name-consumer' AND topic = 'users' GROUP BY "partition"),
c AS (SELECT d.* FROM d LEFT JOIN pos ON d."partition" = pos."partition" WHERE pos.nx IS NULL OR d."offset" >= pos.nx)
SELECT key, value FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY
    CASE WHEN key IS NULL THEN "timestamp" END DESC NULLS LAST,
    CASE WHEN key IS NULL THEN "partition" END DESC NULLS LAST,
    "offset" DESC, "partition" DESC) AS rn
  FROM c) t
WHERE rn = 1
"""

LAST_STABLE_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT u."partition", u."offset", u.txn_id, m.outcome,
                  u.txn_id IS NOT NULL AND m.txn_id IS NULL AS is_open
           FROM user_log u LEFT JOIN txn_markers m ON u.txn_id = m.txn_id),
p AS (SELECT "partition", max("offset") + 1 AS end_offset,
             coalesce(min("offset") FILTER (WHERE is_open), max("offset") + 1) AS stable_offset,
             arg_min(txn_id, "offset") FILTER (WHERE is_open) AS txn_id,
             count(DISTINCT txn_id) FILTER (WHERE is_open) AS open_transactions
      FROM d GROUP BY "partition")
SELECT p.*, (SELECT count(*) FROM d WHERE d."partition" = p."partition" AND d."offset" >= p.stable_offset
             AND (d.txn_id IS NULL OR d.outcome = 'COMMIT')) AS waiting_records
FROM p
"""

LATE_USER_EVENTS_SQL = f"""
WITH m AS ({UNMATCHED_FIRST_SQL}), {_FIRST}
SELECT m.key, count(*) AS missed_events, min(m."timestamp") AS first_missed_at,
       any_value(f."timestamp") AS user_known_at,
       (epoch_us(any_value(f."timestamp")) - epoch_us(min(m."timestamp"))) / 3600000000.0 AS wait_hours
FROM m LEFT JOIN first_users f ON m.key = f.key
GROUP BY m.key
"""

USERS_CHANGED_BETWEEN_SQL = f"""
WITH {_USERS_EFF},
b AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
      FROM users_eff WHERE eff <= TIMESTAMPTZ '2024-02-01 00:00:00+00') t WHERE rn = 1 AND value IS NOT NULL),
a AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
      FROM users_eff WHERE eff <= TIMESTAMPTZ '2024-03-01 00:00:00+00') t WHERE rn = 1 AND value IS NOT NULL)
SELECT coalesce(b.key, a.key) AS key, b.value AS name_before, a.value AS name_after
FROM b FULL OUTER JOIN a ON b.key = a.key
WHERE b.value IS DISTINCT FROM a.value
"""
