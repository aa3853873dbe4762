"""Jobs that keep named tables and logs right from run to run.

Each job can be run again and again while its logs grow. It continues where its last run ended, and
publishes what it has made as one version (``tidemark.sources.versions``): readers see all of it or
nothing. The folder that holds the versions is an argument; without it a new one is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import format_message
from tidemark.operators import records as R
from tidemark.operators import tables as T
from tidemark.operators.enrich import enrichable_events
from tidemark.plans.tables import read
from tidemark.session import scratch_dir, written
from tidemark.sources import logs as L
from tidemark.sources import versions as V

POSITIONS = "partition int, next_offset long"
LOGS = {"events": "event_log", "users": "user_log", "mysql-users": "capture_log"}


def _unread(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or behind the positions, of which there is one for each partition."""
    return (log.join(F.broadcast(positions), "partition", "left")
            .where("next_offset is null or offset >= next_offset").select(log.columns))


def _moved(positions: DataFrame, ends: DataFrame) -> DataFrame:
    return positions.join(ends, "partition", "full").select("partition", F.coalesce("end", "next_offset").alias("next_offset"))


def committed_users_table_job(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """The users' current committed names, kept as a table that can be opened at any time.

    A run reads the users log from its stable offsets on, that is, from the first record of a
    transaction that was still open. So a transaction that commits late takes effect at its own
    offsets. Deletes behind the stable offset are kept beside the table (part ``deletes``), as an
    older record may still commit; before it none can, and they are dropped.
    """
    base = V.current(spark, table_root or scratch_dir(spark, "committed-users"))
    positions = base.read(spark, "positions", POSITIONS)
    users, markers = _unread(read(spark, root, "user_log"), positions), read(spark, root, "txn_markers")
    # Settled before any record is read: what commits meanwhile is simply read again.
    stable = written(L.stable_offsets(L.transaction_extents(users, markers))
                     .select("partition", F.col("stable_offset").alias("end")), "stable-offsets")
    columns = list(T.RECORD_COLS)
    known = L.committed_records(users, markers).where("key is not null").select(columns)
    for part in ("rows", "deletes"):
        known = known.unionByName(base.read(spark, part, known.schema))
    last = (known.groupBy("key").agg(F.max_by(F.struct(columns), F.struct("offset", "partition")).alias("r")).select("r.*"))
    deletes = (last.where("value is null").join(F.broadcast(_moved(positions, stable)), "partition")
               .where("offset >= next_offset").select(columns))
    parts = {"rows": last.where("value is not null"), "deletes": deletes, "positions": _moved(positions, stable)}
    return V.publish(base, parts).read(spark, "rows")


def replicated_users(spark: SparkSession, root: str, copy_root: str) -> DataFrame:
    """Bring a copy of the database's users up to date from the captured log; returns the copy.

    Only records behind the last applied positions are read. Part ``rejected`` gathers those that
    can't be decoded, with the reason.
    """
    base = V.current(spark, copy_root)
    positions = base.read(spark, "positions", POSITIONS)
    log, schemas = _unread(read(spark, root, "capture_log"), positions), read(spark, root, "payload_schemas")
    ends = written(log.groupBy("partition").agg((F.max("offset") + 1).alias("end")), "log-ends")
    log = L.distinct_records(log.join(F.broadcast(ends), "partition").where("offset < end").select(log.columns))
    columns = ["id", "name", "updated_at", "email", "timestamp", "partition", "offset"]
    versions = R.decoded(log, schemas).select(columns)
    versions = versions.unionByName(base.read(spark, "rows", versions.schema))
    newest = F.max_by(F.struct(columns), F.struct("updated_at", "timestamp", "partition", "offset"))
    rejected = (R.classify(log, schemas).where("reason is not null")
                .select("topic", "partition", "offset", "schema_id", "reason", "value"))
    parts = {"rows": versions.groupBy("id").agg(newest.alias("r")).select("r.*"), "rejected": rejected,
             "positions": _moved(positions, ends)}
    return V.publish(base, parts, added=["rejected"]).read(spark, "rows").select("id", "name", "updated_at", "email")


def sync_users_log_job(spark: SparkSession, root: str, log_root: str | None = None) -> DataFrame:
    """The changes that the users log needs to agree with the database, published as one batch.

    A user with another name in the log gets a record with the database's, and one that the
    database doesn't have, or has without a name, a delete.
    """
    committed = L.committed_records(read(spark, root, "user_log"), read(spark, root, "txn_markers"))
    log = T.latest_by_key(committed).select("key", F.struct("value").alias("log"))
    rows = (read(spark, root, "user_rows").where("name is not null")
            .select(F.col("id").cast("string").alias("key"), F.struct(F.col("name").alias("value")).alias("row")))
    changes = (rows.join(log, "key", "full").where("not row.value <=> log.value")
               .select("key", F.col("row.value").alias("value"), F.lit("users").alias("topic")))
    target = log_root or scratch_dir(spark, "synchronised-users")
    batch = L.atomic_publish(changes, target)
    return L.read_published(spark, target, changes.schema).where(F.col("batch") == batch).drop("batch")


def recover_missed_events_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Events that came before their user was known, enriched after all; returns all that were ever recovered.

    Events whose key has no user yet stay in the part ``waiting`` for the next run. As later runs
    only read these and what is new in the events log, each event is written once.
    """
    base = V.current(spark, out_root or scratch_dir(spark, "recovered-events"))
    positions = base.read(spark, "positions", POSITIONS)
    log = _unread(read(spark, root, "event_log"), positions)
    ends = written(log.groupBy("partition").agg((F.max("offset") + 1).alias("end")), "log-ends")
    fresh = enrichable_events(L.distinct_records(log.join(F.broadcast(ends), "partition").where("offset < end")))
    events = fresh.unionByName(base.read(spark, "waiting", fresh.schema))
    # Fixed, so that both parts go by the same users.
    known = written(T.first_by_key(read(spark, root, "user_log"))
                    .select("key", F.col("value").alias("user"), F.col("timestamp").alias("known_at")), "known-users")
    recovered = (events.join(known, "key").where("timestamp < known_at")
                 .select("key", format_message("user", "value").alias("value"), "partition", "offset", "timestamp", "known_at"))
    parts = {"rows": recovered, "waiting": events.join(known, "key", "left_anti").select(fresh.columns),
             "positions": _moved(positions, ends)}
    return V.publish(base, parts, added=["rows"]).read(spark, "rows")


def erase_deleted_users_job(spark: SparkSession, root: str, logs_root: str | None = None) -> DataFrame:
    """Write the three logs anew without the data of deleted users; returns the erased records.

    A user is deleted if the last committed record of their key is a delete and no transaction
    with a record of the key is open. That last delete stays, so that readers learn of it. The
    logs are parts of one version, named by topic; a later run starts from them.
    """
    base = V.current(spark, logs_root or scratch_dir(spark, "erased-logs"))
    logs = {topic: base.read(spark, topic) if base.number else read(spark, root, name) for topic, name in LOGS.items()}
    markers = read(spark, root, "txn_markers")
    users = logs["users"].where("key is not null")
    last = (L.committed_records(users, markers).groupBy("key")
            .agg(F.max_by(F.struct("value", "partition", "offset"), F.struct("offset", "partition")).alias("last")))
    unsettled = L.transaction_state(users.select("key", "txn_id"), markers).where("state = 'OPEN'").select("key")
    deleted = written(last.where("last.value is null").join(unsettled, "key", "left_anti"), "deleted-users")

    record = ["topic", "partition", "offset", "key"]
    captured = (R.decoded(L.distinct_records(logs["mysql-users"]), read(spark, root, "payload_schemas"))
                .select(F.lit("mysql-users").alias("topic"), "partition", "offset", F.col("id").cast("string").alias("key")))
    own = users.join(deleted, "key").where("partition != last.partition or offset != last.offset").select(record)
    erased = written(own.unionByName(logs["events"].join(deleted, "key", "left_semi").select(record))
                     .unionByName(captured.join(deleted, "key", "left_semi").select(record)).distinct(), "erased-records")
    V.publish(base, {topic: log.join(erased.where(F.col("topic") == topic).select("partition", "offset"),
                                     ["partition", "offset"], "left_anti").select(log.columns)
                     for topic, log in logs.items()})
    return erased


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COMMITTED = """
committed AS (SELECT u.* FROM user_log u LEFT JOIN txn_markers m ON u.txn_id = m.txn_id
              WHERE u.key IS NOT NULL AND (u.txn_id IS NULL OR m.outcome = 'COMMIT')),
last AS (SELECT key, value, "timestamp", "partition", "offset" FROM (
           SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM committed) t WHERE rn = 1)"""

COMMITTED_USERS_TABLE_SQL = f"WITH {_COMMITTED} SELECT * FROM last WHERE value IS NOT NULL"

SYNC_USERS_LOG_SQL = f"""
WITH {_COMMITTED},
r AS (SELECT CAST(id AS VARCHAR) AS key, name FROM user_rows WHERE name IS NOT NULL),
l AS (SELECT key, value FROM last WHERE value IS NOT NULL)
SELECT coalesce(r.key, l.key) AS key, r.name AS value, 'users' AS topic
FROM r FULL OUTER JOIN l ON r.key = l.key WHERE r.name IS DISTINCT FROM l.value
"""

RECOVERED_EVENTS_SQL = """
WITH f AS (SELECT key, arg_min(value, "offset") AS name, arg_min("timestamp", "offset") AS known_at
           FROM user_log WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key)
SELECT DISTINCT e.key, 'User ' || f.name || ' sent ' || e.value AS value, e."partition", e."offset", e."timestamp", f.known_at
FROM event_log e JOIN f ON e.key = f.key WHERE e.value IS NOT NULL AND e."timestamp" < f.known_at
"""

ERASED_LOG_RECORDS_SQL = f"""
WITH {_COMMITTED},
gone AS (SELECT key, "partition" AS p, "offset" AS o FROM last WHERE value IS NULL AND key NOT IN (
           SELECT u.key FROM user_log u LEFT JOIN txn_markers m ON u.txn_id = m.txn_id
           WHERE u.key IS NOT NULL AND u.txn_id IS NOT NULL AND m.txn_id IS NULL))
SELECT DISTINCT 'events' AS topic, e."partition", e."offset", e.key FROM event_log e JOIN gone USING (key)
UNION ALL
SELECT DISTINCT 'users', u."partition", u."offset", u.key FROM user_log u JOIN gone USING (key)
WHERE NOT (u."partition" = gone.p AND u."offset" = gone.o)
"""
