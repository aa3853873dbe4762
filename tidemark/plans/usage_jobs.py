"""Jobs about how users use the system: sessions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators.tables import first_by_key
from tidemark.plans.tables import read
from tidemark.sources.logs import distinct_records

MICROS_PER_HOUR = 3_600_000_000
WEEK_HOURS = 168


def _events(spark: SparkSession, root: str) -> DataFrame:
    """key, t (microseconds), topic, partition and offset of each event with a value."""
    return (read(spark, root, "event_log").where("key is not null and value is not null")
            .select("key", F.unix_micros("timestamp").alias("t"), "topic", "partition", "offset"))


def user_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's events in sessions: one ends when the next event is more than ``gap_minutes`` later.

    Sessions are first built within each hour, from the events' distinct times. Those of a user are
    then put together where the gap between them is small enough. So a busy user's events are
    spread over tasks, and what meets in one is a few rows for each hour.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    times = (distinct_records(_events(spark, root)).groupBy("key", "t").agg(F.count("*").alias("n"))
             .withColumn("hour", F.floor(F.col("t") / MICROS_PER_HOUR)))

    def numbered(rows: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(start)
        begins = F.coalesce(F.col(start) - F.lag(end).over(order) > gap, F.lit(True)).cast("int")
        return rows.withColumn("begins", begins).withColumn("session", F.sum("begins").over(order))

    parts = (numbered(times, ["key", "hour"], "t", "t").groupBy("key", "hour", "session")
             .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.sum("n").alias("n")).drop("session"))
    return (numbered(parts, ["key"], "first", "last").groupBy("key", "session")
            .agg(F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
                 F.sum("n").alias("events")).drop("session"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who signed up in a calendar week, how many have an event n times seven days later.

    A user's weeks count from the moment they signed up. An hour of a user's events touches two of
    these weeks at most, so its first and last event stand for all.
    """
    day = utc_day(F.col("timestamp"))
    users = first_by_key(read(spark, root, "user_log")).select(
        "key", F.unix_micros("timestamp").alias("signed_up"), F.date_sub(day, F.weekday(day)).alias("signup_week"))
    hours = (_events(spark, root).groupBy("key", F.floor(F.col("t") / MICROS_PER_HOUR).alias("hour"))
             .agg(F.min("t").alias("first"), F.max("t").alias("last")))
    week = F.floor((F.col("t") - F.col("signed_up")) / (WEEK_HOURS * MICROS_PER_HOUR)).cast("int")
    active = (hours.select("key", F.explode(F.array("first", "last")).alias("t")).join(users, "key")
              .where("t >= signed_up").select("key", "signup_week", week.alias("week")).distinct()
              .groupBy("signup_week", "week").agg(F.count("*").alias("active")))
    return (active.join(users.groupBy("signup_week").agg(F.count("*").alias("users")), "signup_week")
            .select("signup_week", "week", "users", "active"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT key, "timestamp" AS t, "partition", "offset" FROM event_log
           WHERE key IS NOT NULL AND value IS NOT NULL),
b AS (SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000, true) AS begins
      FROM e WINDOW w AS (PARTITION BY key ORDER BY t, "partition", "offset")),
s AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY key ORDER BY t, "partition", "offset") AS n FROM b)
SELECT key, min(t) AS started_at, max(t) AS ended_at, count(*) AS events FROM s GROUP BY key, n
"""

USER_RETENTION_SQL = """
WITH f AS (SELECT key, arg_min("timestamp", "offset") AS up FROM user_log
           WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key),
u AS (SELECT key, up, CAST(date_trunc('week', up AT TIME ZONE 'UTC') AS DATE) AS signup_week FROM f),
a AS (SELECT DISTINCT key, signup_week, CAST((epoch_us(e."timestamp") - epoch_us(up)) // 604800000000 AS INT) AS week
      FROM event_log e JOIN u USING (key) WHERE e.value IS NOT NULL AND e."timestamp" >= up)
SELECT signup_week, week, (SELECT count(*) FROM u WHERE u.signup_week = a.signup_week) AS users, count(*) AS active
FROM a GROUP BY signup_week, week
"""
