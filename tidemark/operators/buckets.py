"""Bucket aggregations over document sets: terms, nested time buckets, filters, selectors, top hits.

A request such as "the top 20 parcels by documents, their latest time bucket,
how many of its documents are DELIVERED, keep parents with a surviving
bucket" is a bucket tree. Here it is a flat pipeline:

1. group documents by (parent, time) – a shuffle on both keys, so a busy
   parent is spread over many tasks;
2. fold the groups per parent with partial aggregation (count, ``max_by``);
3. cut to the top parents with a global top-k (at most ``size`` rows per task);
4. apply the selectors as plain filters.

Cut first, select after: selectors run on buckets that survived the cut, as
bucket trees do, so fewer than ``size`` parents may come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_DAY, utc_day
from tidemark.operators.ranking import top_k

DOC_FIELDS = ("_id", "_index", "time", "status")


def _doc() -> Column:
    return F.struct(*[F.col(c) for c in DOC_FIELDS])


def latest_first_key() -> Column:
    """Sort key (ascending) putting the newest document first: null times last, ties to the smallest _id."""
    return F.struct(F.col("time").isNull().alias("no_time"),
                    (-F.unix_micros("time")).alias("neg_time"), F.col("_id").alias("id_"))


def terms_by_count(docs: DataFrame, field: str = "id", size: int | None = 20) -> DataFrame:
    """One bucket per distinct non-null value of ``field``; top ``size`` by count, then term."""
    counts = (docs.where(F.col(field).isNotNull())
              .groupBy(F.col(field).alias("term")).agg(F.count(F.lit(1)).alias("doc_count")))
    return top_k(counts, [("doc_count", False), ("term", True)], size).select("term", "doc_count", "rank")


def top_parents(docs: DataFrame, size: int | None, parent: str = "id") -> DataFrame:
    """The top ``size`` parents by document count (ties by parent ascending): ``id``, ``doc_count``."""
    return (terms_by_count(docs, parent, size)
            .select(F.col("term").alias(parent), "doc_count"))


def within_parents(docs: DataFrame, parents: DataFrame | None, parent: str = "id") -> DataFrame:
    """Documents of the chosen parents. The parent list holds at most ``size`` rows, so it is broadcast."""
    if parents is None:
        return docs.where(F.col(parent).isNotNull())
    return docs.join(F.broadcast(parents.select(parent)), parent, "left_semi")


def per_parent_summary(docs: DataFrame, status: str | None = None) -> DataFrame:
    """Per parcel: document count, latest document, latest non-null time and its status hits.

    Columns: id, doc_count, latest (struct of _id, _index, time, status),
    time (latest non-null time), time_docs and hit_count (documents at that
    time, and those whose status equals ``status``), hit_id (smallest such _id).
    """
    hit = (F.col("status") == F.lit(status)) if status is not None else F.lit(False)
    by_time = (docs.where(F.col("id").isNotNull())
               .groupBy("id", "time")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.coalesce(hit, F.lit(False))).alias("hits"),
                    F.min(F.when(hit, F.col("_id"))).alias("hit_id"),
                    F.min_by(_doc(), latest_first_key()).alias("first_doc")))
    bucket = F.struct(F.col("time"), F.col("n").alias("time_docs"), F.col("hits").alias("hit_count"),
                      F.col("hit_id"))
    return (by_time.groupBy("id")
            .agg(F.sum("n").cast("bigint").alias("doc_count"),
                 F.min_by(F.col("first_doc"), latest_first_key_of("first_doc")).alias("latest"),
                 F.max_by(bucket, F.col("time")).alias("_b"))
            .select("id", "doc_count", "latest", "_b.time", "_b.time_docs", "_b.hit_count", "_b.hit_id"))


def latest_first_key_of(doc_col: str) -> Column:
    """Sort key for a document struct column, as ``latest_first_key`` for flat columns."""
    d = F.col(doc_col)
    return F.struct(d["time"].isNull().alias("no_time"), (-F.unix_micros(d["time"])).alias("neg_time"),
                    d["_id"].alias("id_"))


def _cut(summary: DataFrame, size: int | None) -> DataFrame:
    if size is None:
        return summary
    return summary.orderBy(F.desc("doc_count"), F.asc("id")).limit(size)


def latest_event_per_entity(docs: DataFrame, size: int | None = 20) -> DataFrame:
    """Top parcels by document count, each with its count and latest document."""
    return (_cut(per_parent_summary(docs), size)
            .select("id", "doc_count", "latest._id", "latest._index", "latest.time", "latest.status"))


def latest_hit_in_status(docs: DataFrame, status: str = "READY", size: int | None = 20) -> DataFrame:
    """Top parcels whose single latest document has ``status`` (pick the latest, then filter)."""
    return latest_event_per_entity(docs, size).where(F.col("status") == F.lit(status))


def entities_in_status(docs: DataFrame, status: str = "DELIVERED", size: int | None = 20) -> DataFrame:
    """Top parcels having a document in ``status`` at their latest non-null time, one such _id each."""
    return (_cut(per_parent_summary(docs, status), size)
            .where(F.col("hit_count") > 0)
            .select("id", "time", "doc_count", "hit_count", F.col("hit_id").alias("_id")))


def nested_terms_by_key(docs: DataFrame, parent_size: int | None = 20, size: int = 1) -> DataFrame:
    """Within each top parcel, the latest ``size`` distinct non-null times with their document counts."""
    parents = top_parents(docs, parent_size) if parent_size is not None else None
    by_time = (within_parents(docs, parents).where(F.col("time").isNotNull())
               .groupBy("id", "time").agg(F.count(F.lit(1)).alias("doc_count")))
    w = Window.partitionBy("id").orderBy(F.desc("time"))
    return (by_time.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= F.lit(size)).drop("_rn"))


def filter_bucket(docs: DataFrame, status: str = "DELIVERED", parent_size: int | None = 20,
                  size: int = 1) -> DataFrame:
    """Per kept time bucket: all its documents and those in ``status`` (zero counts kept)."""
    parents = top_parents(docs, parent_size) if parent_size is not None else None
    hit = F.coalesce(F.col("status") == F.lit(status), F.lit(False))
    by_time = (within_parents(docs, parents).where(F.col("time").isNotNull())
               .groupBy("id", "time").agg(F.count(F.lit(1)).alias("doc_count"),
                                          F.count_if(hit).alias("hit_count")))
    w = Window.partitionBy("id").orderBy(F.desc("time"))
    return (by_time.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= F.lit(size)).drop("_rn"))


def select_by_doc_count(docs: DataFrame, status: str = "DELIVERED", parent_size: int | None = 20,
                        size: int = 1) -> DataFrame:
    """Kept time buckets whose status count is above zero (selected after the cut)."""
    return filter_bucket(docs, status, parent_size, size).where(F.col("hit_count") > 0)


def select_by_bucket_count(docs: DataFrame, status: str = "DELIVERED", parent_size: int | None = 20,
                           size: int = 1) -> DataFrame:
    """Top parcels keeping at least one selected time bucket, with how many survive."""
    parents = top_parents(docs, parent_size) if parent_size is not None else \
        docs.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("doc_count"))
    surviving = (select_by_doc_count(docs, status, parent_size, size)
                 .groupBy("id").agg(F.count(F.lit(1)).alias("surviving")))
    return parents.join(surviving, "id").select("id", "doc_count", "surviving")


def top_hits(docs: DataFrame, terms_size: int | None = 20, size: int = 1, sort: bool = True) -> DataFrame:
    """The first ``size`` documents of each top parcel, newest first (or by _id when unsorted)."""
    parents = top_parents(docs, terms_size) if terms_size is not None else None
    order = [F.col("time").desc_nulls_last(), F.col("_id")] if sort else [F.col("_id")]
    w = Window.partitionBy("id").orderBy(*order)
    return (within_parents(docs, parents)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= F.lit(size))
            .select("id", "rank", *DOC_FIELDS))


def parcel_status_board(docs: DataFrame) -> DataFrame:
    """Parcels per status of their latest document (null status is its own row)."""
    return (per_parent_summary(docs).groupBy(F.col("latest.status").alias("status"))
            .agg(F.count(F.lit(1)).alias("parcels")))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Status events (same id, time and status; nulls equal) held by two or more documents."""
    return (docs.groupBy("id", "time", "status")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first_id"),
                 F.count_distinct("_index").alias("generations"))
            .where(F.col("copies") >= 2))


def dataset_stats(docs: DataFrame) -> DataFrame:
    """Per generation: documents, distinct parcels and the time range held."""
    return (docs.groupBy("_index")
            .agg(F.count(F.lit(1)).alias("docs"), F.count_distinct("id").alias("parcels"),
                 F.min("time").alias("min_time"), F.max("time").alias("max_time")))


def delivery_times(docs: DataFrame, start: str = "READY", end: str = "DELIVERED") -> DataFrame:
    """Per parcel: when it was first ``start``, first ``end``, and the hours in between.

    Statuses are compared after trimming and upper-casing, because raw posts
    carry the same status in several spellings. Parcels never delivered keep a
    null end and null hours. One partial aggregation per parcel, so the
    busiest parcel costs one row per task.
    """
    st = F.upper(F.trim(F.col("status")))
    per = (docs.where(F.col("id").isNotNull()).groupBy("id")
           .agg(F.min(F.when(st == F.lit(start), F.col("time"))).alias("ready_at"),
                F.min(F.when(st == F.lit(end), F.col("time"))).alias("delivered_at")))
    hours = (F.unix_micros("delivered_at") - F.unix_micros("ready_at")) / F.lit(3_600_000_000.0)
    return per.withColumn("hours", hours.cast("double"))


def normalized_status() -> Column:
    """Status compared across spellings: trimmed and upper-cased."""
    return F.upper(F.trim(F.col("status")))


def stale_parcels(docs: DataFrame, max_age_hours: float = 48.0, as_of: Column | None = None) -> DataFrame:
    """Parcels not delivered whose latest event is more than ``max_age_hours`` before ``as_of``.

    ``as_of`` defaults to the newest event time in the dataset. The latest event
    is the greatest time (null times last, ties to the smallest _id); parcels
    whose latest event has no time are left out. Columns: id, status, time,
    hours_since.
    """
    now = as_of if as_of is not None else docs.select(F.max("time")).scalar()
    latest = latest_event_per_entity(docs, None)
    hours = (F.unix_micros(now) - F.unix_micros("time")) / F.lit(3_600_000_000.0)
    return (latest.where(F.col("time").isNotNull()
                         & F.coalesce(normalized_status() != F.lit("DELIVERED"), F.lit(True)))
            .select("id", "status", "time", hours.cast("double").alias("hours_since"))
            .where(F.col("hours_since") > F.lit(max_age_hours)))


def status_transitions(docs: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Counts of (status, next status) pairs along each parcel's events in time order (ties by _id).

    Events without a time or status are skipped; statuses are trimmed and
    upper-cased. Each parcel's events are ordered within (parcel, time bucket)
    windows; the first event of a bucket takes its predecessor from the last
    event of the parcel's previous non-empty bucket, so a busy parcel is spread
    over many tasks. Columns: from_status, to_status, transitions.
    """
    width = F.lit(bucket_hours * 3_600_000_000)
    ev = (docs.where(F.col("id").isNotNull() & F.col("time").isNotNull() & F.col("status").isNotNull())
          .select("id", "_id", "time", normalized_status().alias("st"),
                  F.floor(F.unix_micros("time") / width).alias("_b")))
    order = F.struct(F.col("time"), F.col("_id"))
    w_in = Window.partitionBy("id", "_b").orderBy("time", "_id")
    last_per_bucket = ev.groupBy("id", "_b").agg(F.max_by("st", order).alias("_last"))
    carry = last_per_bucket.select("id", "_b", F.lag("_last").over(Window.partitionBy("id").orderBy("_b"))
                                   .alias("_carry"))
    pairs = (ev.withColumn("_prev", F.lag("st").over(w_in))
             .join(carry, ["id", "_b"], "left")
             .select(F.coalesce("_prev", "_carry").alias("from_status"), F.col("st").alias("to_status"))
             .where(F.col("from_status").isNotNull()))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def parcel_status_by_day(docs: DataFrame) -> DataFrame:
    """How many parcels stand in each status at the end of each day that has an event.

    A parcel keeps its status until the day of its next event, so it adds one to its status on
    the day it gets it and takes one away on the day it gets another. Running sums of these
    changes, one row for each status and day, give the counts.
    """
    timed = docs.where(F.col("id").isNotNull() & F.col("time").isNotNull()).withColumn("day", utc_day(F.col("time")))
    ends = timed.groupBy("id", "day").agg(F.min_by(F.struct("status"), latest_first_key()).alias("last"))
    following = Window.partitionBy("id").orderBy("day")
    spans = ends.select("day", "last.status", F.lead("day").over(following).alias("until"))
    changes = (spans.select("day", "status", F.lit(1).alias("n"))
               .union(spans.where("until is not null").select("until", "status", F.lit(-1))))
    days = timed.select(F.collect_set("day"))  # calendar days, however many documents there are
    grid = changes.select("status").distinct().select(F.explode(days.scalar()).alias("day"), "status", F.lit(0))
    so_far = Window.partitionBy("status").orderBy("day")
    return (changes.union(grid).groupBy("day", "status").agg(F.sum("n").alias("n"))
            .select("day", "status", F.sum("n").over(so_far).alias("parcels")).where("parcels > 0"))


def timelines(events: DataFrame) -> DataFrame:
    """One row per parcel: id, status and since of its latest event, events, and history from the oldest on.

    ``events`` holds each event once (_id, id, time, status). Null times come first, and of events
    at one time the smallest _id is the latest. A parcel's history becomes one array.
    """
    # Sorted from the latest event on, then turned round, as _id orders ties downwards.
    entry = F.struct(latest_first_key().alias("order"), F.struct("time", "status").alias("event"))
    history = F.reverse(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["event"]))
    return (events.where("id is not null").groupBy("id").agg(
        F.min_by(F.struct("time", "status"), latest_first_key()).alias("last"), F.count("*").alias("events"),
        history.alias("history"))
        .select("id", "last.status", F.col("last.time").alias("since"), "events", "history"))


def finished_parcels(docs: DataFrame, days: int) -> DataFrame:
    """Ids of parcels whose latest document says DELIVERED and is ``days`` older than the newest of all."""
    now = docs.select(F.max(F.unix_micros("time")))
    latest = (docs.where("id is not null").groupBy("id")
              .agg(F.min_by(F.struct("time", "status"), latest_first_key()).alias("last")))
    return latest.where((F.col("last.status") == "DELIVERED") & (
        F.unix_micros("last.time") <= now.scalar() - F.lit(days * MICROS_PER_DAY))).select("id")


def hours_in_status(docs: DataFrame) -> DataFrame:
    """status, parcels, hours, hours_per_parcel: the time from each instant with a document to the parcel's next.

    An instant's status is that of its smallest _id. The time after the last instant has no known
    end and doesn't count. A parcel's instants are ordered day by day, and each day's last one
    ends with the first of the next, so a parcel with very many is spread over tasks.
    """
    instants = (docs.where("id is not null and time is not null").groupBy("id", "time")
                .agg(F.min_by(F.struct("status"), "_id").alias("at"))
                .select("id", F.unix_micros("time").alias("t"), "at.status", utc_day(F.col("time")).alias("day")))
    first = instants.groupBy("id", "day").agg(F.min("t").alias("first"))
    following = first.select("id", "day", F.lead("first").over(Window.partitionBy("id").orderBy("day")).alias("next_day"))
    spent = (instants.withColumn("next", F.lead("t").over(Window.partitionBy("id", "day").orderBy("t")))
             .join(following, ["id", "day"]).withColumn("spent", F.coalesce("next", "next_day") - F.col("t"))
             .where("spent is not null").groupBy("status", "id").agg(F.sum("spent").alias("spent")))
    hours = F.sum("spent") / 3_600_000_000
    return spent.groupBy("status").agg(F.count("*").alias("parcels"), hours.alias("hours"),
                                       (hours / F.count("*")).alias("hours_per_parcel"))
