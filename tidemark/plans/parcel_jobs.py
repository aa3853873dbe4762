"""Named jobs over the parcel status documents: buckets, latest status, duplicates, storage profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import buckets as B
from tidemark.operators import datasets as D
from tidemark.plans.tables import read
from tidemark.session import scratch_dir, written
from tidemark.sources import versions as V


def _docs(spark, root) -> DataFrame:
    # All generations of the dataset: one scan with _index as an ordinary column.
    return read(spark, root, "parcel_docs")


def terms_by_count(spark: SparkSession, root: str, field: str = "id", size: int | None = 20) -> DataFrame:
    """Parcel documents per value of ``field`` (id or status); the top ``size`` buckets by count."""
    return B.terms_by_count(_docs(spark, root), field, size)


def nested_terms_by_key(spark: SparkSession, root: str, parent_size: int | None = 20, size: int = 1) -> DataFrame:
    """Latest ``size`` time buckets of each of the top parcels."""
    return B.nested_terms_by_key(_docs(spark, root), parent_size, size)


def filter_bucket(spark: SparkSession, root: str, status: str = "DELIVERED") -> DataFrame:
    """Each top parcel's latest time bucket with its count of documents in ``status`` (zeros kept)."""
    return B.filter_bucket(_docs(spark, root), status)


def select_by_doc_count(spark: SparkSession, root: str, status: str = "DELIVERED") -> DataFrame:
    """Latest time buckets of top parcels with at least one document in ``status``."""
    return B.select_by_doc_count(_docs(spark, root), status)


def select_by_bucket_count(spark: SparkSession, root: str, status: str = "DELIVERED",
                           size: int | None = 20) -> DataFrame:
    """Top parcels with a surviving time bucket, and how many survive."""
    return B.select_by_bucket_count(_docs(spark, root), status, size)


def entities_in_status(spark: SparkSession, root: str, status: str = "DELIVERED",
                       size: int | None = 20) -> DataFrame:
    """Top parcels whose latest status time has a document in ``status``."""
    return B.entities_in_status(_docs(spark, root), status, size)


def latest_hit_in_status(spark: SparkSession, root: str, status: str = "READY",
                         size: int | None = 20) -> DataFrame:
    """Top parcels whose single latest document is in ``status``."""
    return B.latest_hit_in_status(_docs(spark, root), status, size)


def top_hits_sorted(spark: SparkSession, root: str, terms_size: int | None = 20, size: int = 1) -> DataFrame:
    """Newest documents of each top parcel, newest first."""
    return B.top_hits(_docs(spark, root), terms_size, size, sort=True)


def top_hits_unsorted(spark: SparkSession, root: str, terms_size: int | None = 20, size: int = 1) -> DataFrame:
    """A fixed number of documents per top parcel when no sort is given (smallest _id first)."""
    return B.top_hits(_docs(spark, root), terms_size, size, sort=False)


def latest_event_per_entity(spark: SparkSession, root: str, size: int | None = 20) -> DataFrame:
    """Top parcels by number of status events, each with its latest event."""
    return B.latest_event_per_entity(_docs(spark, root), size)


def parcel_status_board(spark: SparkSession, root: str) -> DataFrame:
    """How many parcels are in each status right now (status of their latest event)."""
    return B.parcel_status_board(_docs(spark, root))


def parcel_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel: first ready time, first delivered time and the hours between them."""
    return B.delivery_times(_docs(spark, root))


def stale_parcels(spark: SparkSession, root: str, max_age_hours: float = 48.0) -> DataFrame:
    """Undelivered parcels whose latest event is older than ``max_age_hours`` (measured from the newest event)."""
    return B.stale_parcels(_docs(spark, root), max_age_hours)


def parcel_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each status follows another along the parcels' histories."""
    return B.status_transitions(_docs(spark, root))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Status events indexed more than once under different document ids."""
    return B.duplicate_documents(_docs(spark, root))


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Documents, parcels and time range per generation."""
    return B.dataset_stats(_docs(spark, root))


def shard_stats(spark: SparkSession, root: str) -> DataFrame:
    """Documents and bytes per data file of each generation."""
    return D.shard_stats(_docs(spark, root))


def approx_top_parcels(spark: SparkSession, root: str, size: int = 20) -> DataFrame:
    """Top parcels by document count, for callers that would accept an error of 2%.

    The counts are exact. Where many parcels have nearly the same count, a summary of bounded
    size can't keep any promise on who belongs to the top; a count with partial sums sends one
    row for each parcel and task, which costs less than a summary and a recount.
    """
    return B.terms_by_count(_docs(spark, root), "id", size).withColumnRenamed("term", "id")


def parcel_status_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Parcels in each status at the end of each UTC day on which any parcel had an event."""
    return B.parcel_status_by_day(_docs(spark, root))


def reindex_parcels_job(spark: SparkSession, root: str) -> DataFrame:
    """The parcel dataset with uniform statuses and one document for each event.

    Statuses lose the spaces at both ends and have a-z in capitals. Documents with equal id,
    time and status are one event, which keeps the smallest _id and that document's generation.
    """
    upper = F.translate(F.trim("status"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return (_docs(spark, root).withColumn("status", upper).groupBy("id", "time", "status")
            .agg(F.min("_id").alias("_id"), F.min_by("_index", "_id").alias("_index"))
            .select("_id", "_index", "id", "time", "status"))


def run_reindex_parcels_job(spark: SparkSession, root: str, dataset_root: str) -> DataFrame:
    """Publish the cleaned dataset, divided by generation, as the new version at ``dataset_root``; returns its rows."""
    rows = reindex_parcels_job(spark, root)
    return V.publish(V.current(spark, dataset_root), {"rows": rows},
                     partition_by={"rows": ["_index"]}).read(spark, "rows")


def parcel_timelines_job(spark: SparkSession, root: str, dataset_root: str | None = None) -> DataFrame:
    """One document per parcel with its current status and whole history, published as a dataset of its own.

    ``dataset_root`` names the dataset; without it, the documents go to a new one below the
    checkpoint root. Searches for a current status need no grouping of events there.
    """
    rows = B.timelines(reindex_parcels_job(spark, root))
    base = V.current(spark, dataset_root or scratch_dir(spark, "parcel-timelines"))
    return V.publish(base, {"rows": rows}).read(spark, "rows")


def archive_parcels_job(spark: SparkSession, root: str, days: int = 30, dataset_root: str | None = None) -> DataFrame:
    """Move the documents of parcels delivered at least ``days`` ago to an archive; returns those moved now.

    The dataset at ``dataset_root`` has the parts ``live`` and ``archive``, both divided by
    generation, and readers see both change at once. Its first run takes the documents from the
    tables, later ones from the live part. Without ``dataset_root``, a new one is made.
    """
    base = V.current(spark, dataset_root or scratch_dir(spark, "parcel-archive"))
    docs = base.read(spark, "live", _docs(spark, root).schema) if base.number else _docs(spark, root)
    finished = written(B.finished_parcels(docs, days), "finished-parcels")
    moved = docs.join(finished, "id", "left_semi").select(docs.columns)
    parts = {"live": docs.join(finished, "id", "left_anti").select(docs.columns), "archive": moved}
    V.publish(base, parts, added=["archive"], partition_by=dict.fromkeys(parts, ["_index"]))
    return moved


def hours_in_status(spark: SparkSession, root: str) -> DataFrame:
    """How many parcels spent time in each status, and how many hours."""
    return B.hours_in_status(_docs(spark, root))


def match_all(spark: SparkSession, root: str, dataset: str = "parcels") -> DataFrame:
    """Every document of the parcel (all generations) or tweet dataset, score 1."""
    name = {"parcels": "parcel_docs", "twitter": "tweet_docs"}[dataset]
    return D.match_all(read(spark, root, name))


def search_all_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every parcel and tweet document as (_index, _id, _source JSON)."""
    return D.search_all({"parcels": _docs(spark, root), "twitter": read(spark, root, "tweet_docs")})


def source_includes(spark: SparkSession, root: str, dataset: str = "twitter",
                    pattern: str | list[str] = "User.*") -> DataFrame:
    """Only the fields whose paths match the wildcard pattern, with each document's _id."""
    name = {"parcels": "parcel_docs", "twitter": "tweet_docs"}[dataset]
    return D.source_includes(read(spark, root, name), pattern)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST = """
latest AS (
  SELECT id, doc_count, _id, _index, "time", status FROM (
    SELECT *, count(*) OVER (PARTITION BY id) AS doc_count,
           row_number() OVER (PARTITION BY id ORDER BY "time" DESC NULLS LAST, _id) AS rn
    FROM parcel_docs WHERE id IS NOT NULL) t WHERE rn = 1)"""

TERMS_BY_COUNT_SQL = """
SELECT term, doc_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id AS term, count(*) AS doc_count, row_number() OVER (ORDER BY count(*) DESC, id) AS rank
  FROM parcel_docs WHERE id IS NOT NULL GROUP BY id) t WHERE rank <= 20
"""

LATEST_EVENT_PER_ENTITY_SQL = f"""
WITH {_LATEST}
SELECT id, doc_count, _id, _index, "time", status FROM latest ORDER BY doc_count DESC, id LIMIT 20
"""

LATEST_HIT_IN_STATUS_SQL = f"""
WITH {_LATEST}
SELECT * FROM (SELECT id, doc_count, _id, _index, "time", status FROM latest
               ORDER BY doc_count DESC, id LIMIT 20) t WHERE status = 'READY'
"""

PARCEL_STATUS_BOARD_SQL = f"""
WITH {_LATEST}
SELECT status, count(*) AS parcels FROM latest GROUP BY status
"""

ENTITIES_IN_STATUS_SQL = """
WITH top AS (SELECT id, count(*) AS doc_count FROM parcel_docs WHERE id IS NOT NULL
             GROUP BY id ORDER BY doc_count DESC, id LIMIT 20),
lt AS (SELECT id, max("time") AS "time" FROM parcel_docs WHERE id IS NOT NULL GROUP BY id)
SELECT top.id, lt."time", top.doc_count,
       count(*) FILTER (WHERE d.status = 'DELIVERED') AS hit_count,
       min(d._id) FILTER (WHERE d.status = 'DELIVERED') AS _id
FROM top JOIN lt ON top.id = lt.id JOIN parcel_docs d ON d.id = lt.id AND d."time" = lt."time"
GROUP BY top.id, lt."time", top.doc_count
HAVING count(*) FILTER (WHERE d.status = 'DELIVERED') > 0
"""

_TIME_BUCKETS = """
top AS (SELECT id, count(*) AS doc_count FROM parcel_docs WHERE id IS NOT NULL
        GROUP BY id ORDER BY doc_count DESC, id LIMIT 20),
b AS (SELECT d.id, d."time", count(*) AS doc_count,
             count(*) FILTER (WHERE d.status = 'DELIVERED') AS hit_count,
             row_number() OVER (PARTITION BY d.id ORDER BY d."time" DESC) AS rn
      FROM parcel_docs d JOIN top ON d.id = top.id WHERE d."time" IS NOT NULL GROUP BY d.id, d."time")"""

NESTED_TERMS_BY_KEY_SQL = f"""WITH {_TIME_BUCKETS} SELECT id, "time", doc_count FROM b WHERE rn <= 1"""

FILTER_BUCKET_SQL = f"""WITH {_TIME_BUCKETS} SELECT id, "time", doc_count, hit_count FROM b WHERE rn <= 1"""

SELECT_BY_DOC_COUNT_SQL = f"""WITH {_TIME_BUCKETS}
SELECT id, "time", doc_count, hit_count FROM b WHERE rn <= 1 AND hit_count > 0"""

SELECT_BY_BUCKET_COUNT_SQL = f"""WITH {_TIME_BUCKETS}
SELECT top.id, top.doc_count, count(*) AS surviving FROM top JOIN b ON top.id = b.id
WHERE b.rn <= 1 AND b.hit_count > 0 GROUP BY top.id, top.doc_count"""

TOP_HITS_SORTED_SQL = """
WITH top AS (SELECT id FROM parcel_docs WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 20)
SELECT id, CAST(rank AS INTEGER) AS rank, _id, _index, "time", status FROM (
  SELECT d.*, row_number() OVER (PARTITION BY d.id ORDER BY d."time" DESC NULLS LAST, d._id) AS rank
  FROM parcel_docs d JOIN top ON d.id = top.id) t WHERE rank <= 1
"""

TOP_HITS_UNSORTED_SQL = """
WITH top AS (SELECT id FROM parcel_docs WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 20)
SELECT id, CAST(rank AS INTEGER) AS rank, _id, _index, "time", status FROM (
  SELECT d.*, row_number() OVER (PARTITION BY d.id ORDER BY d._id) AS rank
  FROM parcel_docs d JOIN top ON d.id = top.id) t WHERE rank <= 1
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT id, "time", status, count(*) AS copies, min(_id) AS first_id, count(DISTINCT _index) AS generations
FROM parcel_docs GROUP BY id, "time", status HAVING count(*) >= 2
"""

DATASET_STATS_SQL = """
SELECT _index, count(*) AS docs, count(DISTINCT id) AS parcels, min("time") AS min_time, max("time") AS max_time
FROM parcel_docs GROUP BY _index
"""

MATCH_ALL_SQL = "SELECT _id, 1.0::DOUBLE AS _score FROM parcel_docs"

LATEST_PER_PARCEL_SQL = f"""
WITH {_LATEST}
SELECT id, doc_count, _id, _index, "time", status FROM latest
"""

PARCEL_DELIVERY_TIMES_SQL = """
SELECT id, min("time") FILTER (WHERE upper(trim(status)) = 'READY') AS ready_at,
       min("time") FILTER (WHERE upper(trim(status)) = 'DELIVERED') AS delivered_at,
       (epoch_us(min("time") FILTER (WHERE upper(trim(status)) = 'DELIVERED'))
        - epoch_us(min("time") FILTER (WHERE upper(trim(status)) = 'READY'))) / 3600000000.0 AS hours
FROM parcel_docs WHERE id IS NOT NULL GROUP BY id
"""

STALE_PARCELS_SQL = f"""
WITH {_LATEST}
SELECT id, status, "time",
       (epoch_us((SELECT max("time") FROM parcel_docs)) - epoch_us("time")) / 3600000000.0 AS hours_since
FROM latest
WHERE "time" IS NOT NULL AND (upper(trim(status)) <> 'DELIVERED' OR status IS NULL)
  AND (epoch_us((SELECT max("time") FROM parcel_docs)) - epoch_us("time")) / 3600000000.0 > 48.0
"""

PARCEL_STATUS_TRANSITIONS_SQL = """
WITH ev AS (SELECT id, _id, "time", upper(trim(status)) AS st FROM parcel_docs
            WHERE id IS NOT NULL AND "time" IS NOT NULL AND status IS NOT NULL),
p AS (SELECT lag(st) OVER (PARTITION BY id ORDER BY "time", _id) AS from_status, st AS to_status FROM ev)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
"""

HOURS_IN_STATUS_SQL = """
WITH s AS (SELECT id, "time", arg_min(struct_pack(v := status), _id).v AS status FROM parcel_docs
           WHERE id IS NOT NULL AND "time" IS NOT NULL GROUP BY id, "time"),
t AS (SELECT id, status, epoch_us(lead("time") OVER (PARTITION BY id ORDER BY "time")) - epoch_us("time") AS us FROM s)
SELECT status, count(DISTINCT id) AS parcels, sum(us) / 3600000000.0 AS hours,
       sum(us) / 3600000000.0 / count(DISTINCT id) AS hours_per_parcel
FROM t WHERE us IS NOT NULL GROUP BY status
"""

PARCEL_TIMELINES_SQL = """
WITH c AS (SELECT _id, id, "time", translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS status FROM parcel_docs WHERE id IS NOT NULL),
e AS (SELECT min(_id) AS _id, id, "time", status FROM c GROUP BY id, "time", status)
SELECT id, last(status ORDER BY "time" NULLS FIRST, _id DESC) AS status,
       last("time" ORDER BY "time" NULLS FIRST, _id DESC) AS since, count(*) AS events
FROM e GROUP BY id
"""

ARCHIVED_PARCELS_SQL = """
WITH l AS (SELECT id, status, "time", row_number() OVER (PARTITION BY id ORDER BY "time" DESC NULLS LAST, _id) AS rn
           FROM parcel_docs WHERE id IS NOT NULL)
SELECT d._id, d._index, d.id, d."time", d.status FROM parcel_docs d JOIN l ON d.id = l.id
WHERE l.rn = 1 AND l.status = 'DELIVERED' AND l."time" <= (SELECT max("time") FROM parcel_docs) - INTERVAL 720 HOUR
"""
