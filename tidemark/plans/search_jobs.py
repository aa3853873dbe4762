"""Named search jobs over the tweet documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import search as S
from tidemark.plans.tables import read


def _tweets(spark, root) -> DataFrame:
    return read(spark, root, "tweet_docs")


def term_filter(spark: SparkSession, root: str, field: str = "User.Name", value: str = "iBrock") -> DataFrame:
    """Tweets whose keyword field equals ``value`` exactly, unscored."""
    return S.term_filter(_tweets(spark, root), field, value)


def term_query(spark: SparkSession, root: str, field: str = "User.Name", value: str = "iBrock") -> DataFrame:
    """Exact-value hits scored by the value's rarity."""
    return S.term_query(_tweets(spark, root), field, value)


def match_query(spark: SparkSession, root: str, field: str = "User.Name", query: str = "iBrock") -> DataFrame:
    """Tweets sharing a word with ``query`` in an analyzed field."""
    return S.match_query(_tweets(spark, root), field, query)


def match_ranked(spark: SparkSession, root: str, field: str = "User.Location",
                 query: str = "United States") -> DataFrame:
    """Full-text hits ranked by BM25."""
    return S.match_ranked(_tweets(spark, root), field, query)


def bool_query(spark: SparkSession, root: str, must: list[dict] | None = None,
               filter: list[dict] | None = None) -> DataFrame:
    """Compound query: every clause holds; must clauses score, filter clauses do not."""
    must = [{"match": {"User.Name": "iBrock"}}] if must is None else must
    return S.bool_query(_tweets(spark, root), must, filter or [])


def exists_query(spark: SparkSession, root: str, field: str = "GeoLocation") -> DataFrame:
    """Tweets where the field has a value (an object needs a non-null leaf)."""
    return S.exists_query(_tweets(spark, root), field)


def regexp_query(spark: SparkSession, root: str, field: str = "User.Name", pattern: str = "A.*") -> DataFrame:
    """Tweets whose whole keyword value matches the pattern."""
    return S.regexp_query(_tweets(spark, root), field, pattern)


def search_top_n(spark: SparkSession, root: str, field: str = "User.Location", query: str = "United States",
                 size: int = 10) -> DataFrame:
    """Best hits of a ranked search with the total number of hits."""
    return S.search_top_n(_tweets(spark, root), field, query, size)


def analyze_text(spark: SparkSession, root: str, field: str = "text") -> DataFrame:
    """The words full-text search sees in a tweet field, one row per occurrence."""
    return S.tokens(_tweets(spark, root), field)


def match_location_terms(spark: SparkSession, root: str, query: str = "United States", size: int = 10) -> DataFrame:
    """Exact location values carried by tweets matching location words, most frequent first."""
    tweets = _tweets(spark, root)
    hits = tweets.where(S.match_clause(tweets, "User.Location", query, scored=False)[0])
    return (S.value_buckets(hits, "User.Location", size)
            .select(F.col("value").alias("location"), "doc_count", "rank"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WORDS = r"list_transform(regexp_extract_all({f}, '[\p{{L}}\p{{N}}]+'), lambda x: lower(x))"

TERM_FILTER_SQL = """SELECT _id FROM tweet_docs WHERE "User".Name = 'iBrock'"""

TERM_QUERY_SQL = """
WITH s AS (SELECT count("User".Name)::DOUBLE AS n_docs,
                  count(*) FILTER (WHERE "User".Name = 'iBrock')::DOUBLE AS n FROM tweet_docs)
SELECT _id, ln(1 + (s.n_docs - s.n + 0.5) / (s.n + 0.5)) AS _score
FROM tweet_docs, s WHERE "User".Name = 'iBrock'
"""

MATCH_QUERY_SQL = f"""
SELECT _id FROM tweet_docs WHERE list_contains({_WORDS.format(f='"User".Name')}, 'ibrock')
"""

MATCH_RANKED_SQL = f"""
WITH t AS (SELECT _id, {_WORDS.format(f='"User".Location')} AS w FROM tweet_docs),
s AS (SELECT count(*) FILTER (WHERE len(w) > 0)::DOUBLE AS n_docs,
             avg(len(w)) FILTER (WHERE len(w) > 0) AS avgdl,
             count(*) FILTER (WHERE list_contains(w, 'united'))::DOUBLE AS n_u,
             count(*) FILTER (WHERE list_contains(w, 'states'))::DOUBLE AS n_s FROM t),
f AS (SELECT _id, len(w)::DOUBLE AS dl,
             len(list_filter(w, lambda x: x = 'united'))::DOUBLE AS tf_u,
             len(list_filter(w, lambda x: x = 'states'))::DOUBLE AS tf_s FROM t
      WHERE list_contains(w, 'united') OR list_contains(w, 'states')),
sc AS (SELECT f._id,
  (CASE WHEN tf_u > 0 THEN ln(1 + (n_docs - n_u + 0.5) / (n_u + 0.5)) * tf_u * 2.2
        / (tf_u + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END) +
  (CASE WHEN tf_s > 0 THEN ln(1 + (n_docs - n_s + 0.5) / (n_s + 0.5)) * tf_s * 2.2
        / (tf_s + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END) AS _score
  FROM f, s)
SELECT _id, _score, CAST(row_number() OVER (ORDER BY round(_score, 9) DESC, _id) AS INTEGER) AS rank FROM sc
"""

EXISTS_QUERY_SQL = """
SELECT _id, 1.0::DOUBLE AS _score FROM tweet_docs
WHERE "GeoLocation".Latitude IS NOT NULL OR "GeoLocation".Longitude IS NOT NULL
"""

REGEXP_QUERY_SQL = """
SELECT _id, 1.0::DOUBLE AS _score FROM tweet_docs WHERE regexp_full_match("User".Name, '(?s)A.*')
"""

ANALYZE_TEXT_SQL = f"""
SELECT _id, CAST(pos - 1 AS INTEGER) AS position, token FROM (
  SELECT _id, unnest(w) AS token, unnest(range(1, len(w) + 1)) AS pos
  FROM (SELECT _id, {_WORDS.format(f='text')} AS w FROM tweet_docs) t) u
"""

MATCH_LOCATION_TERMS_SQL = f"""
SELECT location, doc_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT "User".Location AS location, count(*) AS doc_count,
         row_number() OVER (ORDER BY count(*) DESC, "User".Location) AS rank
  FROM tweet_docs
  WHERE list_has_any({_WORDS.format(f='"User".Location')}, ['united', 'states'])
  GROUP BY "User".Location) t WHERE rank <= 10
"""

SEARCH_TOP_N_SQL = f"""
WITH ranked AS ({MATCH_RANKED_SQL})
SELECT _id, _score, rank, (SELECT count(*) FROM ranked) AS total FROM ranked WHERE rank <= 10
"""

BOOL_QUERY_SQL = f"""
WITH t AS (SELECT _id, {_WORDS.format(f='"User".Name')} AS w FROM tweet_docs),
s AS (SELECT count(*) FILTER (WHERE len(w) > 0)::DOUBLE AS n_docs,
             avg(len(w)) FILTER (WHERE len(w) > 0) AS avgdl,
             count(*) FILTER (WHERE list_contains(w, 'ibrock'))::DOUBLE AS n FROM t),
f AS (SELECT _id, len(w)::DOUBLE AS dl, len(list_filter(w, lambda x: x = 'ibrock'))::DOUBLE AS tf
      FROM t WHERE list_contains(w, 'ibrock'))
SELECT f._id, ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS _score
FROM f, s
"""
