"""Search over document sets: exact terms, analyzed full text with BM25, existence, patterns.

Every clause is a pair of Columns – a predicate and a score – evaluated on
the documents themselves, so a compound query is one filter and one
projection over one scan. Collection statistics (document counts, average
length, document frequencies) come from one aggregate over the whole dataset,
before any filter, and enter the plan as a scalar subquery: a single row,
never a join.

BM25 follows Robertson and Zaragoza, "The Probabilistic Relevance Framework:
BM25 and Beyond" (2009), with k1 = 1.2, b = 0.75 and idf = ln(1 + (N - n +
0.5) / (n + 0.5)).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import analyze, analyze_literal
from tidemark.operators.ranking import top_k

K1 = 1.2
B = 0.75

_PREFIX_ONLY = re.compile(r"([A-Za-z0-9 _-]*)\.\*")


def _idf(n_docs: Column, n_term: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - n_term + F.lit(0.5)) / (n_term + F.lit(0.5)))


# ---------------------------------------------------------------- clauses

def term_clause(docs: DataFrame, field: str, value: str, scored: bool = True) -> tuple[Column, Column]:
    """Exact equality on a keyword field; scored by the value's rarity when ``scored``."""
    pred = F.coalesce(F.col(field) == F.lit(value), F.lit(False))
    if not scored:
        return pred, F.lit(0.0)
    stats = docs.select(_idf(F.count(F.col(field)).cast("double"),
                             F.count_if(F.col(field) == F.lit(value)).cast("double")))
    return pred, stats.scalar()


def match_clause(docs: DataFrame, field: str, query: str | None, scored: bool = True) -> tuple[Column, Column]:
    """Any query word in the analyzed field; BM25 score over the query's distinct words."""
    words = analyze_literal(query)
    if not words:
        return F.lit(False), F.lit(0.0)
    tokens = analyze(F.col(field))
    wanted = F.array(*[F.lit(w) for w in words])
    pred = F.coalesce(F.arrays_overlap(tokens, wanted), F.lit(False))
    if not scored:
        return pred, F.lit(0.0)
    has_words = F.coalesce(F.size(tokens) > 0, F.lit(False))
    stats_cols = [F.count_if(has_words).cast("double").alias("n_docs"),
                  F.avg(F.when(has_words, F.size(tokens))).cast("double").alias("avgdl")]
    stats_cols += [F.count_if(F.coalesce(F.array_contains(tokens, w), F.lit(False))).cast("double").alias(f"n{i}")
                   for i, w in enumerate(words)]
    stats = docs.select(F.struct(*stats_cols).alias("s")).select("s").scalar()
    dl = F.size(tokens).cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / stats["avgdl"])
    score = F.lit(0.0)
    for i, w in enumerate(words):
        tf = F.size(F.filter(tokens, _equals(w))).cast("double")
        part = _idf(stats["n_docs"], stats[f"n{i}"]) * tf * F.lit(K1 + 1) / (tf + norm)
        score = score + F.when(tf > 0, part).otherwise(F.lit(0.0))
    return pred, score


def _equals(word: str):
    return lambda x: x == F.lit(word)


def has_value(docs: DataFrame, field: str) -> Column:
    """The field exists: a leaf is not null (an empty string counts); an object needs a non-null leaf."""
    dtype = docs.select(F.col(field)).schema.fields[0].dataType

    def walk(col: Column, t: T.DataType) -> Column:
        if isinstance(t, T.StructType):
            parts = [walk(col[f.name], f.dataType) for f in t.fields]
            out = F.lit(False)
            for p in parts:
                out = out | p
            return F.coalesce(out, F.lit(False))
        if isinstance(t, T.ArrayType):
            return F.coalesce(F.exists(col, lambda x: x.isNotNull()), F.lit(False))
        return col.isNotNull()

    return walk(F.col(field), dtype)


def exists_clause(docs: DataFrame, field: str) -> tuple[Column, Column]:
    """The field has a value; constant score 1."""
    return has_value(docs, field), F.lit(1.0)


def regexp_clause(field: str, pattern: str) -> tuple[Column, Column]:
    """The whole value matches ``pattern`` (case-sensitive, '.' matches line breaks).

    A literal followed by '.*' becomes a prefix test, which Parquet can skip on.
    """
    m = _PREFIX_ONLY.fullmatch(pattern)
    if m:
        pred = F.coalesce(F.col(field).startswith(m.group(1)), F.lit(False))
    else:
        pred = F.coalesce(F.col(field).rlike(r"(?s)\A(?:" + pattern + r")\z"), F.lit(False))
    return pred, F.lit(1.0)


def clause(docs: DataFrame, spec: dict, scored: bool = True) -> tuple[Column, Column]:
    """A clause from its description: {'match': {field: text}}, {'term': {field: value}},
    {'exists': {'field': f}} or {'regexp': {field: pattern}}."""
    (kind, body), = spec.items()
    if kind == "exists":
        return exists_clause(docs, body["field"])
    (field, arg), = body.items()
    if kind == "match":
        return match_clause(docs, field, arg, scored)
    if kind == "term":
        return term_clause(docs, field, arg, scored)
    if kind == "regexp":
        return regexp_clause(field, arg)
    raise ValueError(f"unknown clause {kind!r}")


# ---------------------------------------------------------------- queries

def search_alerts(docs: DataFrame, searches: dict[str, dict]) -> DataFrame:
    """search, _id: which of the named clauses find which documents, in one pass over tables or streams."""
    names = [F.when(clause(docs, spec, scored=False)[0], F.lit(name)) for name, spec in searches.items()]
    found = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    return docs.select(F.explode(found).alias("search"), "_id")


def term_filter(docs: DataFrame, field: str, value: str) -> DataFrame:
    """Documents whose keyword field equals ``value`` exactly (unscored): _id."""
    pred, _ = term_clause(docs, field, value, scored=False)
    return docs.where(pred).select("_id")


def term_query(docs: DataFrame, field: str, value: str) -> DataFrame:
    """Exact matches scored by the rarity of ``value``: _id, _score."""
    pred, score = term_clause(docs, field, value)
    return docs.where(pred).select("_id", score.alias("_score"))


def match_query(docs: DataFrame, field: str, query: str) -> DataFrame:
    """Documents sharing a word with ``query`` in the analyzed field: _id."""
    pred, _ = match_clause(docs, field, query, scored=False)
    return docs.where(pred).select("_id")


def match_scored(docs: DataFrame, field: str, query: str) -> DataFrame:
    """Full-text hits with their BM25 scores: _id, _score."""
    pred, score = match_clause(docs, field, query)
    return docs.where(pred).select("_id", score.alias("_score"))


def match_ranked(docs: DataFrame, field: str, query: str) -> DataFrame:
    """All hits ranked by BM25 (ties by _id); the rank is computed without gathering the hits."""
    hits = match_scored(docs, field, query)
    return top_k(hits, [("_score", False), ("_id", True)], None).select("_id", "_score", "rank")


def bool_query(docs: DataFrame, must: list[dict] | None = None, filter: list[dict] | None = None) -> DataFrame:
    """All clauses must hold; ``must`` clauses add their scores, ``filter`` clauses add none."""
    pred = F.lit(True)
    score = F.lit(0.0)
    for spec in must or []:
        p, s = clause(docs, spec, scored=True)
        pred = pred & p
        score = score + s
    for spec in filter or []:
        p, _ = clause(docs, spec, scored=False)
        pred = pred & p
    return docs.where(pred).select("_id", score.cast("double").alias("_score"))


def exists_query(docs: DataFrame, field: str) -> DataFrame:
    """Documents where the field has a value, score 1: _id, _score."""
    pred, score = exists_clause(docs, field)
    return docs.where(pred).select("_id", score.alias("_score"))


def regexp_query(docs: DataFrame, field: str, pattern: str) -> DataFrame:
    """Documents whose whole field value matches ``pattern``, score 1: _id, _score."""
    pred, score = regexp_clause(field, pattern)
    return docs.where(pred).select("_id", score.alias("_score"))


def search_top_n(docs: DataFrame, field: str, query: str, size: int = 10) -> DataFrame:
    """The best ``size`` hits with the total number of hits on every row.

    With ``size`` 0, one row carrying only the total; with no hits, no rows.
    """
    hits = match_scored(docs, field, query)
    total = hits.select(F.count(F.lit(1)).alias("total"))
    if size == 0:
        return total.select(F.lit(None).cast("string").alias("_id"), F.lit(None).cast("double").alias("_score"),
                            F.lit(None).cast("int").alias("rank"), "total")
    best = top_k(hits, [("_score", False), ("_id", True)], size)
    return best.select("_id", "_score", "rank", total.scalar().alias("total"))


def tokens(docs: DataFrame, field: str) -> DataFrame:
    """One row per word occurrence: _id, position (0-based), token."""
    return docs.select("_id", F.posexplode(analyze(F.col(field))).alias("position", "token")) \
        .select("_id", F.col("position").cast("int"), "token")


def value_buckets(hits: DataFrame, field: str, size: int | None = 10) -> DataFrame:
    """Hits bucketed by the exact value of ``field``: top ``size`` by count, then value."""
    counts = (hits.where(F.col(field).isNotNull())
              .groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("doc_count")))
    return top_k(counts, [("doc_count", False), ("value", True)], size)
