"""Hand-built tweets: exact terms, analyzed matches with BM25, existence and patterns."""

from __future__ import annotations

import pytest

from tidemark.functions.text import analyze
from tidemark.operators import search as S

SCHEMA = ("_id string, User struct<Name: string, Location: string>, "
          "GeoLocation struct<Latitude: double, Longitude: double>, text string")
# Tweets made up for the test.
ROWS = [("1", ("iBrock", "United States"), (40.0, -75.0), "a"),
        ("2", ("IBROCK fan", "united states"), None, "b"),
        ("3", ("Alice", "United Kingdom"), (51.5, 0.0), "c"),
        ("4", ("alan", "Texas, United States"), (None, None), "d"),
        ("5", ("Mary Ann", "France"), None, "e"),
        ("6", ("A", None), None, None)]


@pytest.fixture()
def tweets(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_term_and_match(tweets):
    assert ids(S.term_filter(tweets, "User.Name", "iBrock")) == ["1"]
    assert ids(S.match_query(tweets, "User.Name", "iBrock")) == ["1", "2"]
    assert ids(S.term_filter(tweets, "User.Location", "United States")) == ["1"]


def test_bm25_ranking(tweets):
    got = {r["_id"]: round(r["_score"], 6) for r in S.match_ranked(tweets, "User.Location", "United States").collect()}
    assert got == {"1": 0.826679, "2": 0.826679, "4": 0.686299, "3": 0.287682}
    ranks = [r["_id"] for r in S.match_ranked(tweets, "User.Location", "United States").orderBy("rank").collect()]
    assert ranks == ["1", "2", "4", "3"]


def test_exists_and_regexp(tweets):
    assert ids(S.exists_query(tweets, "GeoLocation")) == ["1", "3"]
    assert ids(S.regexp_query(tweets, "User.Name", "A.*")) == ["3", "6"]
    assert ids(S.regexp_query(tweets, "User.Name", "A(lice|nn)")) == ["3"]


def test_bool_query_scores(tweets):
    out = S.bool_query(tweets, [{"match": {"User.Location": "united states"}}],
                       [{"term": {"User.Location": "United States"}}])
    assert ids(out) == ["1"]
    only_filter = S.bool_query(tweets, [], [{"term": {"User.Location": "United States"}}]).collect()
    assert [r["_score"] for r in only_filter] == [0.0]


def test_top_n_and_total(tweets):
    top = S.search_top_n(tweets, "User.Location", "United States", 2).orderBy("rank").collect()
    assert [(r["_id"], r["total"]) for r in top] == [("1", 4), ("2", 4)]
    none = S.search_top_n(tweets, "User.Location", "United States", 0).collect()
    assert [(r["_id"], r["total"]) for r in none] == [(None, 4)]
    assert S.search_top_n(tweets, "User.Location", "Nowhere", 3).count() == 0


def test_analyzer(spark):
    df = spark.createDataFrame([("Don't STRASSE Ü #tag a_b 3.14 日本語 😀ok",)], "t string")
    assert df.select(analyze("t")).first()[0] == ["don", "t", "strasse", "ü", "tag", "a", "b", "3", "14", "日本語", "ok"]
