"""Connected components of an edge table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the session's shared folder and read back.

    This cuts the lineage: a lost executor costs no earlier step again.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), component being its smallest node.

    Large-star and small-star steps in turn: each node hands its larger, then its smaller
    neighbours the smallest node it knows, until every component is a star around its
    smallest node. A node's links are only ever summed up or joined, so one with very many
    links is spread over many tasks. Repeated edges and loops (a = b) change nothing; a row
    with a null end is ignored, and an empty table gives an empty one.
    """
    links = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a is not null and b is not null and a != b").distinct())
    links, before = stored(links, "components"), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or state[0] == 0:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(links.select("v", "v")).distinct())
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct())
        links = stored(small, "components")
