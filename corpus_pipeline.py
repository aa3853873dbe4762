"""A training corpus from raw documents, one operator after another.

Each stage is a function of the session, the documents its predecessor kept and the folder of
tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, jobs, language, simhash, substrings
from tidemark.llm.graph import stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents whose language can be told; those without a letter go.

    Without labelled documents to learn from, every text with a letter stays.
    """
    jobs.small_batches(spark)
    model = jobs.document_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predicted(F.col("text"), model)
    return docs.where(found["lang"] != language.UNDETERMINED)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps of each group of near-duplicates the document with the smallest id."""
    jobs.small_batches(spark)
    first = (simhash.near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)
             .where("first").select(F.col("row_key").alias("_row_key")))
    return (docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(first, "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).select(docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts repeated passages out of the texts. A text without any stays as it is, and a
    document of which no word is left goes."""
    jobs.small_batches(spark)
    cut = substrings.without_repeats(docs, jobs.PASSAGE_WORDS).where("passages.n_removed < passages.n_words")
    text = F.when(F.col("passages.n_removed") == 0, F.col("text")).otherwise(F.col("passages.kept"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of the sources reads them."""
    jobs.small_batches(spark)
    copies = F.col("mix.copies")
    return (jobs.mix_documents(docs).where(copies > 0)
            .withColumn("mix", F.explode(F.array_repeat(F.lit(0), copies))).drop("mix"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    jobs.small_batches(spark)
    vocabulary = bpe.load(spark, jobs.ranks_path())
    return docs.select("*", bpe.encoded(F.col("text"), vocabulary).alias("tokens"))


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents in ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
