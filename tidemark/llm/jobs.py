"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe, byte_repeats, divergence, extraction, language, lines, mixing, neighbours, phrases, simhash, substrings, urls,
    vectors,
)

SHINGLE_WORDS = 4
MAX_BITS = 4
PASSAGE_WORDS = 35
STRING_BYTES = 400
SOURCE_WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
URL_RULES = (urls.Rule(urls.ALLOW, "com"), urls.Rule(urls.BLOCK, "example.com", "/en/"),
             urls.Rule(urls.ALLOW, "www.example.com", "/en/"), urls.Rule(urls.BLOCK, "net", "/es/"),
             urls.Rule(urls.BLOCK, "net", "/fr/"))
NEIGHBOURS = 5
# One vector in this many is a query.
QUERY_STEP = 50
LEAST_COSINE = 0.98
BATCH_BYTES = "4m"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def small_batches(spark: SparkSession) -> None:
    """Hand Python a few megabytes at a time, so that the memory of a task doesn't depend on how long
    texts are. The setting stays for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, that no language model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def document_language_model(docs: DataFrame) -> language.LanguageModel:
    return language.train(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; the share held out of training shows the accuracy."""
    docs = _table(spark, root, "documents")
    found = language.predicted(F.col("text"), document_language_model(docs))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages that repeat, and a digest of the others."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return (substrings.without_repeats(docs, PASSAGE_WORDS)
            .select("doc_id", "passages.n_words", "passages.n_removed",
                    F.sha2("passages.kept", 256).alias("kept_sha256")))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document lie in strings that repeat, and a digest of the others."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    starts, ends = F.col("bytes.starts"), F.col("bytes.ends")
    removed = F.aggregate(F.zip_with(starts, ends, lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return (byte_repeats.without_repeats(docs, STRING_BYTES)
            .select("doc_id", "bytes.n_bytes", removed.alias("n_removed"), F.size(starts).cast("long").alias("n_spans"),
                    F.sha2("bytes.kept", 256).alias("kept_sha256")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with their place in a mix of the sources; see ``mixing.mixed``."""
    return mixing.mixed(docs, F.array("source"), mixing.word_count(F.col("text")), F.struct("doc_id", "text"),
                        SOURCE_WEIGHTS, MOST_REPEATS)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return (mix_documents(_table(spark, root, "documents"))
            .select("doc_id", "mix.size", "mix.source_size", "mix.target",
                    (F.col("mix.size") * F.col("mix.copies")).alias("taken")))


def ranks_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to."""
    vocabulary = bpe.load(spark, ranks_path())
    ids = F.col("tokens.ids")
    return (_table(spark, root, "documents")
            .select("doc_id", bpe.encoded(F.col("text"), vocabulary).alias("tokens"))
            .select("doc_id", (F.length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                    F.sha2(bpe.decoded(ids, vocabulary), 256).alias("decoded_sha256")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return (_table(spark, root, "pages").select("page_id", urls.judged(F.col("url"), URL_RULES).alias("judged"))
            .select("page_id", "judged.*"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, by the wrapper of its host."""
    host = F.nullif(urls.host(F.col("url")), F.lit(""))
    return (extraction.with_main_text(_table(spark, root, "pages"), host, F.col("html"))
            .select("page_id", "url", F.col("main_text").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates of every vector among those with its label."""
    return vectors.near_duplicates(_table(spark, root, "embeddings"), LEAST_COSINE)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's strongest phrases of two and three words."""
    return phrases.collocations(_table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their terms, and by which."""
    return divergence.audited(_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document stand in many others too, and a digest of the rest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return (lines.without_repeats(docs).select("doc_id", "lines.n_lines", "lines.n_dropped",
            F.sha2(lines.kept_text(F.col("text"), F.col("lines.keep")), 256).alias("kept_sha256")))
