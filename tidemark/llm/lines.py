"""Removal of lines that many documents repeat, with one bit for each line.

Hashes of the lines are dealt out in ranges of hash and document and sorted by hash, document
and position. In that order the first line of each document is found by looking at the line
before, and a line that very many documents share simply fills several ranges. Each range then
says in one row how many documents it has seen for a hash; only such rows are summed up. What
comes back to a document is a bitmap of its lines and not their text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import packed
from tidemark.llm.graph import stored

# ASCII white space without the line end.
BLANKS = " \t\x0b\x0c\r"
WORD_BITS = 64


def lines_of(text: Column) -> Column:
    """The text split at each line end; a null text is one empty line, as an empty one is."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` whose bit is set in ``keep``, joined by line ends.

    Lines behind the bitmap's end are kept, and a null bitmap keeps all.
    """
    def is_kept(_: Column, i: Column) -> Column:
        word = F.get(keep, F.floor(i / WORD_BITS).cast("int"))
        return F.coalesce(F.getbit(word, i % WORD_BITS) == 1, F.lit(True))

    whole = F.coalesce(text, F.lit(""))
    return F.when(keep.isNull(), whole).otherwise(F.array_join(F.filter(lines_of(text), is_kept), "\n"))


def _long_lines(docs: DataFrame, shortest: int, text: str, doc_id: str) -> DataFrame:
    """(key, key2, doc, row, place) of every line with a key of at least ``shortest`` characters."""
    line = F.col("line")
    # btrim() reads the whole line, which few lines need.
    is_padded = reduce(Column.__or__, [x for c in BLANKS for x in (line.startswith(c), line.endswith(c))])
    lines = (docs.select(F.col(doc_id).alias("doc"), F.xxhash64(doc_id, text).alias("row"),
                         F.posexplode(lines_of(F.col(text))).alias("place", "line"))
             .withColumn("line", F.when(is_padded, F.btrim(line, F.lit(BLANKS))).otherwise(line))
             .where(F.length("line") >= shortest))
    # Only A-Z may change. With each byte read as a character, lower() also moves the first bytes
    # of longer characters, but the number of bytes behind them still tells them apart.
    key = F.lower(F.decode(line.cast("binary"), "ISO-8859-1"))
    # Two hashes with different seeds, as there may be more lines than one can tell apart.
    return lines.select(F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("key2"), "doc", "row", "place")


def without_repeats(docs: DataFrame, shortest: int = 40, documents: int = 5, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with a column lines: struct (n_lines, n_dropped, keep).

    Lines count as equal if they are without white space at both ends and with A-Z in lower case.
    One of at least ``shortest`` characters that stands in ``documents`` documents or more is
    dropped everywhere but in the document with the largest id, which keeps each of its copies.
    ``keep`` is a bitmap, an array of longs with a bit for each line from the first one on, up to
    the last 64 lines that lose any; it is null if all lines stay. See ``kept_text``.

    Rows that share an id count as one document, and a null id sorts before all others. A null or
    empty text is one empty line. A column of ``docs`` that is called lines is replaced.
    """
    key, own_lines = ["key", "key2"], Window.partitionBy("key", "key2", "doc").orderBy("row", "place")
    # Stored first, since finding the bounds of ranges reads all rows once more.
    hashes = stored(_long_lines(docs, shortest, text, doc_id), "line-hashes")
    ranges = stored(hashes.repartitionByRange(*key, "doc")
                    .withColumn("first", F.row_number().over(own_lines) == 1)
                    .withColumn("range", F.spark_partition_id()), "lines")
    # A hash has one row for each range that holds it, so even a very common line has few.
    whole = Window.partitionBy(*key)
    repeated = (ranges.groupBy("range", *key).agg(F.count_if("first").alias("n"), F.max("doc").alias("last"))
                .select("range", *key, F.sum("n").over(whole).alias("n"), F.max("last").over(whole).alias("last"))
                .where(F.col("n") >= documents).drop("n"))
    dropped = ranges.join(repeated, ["range", *key]).where(~F.col("doc").eqNullSafe(F.col("last")))

    before = F.lag("word", 1, -1).over(Window.partitionBy("row").orderBy("word"))
    words = (dropped.groupBy("row", F.floor(F.col("place") / WORD_BITS).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, place % {WORD_BITS})")).alias("bits"))
             .withColumn("whole", F.col("word") - before - 1))
    filled = F.transform(F.array_sort(F.collect_list(F.struct("word", "whole", "bits"))), lambda w: F.concat(
        F.array_repeat(F.lit(-1).cast("long"), w["whole"]), F.array(F.bitwise_not(w["bits"]))))
    bitmaps = stored(words.groupBy("row").agg(F.flatten(filled).alias("keep"),
                                              F.sum(F.bit_count("bits")).alias("n_dropped")), "line-bitmaps")
    rows = docs.select(packed(docs, "lines").alias("own"), F.col(text).alias("text"),
                       F.xxhash64(doc_id, text).alias("row"))
    # Dealt out by row at any size: sent to all tasks, the bitmaps would outgrow them at some point.
    return rows.join(bitmaps.hint("merge"), "row", "left").select("own.*", F.struct(
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep").alias("lines"))
