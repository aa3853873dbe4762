"""Document datasets: storage profile, cross-dataset search, field selection, schema discovery."""

from __future__ import annotations

import fnmatch
import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import is_json_object


def shard_stats(docs: DataFrame) -> DataFrame:
    """Documents and bytes per data file of each generation, to show skew between storage units.

    Columns: _index, file, docs, file_bytes, share (of the generation's documents).
    """
    per_file = (docs.select("_index", F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.file_size").alias("_size"))
                .groupBy("_index", "file")
                .agg(F.count(F.lit(1)).alias("docs"), F.max("_size").alias("file_bytes")))
    per_gen = per_file.groupBy("_index").agg(F.sum("docs").alias("_gen_docs"))
    return (per_file.join(per_gen, "_index")
            .withColumn("share", F.col("docs") / F.col("_gen_docs")).drop("_gen_docs"))


def as_json_documents(docs: DataFrame, index: Column | str, id_col: str = "_id") -> DataFrame:
    """Any document set as (_index, _id, _source): the other fields as one JSON object, times in UTC."""
    fields = [c for c in docs.columns if c not in (id_col, "_index", "_source", "_score")]
    finer = [F.unix_micros(f.name) % 1000 != 0 for f in docs.schema if f.name in fields
             and isinstance(f.dataType, T.TimestampType)]

    def source(fraction: str) -> Column:
        return F.to_json(F.struct(*fields), {"timeZone": "UTC", "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{fraction}XXX"})

    # Times have milliseconds, or microseconds in documents that need them.
    whole = F.when(F.array_contains(F.array(*finer), True), source("SSSSSS")).otherwise(source("SSS")) if finer \
        else source("SSS")
    idx = F.col(index) if isinstance(index, str) and index in docs.columns else \
        (index if isinstance(index, Column) else F.lit(index))
    return docs.select(idx.cast("string").alias("_index"), F.col(id_col).cast("string").alias("_id"),
                       whole.alias("_source"))


def search_all(datasets: dict[str, DataFrame]) -> DataFrame:
    """Every document of every dataset, whatever its schema, as (_index, _id, _source)."""
    out = None
    for name, docs in datasets.items():
        idx = "_index" if "_index" in docs.columns else name
        part = as_json_documents(docs, idx)
        out = part if out is None else out.unionByName(part)
    return out


def match_all(docs: DataFrame) -> DataFrame:
    """Every document with score 1."""
    return docs.select(F.col("_id"), F.lit(1.0).alias("_score"))


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of a schema: every field, objects and their leaves alike."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.append(path)
            out.extend(leaf_paths(f.dataType, path + "."))
        else:
            out.append(path)
    return out


def source_includes(docs: DataFrame, pattern: str | list[str] = "*") -> DataFrame:
    """``_id`` plus the fields whose dotted paths match the wildcard pattern(s).

    A matching object is returned whole; a matching leaf inside an object that
    does not match is returned under its dotted path.
    """
    patterns = [pattern] if isinstance(pattern, str) else list(pattern)
    chosen: list[str] = []
    for path in leaf_paths(docs.schema):
        if path in ("_id",):
            continue
        if any(path.startswith(c + ".") for c in chosen):
            continue
        if any(fnmatch.fnmatchcase(path, p) for p in patterns):
            chosen.append(path)
    cols = [F.col("_id")] + [F.col(p).alias(p) for p in chosen]
    return docs.select(*cols)


_JSON_TYPES = {str: "string", bool: "boolean", int: "integer", float: "number", dict: "object", list: "array",
               type(None): "null"}


def _typed_paths(text: str) -> set[tuple[str, str]]:
    """The path of every key in a JSON object, at any depth, with its value's type."""
    found, open_objects = set(), [("", json.loads(text, strict=False, parse_int=lambda digits: 0))]
    while open_objects:
        prefix, fields = open_objects.pop()
        for key, value in fields.items():
            found.add(((prefix + key).encode("utf-8", "replace").decode(), _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((f"{prefix}{key}.", value))
    return found


def schema_discover(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Field paths and JSON value types found in JSON object bodies, with how many bodies hold each.

    Columns: path, json_type, docs. Each body is parsed once, to any depth, and counts are
    added up before they are shuffled. Array elements add no paths; other texts than JSON
    objects, null included, are skipped. Half a surrogate pair in a key becomes '?'.
    """
    @F.arrow_udf("array<struct<path string, json_type string>>")
    def paths(texts: pa.Array) -> pa.Array:
        found = [None if text is None else
                 [{"path": path, "json_type": kind} for path, kind in _typed_paths(text)]
                 for text in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())])))

    # Texts that are no objects are null here, since Spark may hand a function rows before it filters them.
    text = F.when(is_json_object(F.col(body_col)), F.col(body_col))
    return (bodies.select(F.explode(paths(text)).alias("_found")).groupBy("_found.path", "_found.json_type")
            .agg(F.count("*").alias("docs")))
