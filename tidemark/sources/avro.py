"""Avro files: captured rows written with a registered schema and read back with a declared one.

Reading with ``reader_schema`` applies Avro schema resolution: fields the
writer did not have take the reader's defaults, and fields the reader does not
declare are dropped. This is how a consumer compiled against one schema
version reads data written with another.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# Spark's Avro data source, addressed by its class name (its short name needs the
# spark-avro package registered).
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _schema_text(schema) -> str:
    return schema if isinstance(schema, str) else json.dumps(schema)


def write_avro(rows: DataFrame, path: str, writer_schema=None, mode: str = "append") -> None:
    """Write rows as Avro container files, optionally with an explicit writer schema."""
    writer = rows.write.format(AVRO_FORMAT).mode(mode)
    if writer_schema is not None:
        writer = writer.option("avroSchema", _schema_text(writer_schema))
    writer.save(path)


def read_avro(spark: SparkSession, path: str, reader_schema=None) -> DataFrame:
    """Read Avro files, resolved against ``reader_schema`` when given (the declared schema)."""
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema is not None:
        reader = reader.option("avroSchema", _schema_text(reader_schema))
    return reader.load(path)


def stream_avro(spark: SparkSession, path: str, reader_schema) -> DataFrame:
    """Avro files arriving in a folder, read as a stream with the declared schema."""
    return (spark.readStream.format(AVRO_FORMAT).option("avroSchema", _schema_text(reader_schema))
            .schema(read_avro(spark, path, reader_schema).schema).load(path))
