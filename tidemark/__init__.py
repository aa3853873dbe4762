"""tidemark: keyed-log enrichment, change capture and document search on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``tidemark.sources``   – reading and writing keyed logs, captured tables and
  document datasets (Parquet directories, optionally Kafka or JDBC).
* ``tidemark.functions`` – Column-level helpers (text analysis, payload frames,
  time parsing, message formatting).
* ``tidemark.operators`` – changelog folds, as-of enrichment, bucket
  aggregations, search and scoring.
* ``tidemark.plans``     – named jobs that read a folder of tables and compose
  the operators, one function per job.
* ``tidemark.streaming`` – Structured Streaming forms of the enrichment, the
  user table, the document sinks and the parcel status board.
"""

__all__ = ["session"]
