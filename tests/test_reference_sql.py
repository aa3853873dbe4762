"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from tidemark.plans import log_jobs, parcel_jobs


@pytest.mark.parametrize("split_rows", [3, 40])
def test_hot_key_time_slices_change_nothing(spark, sf001, split_rows):
    """Splitting busy keys into time slices gives exactly the unsplit result."""
    assert_same(log_jobs.enrich_latest_job(spark, sf001, split_rows=split_rows), duck(log_jobs.ENRICH_LATEST_SQL, sf001))
    assert_same(log_jobs.enrich_first_job(spark, sf001, split_rows=split_rows), duck(log_jobs.ENRICH_FIRST_SQL, sf001))
    assert_same(log_jobs.enrichment_miss_summary(spark, sf001, split_rows=split_rows),
                duck(log_jobs.ENRICHMENT_MISS_SUMMARY_SQL, sf001))


def test_divergence_does_not_depend_on_chunk_size(spark, odd):
    assert_same(log_jobs.first_vs_latest_divergence(spark, odd, chunk=7), duck(log_jobs.FIRST_VS_LATEST_DIVERGENCE_SQL, odd))


def test_transitions_do_not_depend_on_bucket_size(spark, sf001):
    from tidemark.operators.buckets import status_transitions

    docs = spark.read.parquet(f"{sf001}/parcel_docs.parquet")
    assert_same(status_transitions(docs, bucket_hours=1), duck(parcel_jobs.PARCEL_STATUS_TRANSITIONS_SQL, sf001))
