"""Collection, audit and search jobs against their reference SQL, plus fixed cases."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from shroud.operators.chunks import NullChunkWriter, write_chunks
from shroud.plans import vectors as jobs
from tests.conftest import assert_same, rows_of_spark, rows_of_sql

CASES = [
    ("batch_counts", jobs.BATCH_COUNTS_SQL),
    ("vector_quality_audit", jobs.VECTOR_QUALITY_AUDIT_SQL),
    ("pseudonym_audit", jobs.PSEUDONYM_AUDIT_SQL),
    ("document_leak_audit", jobs.DOCUMENT_LEAK_AUDIT_SQL),
    ("identical_vectors", jobs.IDENTICAL_VECTORS_SQL),
    ("upsert_change_counts", jobs.UPSERT_CHANGE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collection_latest_and_upsert(spark, request, which):
    folder = request.getfixturevalue(which)
    want = rows_of_sql(folder, jobs.COLLECTION_LATEST_SQL)
    assert rows_of_spark(jobs.collection_latest(spark, folder)) == want
    assert rows_of_spark(jobs.upsert_vectors(spark, folder)) == want
    assert rows_of_spark(jobs.upsert_vectors(spark, folder, batch_id=0)) == want


@pytest.mark.parametrize("sizes,expected", [([0, 100, 101, 250], [[], [100], [100, 1], [100, 100, 50]])])
def test_chunk_boundaries(spark, sizes, expected):
    total = sum(sizes)
    rdd = spark.sparkContext.parallelize(range(len(sizes)), len(sizes)).flatMap(
        lambda i: [(f"{i}-{j}",) for j in range(sizes[i])]
    )
    placed = spark.createDataFrame(rdd, "id string")
    receipts = write_chunks(placed, NullChunkWriter(), 100).collect()
    by_part: dict[int, list[int]] = {}
    for r in sorted(receipts, key=lambda r: (r.partition_id, r.chunk_no)):
        by_part.setdefault(r.partition_id, []).append(r.n_records)
    assert sorted(by_part.values()) == sorted(e for e in expected if e)
    assert sum(r.n_records for r in receipts) == total
