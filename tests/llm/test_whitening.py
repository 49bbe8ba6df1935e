"""Whitened embeddings, against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shroud.llm import whitening

SCHEMA = "vec_id long, vector array<double>, whitened int"


def whole(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 0) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("vec_id", whitening.fixed_point("vector").alias("vector"), "whitened")


@pytest.mark.parametrize("length", [1, 5, 12])
def test_components_match_a_plain_eigendecomposition(spark, length):
    rng = np.random.default_rng(length)
    x = rng.normal(size=(300, length)) * np.linspace(1, 3, length) + rng.normal(size=(300, 1))
    odd = [None, [None] * length, [float("nan")] * length, [float("inf")] * length, [1.0] * (length + 1), []]
    df = whole(spark, [*x, *odd])
    model = whitening.fit(df)
    ints = np.floor(x * 1024) + 100_000
    values, vectors = np.linalg.eigh(np.cov(ints.T, bias=True).reshape(length, length))
    count = min(8, length)
    assert model.n == 300 and model.eigenvalues == pytest.approx(values[::-1][:count], rel=1e-10)
    assert model.explained == pytest.approx(values[::-1][:count] / values.sum(), rel=1e-10)
    out = whitening.whiten(df, model)
    rows = out.orderBy("vec_id").collect()
    assert [r.vec_id for r in rows] == list(range(300))
    want = (ints - ints.mean(axis=0)) @ vectors[:, ::-1][:, :count] / np.sqrt(values[::-1][:count])
    assert np.abs([r.whitened for r in rows]) == pytest.approx(np.abs(want), abs=1e-8)
    sums = [int(s) for s in ints.sum(axis=0)]
    assert rows[3].deviation == sum((300 * int(v) - s) ** 2 for v, s in zip(ints[3], sums))
    assert whitening.identity_error(out, model) < 1e-10


def test_equal_huge_and_missing_vectors(spark):
    same = whole(spark, [[1, 2, 3]] * 4)
    model = whitening.fit(same)
    assert [tuple(r) for r in whitening.whiten(same, model).select("deviation", "whitened").distinct().collect()] == [(0, [None] * 3)]
    huge = whole(spark, [[1e300, 0], [-1e300, 1], [5, 2.5]])
    model = whitening.fit(huge)
    rows = whitening.whiten(huge, model).orderBy("vec_id").collect()
    assert rows[0].deviation is None and rows[2].deviation is not None and model.eigenvalues[0] > 1e22
    none = whole(spark, [None])
    assert whitening.whiten(none, whitening.fit(none)).count() == 0


def test_results_do_not_depend_on_the_partitioning(spark):
    rng = np.random.default_rng(1)
    df = whole(spark, rng.normal(size=(500, 6)))
    one, many = (whitening.whiten(part, whitening.fit(part)).orderBy("vec_id").collect() for part in (df.coalesce(1), df.repartition(13)))
    assert one == many
    assert df.select(F.size("vector")).distinct().count() == 1
