"""Whitened embeddings: principal components of equal variance, from exact integer sums.

Vectors hold whole numbers, so sums are exact and don't depend on how rows are partitioned. A first
pass finds the means, a second the scatter of what differs from them; the driver holds only that
matrix, whose size depends on the vectors' length and not on their number. It is factored by a pivoted
Cholesky decomposition, and one-sided Jacobi rotations make the columns of the triangular factor
orthogonal: their squared norms are the eigenvalues, and the columns, at length 1, the components.

Null vectors and those that hold a null are left out, as are vectors of another length than the most
frequent one (of ties, the longest). Repeated rows each count. A component without variance, as in a
table of equal vectors, has null coordinates. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shroud.session import ship_package

#: Whole numbers are held to this many, so that their products can be summed exactly.
LARGEST = 1 << 40
#: Vectors in a matrix product, and bits of each factor: such products stay below 2**53.
_ROWS, _DIGIT = 4096, 20


def fixed_point(vector: Column | str, steps: int = 1024, offset: int = 100_000) -> Column:
    """A vector's entries in whole steps above ``-offset``; null if an entry is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    held = lambda c: F.greatest(F.least(c.cast("double") * steps, F.lit(float(LARGEST - offset))), F.lit(float(offset - LARGEST)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(held(c)).cast("long") + offset))


@dataclass
class Whitening:
    """``n`` vectors' means (whole part, and the rest times ``n``), components and eigenvalues."""

    n: int
    means: np.ndarray
    rests: np.ndarray
    components: np.ndarray  # one column each
    eigenvalues: np.ndarray
    explained: np.ndarray


def _matrices(batch: pa.RecordBatch, length: int, at: int):
    """The batch's vectors as matrices of bounded size, each with its first row's number."""
    for first in range(0, batch.num_rows, _ROWS):
        column = batch.column(at).slice(first, _ROWS)
        yield first, column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _sums(vectors: DataFrame, length: int) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension."""

    def add(batches):
        n, total = 0, np.zeros(length, object)
        for batch in batches:
            for _, x in _matrices(batch, length, 0):
                n, total = n + len(x), total + x.sum(axis=0).astype(object)
        yield pa.RecordBatch.from_pydict({"i": range(-1, length), "total": [n, *total]}, pa.schema(
            [("i", pa.int32()), ("total", pa.decimal128(38, 0))]))

    rows = vectors.mapInArrow(add, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total")).collect()
    total = {i: int(value) for i, value in rows}
    return total.get(-1, 0), [total.get(i, 0) for i in range(length)]


def _scatter(vectors: DataFrame, means: np.ndarray) -> np.ndarray:
    """Sums of products of what differs from the whole means, for each pair of dimensions, exactly."""
    length = len(means)
    above = np.triu_indices(length)

    def multiply(batches):
        total = np.zeros(len(above[0]), object)
        for batch in batches:
            for _, x in _matrices(batch, length, 0):
                # Digits of 20 bits, the last with the sign: all products and sums are exact doubles.
                rest, digits = x - means, []
                while not digits or rest.any():
                    digit = rest if np.abs(rest).max(initial=0) < 1 << _DIGIT else rest & ((1 << _DIGIT) - 1)
                    digits.append(digit.astype(np.float64))
                    rest = (rest - digit) >> _DIGIT
                for i, a in enumerate(digits):
                    for j, b in enumerate(digits):
                        total += (a.T @ b)[above].astype(np.int64).astype(object) << (_DIGIT * (i + j))
        yield pa.RecordBatch.from_arrays(
            [pa.array(above[0], pa.int32()), pa.array(above[1], pa.int32()), pa.array(total, pa.decimal128(38, 0))],
            names=["i", "j", "total"])

    out = np.zeros((length, length), object)
    for i, j, value in vectors.mapInArrow(multiply, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = out[j, i] = int(value)
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns ``L`` with ``L @ L.T`` equal to the matrix, the largest remaining pivot first.

    Rows keep their places, so ``L`` is triangular in the order of its pivots. There are as many
    columns as the matrix has rank.
    """
    left = np.array(matrix, np.float64)
    least = len(left) * np.finfo(float).eps * left.diagonal().max(initial=0)
    columns = []
    while len(columns) < len(left):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        columns.append(column)
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0
    return np.array(columns).reshape(-1, len(left)).T


def orthogonal_columns(matrix: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The matrix turned by Jacobi rotations until its columns are orthogonal, longest first.

    A sweep meets every pair of columns once, in rounds of pairs that don't touch each other.
    """
    a = np.array(matrix, np.float64)
    n = a.shape[1]
    order = np.arange(n + n % 2)
    least = np.finfo(float).eps * np.sqrt(max(len(a), 1))
    for _ in range(sweeps if n > 1 else 0):
        turned = False
        for _ in range(len(order) - 1):
            p, q = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            real = (p < n) & (q < n)
            p, q = p[real], q[real]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            open_ = np.abs(xy) > least * np.sqrt(xx * yy)
            if open_.any():
                turned = True
                zeta = np.where(open_, (yy - xx) / np.where(open_, 2 * xy, 1), 0)
                tan = np.where(open_, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
                cos = 1 / np.hypot(1, tan)
                a[:, p], a[:, q] = cos * (x - tan * y), cos * (y + tan * x)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if not turned:
            break
    return a[:, np.argsort(-(a * a).sum(axis=0), kind="stable")]


def _usable(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The rows with a whole vector of the most frequent length, and that length."""
    whole = rows.filter(F.forall(vector_col, lambda x: x.isNotNull()))
    size = F.size(vector_col)
    lengths = whole.groupBy(size.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths.length if lengths else 0
    return whole.filter(size == length), length


def fit(rows: DataFrame, vector_col: str = "vector", components: int = 8) -> Whitening:
    """The means, and up to ``components`` components of greatest variance, of all vectors."""
    ship_package(rows.sparkSession)
    usable, length = _usable(rows, vector_col)
    vectors = usable.select(vector_col)
    n, sums = _sums(vectors, length)
    count = min(components, length)
    means = np.array([(2 * s + n) // (2 * n) if n else 0 for s in sums], np.int64)
    rests = [s - n * int(m) for s, m in zip(sums, means)]
    out = Whitening(n, means, np.array(rests, np.float64), np.zeros((length, count)), np.zeros(count), np.zeros(count))
    if n and length:
        # n * n times the covariance is a whole number; one division rounds it once.
        scatter = _scatter(vectors, means)
        exact = n * scatter - np.outer(np.array(rests, object), np.array(rests, object))
        covariance = np.array([[int(v) / (n * n) for v in row] for row in exact])
        turned = orthogonal_columns(pivoted_cholesky(covariance))[:, :count]
        values = (turned * turned).sum(axis=0)
        found = len(values)
        out.components[:, :found], out.eigenvalues[:found] = turned / np.sqrt(values), values
        out.explained[:found] = values / covariance.trace() if found else 0
    return out


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Per usable row its ``deviation`` and its ``whitened`` coordinates.

    ``deviation`` is the squared distance from the mean of ``n`` times the vector, exactly; null where
    it needs more than 64 bits.
    """
    ship_package(rows.sparkSession)
    n, length = model.n, len(model.means)
    has = model.eigenvalues > 0
    scale = np.divide(model.components, np.sqrt(model.eigenvalues), out=np.zeros_like(model.components), where=has)
    rests = [int(r) for r in model.rests]

    def project(batches):
        for batch in batches:
            deviations, coordinates = [], []
            for _, x in _matrices(batch, length, 1):
                c = x - model.means
                estimate = ((n * c.astype(np.float64) - model.rests) ** 2).sum(axis=1)
                exact = ((n * c - np.array(rests, np.int64)) ** 2).sum(axis=1).tolist()
                for i in np.flatnonzero(estimate > 1 << 62):
                    value = sum((n * v - r) ** 2 for v, r in zip(c[i].tolist(), rests))
                    exact[i] = value if value < 1 << 63 else None
                deviations += exact
                coordinates += [[v if h else None for v, h in zip(row, has)] for row in ((c - model.rests / n) @ scale).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviations, pa.int64()), pa.array(coordinates, pa.list_(pa.float64()))],
                names=[id_col, "deviation", "whitened"])

    kind = rows.schema[id_col].dataType.simpleString()
    return _usable(rows, vector_col)[0].select(id_col, vector_col).mapInArrow(
        project, f"`{id_col}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at most, in any entry."""
    found = int((model.eigenvalues > 0).sum())
    pairs = [(i, j) for i in range(found) for j in range(i, found)]
    if not pairs:
        return 0.0
    means = whitened.agg(*[F.avg(F.col("whitened")[i]) for i in range(found)]).first()
    centred = [F.col("whitened")[i] - mean for i, mean in enumerate(means)]
    covariance = whitened.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs))
