"""Quality scores of texts by regularised quadratic discriminant analysis.

A text becomes a short vector of transformed statistics: sizes, shares of character kinds, and how
much it repeats itself. Each class is a normal distribution over these vectors whose covariance is
shrunk towards its diagonal. A score is the probability of class 1 given the difference of the two
log densities, read off Mahalanobis distances with Cholesky factors computed once.

Class counts, means and covariances come from sums over all labelled rows, made where the rows lie.
Null and empty texts have the statistics of an empty text and get a score like any other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.llm import hashing
from shroud.session import ship_package

SHRINKAGE = 0.05
#: Added to every variance, so that constant statistics stay usable.
FLOOR = 1e-4
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]\\^~=+_@/"
_PUNCTUATION = b".,;:!?\"'()-"


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text."""
    size = len(text) + 1
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words, n_lines = len(words) + 1, len(lines) + 1
    share = lambda drop: math.sqrt((len(text) - len(text.translate(None, drop))) / size)
    pairs = len(set(zip(words, words[1:])))
    return [
        math.log(n_words),
        math.log(size / n_words),
        math.log(n_words / n_lines),
        share(_UPPER),
        share(_LETTERS),
        share(_DIGITS),
        share(_SYMBOLS),
        share(_PUNCTUATION),
        share(b"!?"),
        math.sqrt(1 - len(set(words)) / n_words),
        math.sqrt(max(0.0, 1 - (pairs + 2) / n_words)),
        math.sqrt(1 - (len(set(lines)) + 1) / n_lines),
    ]


@dataclass
class Discriminant:
    """Class priors, means, and the inverse Cholesky factors of the shrunk covariances."""

    log_priors: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    log_determinants: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                     shrinkage: float = SHRINKAGE) -> Discriminant:
        """From each class's count, sum of vectors and sum of their outer products."""
        if not counts.all():
            # One class only: both densities equal, so that the prior decides.
            known = int(counts.argmax())
            filled = counts[known]
            sums, products = np.repeat(sums[[known]], 2, 0), np.repeat(products[[known]], 2, 0)
            means = sums / max(filled, 1)
        else:
            filled, means = None, sums / counts[:, None]
        whiten, determinants = [], []
        for n, mean, product in zip(counts, means, products):
            covariance = product / max(filled if filled is not None else n, 1) - np.outer(mean, mean)
            diagonal = np.diag(np.maximum(np.diag(covariance), 0) + FLOOR)
            factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + FLOOR * np.eye(len(mean)))
            whiten.append(np.linalg.inv(factor))
            determinants.append(2 * np.log(np.diag(factor)).sum())
        return cls(np.log((counts + 1) / (counts.sum() + 2)), means, np.array(whiten), np.array(determinants))

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        density = [prior - 0.5 * (((vectors - mean) @ white.T) ** 2).sum(axis=1) - 0.5 * log_det
                   for prior, mean, white, log_det in
                   zip(self.log_priors, self.means, self.whiten, self.log_determinants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its statistics as the array ``vector``."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            vectors = [statistics(t) for t in hashing.utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.list_(pa.float64()))],
                                             names=[id_col, "vector"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, vector array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(labelled: DataFrame, label_col: str = "label", shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on all described rows whose label is 0 or 1; others are left out.

    Without any row of a class, every score is that of the other class.
    """
    size = len(statistics(b""))
    width = 1 + size + size * size

    def moments(batches):
        total = np.zeros((2, width))
        for batch in batches:
            labels, vectors = batch.column(1).to_numpy(zero_copy_only=False), _matrix(batch.column(0))
            for label in (0, 1):
                x = vectors[labels == label].reshape(-1, size)
                total[label] += np.concatenate(([len(x)], x.sum(axis=0), (x.T @ x).ravel()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], width)), pa.array(np.tile(np.arange(width), 2)), pa.array(total.ravel())],
            names=["label", "place", "total"])

    rows = (labelled.filter(F.col(label_col).isin(0, 1)).select("vector", F.col(label_col).cast("long"))
            .mapInArrow(moments, "label long, place long, total double")
            .groupBy("label", "place").sum("total").collect())
    total = np.zeros((2, width))
    for label, place, value in rows:
        total[label, place] = value
    return Discriminant.from_moments(total[:, 0], total[:, 1 : size + 1],
                                     total[:, size + 1 :].reshape(2, size, size), shrinkage)


def score(described: DataFrame, model: Discriminant, id_col: str = "doc_id") -> DataFrame:
    """Per described document: the probability that its quality label is 1."""
    ship_package(described.sparkSession)

    def run(batches):
        for batch in batches:
            scores = model.score(_matrix(batch.column(1))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    kind = described.schema[id_col].dataType.simpleString()
    return described.select(id_col, "vector").mapInArrow(run, f"`{id_col}` {kind}, score double")
