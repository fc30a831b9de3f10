"""Whitening of vectors through shifted CholeskyQR.

The principal components of the centred vectors follow from their triangular
factor R alone.  Each pass sums the Gram matrix of the rows as they are
orthogonalised so far, one small matrix a task, takes its Cholesky factor on the
driver and multiplies it onto R; the rows themselves are never rewritten.  A
small shift keeps the first factor from failing on nearly dependent columns,
and the later passes mend what the shift distorted.  R's singular values and
right vectors are those of the centred rows, without ever squaring them.

Rows are centred twice before anything is multiplied: around a first mean, and
around what rounding left of it.  So a large common offset costs no precision.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.llm.vectors import matrix
from crosswalk.operators.graph import cut_lineage

COMPONENTS = 16
PASSES = 3
ROUNDING = np.finfo(np.float64).eps / 2


@dataclass(frozen=True)
class Whitening:
    """``project(x)`` gives (x - mean) on each component over its standard deviation."""

    n: int
    mean: np.ndarray
    rest: np.ndarray         # what is left of the mean after taking ``mean`` off
    components: np.ndarray   # one column each, by falling variance
    variances: np.ndarray
    explained: np.ndarray    # shares of the total variance
    identity_error: float    # how far the whitened rows' covariance is from the identity, at most

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) - self.rest) @ self.components / np.sqrt(self.variances)


def _summed(vectors: DataFrame, rows_to_matrix) -> np.ndarray:
    """The sum over all tasks of ``rows_to_matrix`` of their rows, as a flat array."""
    def partial(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = rows_to_matrix(matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([total])})
    parts = vectors.mapInArrow(partial, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    sums = parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    return sums["value"].to_numpy()


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of a ``vector`` column of equal lengths without gaps.

    Directions in which the vectors do not vary have no component, so there may
    be fewer than ``components``, and none for fewer than two vectors.
    """
    vectors = cut_lineage(vectors.select("vector"))  # read once a pass
    n = vectors.count()
    if n == 0:
        none = np.zeros(0)
        return Whitening(0, none, none, np.zeros((0, 0)), none, none, 0.0)
    mean = _summed(vectors, lambda x: x.sum(axis=0)) / n
    rest = _summed(vectors, lambda x: (x - mean).sum(axis=0)) / n
    width = len(mean)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = ((x - mean) - rest).T
        for factor in factors:
            q = np.linalg.solve(factor.T, q)
        return q @ q.T
    for turn in range(PASSES):
        found = _summed(vectors, gram).reshape(width, width)
        size = np.trace(found)
        if size == 0:
            break
        shift = 11 * (n * width + width * (width + 1)) * ROUNDING if turn == 0 else 2 * width * ROUNDING
        factors.append(np.linalg.cholesky(found + min(shift, 0.01) * size * np.eye(width)).T)
    _, spread, rows = np.linalg.svd(reduce(lambda so_far, factor: factor @ so_far, factors, np.eye(width)))
    live = np.flatnonzero(spread > spread[0] * width * 1e-13)[:components] if n > 1 and size > 0 else np.zeros(0, int)
    rows = rows * np.sign(rows[np.arange(width), np.abs(rows).argmax(axis=1)])[:, None]
    model = Whitening(n, mean, rest, rows[live].T, spread[live] ** 2 / n, (spread ** 2 / (spread ** 2).sum())[live], 0.0)
    if not len(live):
        return model

    def covariance(x: np.ndarray) -> np.ndarray:
        w = model.project(x)
        return w.T @ w
    off = _summed(vectors, covariance).reshape(len(live), len(live)) / n - np.eye(len(live))
    return Whitening(**{**model.__dict__, "identity_error": float(np.abs(off).max())})


def whiten(df: DataFrame, model: Whitening, vector: str = "vector", out: str = "whitened") -> DataFrame:
    """Add column ``out``: the whitened vector, one entry per component."""
    def project(column: pa.Array) -> pa.Array:
        return pa.array(list(model.project(matrix(column))), pa.list_(pa.float64()))
    return df.withColumn(out, F.arrow_udf(project, "array<double>")(F.col(vector)))
