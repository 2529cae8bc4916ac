"""Whiten embeddings: project them on the leading directions of their covariance, each scaled to variance 1.

Entries are held as whole numbers of small steps.  Sums and products of whole numbers are exact, so the
fit is the same however Spark splits the rows.  Only sums for each dimension and for each pair of dimensions
reach the driver; their number does not grow with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .spectrum import leading_eigenpairs

STEPS, OFFSET = 64, 1_000_000
_LARGEST = float(1 << 40)


class Whitening(NamedTuple):
    """What the fit learns: rows, sums for each dimension, unit directions as columns, their variances, the variance of all dimensions."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def whole_steps(vector: str) -> Column:
    """Entries as long ``floor(64 * entry) + 1000000``; entries beyond 2**40 steps count as that."""
    def step(entry: Column) -> Column:
        return F.floor(F.greatest(F.least(entry.cast("double") * STEPS, F.lit(_LARGEST)), F.lit(-_LARGEST))) + F.lit(OFFSET)
    return F.transform(vector, step)


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all of them finite, with the vector as whole steps.

    All vectors must have one length.  If not, the length of most rows counts (of equally many, the larger) and
    rows of other lengths are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    good = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    lengths = good.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return good.where(F.size(vector) == (lengths["n"] if lengths else 0)).withColumn(vector, whole_steps(vector))


def _matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of a table of numbers, its size set by the dimensions, over all batches of vectors; none without rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums(_matrix(batch, 0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "numbers"])

    kind = "long" if sums is _column_sums else "double"
    parts = vectors.mapInArrow(run, f"row int, numbers array<{kind}>").select("row", F.posexplode("numbers").alias("at", "number"))
    found = parts.groupBy("row", "at").agg(F.sum("number").alias("number")).toPandas()
    if found.empty:
        return None
    total = np.zeros((found["row"].max() + 1, found["at"].max() + 1), dtype=np.int64 if kind == "long" else float)
    total[found["row"], found["at"]] = found["number"]
    return total


def _column_sums(x: np.ndarray) -> np.ndarray:
    return np.stack([x.sum(axis=0), np.full(x.shape[1], len(x))])


def learn_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on a DataFrame whose only column holds whole-step vectors; none if it has no rows.

    Directions without any variance are left out, so there may be fewer than ``components``.
    """
    found = _summed(vectors, _column_sums)
    if found is None:
        return None
    sums, rows = found[0], int(found[1, 0])
    # Centred on the nearest whole step, products stay exact; the rest of the mean is less than a step.
    centre = np.array([round(int(s) / rows) for s in sums], dtype=np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(float)
        return y.T @ y

    rest = np.array([(int(s) - rows * int(c)) / rows for s, c in zip(sums, centre)])
    covariance = _summed(vectors, products) / rows - np.outer(rest, rest)
    variances, directions = leading_eigenpairs(covariance, components)
    real = variances > 1e-12 * np.trace(covariance)
    return Whitening(rows, sums, directions[:, real], variances[real], float(np.trace(covariance)))


def _centred(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """Distance from the mean: whole steps first, so no digits are lost."""
    whole = fit.sums // fit.rows
    return (x - whole) - (fit.sums - whole * fit.rows) / fit.rows


def whiten(rows: DataFrame, fit: Whitening, vector: str = "embedding") -> DataFrame:
    """All columns but ``vector``, then ``deviation`` and ``whitened``, one number for each direction.

    ``deviation`` is the sum over the dimensions of ``(n * entry - sum) ** 2``, n being the rows of the fit; it is exact, and null if it doesn't fit in a long.
    """
    kept = [c for c in rows.columns if c != vector]
    scaled = fit.directions / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, len(kept))
            centred = _centred(x, fit)
            size = (centred ** 2).sum(axis=1) * float(fit.rows) ** 2
            if size.max() < 2.0 ** 62:
                deviation = ((fit.rows * x - fit.sums) ** 2).sum(axis=1).tolist()
            else:
                sums = fit.sums.tolist()
                exact = (sum((fit.rows * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist())
                deviation = [d if d < 1 << 63 else None for d in exact]
            whitened = pa.array(list(centred @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(deviation, pa.int64()), whitened],
                                             names=[*batch.schema.names[:-1], "deviation", "whitened"])

    passed = rows.select(*kept, vector)
    schema = StructType(passed.schema.fields[:-1] + StructType.fromDDL("deviation long, whitened array<double>").fields)
    return passed.mapInArrow(run, schema)


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    def products(x: np.ndarray) -> np.ndarray:
        y = _centred(x, fit) @ (fit.directions / np.sqrt(fit.variances))
        return y.T @ y

    if not len(fit.variances):
        return 0.0
    return float(np.abs(_summed(vectors, products) / fit.rows - np.eye(len(fit.variances))).max())
