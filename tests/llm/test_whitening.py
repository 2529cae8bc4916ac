"""Spectrum slicing against a library solver, and whitening against the plain formula."""

import math

import numpy as np
import pytest

from screenscore.llm import whitening
from screenscore.llm.queries import whitened_embeddings
from screenscore.llm.spectrum import count_above, leading_eigenpairs, tridiagonal

_FEW = [[5.0] * 4 + [3.0] * 3 + [1.0] * 13, [0.0] * 20, [1.0] + [0.0] * 19, [1e9] + [1e-3] * 19, [1 + 1e-9 * i for i in range(20)]]


@pytest.mark.parametrize("values", [*_FEW, np.random.default_rng(2).uniform(0, 9, 64), [4.0], [2.0, 7.0]])
def test_leading_eigenpairs(values):
    size = len(values)
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    count = min(size, 12)
    found, vectors = leading_eigenpairs(matrix, 12)
    close = 1e-13 * max(np.abs(values)) + 1e-300
    assert np.abs(found - np.sort(values)[::-1][:count]).max() <= 10 * close
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() <= 10 * close


def test_counts_are_those_of_the_eigenvalues():
    matrix = np.cov(np.random.default_rng(4).standard_normal((9, 30)))
    shifts = np.linspace(-1, 4, 50)
    expected = [(np.linalg.eigvalsh(matrix) > s).sum() for s in shifts]
    assert count_above(*tridiagonal(matrix), shifts).tolist() == expected


def test_whitening_by_the_plain_formula(spark, tmp_path):
    # Made-up vectors, with nulls, entries that aren't finite, a repeated row, a repeated key and a vector of another length.
    good = np.random.default_rng(5).standard_normal((300, 5)) * [3, 1, 2, .5, .2]
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, [float(v) for v in x], 0.5) for i, x in enumerate(good)] + [(300, [float(v) for v in good[0]], 0.1), (None, [0.0] * 5, 0.1)]
    rows += [(i, x, 0.0) for i, x in enumerate(bad)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * np.concatenate([good, good[:1], np.zeros((1, 5))])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = ((x - sums / n) @ directions / np.sqrt(variances))[:, ::-1]
    assert len(found) == n * 5 and (found.n == n).all() and found.identity_error.max() < 1e-9
    table = found.pivot_table(index="vec_id", columns="component", values="whitened")
    assert np.abs(np.abs(table.to_numpy()) - np.abs(plain[:-1])).max() < 1e-9
    deviation = found[found.component == 1].set_index("vec_id").deviation
    assert deviation.dropna()[table.index].tolist() == ((n * x[:-1] - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component").explained.first(), variances[::-1] / variances.sum())


def test_whitening_without_rows_or_variance(spark, tmp_path):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    empty.write.parquet(f"{tmp_path}/a/embeddings.parquet")
    assert whitened_embeddings(spark, f"{tmp_path}/a").count() == 0
    spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], empty.schema).write.parquet(f"{tmp_path}/b/embeddings.parquet")
    assert whitened_embeddings(spark, f"{tmp_path}/b").count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    vectors = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<double>")
    usable = whitening.usable_vectors(vectors)
    fit = whitening.learn_whitening(usable.select("embedding"))
    found = {r.vec_id: r.deviation for r in whitening.whiten(usable, fit).collect()}
    assert found[1] is None and found[2] is None and found[3] is not None
