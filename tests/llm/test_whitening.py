"""The bidiagonal solver and whitening against numpy. All matrices and vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from cohortmap.llm import queries
from cohortmap.llm.bidiagonal import principal_directions
from cohortmap.llm.whitening import identity_error, learn_whitening, whiten

DICE = np.random.default_rng(5)


def turned(values) -> np.ndarray:
    """A matrix with these singular values."""
    left, right = (np.linalg.qr(DICE.standard_normal((len(values),) * 2))[0] for _ in range(2))
    return left * np.array(values, float) @ right


MATRICES = {
    "random": DICE.standard_normal((40, 40)), "graded": DICE.standard_normal((40, 40)) * 10.0 ** -np.arange(40),
    "equal values": turned([5, 5, 5, 3, *[1] * 30]), "nearly equal values": turned([5, 5 - 1e-9, 5 - 1e-6, 3, *[1] * 30]),
    "identity": np.eye(20), "low rank": DICE.standard_normal((30, 4)) @ DICE.standard_normal((4, 30)),
    "zero": np.zeros((6, 6)), "one number": np.array([[3.0]]), "tiny": DICE.standard_normal((20, 20)) * 1e-120,
}


@pytest.mark.parametrize("name", MATRICES)
def test_directions_equal_numpy(name):
    matrix = MATRICES[name]
    count = min(4, len(matrix))
    values, vectors = principal_directions(matrix, count)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, want, rtol=1e-11, atol=want[0] * 1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-8
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values[:count]).max() <= 1e-13 * max(want[0], 1e-300)


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    points = DICE.standard_normal((3000, 12)) @ DICE.standard_normal((12, 12)) + 100
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>").repartition(40)
    model = learn_whitening(vectors)
    values = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert np.allclose(model.variances, values[:4], rtol=1e-11) and np.isclose(model.total, values.sum())
    found = np.array([r["whitened"] for r in whiten(vectors, model).collect()])
    assert np.abs(np.cov(found.T, bias=True) - np.eye(4)).max() < 1e-10 and identity_error(vectors, model) < 1e-10


def test_odd_vectors(spark, tmp_path):
    rows = [(1, [1.0, 2.0, 0.5]), (2, [0.1, -2.0, 0.25]), (2, [0.1, -2.0, 0.25]), (3, None), (4, [1.0, None, 1.0]), (5, [1.0, float("nan"), 1.0]),
            (6, [float("-inf"), 1.0, 1.0]), (7, [0.0, 0.0, 0.0]), (8, []), (9, [1.0])]
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, at int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    # Three different vectors span two directions.
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2), (7, 1), (7, 2)]
    x = np.floor(256 * np.array([[1, 2, 0.5], [np.float32(0.1), -2, 0.25], [0, 0, 0]])).astype(int)
    assert {r["vec_id"]: r["deviation"] for r in found} == dict(zip((1, 2, 7), ((3 * x - x.sum(0)) ** 2).sum(1)))
    assert abs(sum(r["explained"] for r in found if r["vec_id"] == 1) - 1) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_vectors(spark, str(tmp_path)).count() == 0
