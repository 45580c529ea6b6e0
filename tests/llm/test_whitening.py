"""Whitening against numpy's eigenvectors and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from razao.llm.whitening import (characteristic_polynomial, components, largest_roots, roots_above,
                                 whitened_embeddings)

SCHEMA = "vec_id bigint, embedding array<float>, n string, packed string, component string"


def check(spark, vectors: list, count: int = 4) -> list:
    """Compare all result rows with a plain computation."""
    rows = [(i, vector, "clash", "clash", "clash") for i, vector in enumerate(vectors)]
    found = whitened_embeddings(spark.createDataFrame(rows, SCHEMA), count=count).collect()
    sound = {i: v for i, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v)}
    whole = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in sound.items()}
    fit = np.array(sorted(set(map(tuple, whole.values()))), float)
    covariance = np.atleast_2d(np.cov(fit.T, bias=True))
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(count, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == kept * len(whole)
    sums = [sum(int(x) for x in column) for column in fit.T]
    for row in found:
        x, k = whole[row.vec_id], row.component - 1
        assert row.n == len(fit)
        assert row.deviation == sum((len(fit) * c - s) ** 2 for c, s in zip(x, sums))
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
        gaps = np.abs(values[k] - np.delete(values, k))
        if gaps.min(initial=np.inf) > 1e-6 * values[0]:
            expected = (np.array(x) - fit.mean(axis=0)) @ axes[:, k] / math.sqrt(values[k])
            assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-6)
    return found


def test_matches_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(3, 0.1, 12) + 5).tolist()
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    check(spark, vectors + vectors[:40] + [vectors[0]] * 50 + odd)


def test_fewer_directions_than_components(spark):
    check(spark, [[float(i), 2.0 * i, 0.0] for i in range(9)])
    check(spark, [[0.0], [1.0]])


def test_equal_variances_and_large_entries(spark):
    found = check(spark, [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [1.0, 1.0, 1.0]])
    assert found[0].identity_error < 1e-12
    check(spark, [[3e6, 1.0], [-2e6, 5e5], [7.0, -1e5], [1.0, 2.0]])


def test_nothing_to_whiten(spark):
    for vectors in ([], [None, []], [[1.0, 2.0]] * 3):
        rows = [(None, vector, "", "", "") for vector in vectors]
        assert whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_polynomial_and_roots_are_exact(spark):
    diagonal = np.diag(np.array([7, 7, 3, 0, 1 << 50], object))
    polynomial = characteristic_polynomial(spark, diagonal)
    expected = [1]
    for root in (7, 7, 3, 0, 1 << 50):
        expected = [a - root * b for a, b in zip([0, *expected], [*expected, 0])]
    assert polynomial == expected
    assert [roots_above(polynomial, value) for value in (0, 2, 3, 6, 7, 1 << 50)] == [4, 4, 3, 3, 1, 0]
    roots = largest_roots(polynomial, 9)
    assert [round(root / 2 ** 64) for root in roots] == [1 << 50, 7, 7, 3]
    axes = components(diagonal, roots)
    assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-15)
    assert np.allclose(np.abs(axes[[4, 2]][:, [0, 3]]), np.eye(2), atol=1e-15)
