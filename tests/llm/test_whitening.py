"""Whitened coordinates against a dense eigendecomposition, on small made-up vectors that include odd ones."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, vector string"


def _rows(matrix) -> list[tuple]:
    return [(i, [float(c) for c in row], "clash", "clash") for i, row in enumerate(matrix)]


def _check(found, matrix, count):
    """``found`` has the coordinates of all rows of ``matrix`` on ``count`` directions that a dense solver finds as well."""
    x = np.floor(np.float32(matrix).astype(float) * 1024)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    rows = sorted(map(tuple, found), key=lambda r: r[:2])
    assert [r[:3] for r in rows] == [(i, c + 1, len(x)) for i in range(len(x)) for c in range(count)]
    coordinates, shares = (np.array([r[k] for r in rows]).reshape(len(x), count) for k in (4, 5))
    assert np.allclose(shares, values / (centred**2).sum() * len(x), rtol=1e-9)
    assert np.allclose(coordinates.T @ coordinates / len(x), np.eye(count), atol=1e-9)
    # Directions of equal spread may be turned among themselves, but all of them together project alike.
    scaled = coordinates * np.sqrt(values)
    for value in set(np.round(values, 3)):
        same = np.isclose(values, value, atol=1e-2)
        assert np.allclose(scaled[:, same] @ scaled[:, same].T, centred @ vectors[:, same] @ vectors[:, same].T @ centred.T, atol=1e-5)
    exact = [sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0))) for row in x]
    assert [int(r[3]) for r in rows[::count]] == exact and max(r[6] for r in rows) < 1e-9


@pytest.mark.parametrize("case", ["plain", "ties", "low rank", "large"])
def test_directions_equal_a_dense_solver(spark, case):
    rng = np.random.default_rng(3)
    matrix, count = rng.standard_normal((150, 12)) * np.linspace(1, 3, 12), 8
    if case == "ties":  # five directions of equal spread, which one sequence of steps cannot tell apart
        matrix = np.vstack([np.eye(9), -np.eye(9)]) * ([4] * 5 + [1, 2, 3, 3])
    if case == "low rank":
        matrix, count = np.round(matrix[:, :3]) @ np.round(rng.standard_normal((3, 12)) * 3), 3
    if case == "large":  # distances whose squares do not fit a long
        matrix = np.round(matrix * 2e4)
    _check(whitening.whiten(spark.createDataFrame(_rows(matrix), SCHEMA).repartition(4)).collect(), matrix, count)


def test_rows_without_a_whole_vector_take_no_part(spark):
    matrix = np.random.default_rng(4).standard_normal((40, 3))
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 1.0, 2.0], [1.0, 2.0]]
    rows = _rows(matrix) + [(100 + i, vector, None, None) for i, vector in enumerate(odd)]
    _check(whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect(), matrix, 3)


def test_vectors_without_any_spread_give_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame(_rows([[1, 2]] * 5), SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame(_rows([[1, 2]]), SCHEMA)).count() == 0


def test_few_steps_suffice_for_a_steep_spectrum():
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((500, 60)) * 0.1 ** np.arange(60)
    asked = []
    product = lambda h: (asked.append(1), matrix.T @ (matrix @ h))[1]
    values, directions = whitening.singular_directions(product, 60, (matrix**2).sum(), 4)
    _, expected, rows = np.linalg.svd(matrix)
    assert np.allclose(values, expected[:4]) and np.allclose(np.abs((directions * rows[:4].T).sum(0)), 1) and len(asked) < 30
