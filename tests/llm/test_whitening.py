"""Whitening against numpy's own eigenvectors. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id LONG, vector ARRAY<LONG>, n LONG, component STRING"


def test_whitened_rows(spark):
    draw = np.random.default_rng(3)
    rows = (draw.normal(size=(400, 6)) * [900, 500, 300, 40, 7, 0] + 10**6).astype(int)
    table = [(k, row.tolist()) for k, row in enumerate(rows)] + [(1000 + k, rows[0].tolist()) for k in range(50)]
    odd = [(1, None), (2, [None] * 6), (3, [1, 2]), (None, rows[5].tolist()), (7, rows[7].tolist())]
    frame = spark.createDataFrame([(*row, 1, "clash") for row in table + odd], SCHEMA)
    got = whiten(frame, 4).collect()
    assert len(got) == 4 * (len(table) + 2)
    distinct = np.unique(rows, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    for component in range(4):
        mine = {r.vec_id: r for r in got if r.component == component + 1 and r.vec_id is not None}
        wanted = (rows - sums / n) @ axes[:, component] / np.sqrt(values[component])
        there = np.array([mine[k].whitened for k in range(len(rows))])
        assert np.abs(there * np.sign(there @ wanted) - wanted).max() < 1e-9
        assert mine[3].deviation == ((n * rows[3] - sums) ** 2).sum() and mine[3].n == n
        assert mine[3].explained == pytest.approx(values[component] / np.trace(centred.T @ centred / n))
        assert mine[3].identity_error < 1e-9 and mine[1007].whitened == mine[0].whitened


def test_tables_without_variance(spark):
    frame = spark.createDataFrame([(1, [5, 5], 1, ""), (2, [5, 5], 1, "")], SCHEMA)
    assert whiten(frame).count() == whiten(frame.limit(0)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    frame = spark.createDataFrame([(1, [0, 0], 1, ""), (2, [2**40, 1], 1, "")], SCHEMA)
    assert [(r.component, r.deviation) for r in whiten(frame).collect()] == [(1, None)] * 2


@pytest.mark.parametrize("matrix", [
    np.eye(5), np.zeros((3, 3)), np.diag([1.0, 1, 1, 2, 0, 0]), np.ones((6, 6)), np.array([[2.0]]), np.zeros((0, 0)),
    np.diag([3, 3 - 1e-9, 3 - 1e-13, 1]), np.cov(np.random.default_rng(2).normal(size=(30, 200)))])
def test_eigenvectors_also_of_equal_values(matrix):
    values, axes = leading_eigenvectors(matrix, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12) and np.allclose(matrix @ axes, axes * values, atol=1e-11)
