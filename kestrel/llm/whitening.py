"""Whitened vectors: principal components of unit variance, fitted on all distinct vectors.

Spark adds up the covariance: every task centres its vectors before it multiplies them, so a large
common offset costs no digits. The matrix has one row and column per dimension, however many
vectors there are, and its leading components are found on the driver: reflections make it
tridiagonal, counts of sign changes enclose each eigenvalue, and inverse iteration gives the
vectors. Means and components are then sent to all tasks, which project their own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project ``vectors (vec_id, vector)``, arrays of whole numbers, on their leading components.

    Returns for each row and component ``vec_id, component, n, deviation, whitened, explained,
    identity_error``. Components are numbered from 1 by falling variance. ``n`` is the number of
    distinct vectors, which all statistics are over, each counted once. ``whitened`` is the
    centred vector's length along the component in standard deviations. ``explained`` is the
    component's share of all variance. ``deviation`` is the squared distance of ``n`` times the
    vector from the sum of all vectors, exactly; null where it exceeds a 64-bit integer.
    ``identity_error`` tells how far the covariance of the whitened vectors is from the identity.

    Vectors that are null, hold a null or have another length than most take no part. Repeated
    rows and rows without ``vec_id`` are kept. Directions in which nothing varies give no component,
    so equal vectors, a single one or an empty table give no rows. Other columns are ignored.
    """
    sound = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(
        "vector is not null and not exists(vector, x -> x is null)")
    sizes = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 0
    sound = sound.where(F.size("vector") == size)
    fitted = stored(sound.select("vector").distinct(), "whitening")
    n, sums = fitted.count(), np.zeros(size, object)
    for place, total in fitted.select(F.posexplode("vector")).groupBy("pos").agg(
            F.sum(F.col("col").cast("decimal(38,0)"))).collect():
        sums[place] = int(total)

    covariance = _second_moments(fitted, size, _centred(n, sums)) / max(n, 1)
    values, axes = leading_eigenvectors(covariance, components)
    # What rounding alone makes of a direction without any variance.
    real = values > 1e-12 * max(np.trace(covariance), 0)
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    centred = _centred(n, sums)
    identity = _second_moments(fitted, len(values), lambda rows: centred(rows) @ scaled) / max(n, 1)
    error = float(np.abs(identity - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(covariance) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, k = _matrix(batch.column("vector"), size), len(values)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(rows)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * k, n)),
                pa.array([value for value in _deviations(rows, n, sums) for _ in range(k)], pa.int64()),
                pa.array((centred(rows) @ scaled).ravel()),
                pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(rows) * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return sound.mapInArrow(project, f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
                                     "explained double, identity_error double")


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _centred(n: int, sums: np.ndarray):
    """A function that takes the mean off rows of whole numbers without losing digits to it."""
    whole = np.array([int(total) // max(n, 1) for total in sums], np.int64)
    rest = np.array([int(total) % max(n, 1) / max(n, 1) for total in sums], float)
    return lambda rows: (rows - whole) - rest


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distances of ``n`` times each row from ``sums``."""
    # Small enough numbers are exact in 64 bits; others take the slow way.
    largest = max(int(np.abs(rows).max(initial=0)) * n, max(map(abs, sums), default=0))
    if 2 * largest < 2**63:
        away = rows * n - sums.astype(np.int64)
        if len(sums) * int(np.abs(away).max(initial=0)) ** 2 < 2**63:
            return (away ** 2).sum(axis=1).tolist()
    exact = ((rows.astype(object) * n - sums) ** 2).sum(axis=1)
    return [int(value) if value < 2**63 else None for value in exact]


def _second_moments(vectors: DataFrame, size: int, prepare) -> np.ndarray:
    """The sum over all vectors of each one's outer product with itself, after ``prepare``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            column = batch.column("vector")
            rows = prepare(_matrix(column, len(column[0]) if len(column) else 0)) if len(column) else np.zeros((0, size))
            total += rows.T @ rows
        first, second = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first), pa.array(second), pa.array(total[first, second])], ["i", "j", "product"])

    moments = np.zeros((size, size))
    entries = vectors.mapInArrow(multiply, "i long, j long, product double").groupBy("i", "j").agg(
        F.sum("product").alias("product")).toArrow()
    i, j = entries["i"].to_numpy(), entries["j"].to_numpy()
    moments[i, j] = moments[j, i] = entries["product"].to_numpy()
    return moments


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    size = len(matrix)
    k = min(k, size)
    if not k or not np.abs(matrix).max():
        return np.zeros(k), np.eye(size)[:, :k]
    scale = np.abs(matrix).max()
    diagonal, beside, turn = tridiagonal(matrix / scale)
    values = _largest_eigenvalues(diagonal, beside, k)
    vectors = turn @ _inverse_iteration(diagonal, beside, values)
    # The quotient of a good vector has twice its digits.
    values = np.einsum("ik,ij,jk->k", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reflect a symmetric matrix into tridiagonal form: its diagonal, the entries beside it, the rotation."""
    work, size = matrix.astype(float), len(matrix)
    turn = np.eye(size)
    for column in range(size - 2):
        mirror = work[column + 1:, column].copy()
        length = np.linalg.norm(mirror)
        mirror[0] += np.copysign(length, mirror[0])
        if not (norm := np.linalg.norm(mirror)):
            continue
        mirror /= norm
        work[column + 1:] -= 2 * np.outer(mirror, mirror @ work[column + 1:])
        work[:, column + 1:] -= 2 * np.outer(work[:, column + 1:] @ mirror, mirror)
        turn[:, column + 1:] -= 2 * np.outer(turn[:, column + 1:] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy(), turn


def _number_above(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each value of ``at``: the positive terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    term, count = diagonal[0] - at, np.zeros(len(at), int)
    count += term > 0
    for entry, side in zip(diagonal[1:], beside):
        term = np.where(np.abs(term) < tiny, -tiny, term)
        term = entry - at - side * side / term
        count += term > 0
    return count


def _largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """Halve an interval around each of the ``k`` largest eigenvalues until no number lies inside."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low, high = np.full(k, (diagonal - reach).min() - 1e-12), np.full(k, (diagonal + reach).max() + 1e-12)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = _number_above(diagonal, beside, middle) > np.arange(k)
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _inverse_iteration(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors of given falling eigenvalues; those of close values are kept at right angles."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size, norm = len(diagonal), np.abs(matrix).sum(axis=1).max()
    vectors, start, draw = np.zeros((size, len(values))), 0, np.random.default_rng(1)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            start = k
        # Equal values are moved apart a little, or the second solution would repeat the first.
        shifted = matrix - (value - (k - start) * 4 * np.finfo(float).eps * norm) * np.eye(size)
        shifted += np.finfo(float).eps * norm * np.eye(size)
        vector = draw.normal(size=size)
        for _ in range(5):
            try:
                vector = np.linalg.solve(shifted, vector)
            except np.linalg.LinAlgError:
                vector = np.linalg.solve(shifted + 8 * np.finfo(float).eps * norm * np.eye(size), vector)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= vectors[:, start:k] @ (vectors[:, start:k].T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    return vectors
