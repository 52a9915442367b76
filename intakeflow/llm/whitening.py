"""Whitening of embeddings by a singular value decomposition of their centred matrix.

The covariance is never formed, which would square the matrix's condition.
Blocks of centred rows are reduced to triangles by QR, and these in turn, up
to one triangle as wide as the vectors.  Householder reflections make it
bidiagonal, qd steps with shifts find its singular values to high relative
accuracy, and a twisted factorisation at each of these gives its direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.storage import store

FAN_IN = 8  # triangles reduced to one in a task
EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and upper diagonal of B = U' A V for a square matrix A, and V."""
    a = matrix.copy()
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n - 1):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One differential qd step with a shift; a negative smallest pivot says that the shift was too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    least = d
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if not new_q[i] > 0:
            return q, e, -1.0
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return new_q, new_e, least


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first.

    Steps without a shift are always safe; shifts below the smallest value
    left speed them up and are halved, then dropped, where they prove too
    large.
    """
    found, parts = [], [(diagonal**2, upper**2, 0.0)]
    while parts:
        q, e, total = parts.pop()
        while len(q):
            cut = np.flatnonzero(e <= EPS**2 * (total + q[:-1]))
            if len(cut):
                last = int(cut[-1])
                parts.append((q[: last + 1], e[:last], total))
                q, e = q[last + 1 :], e[last + 1 :]
                continue
            if len(q) == 1:
                found.append(total + max(q[0], 0.0))
                break
            # The smallest eigenvalue of the last two rows is near the smallest of all, and a bit less is a good shift.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            guess = max(0.0, (a + b) / 2 - np.sqrt(((a - b) / 2) ** 2 + c))
            for shift in (guess * (1 - 4 * EPS), guess / 2, guess / 8, 0.0):
                new_q, new_e, least = _qd_step(q, e, shift)
                if least >= 0:
                    break
            q, e, total = new_q, new_e, total + shift
    return np.sort(np.array(found))[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of B'B for the eigenvalue ``value``, B being bidiagonal.

    B'B - value is factorised from the top and from the bottom; where the two
    meet with the smallest pivot, the vector is largest and is solved outwards.
    """
    n = len(diagonal)
    main = diagonal**2 + np.r_[0.0, upper**2] - value
    side = diagonal[:-1] * upper
    tiny = EPS * max(np.abs(diagonal).max() ** 2, np.finfo(float).tiny / EPS)
    down, up = main.copy(), main.copy()
    for i in range(1, n):
        down[i] -= side[i - 1] ** 2 / (down[i - 1] or tiny)
        up[n - 1 - i] -= side[n - 1 - i] ** 2 / (up[n - i] or tiny)
    twist = int(np.argmin(np.abs(down + up - main)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -side[i] * z[i + 1] / (down[i] or tiny)
    for i in range(twist + 1, n):
        z[i] = -side[i - 1] * z[i - 1] / (up[i] or tiny)
    return z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The squared singular values of a square matrix, and the right singular vectors of the ``count`` largest, as columns.

    Values with no variance behind them but rounding have no vector.  Vectors
    of values that lie close together are made orthogonal to each other, which
    the factorisations alone leave open.
    """
    scale = float(np.abs(triangle).max(initial=0.0))
    if not scale:
        return np.zeros(len(triangle)), np.zeros((len(triangle), 0))
    diagonal, upper, right = bidiagonalise(triangle / scale)
    values = squared_singular_values(diagonal, upper)
    kept = int((values[:count] > values[0] * (len(values) * EPS) ** 2).sum())
    found = np.zeros((len(values), 0))
    for value in values[:kept]:
        vector = right @ twisted_vector(diagonal, upper, value)
        if np.linalg.norm(found.T @ vector) > 0.5:  # the same direction again: the value is repeated
            vector = np.random.default_rng(found.shape[1]).standard_normal(len(values))
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        found = np.column_stack([found, vector])
    return values * scale**2, found


@dataclass(frozen=True)
class Whitening:
    """What centres, turns and scales vectors so that their components are uncorrelated with variance 1.

    ``sums`` are those of the ``n`` vectors it was learned from, ``variances``
    are of all directions, largest first, and ``directions`` holds those to
    project on, as columns.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Differences from the mean; whole numbers are subtracted before they are divided, so that no digit is lost."""
        return (matrix * self.n - self.sums) / self.n


def _matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))), values.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _square(matrix: np.ndarray) -> np.ndarray:
    """The triangle R with R'R = A'A for a matrix A, as many rows high as A is wide."""
    triangle = np.linalg.qr(matrix, mode="r")
    return np.pad(triangle, ((0, matrix.shape[1] - len(triangle)), (0, 0)))


def _sums(vectors: DataFrame, kind: str) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum, added up by position."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)], "sums": [_matrix(batch.column(0)).sum(axis=0)]})

    parts = vectors.mapInArrow(partial, f"n long, sums {kind}").select("n", F.posexplode_outer("sums").alias("place", "part"))
    totals = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("part").alias("total")).orderBy("place").collect()
    # Every vector reaches the first place, unless it is empty and counts under no place.
    n = sum(row.n for row in totals if not row.place)
    return n, np.array([row.total for row in totals if row.place is not None])


def _triangle(vectors: DataFrame, centring: Whitening) -> np.ndarray:
    """The triangle R of the QR factorisation of all centred vectors, reduced in a tree of tasks."""
    width = len(centring.sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        triangle = np.zeros((0, width))
        for batch in batches:
            triangle = _square(np.vstack([triangle, centring.centred(_matrix(batch.column(0), width))]))
        if len(triangle):
            yield pa.RecordBatch.from_pydict({"number": [TaskContext.get().partitionId()], "triangle": [triangle.tobytes()]})

    def reduce_triangles(parts: pa.Table) -> pa.Table:
        stacked = np.vstack([np.frombuffer(part.as_py()).reshape(width, width) for part in parts.column("triangle")])
        return pa.table({"number": [parts.column("number")[0].as_py() // FAN_IN], "triangle": [_square(stacked).tobytes()]})

    schema = "number long, triangle binary"
    triangles = store(vectors.mapInArrow(reduce_rows, schema), "triangles")
    while triangles.count() > 1:
        triangles = store(triangles.groupBy(F.floor(F.col("number") / FAN_IN)).applyInArrow(reduce_triangles, schema), "triangles")
    return np.frombuffer(triangles.first()["triangle"]).reshape(width, width)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Learn from all vectors of a column how to whiten them to at most ``components`` components.

    The column is an array of long or double.  Vectors that are null or hold a
    null or non-finite entry take no part; shorter vectors count as filled up
    with zeros.  Directions without any variance are left out, so that a table
    of equal vectors, or of none, has no component.
    """
    vectors = vectors.where(usable(column)).select(column)
    n, sums = _sums(vectors, vectors.schema[column].dataType.simpleString())
    if not len(sums):
        return Whitening(n, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    squares, directions = principal_directions(_triangle(vectors, Whitening(n, sums, sums, sums)), components)
    return Whitening(n, sums, squares / n, directions)


def usable(column: str) -> Column:
    """Whether a vector is there with all its entries finite."""
    return F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def whitened(column: str, model: Whitening) -> Column:
    """The whitened components of a usable vector, in the order of falling variance."""
    scaled = model.directions / np.sqrt(model.variances[: model.directions.shape[1]])

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        found = model.centred(_matrix(vectors, len(model.sums))) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(found) + 1) * found.shape[1], found.ravel())

    return project(F.col(column))


def identity_error(rows: DataFrame, column: str, components: int) -> float | None:
    """How far the covariance of whitened vectors is from the identity: its largest difference in any entry."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = rows.agg(F.lit(0).alias("none"), *[F.covar_pop(F.col(column)[i], F.col(column)[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    errors = [abs(found[f"c{i}_{j}"] - (i == j)) for i, j in pairs if found[f"c{i}_{j}"] is not None]
    return max(errors, default=None)
