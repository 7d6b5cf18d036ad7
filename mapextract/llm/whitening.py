"""Whitening of embeddings: uncorrelated components of unit variance, fitted on the distinct vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from mapextract.sources.storage import store_and_reread

#: Entries are limited to this many steps, so that sums over any corpus stay exact.
MOST_STEPS = float(2**46)


def in_steps(embeddings: DataFrame, steps: int = 64, offset: int = 1_000_000, id_col: str = "vec_id",
             vector_col: str = "embedding") -> DataFrame:
    """(id, x): vectors as whole numbers, floor(steps * entry) + offset, so that equal ones can be told exactly.

    Vectors that are null, or hold a null or an entry that is not finite, are left out, and so are
    those whose length is not the commonest one (the greater on a tie). Ids may be null or repeated.
    """
    vector = F.col(vector_col)
    finite = embeddings.where(vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    sizes = finite.groupBy(F.size(vector_col).alias("size")).agg(F.count("*").alias("n"))
    commonest = sizes.where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    scaled = lambda c: F.least(F.greatest(c.cast("double") * steps, F.lit(-MOST_STEPS)), F.lit(MOST_STEPS))
    x = F.transform(vector, lambda c: F.floor(scaled(c)).cast("long") + F.lit(offset).cast("long"))
    return finite.where(F.size(vector_col) == (commonest["size"] if commonest else 0)).select(F.col(id_col).alias("id"), x.alias("x"))


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to ``scatter``, triangular in the order of its pivots.

    Each step takes the direction with the most scatter left. It ends when only rounding is
    left, so L has as many columns as the scatter has dimensions.
    """
    left = scatter.diagonal().copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0.0)
    factor = np.zeros_like(scatter)
    for k in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0.0] = 0.0
        factor[:, k] = column
        left = np.maximum(left - column**2, 0.0)
        left[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until each is orthogonal to all others (one-sided Jacobi).

    A sweep meets every pair once, in rounds of disjoint pairs that are rotated together.
    """
    a = factor.copy()
    count = a.shape[1]
    seats = np.arange(count + count % 2)
    enough = len(a) * np.finfo(float).eps
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
            both = (p < count) & (q < count)
            p, q = p[both], q[both]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, cosine.max(initial=0.0))
            turn = cosine > enough
            slope = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            c = 1 / np.hypot(1.0, tangent)
            s = c * tangent
            a[:, p], a[:, q] = c * x - s * y, s * x + c * y
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= enough:
            break
    return a


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix, falling, and its unit eigenvectors as columns, with none for an eigenvalue of 0."""
    rotated = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((rotated**2).sum(0))
    order = np.argsort(-norms, kind="stable")
    units = rotated[:, order] / norms[order]
    signs = np.sign(np.take_along_axis(units, np.abs(units).argmax(0)[None], 0)) if units.size else 1.0
    return norms[order] ** 2, units * signs


@dataclass(frozen=True)
class Whitening:
    """What was fitted on the distinct vectors: their number, sums per dimension and components."""

    n: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: tuple[float, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean, which is split into a whole number and a rest to lose no digits."""
        whole = [s // self.n for s in self.sums]
        rest = [s % self.n / self.n for s in self.sums]
        return (x - np.array(whole)) - np.array(rest)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, x: np.ndarray) -> list[int]:
        """n * n times the squared distance from the mean: a whole number, found exactly."""
        near = x - np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        if len(rest) * float(np.abs(near).max(initial=0)) * max(float(np.abs(near).max(initial=0)), float(self.n)) >= 2**62:
            near, rest = near.astype(object), rest.astype(object)
        squares, crossed = (near * near).sum(1), (near * rest).sum(1)
        rests = sum(int(r) ** 2 for r in rest)
        return [self.n**2 * int(a) - 2 * self.n * int(b) + rests for a, b in zip(squares, crossed)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total_of_squares(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of y.T @ y over all prepared vectors; every task sends one matrix, row by row."""
    schema = pa.schema([("i", pa.int32()), ("row", pa.list_(pa.float64()))])

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                y = prepare(_matrix(batch.column("x")))
                total = total + y.T @ y
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], schema=schema)

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows.column("row").combine_chunks()).sum(0)
        return pa.table([rows.column("i").slice(0, 1), pa.array([total])], schema=schema)

    sums = vectors.select("x").mapInArrow(squares, "i int, row array<double>")
    return np.array([r["row"] for r in sums.groupBy("i").applyInArrow(add, "i int, row array<double>").orderBy("i").collect()])


def fit_whitening(vectors: DataFrame, most: int = 16) -> tuple[Whitening, float] | None:
    """Fit up to ``most`` components on the distinct vectors x, each counted once, and measure the fit.

    The driver gets a matrix as wide as a vector, whatever the number of rows. Returns the fit and the
    largest entry by which the whitened vectors' covariance differs from the identity; none if the vectors don't vary.
    """
    distinct = store_and_reread(vectors.select("x").distinct())
    per_dimension = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total")
    )
    found = per_dimension.orderBy("i").collect()
    if not found:
        return None
    n, sums = found[0]["n"], tuple(int(r["total"]) for r in found)
    scatter = _total_of_squares(distinct, Whitening(n, sums, np.ones(0), np.ones((len(sums), 0)), ()).centred)
    eigenvalues, components = principal_components(scatter)
    if not eigenvalues.size:
        return None
    explained = tuple(float(e) for e in eigenvalues[:most] / scatter.trace())
    fit = Whitening(n, sums, eigenvalues[:most] / n, components[:, :most], explained)
    error = np.abs(_total_of_squares(distinct, fit.whiten) / n - np.eye(len(explained))).max()
    return fit, float(error)


def apply_whitening(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """(id, deviation, whitened) of every row (id, x), repeats included.

    ``deviation`` is exact, and null where it has more than 38 digits.
    """
    id_type = vectors.schema["id"].dataType

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                deviations = [Decimal(d) if d < 10**38 else None for d in fit.deviations(x)]
                yield pa.record_batch(
                    [batch.column("id"), pa.array(deviations, pa.decimal128(38, 0)), pa.array(list(fit.whiten(x)))],
                    names=["id", "deviation", "whitened"],
                )

    schema = StructType().add("id", id_type).add("deviation", DecimalType(38, 0)).add("whitened", ArrayType(DoubleType()))
    return vectors.mapInArrow(apply, schema)
