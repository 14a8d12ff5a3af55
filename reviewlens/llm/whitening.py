"""Whitening of embeddings, with a covariance worked out from variances alone.

Entries are turned into whole numbers, so that sums over any number of vectors are exact.
A first pass gives each dimension's sum. A second one adds up squares of centred values, for
each dimension and for the sum of each two dimensions. As Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b),
differences of these variances are all the covariances (polarisation). Tasks send one number
for each pair of dimensions; the driver only holds the finished square matrix and its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Vectors that a task works on at a time.
STEP_ROWS = 4096
LONG = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """The centre and the scaled components of a table of whole-number vectors.

    The exact mean of dimension k is ``base[k] + rest[k] / n``.
    """

    n: int
    base: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.base) - self.rest / max(self.n, 1)) @ self.components

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Per vector x: the exact sum of ``(n * x - sum of all)**2``; None if a long can't hold it."""
        apart, rest = vectors - self.base, self.rest
        if self.n * (float(np.abs(apart).max(initial=0)) + 1) * np.sqrt(max(apart.shape[1], 1)) > 2e9:
            apart, rest = apart.astype(object), rest.astype(object)
        sums = ((self.n * apart - rest) ** 2).sum(axis=1).tolist()
        return [s if s <= LONG else None for s in sums]


def whole_vectors(table: DataFrame, vector: str, scale: int, shift: int) -> DataFrame:
    """Rows with a sound vector, as ``_x``: ``floor(scale * entry) + shift`` for each entry."""
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    table = table.where(F.col(vector).isNotNull() & sound)
    lengths = table.groupBy(F.size(vector).alias("size")).count()
    size = lengths.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    x = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * scale) + shift)
    return table.where(F.size(vector) == F.lit(size)).withColumn("_x", x)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches and their vectors as the rows of a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_ROWS):
            part = batch.slice(at, STEP_ROWS)
            flat = part.column(part.schema.get_field_index("_x")).flatten()
            yield part, flat.to_numpy().reshape(part.num_rows, -1)


def summed_over_tasks(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: pa.DataType) -> np.ndarray:
    """The sum of ``work(matrix)`` over all rows, as a flat array; each task sends one row for each place in it."""
    exact = pa.types.is_decimal(kind)

    def run(batches):
        total = None
        for _, matrix in matrices(batches):
            found = work(matrix).ravel()
            found = found.astype(object) if exact else found
            total = found if total is None else total + found
        if total is not None:
            values = [Decimal(int(v)) for v in total] if exact else total
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(values, kind)], ["place", "value"])

    sums = vectors.select("_x").mapInArrow(run, f"place int, value {'decimal(38,0)' if exact else 'double'}")
    rows = sums.groupBy("place").agg(F.sum("value").cast("decimal(38,0)" if exact else "double").alias("value")).orderBy("place").collect()
    return np.array([int(r.value) if exact else r.value for r in rows], object if exact else float)


def pair_squares(apart: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension plus itself or a later one, by rows of the upper triangle."""
    if float(np.abs(apart).max(initial=0)) ** 2 * 4 * len(apart) > LONG:
        apart = apart.astype(object)
    return np.concatenate([((apart[:, k:] + apart[:, k : k + 1]) ** 2).sum(axis=0) for k in range(apart.shape[1])])


def fit(vectors: DataFrame, most: int = 32) -> Whitening:
    """Fit on the vectors ``_x`` of ``whole_vectors``: up to ``most`` components by falling variance.

    Directions without variance can't be scaled to one and are no components.
    """
    whole = pa.decimal128(38, 0)
    sums = summed_over_tasks(vectors, lambda m: np.concatenate([[len(m)], m.astype(object).sum(axis=0)]), whole)
    if len(sums) < 2:
        return Whitening(int(sums[0]) if len(sums) else 0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    n, sums = int(sums[0]), sums[1:]
    base, rest = (sums // n).astype(np.int64), (sums % n).astype(np.int64)
    squares = summed_over_tasks(vectors, lambda m: pair_squares(m - base), whole)
    rows, columns = np.triu_indices(len(base))
    extra = rest.astype(object)
    spread = np.zeros((len(base),) * 2, object)  # n**2 times the variance of each sum of two dimensions
    spread[rows, columns] = n * squares - (extra[rows] + extra[columns]) ** 2
    own = np.diag(spread) // 4  # a dimension plus itself has four times its variance
    covariance = np.zeros(spread.shape)
    covariance[rows, columns] = [(int(both) - int(a) - int(b)) / (2 * n * n) for both, a, b in zip(spread[rows, columns], own[rows], own[columns])]
    covariance[columns, rows] = covariance[rows, columns]
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    count = min(most, int((values > values[0] * len(values) * np.finfo(float).eps).sum()))
    total = np.trace(covariance) or 1.0
    return Whitening(n, base, rest, directions[:, :count] / np.sqrt(values[:count]), values[:count] / total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured over all of them."""
    count = model.components.shape[1]
    if not count:
        return 0.0

    def products(matrix: np.ndarray) -> np.ndarray:
        white = model.apply(matrix)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = summed_over_tasks(vectors, products, pa.float64()) / model.n
    mean, square = sums[:count], sums[count:].reshape(count, count)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(count)).max())


def with_whitened(vectors: DataFrame, model: Whitening, keep: list[str]) -> DataFrame:
    """The columns ``keep``, ``deviation`` and ``whitened``, an array with an entry for each component."""
    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches):
        for part, matrix in matrices(batches):
            white = model.apply(matrix)
            offsets = np.arange(0, white.size + 1, max(white.shape[1], 1), np.int32) if white.size else np.zeros(len(white) + 1, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(white.ravel()))
            kept = [part.column(part.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(model.deviations(matrix), pa.int64()), lists], [*keep, "deviation", "whitened"])

    return vectors.select(*keep, "_x").mapInArrow(run, f"{schema}, deviation long, whitened array<double>")


def whiten(table: DataFrame, vector: str = "embedding", key: str = "vec_id", most: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of every sound vector, a row for each vector and component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit), ``deviation``
    (exact squared distance from the mean, times ``n**2``; null if a long can't hold it), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the result's
    covariance is from the identity at most).

    Left out are null vectors, those with null or non-finite entries, and those whose length isn't the most
    common one (the longer of two equally common ones). Repeated rows and keys all count and all stay. Ties
    between equal variances are ordered as the eigenvectors come. No rows come from an empty table or from
    vectors that are all equal. Other columns play no part.
    """
    vectors = whole_vectors(table, vector, scale, shift)
    model = fit(vectors, most)
    error = identity_error(vectors, model)
    rows = with_whitened(vectors, model, [key]).select(key, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return rows.select(
        key, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
