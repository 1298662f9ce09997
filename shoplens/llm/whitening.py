"""Whitening of embeddings: projection on the leading principal components at unit variance.

Eigenvalues are found one by one by slicing the spectrum. The signs of the pivots in the
LDLᵀ factors of the shifted covariance tell how many eigenvalues lie above the shift, so
halving an interval isolates the wanted one. Rayleigh quotient iteration then converges
to it, and two more counts, just beside the result, certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


COMPONENTS = 32
# Entries are compared as whole numbers: SCALE * entry, rounded down, plus OFFSET.
SCALE, OFFSET = 64, 1_000_000
# Larger entries count as this one, so that they fit into 64 bits.
LARGEST = float(1 << 40)
# Components with less than this part of the greatest variance are rounding noise.
_NOISE = 1e-12
_ROWS = 4096


def _whole(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors of a list column as whole numbers, one row each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    return np.floor(SCALE * np.clip(values, -LARGEST, LARGEST)).astype(np.int64) + OFFSET


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _sum_entries(dimensions: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(dimensions, np.int64), 0
        for batch in _blocks(batches):
            total, n = total + _whole(batch.column("embedding"), dimensions).sum(axis=0), n + batch.num_rows
        if n:
            columns = [pa.array(np.arange(dimensions)), pa.array(total), pa.array(np.full(dimensions, n))]
            yield pa.RecordBatch.from_arrays(columns, ["dimension", "total", "n"])

    return run


def _sum_products(sums: np.ndarray, n: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(sums), len(sums)))
        for batch in _blocks(batches):
            centred = (_whole(batch.column("embedding"), len(sums)) * n - sums) / n
            products += centred.T @ centred
        columns = [pa.array(np.arange(len(sums))), pa.array(list(products), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["dimension", "products"])

    return run


def _add_rows(rows: pa.Table) -> pa.Table:
    total = rows.column("products").combine_chunks().flatten().to_numpy().reshape(len(rows), -1).sum(axis=0)
    return pa.table({"dimension": rows.column("dimension")[:1], "products": pa.array([total], pa.list_(pa.float64()))})


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of a tridiagonal matrix with the inertia of ``matrix`` at every shift."""
    a, n = matrix.copy(), len(matrix)
    basis = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if not (size := np.linalg.norm(mirror)):
            continue
        mirror /= size
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots D of LDLᵀ = T - shift * I."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    above, pivot = 0, 1.0
    for i, entry in enumerate(diagonal.tolist()):
        pivot = entry - shift - (float(beside[i - 1]) ** 2 / pivot if i else 0.0)
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a symmetric matrix, falling, and their unit vectors in rows.

    Equal eigenvalues get orthogonal vectors. ``ArithmeticError`` if the counts don't confirm a number.
    """
    diagonal, beside, basis = tridiagonal(matrix)
    reach = np.abs(diagonal) + np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    bound = float(reach.max()) or 1.0
    error = 64 * np.finfo(float).eps * bound * len(matrix)
    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    random = np.random.default_rng(len(matrix))
    values, vectors = np.zeros(wanted), np.zeros((wanted, len(matrix)))
    for k in range(wanted):
        low, high = -bound - error, bound + error

        def halve(low: float, high: float) -> tuple[float, float]:
            middle = (low + high) / 2
            return (middle, high) if count_above(diagonal, beside, middle) > k else (low, middle)

        # Only eigenvalue k is left in the interval, or a group that is equal within rounding.
        while high - low > error and count_above(diagonal, beside, low) - count_above(diagonal, beside, high) > 1:
            low, high = halve(low, high)
        while True:
            value, vector = _iterate(t, (low + high) / 2, vectors[:k], random.normal(size=len(t)))
            # The count of eigenvalues above it is the eigenvalue's number.
            if count_above(diagonal, beside, value + error) <= k < count_above(diagonal, beside, value - error):
                break
            if high - low <= error:
                raise ArithmeticError(f"eigenvalue {k + 1} could not be confirmed")
            for _ in range(4):
                low, high = halve(low, high)
        values[k], vectors[k] = value, vector
    return values, vectors @ basis.T


def _iterate(t: np.ndarray, shift: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvalue closest to ``shift``, orthogonal to ``found``."""
    size = np.abs(t).max() or 1.0

    def cleaned(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
            v = v / np.linalg.norm(v)
        return v

    vector, best = cleaned(start), np.inf
    for step in range(50):
        try:
            vector = cleaned(np.linalg.solve(t - shift * np.eye(len(t)), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += np.finfo(float).eps * size
            continue
        quotient = float(vector @ t @ vector)
        left = np.linalg.norm(t @ vector - quotient * vector)
        if left <= 4 * np.finfo(float).eps * size or (left < 1e-12 * size and left >= best / 2):
            break
        best = left
        # The first solutions stay at the middle of the interval, to turn towards its eigenvalue.
        if step >= 2:
            shift = quotient
    return quotient, vector


def _project(sums: np.ndarray, n: int, weights: np.ndarray) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            apart = _whole(batch.column("embedding"), len(sums)) * n - sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * 0.999
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            whitened = apart / n @ weights.T
            row = np.repeat(np.arange(batch.num_rows), len(weights))
            component = np.tile(np.arange(1, len(weights) + 1, dtype=np.int32), batch.num_rows)
            columns = [batch.column("vec_id").take(row), pa.array(component), deviation.take(row), pa.array(whitened.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Leading principal components of every vector, each at unit variance.

    ``vectors`` needs vec_id and embedding (an array of numbers); other columns are ignored.
    Vectors that are null, empty or hold null or non-finite entries are left out, and so are
    those whose length isn't the most common one (of equally common ones, the greatest).
    Entries count in steps of 1/64, in which all sums are exact.

    Returns one row per vector and component: vec_id, component (from 1, by falling variance),
    n (vectors), deviation (n² times the squared distance from the mean; null beyond 64 bits),
    whitened, explained (the component's share of all variance) and identity_error (how far the
    covariance of the whitened columns is from the identity, at most). Components without variance are left out, so
    vectors that are all equal give no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(finite & (F.size("embedding") > 0))
    schema = "vec_id bigint, component int, deviation bigint, whitened double"
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    weights, explained, n, error = np.empty((0, 1)), [], 0, 0.0
    if sizes:
        dimensions = sizes["size"]
        rows = rows.where(F.size("embedding") == dimensions)
        entries = rows.select("embedding")
        sums = entries.mapInArrow(_sum_entries(dimensions), "dimension bigint, total bigint, n bigint")
        sums = sums.groupBy("dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow().sort_by("dimension")
        n, total = sums.column("n")[0].as_py(), sums.column("total").to_numpy()
        products = entries.mapInArrow(_sum_products(total, n), "dimension bigint, products array<double>")
        products = products.groupBy("dimension").applyInArrow(_add_rows, "dimension bigint, products array<double>")
        products = products.toArrow().sort_by("dimension").column("products").combine_chunks()
        covariance = products.flatten().to_numpy().reshape(dimensions, dimensions) / n
        covariance = (covariance + covariance.T) / 2
        values, axes = leading_eigenvectors(covariance, min(components, dimensions))
        real = values > _NOISE * max(values[0], 1e-300)
        weights = axes[real] / np.sqrt(values[real])[:, None]
        explained = (values[real] / np.trace(covariance)).tolist()
        error = float(np.abs(weights @ covariance @ weights.T - np.eye(len(weights))).max(initial=0.0))
    if not len(weights):
        return spark.createDataFrame([], schema).selectExpr(
            "vec_id", "component", "0L as n", "deviation", "whitened", "0d as explained", "0d as identity_error"
        )
    share = F.element_at(F.array(*[F.lit(e) for e in explained]), F.col("component"))
    return rows.mapInArrow(_project(total, n, weights), schema).select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(error).alias("identity_error"),
    )
