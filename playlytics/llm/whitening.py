"""Whitening of vectors: their leading principal components, each scaled to unit variance.

Eigenvalues are found by spectrum slicing. An LDL' factorisation of the covariance minus a shift has as many
positive pivots as there are eigenvalues above the shift, so such counts close in on each leading eigenvalue.
Rayleigh quotient iteration then finds it with its vector. It is accepted only inside an interval that counts
have shown to hold one eigenvalue, which also proves its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole steps that one unit of a vector's entry is counted in.
STEPS = 64
# Larger entries could not be counted in 64-bit steps.
LARGEST = 2.0 ** 50
_PIVOT = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Positive eigenvalues of a symmetric matrix minus ``shift``: the positive pivots of its LDL' factorisation."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        flat = np.abs(np.diagonal(rest))
        one = int(flat.argmax())
        size = np.abs(rest)
        np.fill_diagonal(size, 0)
        a, b = np.unravel_index(size.argmax(), size.shape)
        if flat[one] >= _PIVOT * size[a, b]:
            if flat[one] == 0:
                break
            above += rest[one, one] > 0
            rows = [one]
        else:  # a pivot of two rows, whose determinant is negative
            above += 1
            rows = [a, b]
        others = np.delete(np.arange(len(rest)), rows)
        side = rest[np.ix_(others, rows)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(rows, rows)], side.T)
        rest = (rest + rest.T) / 2
    return int(above)


def _solve(matrix: np.ndarray, shift: float, right: np.ndarray, size: float) -> np.ndarray:
    """Solve with the shifted matrix; a singular one is moved by a rounding error."""
    for nudge in (0.0, size * 1e-16, size * 1e-15):
        try:
            found = np.linalg.solve(matrix - (shift + nudge) * np.eye(len(matrix)), right)
        except np.linalg.LinAlgError:
            continue
        if np.isfinite(found).all():
            return found
    return right


def _rayleigh(matrix: np.ndarray, low: float, high: float, size: float, start: np.ndarray) -> tuple[float, np.ndarray] | None:
    """The one eigenpair between ``low`` and ``high``, or nothing if the iteration leaves the interval."""
    vector, value = start, (low + high) / 2
    for _ in range(12):
        vector = _solve(matrix, value, vector, size)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        # An eigenvalue lies within the error of the quotient.
        if not low < value - error <= value + error < high:
            return None
        if error <= 1e-14 * size * len(matrix) ** 0.5:
            return value, vector
    return None


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues below 1e-12 of their sum are left out: nothing varies along those components. Eigenvalues that
    no count can tell apart share an orthonormal basis of their common space.
    """
    trace, dimensions = float(np.trace(covariance)), len(covariance)
    if trace <= 0:
        return np.zeros(0), np.zeros((dimensions, 0))
    random, found = np.random.default_rng(3), []
    floor, top = trace * 1e-12, trace * (1 + 1e-9)
    wanted = min(count, eigenvalues_above(covariance, floor))
    # Intervals with the number of eigenvalues above their lower and upper end.
    waiting = [(floor, top, eigenvalues_above(covariance, floor), 0)]
    while waiting:
        low, high, above_low, above_high = waiting.pop()
        inside = above_low - above_high
        if inside == 0 or above_high >= wanted:
            continue
        if inside == 1 and (pair := _rayleigh(covariance, low, high, trace, random.normal(size=dimensions))):
            found.append((pair[0], pair[1][:, None]))
            continue
        middle = (low + high) / 2
        if high - low <= 1e-14 * trace or not low < middle < high:
            space = random.normal(size=(dimensions, inside))
            for _ in range(4):
                space = np.linalg.qr(_solve(covariance, middle, space, trace))[0]
            found.append((middle, space))
            continue
        above = eigenvalues_above(covariance, middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    if not found:
        return np.zeros(0), np.zeros((dimensions, 0))
    found.sort(key=lambda pair: -pair[0])
    vectors = np.linalg.qr(np.hstack([space for _, space in found]))[0][:, :wanted]
    return np.einsum("ij,ij->j", vectors, covariance @ vectors), vectors


def _steps(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors in whole steps, a row each."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, dimensions)


def _products(vectors: DataFrame, rows_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum of all rows' outer products with themselves, added up on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = rows_of(batch.column("vector"))
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "products": list(total)})

    parts = vectors.select("vector").mapInArrow(run, "row long, products array<double>")
    summed = parts.groupBy("row").agg(Summarizer.sum(array_to_vector("products")).alias("products"))
    return np.array([row.products.toArray() for row in summed.orderBy("row").collect()])


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Whiten all vectors along their ``components`` leading principal components.

    Entries count in whole steps of 1/64, rounded down, so that means and deviations are exact. Returns per
    row and component, numbered from 1 by falling variance: the id, ``component``, ``n`` (vectors fitted),
    ``deviation`` (squared distance to the mean times ``n`` squared, null beyond 64 bits), ``whitened``,
    ``explained`` (share of all variance) and ``identity_error`` (how far the whitened values' measured
    covariance is from the identity, at most). The model is fitted to every vector that is returned.

    Vectors that are null or hold null, non-finite or huge entries (beyond 2**50) take no part, nor do those of
    another length than the commonest, the longer on a tie. Components without variance are left out, so fewer
    than two different vectors give no rows. Rows may repeat and ids may be null.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))).where("size(vector) > 0")
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = rows.schema[id_col].dataType.simpleString()
    dimensions, n = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    usable = usable.where(F.size("vector") == dimensions)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_steps(batch.column("vector"), dimensions).sum(0) for batch in batches), np.zeros(dimensions, np.int64))
        yield pa.RecordBatch.from_pydict({"place": np.arange(dimensions), "total": total})

    sums = usable.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.array([row.total for row in sums.orderBy("place").collect()], np.int64) if n else np.zeros(dimensions, np.int64)

    def deviations(column: pa.Array) -> np.ndarray:
        """Vectors minus the mean, times ``n``: whole numbers, so nothing is lost by centring."""
        return n * _steps(column, dimensions) - sums

    covariance = _products(usable, lambda column: deviations(column) / n) / n if n else np.zeros((dimensions, dimensions))
    variance, vectors = leading_components(covariance, components)
    sent = spark.sparkContext.broadcast(vectors / np.sqrt(variance))

    def whitened(column: pa.Array) -> np.ndarray:
        return deviations(column) / n @ sent.value

    error = 0.0
    if len(variance):
        # A column of ones adds the sums, for what is left of the mean.
        products = _products(usable, lambda column: np.pad(whitened(column), ((0, 0), (0, 1)), constant_values=1.0)) / n
        mean = products[-1, :-1]
        error = float(np.abs(products[:-1, :-1] - np.outer(mean, mean) - np.eye(len(variance))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = deviations(batch.column("vector"))
            fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(batch), n)), pa.array((apart ** 2).sum(1), mask=~fits),
                 pa.array(list(whitened(batch.column("vector"))), pa.list_(pa.float64()))], ["id", "n", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(share)) for share in variance / max(float(np.trace(covariance)), 1e-300)]).cast("array<double>")
    found = usable.mapInArrow(run, f"id {kind}, n long, deviation long, whitened array<double>")
    return found.select("id", "n", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error"))
