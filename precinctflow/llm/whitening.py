"""Embedding whitening: principal components found by contour integration, then scaled to unit variance.

Entries are read in fixed point, as floor(64 * entry), so the sums behind the
covariance are integers and do not depend on how Spark deals out the rows.
Vectors are centred on the rounded mean before they are multiplied; the exact
remainder is subtracted afterwards.

What reaches Spark's driver has the size of the covariance matrix, whatever the
number of vectors.  There, each interval of the spectrum is projected out by a
quadrature of shifted solves around it, a Rayleigh-Ritz step extracts its
components, and the inertia of the shifted matrix tells how many there must be.

Left out are vectors that are null, hold a null or non-finite entry or one of
half a million and more in size, or differ in length from most others.
Directions without spread have no component.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIXED_POINT = 64
#: Fixed-point entries of this size and beyond could overflow the sums of a batch.
TOO_LARGE = 1 << 25
MOST_COMPONENTS = 32
#: Components projected out together, further directions carried along, solves on half of a contour, and sweeps at most.
INTERVAL, SPARE, NODES, SWEEPS = 8, 8, 12, 40
WHITENED = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double"


@dataclass(frozen=True)
class Fit:
    """What the fitted vectors share: their number, the whole-number centre, and the sums of what remains."""

    n: int
    centre: np.ndarray
    rest: np.ndarray


@dataclass(frozen=True)
class Components:
    """Eigenvalues in falling order, unit eigenvectors as columns, and the trace of the covariance."""

    values: np.ndarray
    vectors: np.ndarray
    trace: float


def fixed_point(vectors: pa.Array, width: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, entries) of the usable vectors, for each length or for `width` alone."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    offsets = vectors.offsets.to_numpy()
    entries = np.floor(FIXED_POINT * vectors.values.to_numpy(zero_copy_only=False))
    unusable = np.append(0, np.cumsum(~(np.abs(entries) < TOO_LARGE)))
    sizes = np.diff(offsets)
    usable = (unusable[offsets[1:]] == unusable[offsets[:-1]]) & vectors.is_valid().to_numpy(zero_copy_only=False) & (sizes > 0)
    for size in [width] if width else np.unique(sizes[usable]).tolist():
        rows = np.flatnonzero(usable & (sizes == size))
        yield rows, entries[offsets[rows][:, None] + np.arange(size)].astype(np.int64)


def fit_centre(vectors: DataFrame) -> Fit | None:
    """Number and sums of the usable vectors (column `vector`) of the most frequent length; None without any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in fixed_point(batch["vector"]):
                size = x.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "size": np.full(size, size, np.int32), "at": np.arange(size, dtype=np.int32),
                    "n": np.full(size, len(rows)), "total": x.sum(axis=0),
                })

    sums = vectors.select("vector").mapInArrow(add, "size int, at int, n bigint, total bigint").groupBy("size", "at").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    found = sums.groupBy("size").agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "total")))["total"].alias("totals")
    ).orderBy(F.desc("n"), F.desc("size")).first()
    if found is None:
        return None
    n, totals = found["n"], [int(t) for t in found["totals"]]
    centre = [(2 * t + n) // (2 * n) for t in totals]
    return Fit(n, np.array(centre), np.array([t - n * c for t, c in zip(totals, centre, strict=True)]))


def summed_cells(vectors: DataFrame, cells_of: Callable[[pa.Array], np.ndarray], kind: str) -> dict[int, object]:
    """Sum an array of fixed size over all batches; cells that stay zero may be absent."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = cells_of(batch["vector"]).ravel()
            at = np.flatnonzero(cells)
            yield pa.RecordBatch.from_pydict({"cell": at.astype(np.int64), "part": cells[at]})

    parts = vectors.select("vector").mapInArrow(add, f"cell bigint, part {kind}")
    part = F.col("part").cast("decimal(38,0)") if kind == "bigint" else F.col("part")
    return dict(parts.groupBy("cell").agg(F.sum(part).alias("total")).collect())


def covariance(vectors: DataFrame, fit: Fit) -> np.ndarray:
    """The covariance matrix of the fixed-point vectors, each entry correct to the last bit."""
    size = len(fit.centre)

    def products(batch: pa.Array) -> np.ndarray:
        ((_, x),) = fixed_point(batch, size)
        y = x - fit.centre
        return np.triu(y.T @ y)

    sums = summed_cells(vectors, products, "bigint")
    rest = fit.rest.tolist()
    out = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            out[i, j] = out[j, i] = (fit.n * int(sums.get(i * size + j, 0)) - rest[i] * rest[j]) / fit.n**2
    return out


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = v @ v
        if length:
            a[k + 1 :] -= np.outer(2 / length * v, v @ a[k + 1 :])
            a[:, k + 1 :] -= np.outer(a[:, k + 1 :] @ v, 2 / length * v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


class Inertia:
    """Counts the eigenvalues above a shift: as many as the shifted matrix has positive pivots."""

    def __init__(self, matrix: np.ndarray) -> None:
        diagonal, squares = tridiagonal(matrix)
        self.steps = list(zip(diagonal.tolist(), [0.0, *squares.tolist()], strict=True))
        self.reach = float(np.abs(matrix).sum(axis=1).max())

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for diagonal, square in self.steps:
            pivot = diagonal - shift - square / pivot
            pivot = pivot or -np.finfo(float).tiny
            count += pivot > 0
        return count

    def locate(self, rank: int) -> float:
        """The eigenvalue of this rank, counted from 1 by falling size."""
        low, high = -self.reach, self.reach * (1 + 1e-12)
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= rank else (low, middle)
        return low


def project(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Eigenvectors of the `count` eigenvalues between two bounds.

    Each sweep integrates the resolvent, applied to a block of vectors, over a
    circle through both bounds, which damps all directions that belong to
    eigenvalues outside.
    """
    size = len(matrix)
    angles = np.pi * (np.arange(NODES) + 0.5) / NODES
    arms = (high - low) / 2 * np.exp(1j * angles)
    block = np.random.default_rng(size).standard_normal((size, min(size, count + SPARE)))
    enough = 64 * np.finfo(float).eps * np.linalg.norm(matrix)
    for _ in range(SWEEPS):
        shifts = (low + high) / 2 + arms
        inner = sum((arm * np.linalg.solve(z * np.eye(size) - matrix, block)).real for arm, z in zip(arms, shifts, strict=True))
        basis = np.linalg.qr(inner)[0]
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turns
        inside = (values > low) & (values < high)
        errors = np.linalg.norm(matrix @ block - block * values, axis=0)[inside]
        if inside.sum() == count and errors.max() <= enough:
            return block[:, inside]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but their vectors did not settle")


def principal_components(matrix: np.ndarray, most: int = MOST_COMPONENTS) -> Components:
    """The largest eigenvalues of a covariance matrix and their vectors; directions without spread are left out."""
    inertia = Inertia(matrix)
    size, none = len(matrix), 8 * len(matrix) * np.finfo(float).eps * inertia.reach
    wanted = min(most, inertia.above(none)) if inertia.reach else 0
    vectors = [np.zeros((size, 0))]
    done, above = 0, np.inf
    while done < wanted:
        # An interval ends at the widest gap among the next eigenvalues; equal ones stay together.
        ahead = [inertia.locate(rank) if rank <= size else -inertia.reach for rank in range(done + 1, done + INTERVAL + 2)]
        while ahead[0] - ahead[-1] <= none:
            ahead.append(inertia.locate(done + len(ahead) + 1) if done + len(ahead) < size else -inertia.reach)
        count = int(np.argmax(-np.diff(ahead))) + 1
        below, width = (ahead[count - 1] - ahead[count]) / 2, ahead[0] - ahead[count - 1]
        # The circle stays close to them: the wider it is, the less it damps what lies just outside.
        low, high = ahead[count - 1] - min(below, width + above), ahead[0] + min(above, width + below)
        vectors.append(project(matrix, low, high, count))
        done, above = done + count, below
    # One last step over all of them makes vectors of different intervals orthogonal to the last bit.
    basis = np.linalg.qr(np.hstack(vectors))[0]
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    return Components(values[::-1][:wanted], (basis @ turns)[:, ::-1][:, :wanted], float(np.trace(matrix)))


def whiten(vectors: DataFrame, most: int = MOST_COMPONENTS) -> tuple[DataFrame, float]:
    """Whiten `vectors` (vec_id, vector): one row per usable vector and component, and the identity error.

    `deviation` is the squared distance from the mean, times n squared, exact.
    The identity error is the largest difference between the covariance of what
    is returned and the identity, measured on all rows.
    """
    fit = fit_centre(vectors)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], WHITENED), 0.0
    found = principal_components(covariance(vectors, fit), most)
    size, count = len(fit.centre), len(found.values)
    turn = found.vectors / np.sqrt(found.values)

    def turned(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ((rows, x),) = fixed_point(batch, size)
        y = x - fit.centre
        return rows, y, (y - fit.rest / fit.n) @ turn

    def moments(batch: pa.Array) -> np.ndarray:
        _, _, white = turned(batch)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    sums = summed_cells(vectors, moments, "double")
    cells = np.array([sums.get(i, 0.0) for i in range((count + 1) * count)]).reshape(count + 1, count) / fit.n
    error = float(np.abs(cells[:-1] - np.outer(cells[-1], cells[-1]) - np.eye(count)).max(initial=0.0))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = sum(t * t for t in fit.rest.tolist())
        for batch in batches:
            rows, y, white = turned(batch["vector"])
            squares, cross = (y * y).sum(axis=1).tolist(), (y @ fit.rest).tolist()
            deviation = [fit.n * (fit.n * s - 2 * c) + offset for s, c in zip(squares, cross, strict=True)]
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(rows)).take(each),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(len(each), fit.n)),
                "deviation": pc.cast(pa.array([str(d) for d in deviation], pa.string()), pa.decimal128(38, 0)).take(each),
                "whitened": pa.array(white.ravel()),
                "explained": pa.array(np.tile(found.values / found.trace, len(rows))),
            })

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(write, WHITENED), error


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding in whitened coordinates: one row per vector and component.

    A deviation that no longer fits 64 bits, at many millions of vectors, is null.
    """
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    rows, error = whiten(vectors)
    return rows.withColumn("deviation", F.col("deviation").try_cast("bigint")).withColumn("identity_error", F.lit(error))
