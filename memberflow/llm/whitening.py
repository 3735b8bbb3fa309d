"""Whitening of embeddings along their strongest principal components.

Spark sums the exact integer moments and then the covariance of the centred vectors; only the covariance, whose
size depends on the vectors' length alone, comes to the driver.  There, contour integration finds its largest
eigenvalues: solves at complex shifts around an interval filter a random block of vectors down to the
interval's eigenvectors, a Rayleigh-Ritz step separates them, and counts of eigenvalues above a shift, read off
the signs of a symmetric factorisation, place the interval and prove that none was missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.session import kept

SCALE, SHIFT = 1024, 100_000
NODES = 8  # quadrature points on the half circle
ENTRIES = 1 << 20  # vector entries that a task works on at a time
LOTS = 64  # partial sums per matrix row after the first round
FLAT = 1e-13  # an eigenvalue below this share of the largest is no variance but rounding


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its factorisation."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal, others = np.abs(rest.diagonal()), np.abs(rest)
        np.fill_diagonal(others, 0)
        i, (r, s) = int(diagonal.argmax()), np.unravel_index(others.argmax(), rest.shape)
        if diagonal[i] == others[r, s] == 0:
            break
        if diagonal[i] >= 0.64 * others[r, s]:
            pivot = [i]
            positive += int(rest[i, i] > 0)
        else:  # a block of two with one eigenvalue of either sign
            pivot = [int(r), int(s)]
            positive += 1
        left = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(left, pivot)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return positive


def _interval(matrix: np.ndarray, k: int) -> tuple[float, float, int]:
    """Bounds that hold the k largest eigenvalues, and how many they hold: more than k only if some nearly tie."""
    norm = float(np.abs(matrix).sum(0).max())
    low, high = 0.0, norm * 1.01
    while high - low > 0.01 * high:  # a close bound from above keeps the contour small
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) else (low, middle)
    low, bar, held = -norm, high, len(matrix)
    while held > k and bar - low > 1e-12 * norm:
        middle = (low + bar) / 2
        found = count_above(matrix, middle)
        low, bar, held = (middle, bar, found) if found >= k else (low, middle, held)
    return low, high, held


def largest_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit eigenvectors as columns, of a symmetric matrix."""
    size = len(matrix)
    norm = float(np.abs(matrix).sum(0).max()) if size else 0.0
    if norm == 0:
        return np.zeros(k), np.eye(size)[:, :k]
    low, high, held = _interval(matrix, k)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * math.pi * (points + 1))
    width = min(size, 2 * held)
    while True:
        block = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(60):
            found = sum(w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, block)).real
                        for turn, w in zip(turns, weights))
            basis = np.linalg.qr(found)[0]
            values, small = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ small
            inside = np.flatnonzero(values > low)[::-1]
            wrong = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max(initial=0)
            if len(inside) == held and wrong <= 1e-14 * norm:
                return values[inside[:k]], block[:, inside[:k]]
        if width == size:  # the block spans the whole space, so only rounding is left
            return values[::-1][:k], block[:, ::-1][:, :k]
        width = min(size, 2 * width)


def _vectors(column: pa.Array, dims: int) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of rows as matrices, each with the number of its first row."""
    step = max(1, ENTRIES // dims)
    for start in range(0, len(column), step):
        yield start, column.slice(start, step).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def _products(rows: DataFrame, dims: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors v of the outer product of ``prepare(v)`` with itself."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            for _, vectors in _vectors(batch.column(0), dims):
                ready = prepare(vectors)
                total += ready.T @ ready
        lot = TaskContext.get().partitionId() % LOTS
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array([lot] * dims, pa.int32()),
                                          pa.array([line.tobytes() for line in total], pa.binary())], ["line", "lot", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer()) for c in rows["sums"])
        return rows.slice(0, 1).select(["line", "lot"]).append_column("sums", pa.array([total.tobytes()], pa.binary()))

    schema = "line int, lot int, sums binary"
    parts = rows.mapInArrow(multiply, schema).groupBy("line", "lot").applyInArrow(add, schema).groupBy("line").applyInArrow(add, schema)
    lines = {r.line: np.frombuffer(r.sums) for r in parts.collect()}  # dims * dims numbers
    return np.array([lines[i] for i in range(dims)])


def _sums(rows: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Per length of vectors, how many there are and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                some = batch.column(0).filter(pa.array(lengths == dims))
                for _, vectors in _vectors(some, dims):
                    whole = _whole(vectors)
                    exact = np.abs(whole).max() < 2**62 // len(whole)
                    found = [len(whole), *(whole if exact else whole.astype(object)).sum(0).tolist()]
                    totals[dims] = [a + b for a, b in zip(totals.get(dims, [0] * (dims + 1)), found)]
        out = [(dims, i, Decimal(total)) for dims, values in totals.items() for i, total in enumerate(values)]
        yield pa.RecordBatch.from_pylist([dict(zip(("dims", "place", "total"), r)) for r in out], pa.schema(
            [("dims", pa.int32()), ("place", pa.int32()), ("total", pa.decimal128(38, 0))]))

    parts = rows.mapInArrow(add, "dims int, place int, total decimal(38,0)").groupBy("dims", "place").agg(F.sum("total").alias("total"))
    out: dict[int, list[int]] = {}
    for row in parts.orderBy("dims", "place").collect():  # one row per dimension
        out.setdefault(row.dims, []).append(int(row.total))
    return {dims: (values[0], values[1:]) for dims, values in out.items()}


def whiten(vectors: DataFrame, k: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector along the k strongest components of all: key, component (from 1), n, deviation, whitened, explained, identity_error.

    Entries become whole numbers, ``floor(1024 * c) + 100000``.  ``deviation`` is the exact squared distance of n times the
    vector from the sum of all n; ``whitened`` has variance 1 over all rows and is uncorrelated between components, and
    ``identity_error`` says how far the written values miss that.  Vectors that are null, empty or hold null or
    non-finite entries are left out.  Repeated rows count each.  A component without variance has no whitened value.
    Vectors of different lengths are whitened apart.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & (F.size(vector) > 0)).select(F.col(vector).alias("v"), F.col(key).alias("id"))
    out = None
    for dims, (n, sums) in _sums(rows.select("v")).items():
        found = _whitened(rows.where(F.size("v") == dims), dims, n, sums, min(k, dims))
        out = found if out is None else out.unionByName(found)
    if out is None:
        rest = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        out = vectors.sparkSession.createDataFrame([], T.StructType([rows.schema["id"], *T.StructType.fromDDL(rest).fields]))
    return out.withColumnRenamed("id", key)


def _whitened(rows: DataFrame, dims: int, n: int, sums: list[int], k: int) -> DataFrame:
    middle = np.array([(s + n // 2) // n for s in sums])  # the means in whole numbers, and what they miss
    missed = np.array([(s - n * int(m)) / n for s, m in zip(sums, middle)])
    centred = lambda vectors: (_whole(vectors) - middle).astype(np.float64) - missed
    covariance = _products(rows.select("v"), dims, centred) / n
    values, axes = largest_eigenpairs((covariance + covariance.T) / 2, k)
    varied = int((values > FLAT * values[0]).sum()) if values[0] > 0 else 0
    axes = axes[:, :varied] / np.sqrt(values[:varied])
    offsets = [s - n * SHIFT for s in sums]
    far = sum(o * o for o in offsets)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, vectors in _vectors(batch.column(0), dims):
                small = _whole(vectors) - SHIFT
                if n * int(np.abs(small).max()) + max(map(abs, offsets)) < math.isqrt(2**62 // dims):
                    deviation = ((n * small - np.array(offsets)) ** 2).sum(1).tolist()
                else:  # beyond 64 bits
                    small = small.astype(object)
                    deviation = n * n * (small * small).sum(1) - 2 * n * small.dot(np.array(offsets, object)) + far
                lines = pa.FixedSizeListArray.from_arrays(pa.array((centred(vectors) @ axes).ravel()), varied) if varied else pa.array([[]] * len(vectors))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(start, len(vectors)), pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)),
                                                  lines.cast(pa.list_(pa.float64()))], ["id", "deviation", "w"])

    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("deviation decimal(38,0), w array<double>").fields])
    done = kept(rows.mapInArrow(project, schema), "whitened")
    error = float(np.abs(_products(done.select("w"), varied, np.asarray) / n - np.eye(varied)).max()) if varied else None
    total = float(np.trace(covariance))
    explained = F.array(*[F.lit(float(v) / total if total else None).cast("double") for v in values])
    return done.select("id", "deviation", "w", F.posexplode(explained).alias("place", "explained")).select(
        "id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.get("w", "place").alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error"))
