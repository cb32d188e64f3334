"""Whitening of embeddings by components of their exact covariance.

The scatter matrix of whole-number vectors is a whole-number matrix, summed up
by Spark without any rounding.  Tasks work out its characteristic polynomial
modulo one prime each.  The exact polynomial gives the eigenvalues to any
precision, and a solver of as many digits turns them into eigenvectors, also
where eigenvalues lie close together.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.polynomials import characteristic_residues, from_residues, largest_roots, primes_below
from ludica.llm.storage import stored
from ludica.llm.vectors import matrix, of_one_length, usable, whole

#: Binary places of the eigenvalues of the scatter matrix, and decimal digits of the solver.
ROOT_BITS, DIGITS = 128, 120


@dataclass(frozen=True)
class Whitening:
    """Sums of the distinct vectors and the components of their covariance."""

    n: int
    sums: np.ndarray         # per dimension
    components: np.ndarray   # a unit vector per row
    eigenvalues: np.ndarray  # falling
    explained: list[float | None]
    identity_error: float | None


def _exact_products(x: np.ndarray) -> np.ndarray:
    """x transposed times x, in Python's whole numbers."""
    top = max(int(np.abs(x).max()), 1) if x.size else 1
    step = (1 << 53) // top ** 2  # so many rows sum up exactly as floats
    if not step:
        wide = x.astype(object)
        return wide.T @ wide
    total = np.zeros((x.shape[1],) * 2, object)
    for first in range(0, len(x), step):
        part = x[first:first + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _sum_of_products(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum over all rows of the products of (1, x) with itself; at its corner the number of rows."""

    def multiply(batches):
        total = np.zeros((length + 1,) * 2, object)
        for batch in batches:
            x = matrix(batch["x"], length)
            total += _exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
        upper = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays([*(pa.array(i, pa.int32()) for i in upper), pa.array(total[upper].tolist(), pa.decimal128(38, 0))],
                                         ["i", "j", "value"])

    parts = vectors.select("x").mapInArrow(multiply, "i int, j int, value decimal(38,0)")
    total = np.zeros((length + 1,) * 2, object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():  # one row per pair of dimensions
        total[i, j] = total[j, i] = int(value)
    return total


def characteristic_polynomial(spark, scatter: np.ndarray) -> list[int]:
    """Coefficients of det(x - scatter), constant first, for a scatter matrix of Python's whole numbers."""
    d = len(scatter)
    # No eigenvalue is negative, so the sum of all coefficients' sizes is at most (1 + their mean) ** d.
    bits = int(d * log2(1 + int(np.trace(scatter)) // d + 1)) + 3
    primes = primes_below(1 << 31, bits)

    def reduce(batches):
        for batch in batches:
            for place in batch["id"].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([place]), pa.array([characteristic_residues(scatter, primes[place])])], ["id", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "id long, residues array<long>").collect()
    return from_residues(np.array([row["residues"] for row in sorted(rows)]), primes)


def _solver(a: np.ndarray):
    """Solves a @ x = b for a square matrix of decimals; a vanishing pivot counts as tiny."""
    a, d, swaps = a.copy(), len(a), []
    tiny = max(abs(v) for v in a.flat).scaleb(5 - DIGITS) or Decimal(1)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        swaps.append(pivot)
        a[[k, pivot]] = a[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        b = b.copy()
        for k, pivot in enumerate(swaps):
            b[[k, pivot]] = b[[pivot, k]]
        for k in range(d):
            b[k + 1:] -= a[k + 1:, k] * b[k]
        for k in range(d - 1, -1, -1):
            b[k] = (b[k] - a[k, k + 1:] @ b[k + 1:]) / a[k, k] if k < d - 1 else b[k] / a[k, k]
        return b

    return solve


def eigenvectors(scatter: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit vector for each root (times 2**ROOT_BITS), by inverse iteration; they are orthogonal also for equal roots."""
    d, found = len(scatter), []
    with localcontext() as context:
        context.prec = DIGITS
        wide = np.array([[Decimal(v) for v in row] for row in scatter.tolist()], object).reshape(d, d)
        draw, solve, solved = np.random.default_rng(0), None, None
        for root in roots:
            if root != solved:
                shifted = wide.copy()
                shifted[np.diag_indices(d)] -= Decimal(root) / (1 << ROOT_BITS)
                solve, solved = _solver(shifted), root
            vector = np.array([Decimal(v) for v in draw.integers(-1000, 1000, d).tolist()], object) + Decimal(1) / 3
            for _ in range(4):
                vector = solve(vector)
                vector = vector / max(abs(v) for v in vector)
                for other in found:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, np.float64).reshape(len(roots), d)


def _whiten(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """n * x - S, exactly, and the whitened coordinates; NaN where a component has no variance."""
    fits = model.n * max(int(np.abs(x).max()), 1) < 1 << 61 if x.size else True
    off = x * model.n - model.sums.astype(np.int64) if fits else x.astype(object) * model.n - model.sums
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.where(model.eigenvalues > 0, 1 / np.sqrt(model.eigenvalues), np.nan)
    return off, (off.astype(np.float64) / max(model.n, 1)) @ model.components.T * scaled


def _identity_error(vectors: DataFrame, length: int, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    real = np.flatnonzero(model.eigenvalues > 0)
    if not len(real):
        return None

    def multiply(batches):
        total = np.zeros((len(real),) * 2)
        for batch in batches:
            white = _whiten(matrix(batch["x"], length), model)[1][:, real]
            total += white.T @ white  # the vectors were centred before
        rows, columns = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(total.ravel())], ["i", "j", "value"])

    sums = vectors.select("x").mapInArrow(multiply, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    return max(abs(row["value"] / model.n - (row["i"] == row["j"])) for row in sums)


def fit(vectors: DataFrame, length: int, components: int = 4) -> Whitening:
    """Components of the covariance of ``vectors``, a table of distinct whole-number vectors ``x`` of one length."""
    total = _sum_of_products(vectors, length)
    n, sums = int(total[0, 0]), total[0, 1:]
    if not n:
        return Whitening(0, sums, np.zeros((0, length)), np.zeros(0), [], None)
    scatter = total[1:, 1:] * n - np.outer(sums, sums)  # n**2 times the covariance
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components, ROOT_BITS)
    trace = int(np.trace(scatter)) << ROOT_BITS
    values = np.array([float(Fraction(root, n * n << ROOT_BITS)) for root in roots])
    explained = [float(Fraction(root, trace)) if trace else None for root in roots]
    model = Whitening(n, sums, eigenvectors(scatter, roots), values, explained, None)
    return Whitening(*(getattr(model, f) for f in ("n", "sums", "components", "eigenvalues", "explained")), _identity_error(vectors, length, model))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Coordinates of every vector on the main components of all distinct vectors, scaled to unit variance.

    Vectors are taken times ``scale``, rounded down.  One row per vector and component (fewer where vectors are shorter):
    the id, ``component`` from 1, ``n`` distinct vectors, ``deviation`` (squared distance of n * x from the sum of all,
    null beyond 64 bits), ``whitened``, the share of variance ``explained``, and ``identity_error``, the largest
    entry by which the covariance of whitened distinct vectors differs from the identity.

    Vectors that are null or have an entry that is null or not finite give no rows, nor do those that aren't of the
    most common length.  Repeated rows give repeated results.  ``whitened`` is null on a component without variance,
    and ``explained`` too where all vectors are equal.
    """
    valid = rows.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), whole(F.col(vector_col), scale).alias("x"))
    valid, length = of_one_length(valid)
    model = fit(stored(valid.select("x").distinct(), "distinct-vectors"), length, components)
    id_type, parts = valid.schema["id"].dataType.simpleString(), len(model.eigenvalues)

    def apply(batches):
        for batch in batches:
            off, white = _whiten(matrix(batch["x"], length), model)
            largest = int(np.abs(off).max()) if off.size else 0
            if largest ** 2 * length < 1 << 63:
                deviation = (off * off).sum(axis=1).tolist()
            else:
                deviation = [v if v < 1 << 63 else None for v in (off.astype(object) ** 2).sum(axis=1)]
            size = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(np.repeat(np.arange(size), parts))), pa.array(np.tile(np.arange(1, parts + 1), size), pa.int32()),
                 pa.array(np.full(size * parts, model.n)), pa.array(np.repeat(np.array(deviation, object), parts), pa.int64()),
                 pa.array(white.ravel(), from_pandas=True), pa.array(model.explained * size, pa.float64()),
                 pa.array([model.identity_error] * (size * parts), pa.float64())],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return valid.mapInArrow(apply, f"id {id_type}, component int, n long, deviation long, whitened double, explained double, "
                                   "identity_error double").withColumnRenamed("id", id_col)
