"""Whitening of embeddings by exact principal components.

Entries are rounded down to steps of 1/64, so the scatter matrix of the vectors is a matrix of whole
numbers that Spark sums up without any rounding. Its characteristic polynomial is exact as well;
its largest roots are the variances, and inverse iteration finds the direction for each. Only this
matrix, as large as the square of the dimension, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.spectrum import (
    coefficient_bound,
    combine,
    largest_roots,
    polynomial_modulo,
    primes_above,
    unit_eigenvectors,
)

STEPS_PER_UNIT = 64
#: Entries further out, in steps, are taken as this, so that all sums fit 38 digits.
FARTHEST = 1 << 46

#: Products are summed in doubles, which hold whole numbers exactly up to 2^53.
LIMB_BITS = 16
ROWS_AT_ONCE = 1 << 20


def is_complete(vector: Column) -> Column:
    """Whether a vector has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _in_steps(vectors: pa.Array) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.clip(np.floor(entries * STEPS_PER_UNIT), -FARTHEST, FARTHEST).astype(np.int64)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """Products of every two columns, summed over all rows, as Python integers."""
    limbs = []
    while rows.any():
        limb = (rows + (1 << LIMB_BITS - 1)) % (1 << LIMB_BITS) - (1 << LIMB_BITS - 1)
        rows = (rows - limb) >> LIMB_BITS
        limbs.append(limb.astype(np.float64))
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for i, left in enumerate(limbs):
        for j, right in enumerate(limbs):
            total += (left.T @ right).astype(np.int64).astype(object) * (1 << LIMB_BITS * (i + j))
    return total


@dataclass
class Whitening:
    """Components of the fitted vectors, one in each row, by falling variance.

    ``sums`` are the fitted vectors' sums in steps, ``variances`` are in squared steps, and
    ``explained`` are their shares of the variance of all dimensions. ``identity_error`` is the greatest
    difference between the covariance of the whitened vectors and the identity.
    """

    n_vectors: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _scatter(vectors: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, their sums, and n squared times their covariance."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = _in_steps(batch["vector"].slice(first, ROWS_AT_ONCE))
                total += _exact_products(np.column_stack([np.ones(len(rows), np.int64), rows]))
        cells = pa.array([Decimal(int(x)) for x in total.ravel()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), cells], ["cell", "total"])

    summed = vectors.mapInArrow(partial, "cell long, total decimal(38,0)").groupBy("cell")
    rows = summed.agg(F.sum("total").alias("total")).orderBy("cell").collect()
    total = np.array([int(row["total"]) for row in rows], object).reshape(size + 1, size + 1)
    n, sums = total[0, 0], total[0, 1:]
    return int(n), sums.tolist(), (n * total[1:, 1:] - np.outer(sums, sums)).tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), the constant first; tasks share the primes."""

    def worked_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for p in batch["prime"].to_pylist():
                remainders = np.array([[x % p for x in row] for row in matrix], np.int64)
                found.append(polynomial_modulo(remainders, p).tolist())
            yield pa.RecordBatch.from_pydict({"prime": batch["prime"], "coefficients": found})

    primes = spark.createDataFrame([(p,) for p in primes_above(2 * coefficient_bound(matrix))], "prime long")
    rows = primes.mapInArrow(worked_out, "prime long, coefficients array<long>").collect()
    return combine({row["prime"]: row["coefficients"] for row in rows})


def fit_whitening(frame: DataFrame, vector: str = "embedding", max_components: int = 32) -> Whitening | None:
    """Components of all complete vectors of a table, at most ``max_components``.

    Null vectors and those with null or non-finite entries are left out, and so are vectors whose length
    is not the most common one. Directions without any variance are no components, so equal vectors
    have none. Returns None if there is no vector at all.
    """
    complete = frame.select(F.col(vector).alias("vector")).filter(is_complete(F.col("vector")))
    size = F.size("vector")
    common = complete.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    n, sums, scatter = _scatter(complete.filter(size == common["size"]), common["size"])
    trace = sum(row[i] for i, row in enumerate(scatter))
    roots = []
    if trace:
        roots = list(largest_roots(characteristic_polynomial(frame.sparkSession, scatter), max_components, trace))
    if not roots:
        return Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0), 0.0)
    components = unit_eigenvectors(scatter, roots)
    scaled = components / np.sqrt(np.array(roots, np.longdouble))[:, None]
    covariance = scaled @ np.array(scatter, np.longdouble) @ scaled.T
    return Whitening(
        n,
        sums,
        components.astype(np.float64),
        np.array(roots) / float(n) ** 2,
        np.array([root / trace for root in roots]),
        float(np.abs(covariance - np.eye(len(roots))).max()),
    )


def whiten(vector: Column, model: Whitening) -> Column:
    """Struct of ``whitened``, the vector along each component in units of its deviation, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, in steps times the number of fitted
    vectors; it is null where it does not fit 64 bits. Vectors that a fit would leave out give null.
    """
    size, n = len(model.sums), model.n_vectors
    scaled = model.components / np.sqrt(model.variances)[:, None]
    mean = np.array([s / n for s in model.sums])

    @F.arrow_udf("struct<whitened array<double>, deviation long>")
    def project(vectors: pa.Array) -> pa.Array:
        known = np.flatnonzero(vectors.is_valid())
        rows = _in_steps(vectors.take(pa.array(known))) if len(known) else np.zeros((0, size), np.int64)
        farthest = n * int(np.abs(rows).max(initial=0)) + max(map(abs, model.sums), default=0)
        kind = np.int64 if size * farthest**2 < 1 << 63 else object
        apart = ((n * rows.astype(kind) - np.array(model.sums, kind)) ** 2).sum(1)
        found: list = [None] * len(vectors)
        for place, whitened, deviation in zip(known.tolist(), ((rows - mean) @ scaled.T).tolist(), apart.tolist()):
            found[place] = {"whitened": whitened, "deviation": deviation if deviation < 1 << 63 else None}
        return pa.array(found, pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())]))

    return project(F.when(is_complete(vector) & (F.size(vector) == size), vector))
