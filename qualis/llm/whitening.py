"""Whitening of embedding vectors: their strongest independent directions, each
scaled to variance 1.

Entries are turned into whole steps of a fixed size, so that sums of vectors
and of products are exact however the rows are spread over tasks. Only these
sums, whose number depends on the dimensions alone, reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.llm.eigen import largest

STEPS, COMPONENTS = 256, 4
#: Vectors that are multiplied at once.
BLOCK = 4096


def whole_steps(vector: Column | str, steps: int = STEPS) -> Column:
    """Entries as whole numbers of steps, rounded down (``array<bigint>``).
    NULL if the vector is NULL or has a NULL, NaN or infinite entry."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all columns, as Python integers."""
    most = float(np.abs(x.astype(float)).max(initial=0))
    if most * most * len(x) < 2**53:  # every sum is a whole number that doubles hold exactly
        y = x.astype(float)
        return (y.T @ y).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length: the count, sums and sums of products of a task's
    vectors, as the upper half of a matrix whose first column stands for 1."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        column = batch.column(0)
        lengths = np.diff(column.offsets.to_numpy())
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = column.filter(pa.array(lengths == length))
            for i in range(0, len(rows), BLOCK):
                x = matrix(rows.slice(i, BLOCK))
                part = products(np.column_stack([np.ones(len(x), np.int64), x]))
                totals[length] = totals.get(length, 0) + part
    for length, total in totals.items():
        i, j = np.triu_indices(length + 1)
        cells = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), length), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), cells], ["length", "i", "j", "total"])


@dataclass
class Whitening:
    """What is learned from the distinct vectors: their number ``n``, their sums
    per dimension, the components (columns, unit length), the variance along
    each and that of all dimensions together."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: The largest absolute entry of the whitened vectors' covariance less the identity.
    identity_error: float


def fit(steps: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct rows of a one-column DataFrame of vectors in
    whole steps. NULL and empty vectors are ignored; if lengths differ, the most
    frequent one counts (of several, the greatest). None without any vector.

    Directions without variance are no components, so there may be fewer than
    ``count``. Sums of products must fit into 38 digits."""
    rows = steps.toDF("x").where("x IS NOT NULL").distinct()
    cells = rows.mapInArrow(sums, "length int, i int, j int, total decimal(38,0)").groupBy("length", "i", "j").agg(F.sum("total").alias("total"))
    found: dict[int, dict[tuple[int, int], int]] = {}
    for length, i, j, total in cells.collect():  # half the square of the dimensions
        found.setdefault(length, {})[i, j] = int(total)
    if not found:
        return None
    length = max(found, key=lambda size: (found[size][0, 0], size))
    total = found[length]
    n, s = total[0, 0], [total[0, j] for j in range(1, length + 1)]
    # From whole numbers, this is exactly the mean product of the centred vectors, rounded once.
    covariance = np.array([[(n * total[min(i, j) + 1, max(i, j) + 1] - s[i] * s[j]) / n**2 for j in range(length)] for i in range(length)])
    variances, components = largest(covariance, count)
    spread = variances > 1e-12 * np.trace(covariance)
    variances, components = variances[spread], components[:, spread]
    scaled = components / np.sqrt(variances)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0))
    return Whitening(n, s, components, variances, float(np.trace(covariance)), error)


def whiten(steps: Column | str, by: Whitening) -> Column:
    """``whitened`` (``array<double>``, one entry per component) and
    ``deviation`` (sum over dimensions of the squared distance from the mean,
    times ``n`` squared, exact; NULL beyond 64 bits) of vectors in whole steps.

    NULL for NULL and for vectors of another length than those learned from."""
    sums, scaled = np.array(by.sums, object), by.components / np.sqrt(by.variances)
    most = max(map(abs, by.sums), default=0)

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def project(column: pa.Array) -> pa.Array:
        fits = np.array([size == len(sums) for size in column.value_lengths().to_pylist()], bool)
        x = matrix(column.filter(pa.array(fits))) if fits.any() else np.zeros((0, len(sums)), np.int64)
        reach = by.n * int(np.abs(x.astype(object)).max(initial=0)) + most
        kind = np.int64 if reach**2 * len(sums) < 2**63 else object
        centred = x.astype(kind) * by.n - sums.astype(kind)
        deviations = iter((centred * centred).sum(axis=1).tolist())
        whitened = iter((centred.astype(float) / by.n @ scaled).tolist())
        found = [{"whitened": next(whitened), "deviation": d if (d := next(deviations)) < 2**63 else None} if ok else None for ok in fits]
        return pa.array(found, pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())]))

    return project(steps)


def whitened_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """One row per vector and component (from 1, by falling variance): the id
    column, ``component``, ``n`` (distinct vectors), ``deviation``, ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``.

    Vectors that are NULL, empty, of an unusual length or have a NULL or
    non-finite entry give no row; repeated vectors each give theirs but count
    once in what is learned. An empty table gives an empty result."""
    steps = vectors.select(F.col(id).alias("id"), whole_steps(vector).alias("x")).where("x IS NOT NULL")
    by = fit(steps.select("x"), count) or Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    explained = F.array(*map(F.lit, (by.variances / (by.total_variance or 1)).tolist())).cast("array<double>")
    projected = steps.select("id", whiten("x", by).alias("of")).where("of IS NOT NULL")
    return projected.select("id", "of.deviation", F.posexplode("of.whitened").alias("at", "whitened")).select(
        F.col("id").alias(id),
        (F.col("at") + 1).alias("component"),
        F.lit(by.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(by.identity_error).alias("identity_error"),
    )
