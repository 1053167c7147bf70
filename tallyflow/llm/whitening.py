"""Whitening of embeddings: uncorrelated components of unit variance, from an exact covariance.

Components are turned into integers (``scale`` steps to one) and shifted to
start at zero.  Their bits are packed across rows, 64 rows to a word, so that
the number of ones two bit planes share, weighted by their places, adds up to
the exact cross-product of two dimensions.  Tasks return these sums alone; they
are centred as integers, so that no digit is lost before the eigenvectors are
taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Values of a slice that a task unpacks at once.
SLICE_VALUES = 1 << 19
#: Widest integers whose products over a slice fit 64 bits.
SAFE_BITS = 21


@dataclass
class Whitening:
    """What the fit learned: ``rows`` vectors with these integer sums, and their main axes, the strongest first."""

    rows: int
    low: int
    bits: int
    scale: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float | None]
    identity_error: float


def usable(vector: str) -> Column:
    """Whether a vector and all its components are there and finite, and it has any."""
    v = F.col(vector)
    return F.coalesce((F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def as_integers(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """floor(scale * component) of vectors of ``size`` components each, one row per vector."""
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64).reshape(-1, size)


def cross_products(values: np.ndarray, bits: int) -> np.ndarray:
    """Exact sums over rows of the products of any two columns, above and on the diagonal; values below 2**bits, none negative."""
    n, columns = values.shape
    lanes = np.zeros((columns, -(-n // 64) * 64), np.int64)
    lanes[:, :n] = values.T
    planes = np.stack([np.packbits((lanes >> b & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for b in range(bits)], axis=1)
    weights = np.array([1 << b for b in range(bits)], np.int64 if bits <= SAFE_BITS else object)
    out = np.zeros((columns, columns), object)
    for i in range(columns):
        for b in range(bits):
            shared = np.bitwise_count(planes[i, b] & planes[i:]).sum(axis=2, dtype=np.int64)
            out[i, i:] += (shared.astype(weights.dtype) @ weights) * weights[b]
    return out


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8, scale: int = 1024) -> Whitening | None:
    """Main axes of all usable vectors; None if there are none.

    Vectors of the most frequent length count (the longest of equally frequent
    ones).  A task sends one number for each pair of dimensions.
    """
    found = vectors.where(usable(vector)).groupBy(F.size(vector).alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.array_min(vector)).cast("double").alias("low"), F.max(F.array_max(vector)).cast("double").alias("high"))
    best = found.orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return None
    size, low = best["size"], int(np.floor(best["low"] * scale))
    bits = max(1, (int(np.floor(best["high"] * scale)) - low).bit_length())
    step = max(64, SLICE_VALUES // size)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for at in range(0, len(batch), step):
                shifted = as_integers(batch.column(0).slice(at, step), size, scale) - low
                # Products with a column of ones are the sums and the number of rows.
                total += cross_products(np.column_stack([np.ones(len(shifted), np.int64), shifted]), bits)
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(v) for v in total[i, j]])], ["i", "j", "total"])

    sums = np.zeros((size + 1, size + 1), object)
    parts = vectors.where(usable(vector) & (F.size(vector) == size)).select(vector).mapInArrow(scatter, "i long, j long, total string")
    for i, j, total in parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        sums[i, j] = sums[j, i] = int(total)
    n, first = sums[0, 0], sums[0, 1:]
    centred = n * sums[1:, 1:] - np.outer(first, first)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], np.float64)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    flat = values <= trace * 1e-13
    scaled = np.where(flat, 0, axes / np.sqrt(np.where(flat, 1, values)))
    error = scaled.T @ covariance @ scaled - np.diag(np.where(flat, 0.0, 1.0))
    return Whitening(n, low, bits, scale, list(first), scaled, values, [v / trace if trace else None for v in values.tolist()], float(np.abs(error).max()))


def whiten(vectors: DataFrame, fit: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Usable rows of ``vectors`` with ``whitened``, an array of components, and ``deviation``.

    deviation: the exact sum over dimensions of (n * x - S)**2, for integers x,
    their sums S and the n vectors of the fit.  A direction in which the vectors
    do not vary gives 0.  Rows go if their vector is null, has null or infinite
    components or none, or not the length of the fit; repeated rows stay, and
    columns named like the new ones are replaced.
    """
    if fit is None:
        return vectors.where(F.lit(False)).withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")})
    size, n, sums = len(fit.sums), fit.rows, fit.sums
    mean = np.array([s / n for s in sums])
    upper, lower, square = np.array([s >> 31 for s in sums]), np.array([s & (1 << 31) - 1 for s in sums]), sum(s * s for s in sums)
    kind = np.int64 if fit.bits <= SAFE_BITS else object

    @arrow_udf("struct<whitened:array<double>,deviation:string>")
    def of(column: pa.Array) -> pa.Array:
        shifted = as_integers(column, size, fit.scale) - fit.low
        new = (shifted - mean) @ fit.axes
        exact = shifted.astype(kind)
        own, high, rest = ((exact * exact).sum(axis=1), exact @ upper.astype(kind), exact @ lower.astype(kind))
        deviation = [n * n * int(a) - 2 * n * ((int(b) << 31) + int(c)) + square for a, b, c in zip(own, high, rest)]
        bounds = pa.array(np.arange(len(new) + 1) * new.shape[1], pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(new.ravel())), pa.array([str(d) for d in deviation], pa.string())], ["whitened", "deviation"])

    kept = vectors.where(usable(vector) & (F.size(vector) == size)).withColumn("_new", of(F.col(vector)))
    return kept.withColumns({"whitened": F.col("_new.whitened"), "deviation": F.col("_new.deviation").cast("decimal(38,0)")}).drop("_new")
