"""k-means over integer vectors that skips most distances by bounds on centroid movement.

With each vector go its distance to the own and to the second-nearest centroid,
and the round in which both were measured.  All earlier centroids are kept, so
that a bound is loosened by how far a centroid has come since that round in a
straight line, not by the length of the way it took.  While the bounds prove that
the own centroid is nearest, nothing is measured; other vectors are compared
with all centroids again.  All distances are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import work_dir

SLICE_VALUES = 1 << 20


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    return (vectors * vectors).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids * centroids).sum(axis=1)


def reassigned(vectors: np.ndarray, state: list[np.ndarray], history: list[np.ndarray], exact: bool) -> tuple[list[np.ndarray], np.ndarray]:
    """New (cluster, distance, second, since) of these vectors, and which of them were compared with all centroids.

    history: the centroids of every round so far.  A cluster of -1 has never been
    assigned.  Ties go to the smaller number.  With ``exact`` the distance is
    measured for all.
    """
    cluster, distance, second, since = (s.copy() for s in state)
    now, k = history[-1], len(history[-1])
    moved = np.array([np.sqrt(((now - old).astype(np.float64) ** 2).sum(axis=1)) for old in history])
    # The farthest that any other centroid has come.
    others = np.array([[np.delete(way, j).max(initial=0) for j in range(k)] for way in moved])
    upper = np.sqrt(distance) + moved[since, cluster]
    lower = np.sqrt(second) - others[since, cluster]
    scan = (cluster < 0) | ~(upper * (1 + 1e-9) + 1e-6 < lower)
    if scan.any():
        found = squared_distances(vectors[scan], now)
        cluster[scan] = nearest = found.argmin(axis=1)
        rows = np.arange(len(found))
        distance[scan] = found[rows, nearest]
        found[rows, nearest] = np.iinfo(np.int64).max
        second[scan], since[scan] = found.min(axis=1), len(history) - 1
    if exact and not scan.all():
        distance[~scan] = ((vectors[~scan] - now[cluster[~scan]]) ** 2).sum(axis=1)
    return [cluster, distance, second, since], scan


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _assign(state: DataFrame, history: list[np.ndarray], path: str, exact: bool = False) -> DataFrame:
    """The rows with new clusters, stored under ``path``."""
    size = history[0].shape[1]
    step, names = max(1, SLICE_VALUES // size), ["cluster", "distance", "second", "since"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                new, _ = reassigned(_matrix(batch.column("vector"), size), [batch.column(c).to_numpy() for c in names], history, exact)
                for name, values in zip(names, new):
                    place = batch.schema.get_field_index(name)
                    batch = batch.set_column(place, batch.schema.field(place), pa.array(values, batch.schema.field(place).type))
                yield batch

    state.mapInArrow(assign, state.schema).write.parquet(path)
    return state.sparkSession.read.schema(state.schema).parquet(path)


def _moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of every cluster; an empty one keeps its centroid.  A task sends one sum per cluster and dimension."""
    k, size = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            np.add.at(total[:, 0], batch.column(1).to_numpy(), 1)
            np.add.at(total[:, 1:], batch.column(1).to_numpy(), _matrix(batch.column(0), size))
        cluster, place = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total.ravel())], ["cluster", "place", "total"])

    sums = np.zeros((k, size + 1), np.int64)
    parts = state.select("vector", "cluster").mapInArrow(totals, "cluster long, place long, total long")
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        sums[cluster, place] = total
    return np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, distance) of every vector after ``rounds`` rounds of k-means, and the final centroids.

    ``vector`` holds arrays of integers, all of the same length, whose squared
    distances fit 64 bits.  The first centroids are the vectors with the least
    SHA-256 of ``seed:key``; equal keys go by their vectors, and fewer than ``k``
    vectors give fewer clusters.  Centroids are floored means; distances are
    squared.  Null vectors go; a null key is hashed as empty text; repeated rows
    stay.  An empty table gives an empty result.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(vector).isNotNull()).select(F.col(key).alias("key"), F.col(vector).cast("array<int>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    history = [np.array([r["vector"] for r in rows.orderBy(order, "vector").limit(k).collect()], np.int64)]
    if not len(history[0]):
        return rows.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), history[0]
    folder = work_dir(spark, "clusters")
    none = {name: F.lit(value).cast(kind) for name, value, kind in (("cluster", -1, "int"), ("distance", 0, "long"), ("second", 0, "long"), ("since", 0, "int"))}
    state = rows.withColumns(none)
    for number in range(rounds):
        state = _assign(state, history, f"{folder}/{number}")
        history.append(_moved_centroids(state, history[-1]))
    state = _assign(state, history, f"{folder}/{rounds}", exact=True)
    return state.select(F.col("key").alias(key), "cluster", "distance"), history[-1]
