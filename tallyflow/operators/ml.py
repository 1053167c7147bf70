"""Nearest-neighbour classification and k-means over fixed-length feature columns.

Neither operator pairs every probe with every training row.  k-nearest
neighbours joins each probe only to the training rows of the grid cells
around it and widens the cells for the probes that are not settled yet;
k-means evaluates the distance to its ``k`` centroids as literal
expressions, so only the ``k`` centroids ever reach the Spark driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.session import ensure_checkpoint_dir

TIE_DECIMALS = 9


def euclidean(features: Sequence[str], point: Sequence[float]) -> Column:
    """Unscaled Euclidean distance of the feature columns to a fixed point."""
    total = None
    for f, p in zip(features, point):
        term = F.pow(F.col(f) - F.lit(float(p)), 2)
        total = term if total is None else total + term
    return F.sqrt(total)


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all non-NULL."""
    cond = None
    for f in features:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def with_distance(df: DataFrame, features: Sequence[str], point: Sequence[float], name: str = "distance") -> DataFrame:
    """Complete rows with their distance to ``point``."""
    return complete_rows(df, features).withColumn(name, euclidean(features, point))


def _cells(columns: Sequence[str], size: float) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(size)).cast("long").alias(f"c{i}") for i, c in enumerate(columns)]


def first_cell_size(rows: DataFrame, columns: Sequence[str], widest: float, k: int) -> float:
    """Width of grid cells in which a row is one of 2 * ``k`` at most, averaged over all rows rather than all cells."""
    if not widest > 0:
        return 1.0
    size = max(widest * min(1.0, 4.0 * k / max(rows.count(), 1)) ** (1.0 / len(columns)), 1e-9)
    while size > widest * 1e-9:
        filled = rows.groupBy(*_cells(columns, size)).agg(F.count(F.lit(1)).cast("double").alias("n"))
        if (filled.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0) <= 2 * k:
            break
        size /= 2
    return size


def nearest_neighbours(train: DataFrame, probes: DataFrame, features: Sequence[str], k: int,
                       id_col: str = "Id", label_col: str = "Species", cell_size: float | None = None) -> DataFrame:
    """(probe_id, train_id, label, distance, nn_rank) for the ``k`` nearest training rows of each probe.

    Exact: in a pass with cell size ``s`` a probe is joined to the training
    rows of the 3^d cells around its own, which contain every training row
    within distance ``s``.  A probe with at least ``k`` such rows is settled,
    because any other row is farther than ``s``.  Unsettled probes go to the
    next pass with a doubled cell size; a pass whose cells cover the data's
    whole extent settles everyone.  Distances equal after rounding to nine
    decimals are ties, broken by the smaller training id.

    Two reductions keep the candidate sets small at any scale.  Training
    rows at identical coordinates are cut to the ``k`` smallest ids there,
    since no other can ever be chosen (this is a per-group limit applied
    before the shuffle, so a coordinate shared by a third of all rows is
    cheap).  Without ``cell_size`` the first cells are so small that a training
    row shares its own with about ``k`` others, so that probes amid dense rows
    meet few of them; those in sparse places are left to the wider cells.
    """
    d = len(features)
    ensure_checkpoint_dir(train.sparkSession)
    tr = complete_rows(train, features).select(F.col(id_col).alias("train_id"), F.col(label_col).alias("label"),
                                               *[F.col(f).alias(f"t{i}") for i, f in enumerate(features)])
    same_point = Window.partitionBy(*[f"t{i}" for i in range(d)]).orderBy("train_id")
    tr = tr.withColumn("_r", F.row_number().over(same_point)).where(F.col("_r") <= k).drop("_r").checkpoint(eager=True)
    pr = complete_rows(probes, features).select(F.col(id_col).alias("probe_id"),
                                                *[F.col(f).alias(f"p{i}") for i, f in enumerate(features)]).distinct()
    # Once a cell is as wide as the joint extent of training rows and probes,
    # every training row lies in a neighbouring cell of every probe.
    both = tr.select(*[F.col(f"t{i}").alias(f"x{i}") for i in range(d)]).unionByName(
        pr.select(*[F.col(f"p{i}").alias(f"x{i}") for i in range(d)]))
    extent = both.agg(*[(F.max(f"x{i}") - F.min(f"x{i}")).alias(f"e{i}") for i in range(d)]).first()
    widest = max([float(extent[f"e{i}"] or 0.0) for i in range(d)] + [0.0])
    if cell_size is None:
        cell_size = first_cell_size(tr, [f"t{i}" for i in range(d)], widest, k)
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=d)]
    offsets_col = F.array(*[F.array(*[F.lit(x) for x in o]) for o in offsets])
    settled_parts: list[DataFrame] = []
    pending = pr.checkpoint(eager=True)
    size = float(cell_size)
    while True:
        last = size > widest
        tcell = tr.select("*", *_cells([f"t{i}" for i in range(d)], size))
        pcell = pending.select("*", F.explode(offsets_col).alias("off")).select(
            "*", *[(F.floor(F.col(f"p{i}") / F.lit(size)).cast("long") + F.col("off")[i]).alias(f"c{i}") for i in range(d)]
        ).drop("off")
        dist = None
        for i in range(d):
            term = F.pow(F.col(f"p{i}") - F.col(f"t{i}"), 2)
            dist = term if dist is None else dist + term
        cand = pcell.join(tcell, [f"c{i}" for i in range(d)]).select(
            "probe_id", "train_id", "label", F.sqrt(dist).alias("distance")
        ).where(F.lit(last) | (F.col("distance") <= F.lit(size)))
        w = Window.partitionBy("probe_id").orderBy(F.round("distance", TIE_DECIMALS), F.col("train_id"))
        ranked = cand.withColumn("nn_rank", F.row_number().over(w)).where(F.col("nn_rank") <= k)
        ranked = ranked.withColumn("found", F.max("nn_rank").over(Window.partitionBy("probe_id")))
        ranked = ranked.checkpoint(eager=True)
        done = ranked.where((F.col("found") >= k) | F.lit(last)).drop("found")
        settled_parts.append(done)
        pending = pending.join(done.select("probe_id").distinct(), "probe_id", "left_anti").checkpoint(eager=True)
        if last or pending.limit(1).count() == 0:
            break
        size *= 2
    out = settled_parts[0]
    for part in settled_parts[1:]:
        out = out.unionByName(part)
    return out


def knn_classify(train: DataFrame, probes: DataFrame, features: Sequence[str], k: int = 1,
                 id_col: str = "Id", label_col: str = "Species", cell_size: float | None = None) -> DataFrame:
    """(probe_id, label, distance) for k = 1, or (probe_id, label, votes) by majority of ``k``.

    Vote ties go to the smallest label by code point.
    """
    nn = nearest_neighbours(train, probes, features, k, id_col, label_col, cell_size)
    if k == 1:
        return nn.select("probe_id", "label", "distance")
    votes = nn.groupBy("probe_id", "label").agg(F.count(F.lit(1)).cast("int").alias("votes"))
    w = Window.partitionBy("probe_id").orderBy(F.col("votes").desc(), F.col("label").asc())
    return votes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("probe_id", "label", "votes")


def kmeans(points: DataFrame, features: Sequence[str], k: int = 2, tol: float = 0.001, max_iter: int = 20,
           id_col: str = "Id") -> tuple[DataFrame, list[list[float]]]:
    """Nearest-centroid k-means from the points of the ``k`` smallest ids.

    Each round assigns every point to its nearest centroid (ties to the lower
    cluster) and moves each centroid to the mean of its points; an empty
    cluster keeps its centroid.  The loop stops after a round in which every
    centroid moved at most ``tol`` in L1 distance, or after ``max_iter``
    rounds.  Returns the assignments frame and the final centroids.
    """
    pts = complete_rows(points, features).select(F.col(id_col).alias("id"), *[F.col(f).alias(f"x{i}") for i, f in enumerate(features)])
    ensure_checkpoint_dir(points.sparkSession)
    pts = pts.distinct().checkpoint(eager=True)
    seeds = pts.orderBy("id").limit(k).collect()
    cents = [[float(r[f"x{i}"]) for i in range(len(features))] for r in seeds]
    xs = [f"x{i}" for i in range(len(features))]

    def assign(cs: list[list[float]]) -> Column:
        options = [F.struct(euclidean(xs, c).alias("d"), F.lit(j).alias("cluster")) for j, c in enumerate(cs)]
        return F.array_min(F.array(*options))["cluster"] if len(options) > 1 else F.lit(0)

    used = cents
    for _ in range(max_iter):
        used = cents
        means = pts.withColumn("cluster", assign(used)).groupBy("cluster").agg(*[F.avg(x).alias(x) for x in xs]).collect()
        new = [list(c) for c in used]
        for r in means:
            new[int(r["cluster"])] = [float(r[x]) for x in xs]
        moved = max(sum(abs(a - b) for a, b in zip(o, n)) for o, n in zip(used, new))
        cents = new
        if moved <= tol:
            break
    cl = assign(used)
    out = pts.withColumn("cluster", cl.cast("int"))
    cent_col = F.array(*[F.array(*[F.lit(v) for v in c]) for c in cents])
    out = out.select(F.col("id").alias(id_col), "cluster", *[F.element_at(cent_col, F.col("cluster") + 1)[i].alias(f"c{i}") for i in range(len(features))])
    return out, cents
