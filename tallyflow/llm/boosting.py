"""Gradient-boosted trees fitted to a small table of counts and compiled to a Spark expression."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Curvature that each side of a split must hold, so that no few rows are singled out.
LEAST_WEIGHT = 1.0

Row = tuple[tuple[int, ...], int, int]


@dataclass(frozen=True)
class Node:
    """A split (feature <= limit goes left), or a leaf with a value."""

    value: float = 0.0
    feature: int = -1
    limit: int = 0
    left: Node | None = None
    right: Node | None = None

    def score(self, x: tuple[int, ...]) -> float:
        if self.feature < 0:
            return self.value
        return (self.left if x[self.feature] <= self.limit else self.right).score(x)

    def column(self, x: Column) -> Column:
        if self.feature < 0:
            return F.lit(self.value)
        return F.when(x[self.feature] <= self.limit, self.left.column(x)).otherwise(self.right.column(x))


def _grow(rows: list[tuple[tuple[int, ...], float, float]], depth: int, rate: float) -> Node:
    """A regression tree on (features, gradient, curvature), split where the loss falls most."""
    g, h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = (1e-6, -1, 0)
    for f in range(len(rows[0][0]) if depth else 0):
        sums: dict[int, list[float]] = {}
        for x, a, b in rows:
            own = sums.setdefault(x[f], [0.0, 0.0])
            own[0] += a
            own[1] += b
        left_g = left_h = 0.0
        for v in sorted(sums)[:-1]:
            left_g, left_h = left_g + sums[v][0], left_h + sums[v][1]
            gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g ** 2 / (h + 1)
            if min(left_h, h - left_h) >= LEAST_WEIGHT:
                best = max(best, (round(gain, 9), f, v))  # so that equal splits tie
    _, f, limit = best
    if f < 0:
        return Node(value=rate * g / (h + 1))
    sides = [[r for r in rows if (r[0][f] <= limit) is low] for low in (True, False)]
    return Node(feature=f, limit=limit, left=_grow(sides[0], depth - 1, rate), right=_grow(sides[1], depth - 1, rate))


def fit(rows: list[Row], rounds: int = 20, depth: int = 3, rate: float = 0.5) -> list[Node]:
    """Trees for the log-odds of a positive; rows: (features, positives, negatives), one for each feature vector."""
    scores, trees = [0.0] * len(rows), []
    for _ in range(rounds if rows else 0):
        steps = []
        for (x, yes, no), s in zip(rows, scores):
            p = 1 / (1 + math.exp(-s))
            steps.append((x, yes - p * (yes + no), p * (1 - p) * (yes + no)))
        trees.append(_grow(steps, depth, rate))
        scores = [max(-30.0, min(30.0, s + trees[-1].score(r[0]))) for s, r in zip(scores, rows)]
    return trees


def threshold(trees: list[Node], rows: list[Row], precision: float) -> float:
    """The lowest score above which held-out rows are positive with at least this precision; infinite if there is none."""
    best, yes, total = math.inf, 0, 0
    ranked = sorted(((sum(t.score(x) for t in trees), a, b) for x, a, b in rows), reverse=True)
    for i, (score, a, b) in enumerate(ranked):
        yes, total = yes + a, total + a + b
        if (i + 1 == len(ranked) or ranked[i + 1][0] < score) and yes >= precision * total:
            best = score
    return best


def score(trees: list[Node], x: Column) -> Column:
    """The trees' score of an array of features."""
    total = F.lit(0.0)
    for tree in trees:
        total = total + tree.column(x)
    return total
