"""Choosing starting centroids for k-means from the points themselves.

The method of Bahmani, Moseley, Vattani, Kumar and Vassilvitskii ("Scalable
K-Means++", PVLDB 2012): a few passes each draw points with a chance that
grows with their distance from those drawn before; the drawn points, weighted
by how many points lie nearest to them, are then reduced to k.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import Centroids
from tessera.operators.clustering import assign_clusters, usable

ROUNDS = 5
DRAWN_PER_SEED = 3  # points drawn per pass and seed, on average
REFINEMENTS = 20


def _reduce(vectors: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """k centres of a few hundred weighted vectors: greedy choice, then Lloyd's passes."""
    apart = ((vectors[:, None] - vectors[None]) ** 2).sum(axis=2)
    nearest = np.full(len(vectors), np.inf)
    chosen: list[int] = []
    for _ in range(k):
        costs = (np.minimum(apart, nearest[:, None]) * weights[:, None]).sum(axis=0)
        costs[chosen] = np.inf
        chosen.append(int(np.argmin(costs)))
        nearest = np.minimum(nearest, apart[:, chosen[-1]])
    centres = vectors[chosen]
    for _ in range(REFINEMENTS):
        own = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([np.average(vectors[own == c], axis=0, weights=weights[own == c]) if (own == c).any() else centres[c] for c in range(k)])
        if len(np.unique(moved, axis=0)) < k or np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def choose_seeds(points: DataFrame, k: int = 12, seed: int = 0) -> Centroids:
    """k different finite centroids, or every distinct vector if there are fewer."""
    finite = ~F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    vectors = usable(points).where(finite).select("features").persist()
    try:
        first = vectors.orderBy(F.xxhash64("features", F.lit(seed))).first()
        drawn = [first["features"]] if first else []
        done = 0
        while drawn and (done < ROUNDS or len(drawn) < k):
            done += 1
            near = assign_clusters(vectors, list(enumerate(drawn)))
            cost = near.agg(F.sum("sq_dist")).first()[0]
            if not cost:
                break
            # Rows are drawn where they lie; only the few drawn ones are shuffled, to keep each vector once.
            share = F.col("sq_dist") * DRAWN_PER_SEED * k / cost
            new = near.where((F.rand(seed + done) < share) & (F.col("sq_dist") > 0))
            drawn += [r["features"] for r in new.select("features").distinct().collect()]
        if len(drawn) <= k:
            return [(i, [float(x) for x in v]) for i, v in enumerate(drawn)]
        counts = dict(assign_clusters(vectors, list(enumerate(drawn))).groupBy("cluster").count().collect())
        centres = _reduce(np.array(drawn, dtype=float), np.array([counts.get(i, 0) for i in range(len(drawn))], dtype=float), k)
        return [(i, v.tolist()) for i, v in enumerate(centres)]
    finally:
        vectors.unpersist()
