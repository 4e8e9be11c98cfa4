"""Column expressions for dense vectors against a small set of centroids.

Centroids are few (k of them) and live on the driver between k-means
passes, so they enter the plan as literals.  Each expression is written as
one SQL text and parsed once by Spark, which keeps planning a pass cheap.
``distance_structs`` gives every distance with Spark's array functions over
a literal array per centroid.  The nearest centroid alone, which every
k-means pass needs for every point, is found by ``nearest_centroid``: an
Arrow-batched pandas UDF that handles a batch of points as one NumPy matrix.
Spark interprets higher-order array functions row by row, and writing the k*d
terms out as SQL overflows the JVM's 64 KB method limit from about 256 terms.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest k*d allowed in a plan at all (8 bytes per coordinate: 128 MB).
LITERAL_LIMIT = 16_000_000
# Point-centroid distances held at once by one nearest-centroid call
# (8 bytes each: 32 MB); larger Arrow batches are handled in slices.
SLICE_DISTANCES = 4_000_000

Centroids = list[tuple[int, list[float]]]


def _check_size(centroids: Centroids) -> int:
    if not centroids:
        raise ValueError("no centroids")
    d = len(centroids[0][1])
    if len(centroids) * d > LITERAL_LIMIT:
        raise ValueError(
            f"{len(centroids)} centroids of {d} coordinates exceed the {LITERAL_LIMIT}-value limit for one plan"
        )
    return d


def double_sql(x: float) -> str:
    """A SQL literal that parses back to exactly ``x``."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{x!r}D"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def checked_features(features: Column, dimension: int) -> Column:
    """``features`` itself, failing the query when its length is not ``dimension``."""
    return F.when(
        F.size(features) != dimension,
        F.raise_error(F.lit(f"vector length differs from the centroids' length {dimension}")),
    ).otherwise(features)


def squared_distance_sql(features: str, centroid: list[float]) -> str:
    """SQL for the squared Euclidean distance, summed in dimension order.

    NaN if a coordinate is NaN.  ``features`` is a column name.
    """
    f = _ident(features)
    arr = "array(" + ", ".join(double_sql(c) for c in centroid) + ")"
    return f"aggregate(zip_with({f}, {arr}, (x, y) -> (x - y) * (x - y)), 0D, (s, x) -> s + x)"


def _structs_sql(features: str, centroids: Centroids) -> list[str]:
    _check_size(centroids)
    return [
        f"named_struct('sq_dist', {squared_distance_sql(features, vec)}, 'cluster', {int(cid)}L)"
        for cid, vec in centroids
    ]


def distance_structs(features: str, centroids: Centroids) -> Column:
    """Array of ``struct(sq_dist, cluster)``, one per centroid."""
    return F.expr("array(" + ", ".join(_structs_sql(features, centroids)) + ")")


def nearest_struct(features: str, centroids: Centroids) -> Column:
    """``struct(sq_dist, cluster)`` of the smallest distance, ties to the lowest cluster.

    The same answer as ``nearest_centroid`` with Spark's array functions
    only.  Spark orders NaN above every number, so a finite distance always
    wins.  Read it with ``nearest_fields``.
    """
    return F.expr("array_min(array(" + ", ".join(_structs_sql(features, centroids)) + "))")


def nearest_centroid(features: Column, centroids: Centroids) -> Column:
    """``struct(sq_dist, cluster)`` of the nearest centroid, ties to the lowest cluster.

    Each Arrow batch of points becomes an n x d matrix; squared distances
    to the k centroids are accumulated coordinate by coordinate from 0.0,
    the same additions in the same order as ``squared_distance_sql``, so the
    sums are bit for bit those of the SQL form.  NaN distances rank above
    infinity, as in Spark's ordering; read the result with
    ``nearest_fields``, which turns a non-finite best distance into cluster
    -1.  Vectors must all have the centroids' length (see
    ``checked_features``); a null coordinate counts as NaN.

    The UDF is marked nondeterministic only so that the optimizer evaluates
    it once: a deterministic call would be copied into any filter pushed
    below the projection that holds it, doubling the work.
    """
    _check_size(centroids)
    ordered = sorted((int(c), [float(x) for x in v]) for c, v in centroids)
    ids = np.array([c for c, _ in ordered], dtype=np.int64)
    matrix = np.array([v for _, v in ordered], dtype=np.float64).reshape(len(ordered), -1)
    rows_per_slice = max(1, SLICE_DISTANCES // len(ordered))

    def nearest(points: pd.Series) -> pd.DataFrame:
        n = len(points)
        dist = np.empty(n, dtype=np.float64)
        best = np.zeros(n, dtype=np.int64)
        if n:
            x_all = np.stack(points.to_numpy()).astype(np.float64).reshape(n, -1)
            for start in range(0, n, rows_per_slice):
                x = x_all[start:start + rows_per_slice]
                acc = np.zeros((len(x), len(ids)), dtype=np.float64)
                for j in range(matrix.shape[1]):
                    diff = x[:, j:j + 1] - matrix[:, j]
                    acc += diff * diff
                acc[np.isnan(acc)] = np.inf
                b = acc.argmin(axis=1)
                best[start:start + len(x)] = b
                dist[start:start + len(x)] = acc[np.arange(len(x)), b]
        return pd.DataFrame({"sq_dist": dist, "cluster": ids[best]})

    udf = F.pandas_udf(nearest, "sq_dist double, cluster long").asNondeterministic()
    return udf(features)


def nearest_fields(best: Column) -> tuple[Column, Column]:
    """(cluster, sq_dist) from ``nearest_struct``; cluster -1 and a null distance when none is finite."""
    finite = ~F.isnan(best["sq_dist"]) & (best["sq_dist"] < F.lit(float("inf")))
    cluster = F.when(finite, best["cluster"]).otherwise(F.lit(-1).cast("long"))
    return cluster, F.when(finite, best["sq_dist"])


def mean_vector(features: str, dimension: int) -> Column:
    """Coordinate-wise mean as one aggregate per coordinate (partial-aggregated per task)."""
    f = _ident(features)
    return F.expr("array(" + ", ".join(f"avg({f}[{i}])" for i in range(dimension)) + ")")
