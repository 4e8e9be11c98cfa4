"""K-means (Lloyd's algorithm) from seed centroids the user supplies.

Points are a DataFrame with a ``features`` column of ``array<double>``;
centroids are ``(cluster, vector)`` pairs held on the driver.  A pass
assigns every point to its nearest centroid where the point lies (one
Arrow batch at a time, no shuffle of points) and aggregates per cluster
with partial aggregation, so only k rows per task cross the network and k
rows reach the driver.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_day
from tessera.functions.vectors import (
    Centroids,
    checked_features,
    distance_structs,
    mean_vector,
    nearest_centroid,
    nearest_fields,
)
from tessera.sources import sinks
from tessera.sources.points import centroids_frame

TOLERANCE = 1e-6
MAX_PASSES = 100


def usable(points: DataFrame) -> DataFrame:
    """Point rows that carry a vector."""
    return points.where(F.col("features").isNotNull())


def centroid_distances(points: DataFrame, centroids: Centroids, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (point row, cluster): ``*keep, cluster, sq_dist``."""
    d = len(centroids[0][1])
    checked = usable(points).withColumn("features", checked_features(F.col("features"), d))
    pairs = F.explode(distance_structs("features", centroids)).alias("p")
    return checked.select(*keep, pairs).select(*keep, "p.cluster", "p.sq_dist")


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Input rows with vectors, plus ``cluster`` (nearest, -1 if none) and ``sq_dist``.

    Points are not shuffled: the centroids travel with the plan, and each
    Arrow batch of points is matched against them as one matrix.  Without
    centroids, as after a run on no usable point, every cluster is -1.
    """
    if not centroids:
        return usable(points).withColumns({"cluster": F.lit(-1).cast("long"), "sq_dist": F.lit(None).cast("double")})
    d = len(centroids[0][1])
    checked = usable(points).withColumn("features", checked_features(F.col("features"), d))
    best = checked.withColumn("_best", nearest_centroid(F.col("features"), centroids))
    cluster, sq_dist = nearest_fields(F.col("_best"))
    return best.select("*", cluster.alias("cluster"), sq_dist.alias("sq_dist")).drop("_best")


def cluster_means(assigned: DataFrame, dimension: int) -> DataFrame:
    """``cluster, size, centroid, cost`` per assigned cluster, the unassigned -1 included.

    Filtering -1 before the aggregate would make the optimizer repeat the
    whole distance computation inside the filter; the k+1 result rows are
    filtered instead.
    """
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        mean_vector("features", dimension).alias("centroid"),
        F.sum("sq_dist").alias("cost"),
    )


def update_centroids(assigned: DataFrame, dimension: int) -> DataFrame:
    """``cluster, size, centroid, cost`` for every cluster that received a point; -1 left out."""
    return cluster_means(assigned, dimension).where(F.col("cluster") >= 0)


def shift(old: list[float], new: list[float], tol: float = TOLERANCE) -> tuple[float, bool]:
    """(largest absolute coordinate change, moved beyond ``tol``)."""
    if len(old) != len(new):
        return math.inf, True
    biggest = max((abs(a - b) for a, b in zip(old, new)), default=0.0)
    return biggest, bool(biggest > tol) or math.isnan(biggest)


def centroid_shift(old: DataFrame, new: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """``cluster, max_shift, moved`` for clusters present in both centroid frames."""
    o = old.select("cluster", F.col("centroid").alias("_old"))
    n = new.select("cluster", F.col("centroid").alias("_new"))
    diff = F.array_max(F.zip_with("_old", "_new", lambda a, b: F.abs(a - b)))
    same_len = F.size("_old") == F.size("_new")
    return n.join(o, "cluster").select(
        "cluster",
        F.when(same_len, diff).otherwise(F.lit(float("inf"))).alias("max_shift"),
        (~same_len | (diff > tol)).alias("moved"),
    )


@dataclass
class Pass:
    """One k-means pass: centroids used, the clusters' new centroids and sizes."""

    index: int
    used: Centroids
    new: Centroids
    sizes: dict[int, int]
    cost: float
    moved: int

    @property
    def converged(self) -> bool:
        return self.moved == 0


@dataclass
class KMeansRun:
    """``passes`` are in order; a resumed run holds those from ``earlier`` on."""

    seeds: Centroids
    passes: list[Pass] = field(default_factory=list)
    earlier: int = 0
    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def count(self) -> int:
        return self.earlier + len(self.passes)

    @property
    def last(self) -> Pass:
        return self.passes[-1]

    @property
    def centroids(self) -> Centroids:
        return self.last.new

    @property
    def converged(self) -> bool:
        return bool(self.passes) and self.last.converged


def one_pass(points: DataFrame, centroids: Centroids, index: int = 0, tol: float = TOLERANCE) -> Pass:
    """Assign every point to ``centroids`` and compute each cluster's new centroid.

    A cluster that receives no point disappears; it counts as moved, as does
    one whose centroid changed by more than ``tol`` in some coordinate.
    """
    d = len(centroids[0][1])
    rows = [
        r for r in cluster_means(assign_clusters(points.select("features"), centroids), d).collect()
        if r["cluster"] >= 0
    ]
    new = sorted((int(r["cluster"]), [float(x) for x in r["centroid"]]) for r in rows)
    sizes = {int(r["cluster"]): int(r["size"]) for r in rows}
    cost = float(sum(r["cost"] or 0.0 for r in rows))
    old = dict(centroids)
    moved = sum(1 for c, v in new if shift(old[c], v, tol)[1]) + (len(old) - len(new))
    return Pass(index, centroids, new, sizes, cost, moved)


def kmeans(points: DataFrame, seeds: Centroids, max_passes: int = MAX_PASSES, output: str | None = None,
           resume: KMeansRun | None = None, tol: float = TOLERANCE) -> KMeansRun:
    """Lloyd's k-means until no surviving centroid moves beyond ``tol`` (1e-6) in any coordinate.

    Stops early on convergence, otherwise after ``max_passes`` passes in all.
    The points are read once and persisted; each pass sends the current k
    centroids as literals.  With ``output`` every pass is written as
    ``iteration-N`` and marked with the run's id, so passes that an older
    run left in the same folder are never taken for its own.  ``resume``
    continues a run whose latest passes are known.
    """
    run = resume or KMeansRun(seeds)
    pts = usable(points).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = run.centroids if run.passes else seeds
        while run.count < max_passes and not run.converged:
            p = one_pass(pts, current, run.count, tol)
            if output:
                sinks.write_centroids(centroids_frame(pts.sparkSession, p.new), output, p.index, run.id)
            run.passes.append(p)
            current = p.new
            if not current:
                break
    finally:
        pts.unpersist()
    return run


def result_frame(spark: SparkSession, run: KMeansRun) -> DataFrame:
    """``cluster, size, centroid, passes, converged`` of a finished run."""
    last = run.last
    rows = [(c, last.sizes[c], v, run.count, run.converged) for c, v in last.new]
    schema = "cluster bigint, size bigint, centroid array<double>, passes int, converged boolean"
    return spark.createDataFrame(rows, schema)


def trace_frame(spark: SparkSession, run: KMeansRun) -> DataFrame:
    """``pass, cost, clusters, moved`` per pass of a run."""
    rows = [(p.index, p.cost, len(p.new), p.moved) for p in run.passes]
    return spark.createDataFrame(rows, "pass int, cost double, clusters bigint, moved bigint")


def step_frame(spark: SparkSession, p: Pass) -> DataFrame:
    """``cluster, size, centroid, moved`` of one pass."""
    old = dict(p.used)
    rows = [(c, p.sizes[c], v, shift(old[c], v)[1]) for c, v in p.new]
    return spark.createDataFrame(rows, "cluster bigint, size bigint, centroid array<double>, moved boolean")


def cluster_cost(points: DataFrame, centroids: Centroids) -> DataFrame:
    """``cluster, size, sse, max_sq_dist`` of points assigned to ``centroids``; -1 left out."""
    a = assign_clusters(points.select("features"), centroids).where(F.col("cluster") >= 0)
    return a.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("sq_dist").alias("sse"), F.max("sq_dist").alias("max_sq_dist")
    )


def outliers(points: DataFrame, centroids: Centroids, n: int = 100) -> DataFrame:
    """The ``n`` point rows farthest from their nearest centroid.

    ``rank, point_id, observed_at, cluster, sq_dist``; ties by id, then time.
    ``orderBy().limit()`` keeps n rows per task before the final merge.
    """
    a = assign_clusters(points, centroids).where(F.col("cluster") >= 0)
    order = [F.col("sq_dist").desc(), F.col("point_id").asc(), F.col("observed_at").asc()]
    top = a.select("point_id", "observed_at", "cluster", "sq_dist").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "point_id", "observed_at", "cluster", "sq_dist",
    )


def separation(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """``cluster, nearest, sq_dist``: each centroid's nearest other centroid, ties to the lower id."""
    if len(centroids) < 2:
        return spark.createDataFrame([], "cluster bigint, nearest bigint, sq_dist double")
    frame = centroids_frame(spark, centroids)
    structs = distance_structs("centroid", centroids)
    best = F.array_min(F.filter(structs, lambda s: s["cluster"] != F.col("cluster")))
    return frame.select("cluster", best.alias("b")).select(
        "cluster", F.col("b.cluster").alias("nearest"), F.col("b.sq_dist").alias("sq_dist")
    )


def cluster_sizes_per_day(points: DataFrame, centroids: Centroids, time_col: str = "observed_at") -> DataFrame:
    """``day, cluster, points, share`` with cluster -1 included."""
    a = assign_clusters(points.select(time_col, "features"), centroids)
    per = a.groupBy(utc_day(time_col).alias("day"), "cluster").agg(F.count(F.lit(1)).alias("points"))
    day_total = F.sum("points").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("points") / day_total)
