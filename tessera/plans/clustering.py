"""Clustering jobs over a folder of tables.

``points`` holds vectors already in columns; ``point_lines`` and
``seed_lines`` hold raw lines of point files and of the seed centroid file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import Centroids
from tessera.operators import clustering as km
from tessera.operators import seeding, sketches
from tessera.plans.tables import spread, table
from tessera.session import reliable_checkpoint, work_folder
from tessera.sources import points as point_sources
from tessera.sources import sinks


def seeds(spark: SparkSession, folder: str) -> Centroids:
    """Seed centroids from the seed file, numbered by position."""
    return point_sources.collect_centroids(point_sources.read_centroids(table(spark, folder, "seed_lines")))


def points(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table(spark, folder, "points"))


def file_points(spark: SparkSession, folder: str) -> DataFrame:
    return point_sources.read_points(spread(table(spark, folder, "point_lines")))


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    return point_sources.read_points(table(spark, folder, "point_lines"))


def read_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return point_sources.centroids_frame(spark, seeds(spark, folder))


def centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    return km.centroid_distances(points(spark, folder), seeds(spark, folder), keep=("point_id", "observed_at"))


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    a = km.assign_clusters(points(spark, folder), seeds(spark, folder))
    return a.select("point_id", "observed_at", "cluster", "sq_dist")


def kmeans_step(spark: SparkSession, folder: str) -> DataFrame:
    s = seeds(spark, folder)
    a = km.assign_clusters(points(spark, folder).select("features"), s)
    return km.update_centroids(a, len(s[0][1])).select("cluster", "size", "centroid")


def centroid_shift(spark: SparkSession, folder: str) -> DataFrame:
    s = seeds(spark, folder)
    a = km.assign_clusters(points(spark, folder).select("features"), s)
    new = km.update_centroids(a, len(s[0][1]))
    return km.centroid_shift(point_sources.centroids_frame(spark, s), new)


def run_kmeans(spark: SparkSession, folder: str, max_passes: int = km.MAX_PASSES) -> km.KMeansRun:
    return km.kmeans(points(spark, folder), seeds(spark, folder), max_passes)


def kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return km.result_frame(spark, run_kmeans(spark, folder))


def kmeans_cost_trace(spark: SparkSession, folder: str) -> DataFrame:
    return km.trace_frame(spark, run_kmeans(spark, folder))


def kmeans_cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    final = run_kmeans(spark, folder).centroids
    return km.cluster_cost(points(spark, folder), final)


def kmeans_outliers(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    final = run_kmeans(spark, folder).centroids
    return km.outliers(points(spark, folder), final, n)


def centroid_separation(spark: SparkSession, folder: str) -> DataFrame:
    return km.separation(spark, run_kmeans(spark, folder).centroids)


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """K-means from the first k seeds for every k: ``k, clusters, cost, passes, converged``.

    ``cost`` sums the squared distances to the final centroids; it shows how
    much each further cluster still gains.
    """
    every, pts = seeds(spark, folder), km.usable(points(spark, folder)).select("features").persist()
    rows = []
    for k in range(1, len(every) + 1):
        run = km.kmeans(pts, every[:k])
        cost = km.cluster_cost(pts, run.centroids).agg(F.coalesce(F.sum("sse"), F.lit(0.0))).first()[0]
        rows.append((k, len(run.centroids), cost, run.count, run.converged))
    pts.unpersist()
    return spark.createDataFrame(rows, "k int, clusters long, cost double, passes int, converged boolean")


def seed_file_job(spark: SparkSession, folder: str, output: str | None = None, k: int = 12) -> DataFrame:
    """Choose k starting centroids from the point files and write them as a seed file.

    Returns ``cluster, centroid, line``, one row per line of the file.
    """
    output = output or work_folder(spark, "seeds")
    chosen = point_sources.centroids_frame(spark, seeding.choose_seeds(file_points(spark, folder), k))
    lines = chosen.withColumn("line", sinks.centroid_line(F.col("cluster"), F.col("centroid")))
    lines.coalesce(1).sortWithinPartitions("cluster").select("line").write.mode("errorifexists").text(output)
    return lines


def cluster_sizes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return km.cluster_sizes_per_day(points(spark, folder), seeds(spark, folder))


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    a = km.assign_clusters(points(spark, folder).select("features"), seeds(spark, folder))
    return sketches.approx_quantiles(a.where(F.col("cluster") >= 0), "sq_dist", [0.5, 0.99])


def point_line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more accepted point lines: ``id, lines, vectors``.

    Grouping by (id, vector) first counts distinct vectors without gathering
    an id's lines; Spark's grouping treats NaN as equal to NaN.
    """
    p = read_points(spark, folder)
    per_vector = p.groupBy("id", "features").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_vector.groupBy("id").agg(
        F.sum("n").cast("long").alias("lines"), F.count(F.lit(1)).alias("vectors")
    )
    return per_id.where(F.col("lines") >= 2)


def point_line_quarantine(spark: SparkSession, folder: str, output: str | None = None,
                          dimension: int = 8) -> DataFrame:
    """Validate point lines: good points to ``output/points``, rejected lines to ``output/quarantine``.

    A good vector has ``dimension`` finite coordinates.
    """
    output = output or work_folder(spark, "point-check")
    checked = reliable_checkpoint(point_sources.check_point_lines(table(spark, folder, "point_lines"), dimension))
    good = point_sources.parse_point_lines(checked.where(F.col("reason").isNull()))
    good.select("path", "line_no", "id", "features").write.mode("errorifexists").parquet(f"{output}/points")
    bad = checked.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    bad.write.mode("errorifexists").parquet(f"{output}/quarantine")
    return bad


def kmeans_job(spark: SparkSession, folder: str, output: str | None = None,
               max_passes: int = km.MAX_PASSES) -> DataFrame:
    """K-means over the point files from the seed file, writing every pass under ``output``."""
    output = output or work_folder(spark, "kmeans")
    run = km.kmeans(file_points(spark, folder), seeds(spark, folder), max_passes, output)
    return km.result_frame(spark, run)


def kmeans_assignments_job(spark: SparkSession, folder: str, output: str | None = None,
                           max_passes: int = km.MAX_PASSES) -> DataFrame:
    """The k-means job, then every accepted point line with its final cluster.

    Passes are written under ``output/iteration-N`` as in ``kmeans_job``;
    the assignments (``path, line_no, id, cluster, sq_dist``, cluster -1 for
    a point with no finite distance) go to ``output/assignments`` as Parquet.
    Points are assigned where they lie; nothing but the k centroids moves.
    """
    output = output or work_folder(spark, "kmeans-assignments")
    pts = file_points(spark, folder)
    run = km.kmeans(pts, seeds(spark, folder), max_passes, output)
    a = km.assign_clusters(pts, run.centroids).select("path", "line_no", "id", "cluster", "sq_dist")
    a.write.mode("errorifexists").parquet(f"{output}/assignments")
    return spark.read.parquet(f"{output}/assignments")


def kmeans_one_pass_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One assignment of the point files to the seeds; the new centroids go to ``iteration-0``."""
    output = output or work_folder(spark, "kmeans-one-pass")
    p = km.one_pass(file_points(spark, folder), seeds(spark, folder), 0)
    sinks.write_centroids(point_sources.centroids_frame(spark, p.new), output, 0)
    return km.step_frame(spark, p)


def resume_kmeans_job(spark: SparkSession, points_df: DataFrame, seed_centroids: Centroids, output: str,
                      max_passes: int = km.MAX_PASSES) -> km.KMeansRun:
    """Continue a k-means job from the last completely written pass in ``output``.

    The last two passes of the run are read back with their written cluster
    ids; the run continues with the next pass and keeps the pass count.  A run
    that had already converged only recomputes its last pass.
    """
    run_id, done = sinks.completed_iterations(spark, output)

    def written(i: int) -> Centroids:
        rows = sinks.read_centroid_pass(spark, sinks.iteration_path(output, i)).collect()
        return sorted((r["cluster"], r["centroid"]) for r in rows)

    if not done:
        return km.kmeans(points_df, seed_centroids, max_passes, output)
    last = done[-1]
    used, new = written(last - 1) if last else seed_centroids, written(last)
    old = dict(used)
    moved = sum(1 for c, v in new if km.shift(old[c], v)[1]) + (len(old) - len(new))
    run = km.KMeansRun(seed_centroids, [km.Pass(last, used, new, {}, float("nan"), moved)], last, run_id)
    if run.converged or run.count >= max_passes or not new:
        run.passes[-1] = km.one_pass(points_df, used, last)
        return run
    return km.kmeans(points_df, seed_centroids, max_passes, output, resume=run)


def kmeans_restart(spark: SparkSession, folder: str, output: str, max_passes: int = km.MAX_PASSES) -> DataFrame:
    """Finish the k-means job whose passes are in ``output``."""
    run = resume_kmeans_job(spark, file_points(spark, folder), seeds(spark, folder), output, max_passes)
    return km.result_frame(spark, run)


# Reference SQL (DuckDB) for the clustering jobs, over views named like the tables.
def _parsed_lines_sql(source: str, extra: str) -> str:
    return f"""
select {extra}, f[1] as id,
  list_transform(string_split(regexp_replace(trim(f[2]), ',+$', ''), ','), lambda x: trim(x)::double) as features
from (select *, string_split_regex(regexp_replace(line, '[:\\t]+$', ''), '[:\\t]') as f from {source})
where len(f) >= 2
"""


READ_POINTS_SQL = f"select path, line_no, id, features from ({_parsed_lines_sql('point_lines', 'path, line_no')})"

READ_CENTROIDS_SQL = f"""
select (row_number() over (order by line_no) - 1)::bigint as cluster, features as centroid
from ({_parsed_lines_sql('seed_lines', 'line_no')})
"""

CENTROID_DISTANCES_SQL = f"""
with s as ({READ_CENTROIDS_SQL})
select p.point_id, p.observed_at, s.cluster,
  list_reduce(list_transform(list_zip(p.features, s.centroid), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)
    as sq_dist
from points p, s where p.features is not null
"""

def _assigned_points_sql(source: str) -> str:
    """Rows of ``source`` with a vector, plus their nearest seed (-1 if none is finite)."""
    return f"""
with s as ({READ_CENTROIDS_SQL}),
p as (select row_number() over () as rid, * from {source} where features is not null),
d as (
  select rid, s.cluster,
    list_reduce(list_transform(list_zip(p.features, s.centroid), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)
      as sq_dist
  from p, s
),
b as (
  select rid, arg_min(cluster, struct_pack(d := sq_dist, c := cluster)) filter (where isfinite(sq_dist)) as cluster,
    min(sq_dist) filter (where isfinite(sq_dist)) as sq_dist
  from d group by rid
)
select p.* exclude (rid), coalesce(b.cluster, -1)::bigint as cluster, b.sq_dist
from p join b using (rid)
"""


def _step_sql(assigned: str) -> str:
    """``cluster, size, centroid``: the mean of each cluster's assigned points."""
    return f"""
with a as (select features, cluster from ({assigned}) where cluster >= 0),
e as (select cluster, generate_subscripts(features, 1) as i, unnest(features) as v from a)
select cluster, max(n)::bigint as size, list(m order by i) as centroid from (
  select cluster, i, avg(v) as m, count(*) as n from e group by cluster, i
) group by cluster
"""


def _shift_sql(step: str) -> str:
    """``cluster, max_shift, moved``: each new centroid against its seed."""
    return f"""
with s as (select cluster, generate_subscripts(centroid, 1) as i, unnest(centroid) as v from ({READ_CENTROIDS_SQL})),
n as (select cluster, generate_subscripts(centroid, 1) as i, unnest(centroid) as v from ({step})),
d as (select cluster, max(abs(n.v - s.v)) as max_shift from n join s using (cluster, i) group by cluster)
select cluster, max_shift, max_shift > 1e-6 as moved from d
"""


ASSIGNED_POINTS_SQL = _assigned_points_sql("points")

ASSIGN_CLUSTERS_SQL = f"select point_id, observed_at, cluster, sq_dist from ({ASSIGNED_POINTS_SQL})"

KMEANS_STEP_SQL = _step_sql(ASSIGNED_POINTS_SQL)

CENTROID_SHIFT_SQL = _shift_sql(KMEANS_STEP_SQL)

_FILE_STEP_SQL = _step_sql(_assigned_points_sql(f"({READ_POINTS_SQL})"))

KMEANS_ONE_PASS_JOB_SQL = f"""
select st.cluster, st.size, st.centroid, sh.moved
from ({_FILE_STEP_SQL}) st join ({_shift_sql(_FILE_STEP_SQL)}) sh using (cluster)
"""

CLUSTER_SIZES_PER_DAY_SQL = f"""
with x as (select (observed_at at time zone 'UTC')::date as day, cluster from ({ASSIGN_CLUSTERS_SQL})),
c as (select day, cluster, count(*)::bigint as points from x group by day, cluster)
select day, cluster, points, points / sum(points) over (partition by day) as share from c
"""

POINT_LINE_DUPLICATES_SQL = f"""
with p as ({READ_POINTS_SQL}),
v as (select id, features, count(*) as n from p group by id, features)
select id, sum(n)::bigint as lines, count(*)::bigint as vectors from v group by id having sum(n) >= 2
"""

POINT_LINE_QUARANTINE_SQL = """
with l as (select *, string_split_regex(regexp_replace(line, '[:\\t]+$', ''), '[:\\t]') as f from point_lines),
v as (select *, list_transform(string_split(regexp_replace(trim(f[2]), ',+$', ''), ','), lambda x: trim(x)::double) as vec
      from l where len(f) >= 2)
select path, line_no, line, 'no_vector' as reason from l where len(f) < 2
union all
select path, line_no, line,
  case when list_bool_or(list_transform(vec, lambda x: not isfinite(x))) then 'not_finite' else 'bad_length' end
from v where list_bool_or(list_transform(vec, lambda x: not isfinite(x))) or len(vec) <> 8
"""
