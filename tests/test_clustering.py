"""K-means on small point sets built by the tests, checked by hand and against NumPy."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering as km
from tessera.plans.clustering import resume_kmeans_job
from tessera.sources import sinks
from tessera.sources.points import (
    centroids_frame,
    check_point_lines,
    collect_centroids,
    read_centroid_files,
    read_point_files,
)

# Made-up point and centroid files, with a noise line, a header and odd separators.
POINT_FILE = "p1:0,0\np2: 0, 2\np3\t3,0\np4:10,0,\np5:10,2:extra\nnoise\np6:\n"
SEED_FILE = "7:0,0\nheader\n3:4,0\n9:100,100\n"


def write(folder, name, body):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(body)
    return path


@pytest.fixture(scope="module")
def files():
    folder = tempfile.mkdtemp(prefix="kmeans-files-")
    return write(folder, "points.txt", POINT_FILE), write(folder, "centroids.txt", SEED_FILE)


def points(spark, vectors):
    return spark.createDataFrame([(f"p{i}", v) for i, v in enumerate(vectors)], "id string, features array<double>")


def test_parse_points_and_seeds(spark, files):
    pts = sorted((r["id"], r["features"]) for r in read_point_files(spark, files[0]).collect())
    assert pts == [("p1", [0.0, 0.0]), ("p2", [0.0, 2.0]), ("p3", [3.0, 0.0]), ("p4", [10.0, 0.0]), ("p5", [10.0, 2.0])]
    seeds = collect_centroids(read_centroid_files(spark, files[1]))
    assert seeds == [(0, [0.0, 0.0]), (1, [4.0, 0.0]), (2, [100.0, 100.0])]


def test_passes_written_and_converged(spark, files):
    out = os.path.join(tempfile.mkdtemp(prefix="kmeans-out-"), "run")
    seeds = collect_centroids(read_centroid_files(spark, files[1]))
    run = km.kmeans(read_point_files(spark, files[0]), seeds, output=out)
    assert run.converged and len(run.passes) == 3
    assert run.centroids == [(0, [1.0, 2 / 3]), (1, [10.0, 1.0])]

    def lines(i):
        folder = sinks.iteration_path(out, i)
        text = []
        for name in sorted(os.listdir(folder)):
            if name.startswith("part-"):
                with open(os.path.join(folder, name)) as f:
                    text += f.read().splitlines()
        return text

    assert lines(0) == ["0\t0.0,1.0", "1\t7.666666666666667,0.6666666666666666"]
    assert lines(1) == ["0\t1.0,0.6666666666666666", "1\t10.0,1.0"]
    assert lines(2) == lines(1)
    assert sinks.completed_iterations(spark, out)[1] == [0, 1, 2]


def test_one_pass_is_the_first_iteration(spark, files):
    seeds = collect_centroids(read_centroid_files(spark, files[1]))
    p = km.one_pass(read_point_files(spark, files[0]), seeds)
    assert p.new == [(0, [0.0, 1.0]), (1, [23 / 3, 2 / 3])]
    assert p.sizes == {0: 2, 1: 3}
    assert p.moved == 3


def test_ties_nan_and_empty_clusters(spark):
    seeds = [(0, [0.0, 0.0]), (1, [4.0, 0.0]), (2, [50.0, 50.0])]
    a = km.assign_clusters(points(spark, [[2.0, 0.0], [math.nan, 0.0], [4.0, 1.0], None]), seeds)
    got = {r["id"]: (r["cluster"], r["sq_dist"]) for r in a.collect()}
    assert got == {"p0": (0, 4.0), "p1": (-1, None), "p2": (1, 1.0)}
    new = km.update_centroids(a, 2).collect()
    assert sorted(r["cluster"] for r in new) == [0, 1]


def test_length_mismatch_fails(spark):
    with pytest.raises(Exception, match="length"):
        km.assign_clusters(points(spark, [[1.0]]), [(0, [0.0, 0.0])]).collect()


def test_no_seeds_fail(spark):
    with pytest.raises(ValueError):
        collect_centroids(spark.createDataFrame([], "cluster long, centroid array<double>"))


def test_movement_is_per_coordinate(spark):
    assert km.shift([0.0, 0.0], [1e-6, 1e-6])[1] is False
    assert km.shift([0.0, 0.0], [2e-6, 0.0])[1] is True
    old = centroids_frame(spark, [(0, [0.0, 0.0]), (1, [0.0, 0.0])])
    new = centroids_frame(spark, [(0, [1e-6, 1e-6]), (1, [2e-6, 0.0])])
    got = {r["cluster"]: r["moved"] for r in km.centroid_shift(old, new).collect()}
    assert got == {0: False, 1: True}


def test_quarantine_reasons(spark):
    # Made-up point lines, some broken on purpose.
    lines = spark.createDataFrame(
        [(x,) for x in ["p:1,2", "noise", "", "p:1,x", "p:NaN,1", "p:1,2,3", "p\t1, 2,"]], "line string"
    )
    got = {r["line"]: r["reason"] for r in check_point_lines(lines, 2).collect()}
    assert got == {
        "p:1,2": None, "noise": "no_vector", "": "no_vector", "p:1,x": "bad_number",
        "p:NaN,1": "not_finite", "p:1,2,3": "bad_length", "p\t1, 2,": None,
    }


def numpy_lloyd(x, seeds, max_passes):
    c = {k: np.array(v) for k, v in seeds}
    for n in range(1, max_passes + 1):
        ids = sorted(c)
        d = np.stack([((x - c[k]) ** 2).sum(axis=1) for k in ids], axis=1)
        nearest = np.array(ids)[d.argmin(axis=1)]
        new = {k: x[nearest == k].mean(axis=0) for k in ids if (nearest == k).any()}
        moved = len(new) < len(c) or any(np.abs(new[k] - c[k]).max() > 1e-6 for k in new)
        c = new
        if not moved:
            return c, n
    return c, max_passes


def test_matches_numpy(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 10, size=(5, 4))
    x = np.concatenate([rng.normal(c, 1.5, size=(rng.integers(20, 120), 4)) for c in centres])
    seeds = [(i, [float(v) for v in x[i * 37]]) for i in range(5)]
    want, passes = numpy_lloyd(x, seeds, 100)
    run = km.kmeans(points(spark, [[float(v) for v in row] for row in x]).repartition(7), seeds)
    assert len(run.passes) == passes
    for k, v in run.centroids:
        assert np.allclose(v, want[k], rtol=0, atol=1e-9)
    costs = [p.cost for p in run.passes]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_restart_finishes_like_an_uninterrupted_run(spark, files):
    seeds = collect_centroids(read_centroid_files(spark, files[1]))
    pts = read_point_files(spark, files[0])
    out = os.path.join(tempfile.mkdtemp(prefix="kmeans-restart-"), "run")
    km.kmeans(pts, seeds, max_passes=1, output=out)
    # A pass that stopped while writing: a folder without its completion marker.
    os.makedirs(sinks.iteration_path(out, 1))
    assert sinks.completed_iterations(spark, out)[1] == [0]
    run = resume_kmeans_job(spark, pts, seeds, out)
    assert run.converged and run.count == 3
    assert run.centroids == [(0, [1.0, 2 / 3]), (1, [10.0, 1.0])]


def test_restart_ignores_passes_of_an_older_run(spark, files):
    seeds = collect_centroids(read_centroid_files(spark, files[1]))
    pts = read_point_files(spark, files[0])
    out = os.path.join(tempfile.mkdtemp(prefix="kmeans-reused-"), "run")
    km.kmeans(pts, seeds, output=out)  # leaves three passes
    others = points(spark, [[float(i % 9), float(i % 5)] for i in range(40)])
    for data, start in ((others, seeds), (others, [(0, [0.0, 0.0]), (1, [8.0, 4.0])])):
        km.kmeans(data, start, max_passes=1, output=out)
        assert sinks.completed_iterations(spark, out)[1] == [0]
        run, whole = resume_kmeans_job(spark, data, start, out), km.kmeans(data, start)
        assert (run.centroids, run.count, run.converged) == (whole.centroids, whole.count, whole.converged)
        again = resume_kmeans_job(spark, data, start, out)
        assert (again.centroids, again.count, again.converged) == (whole.centroids, whole.count, whole.converged)


def test_runs_without_a_usable_point(spark):
    seeds = [(0, [0.0, 0.0]), (1, [1.0, 1.0])]
    for vectors in ([], [[math.nan, 0.0], [0.0, math.nan]]):
        pts = points(spark, vectors).withColumn("point_id", F.lit("p")).withColumn("observed_at", F.current_timestamp())
        run = km.kmeans(pts, seeds)
        assert run.centroids == []
        assert km.cluster_cost(pts, run.centroids).collect() == []
        assert km.outliers(pts, run.centroids).collect() == []
        assert [r["cluster"] for r in km.assign_clusters(pts, run.centroids).collect()] == [-1] * len(vectors)


def test_cluster_reports_match_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(0, 6, (200, 2)).astype(float)
    seeds = [(0, [0.0, 0.0]), (3, [5.0, 5.0]), (4, [5.0, 0.0])]
    t = datetime.datetime(2026, 3, 1)
    rows = [(f"p{i % 50}", v.tolist(), t + datetime.timedelta(seconds=i)) for i, v in enumerate(vectors)]
    pts = spark.createDataFrame(rows, "point_id string, features array<double>, observed_at timestamp")
    distances = np.stack([((vectors - c) ** 2).sum(axis=1) for _, c in seeds])
    nearest, best = distances.argmin(axis=0), distances.min(axis=0)
    found = {r["cluster"]: (r["size"], r["sse"], r["max_sq_dist"]) for r in km.cluster_cost(pts, seeds).collect()}
    assert found == {c: ((nearest == k).sum(), best[nearest == k].sum(), best[nearest == k].max()) for k, (c, _) in enumerate(seeds)}
    order = sorted(range(200), key=lambda i: (-best[i], f"p{i % 50}", i))[:30]  # many distances tie
    far = km.outliers(pts, seeds, 30).collect()
    assert [(r["rank"], r["point_id"], r["sq_dist"]) for r in far] == [(k + 1, f"p{i % 50}", best[i]) for k, i in enumerate(order)]
    apart = {r["cluster"]: (r["nearest"], r["sq_dist"]) for r in km.separation(spark, seeds).collect()}
    assert apart == {0: (4, 25.0), 3: (4, 25.0), 4: (0, 25.0)}
    trace = km.trace_frame(spark, km.kmeans(pts, seeds)).collect()
    assert trace[0]["cost"] == best.sum() and trace[0]["clusters"] == 3 and trace[-1]["moved"] == 0


def test_assignment_does_not_shuffle_points(spark):
    pts = points(spark, [[float(i), 0.0] for i in range(50)]).repartition(5)
    a = km.assign_clusters(pts, [(0, [0.0, 0.0]), (1, [9.0, 0.0])]).where("cluster >= 0")
    plan = a._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # only the repartition made above
    assert plan.count("ArrowEvalPython") == 1  # one batched evaluation, even under a filter
    assert "BatchEvalPython" not in plan and "NestedLoopJoin" not in plan


def test_batched_nearest_matches_sql_form(spark):

    from tessera.functions.vectors import nearest_centroid, nearest_fields, nearest_struct

    rng = np.random.default_rng(3)
    seeds = [(c, [float(x) for x in rng.integers(0, 4, 3)]) for c in (5, 1, 9, 2)]
    vectors = [[float(x) for x in rng.integers(0, 4, 3)] for _ in range(300)]
    vectors += [[float(x) for x in rng.normal(0, 3, 3)] for _ in range(300)]
    vectors += [[math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0], [None, 1.0, 1.0], [1e300, 1e300, 1e300]]
    df = points(spark, vectors).repartition(3)
    a = df.select("id", nearest_centroid(F.col("features"), seeds).alias("u"), nearest_struct("features", seeds).alias("s"))
    u_cluster, u_dist = nearest_fields(F.col("u"))
    s_cluster, s_dist = nearest_fields(F.col("s"))
    rows = a.select("id", u_cluster.alias("uc"), u_dist.alias("ud"), s_cluster.alias("sc"), s_dist.alias("sd")).collect()
    assert len(rows) == len(vectors)
    for r in rows:
        assert (r["uc"], r["ud"]) == (r["sc"], r["sd"]), r


def test_assignments_job_agrees_with_the_run(spark, data_root):
    from tessera.plans import clustering as plans

    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="kmeans-assign-"), "run")
    a = plans.kmeans_assignments_job(spark, folder, out)
    result = {r["cluster"]: r for r in plans.kmeans_job(spark, folder).collect()}
    assert a.count() == plans.file_points(spark, folder).where("features IS NOT NULL").count()
    sizes = {r["cluster"]: r["count"] for r in a.where("cluster >= 0").groupBy("cluster").count().collect()}
    assert all(r["converged"] for r in result.values())
    assert sizes == {c: r["size"] for c, r in result.items()}
    assert sinks.completed_iterations(spark, out)[1] == list(range(next(iter(result.values()))["passes"]))
