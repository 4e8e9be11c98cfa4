"""Seeds chosen from the points, and the run over every number of clusters."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tessera.operators import clustering as km
from tessera.operators.seeding import choose_seeds
from tessera.plans import clustering as plans
from tessera.sources.points import collect_centroids, read_centroid_files


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_seed_file_is_a_good_start(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="seeds-"), "file")
    lines = plans.seed_file_job(spark, folder, out).orderBy("cluster").collect()
    seeds = [(x["cluster"], x["centroid"]) for x in lines]
    assert collect_centroids(read_centroid_files(spark, f"{out}/part-*")) == seeds and len({tuple(v) for _, v in seeds}) == 12
    pts = plans.file_points(spark, folder)

    def cost(centroids):
        return km.cluster_cost(pts, centroids).agg({"sse": "sum"}).first()[0]

    assert cost(seeds) <= 3 * cost(km.kmeans(pts, plans.seeds(spark, folder)).centroids)


def test_fewer_vectors_than_seeds(spark):
    rows = [([1.0, 2.0],)] * 5 + [([3.0, 4.0],), ([math.nan, 0.0],), (None,)]
    points = spark.createDataFrame(rows, "features array<double>")
    assert sorted(v for _, v in choose_seeds(points)) == [[1.0, 2.0], [3.0, 4.0]]
    assert choose_seeds(points.limit(0)) == []


def test_sweep_ends_with_the_whole_run(spark, folder):
    sweep = sorted(plans.kmeans_k_sweep(spark, folder).collect())
    final = plans.kmeans(spark, folder).collect()
    assert [x["k"] for x in sweep] == list(range(1, 13))
    assert (sweep[-1]["clusters"], sweep[-1]["passes"], sweep[-1]["converged"]) == (len(final), final[0]["passes"], final[0]["converged"])
    assert sweep[-1]["cost"] == pytest.approx(plans.kmeans_cluster_cost(spark, folder).agg({"sse": "sum"}).first()[0])
    assert sweep[-1]["cost"] < sweep[0]["cost"]
