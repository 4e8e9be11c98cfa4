"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

import os

import pytest

from tessera.operators import clustering as km
from tessera.plans import clustering as c
from tessera.plans import graph as g
from tessera.plans import text as t


def snapshot(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [t.inverted_index, t.document_stats, g.triangles_per_node, g.mutual_components,
                                 g.one_way_edges, c.cluster_sizes_per_day])
def test_same_result_for_any_shuffle_partitions(spark, folder, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "33"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(snapshot(job(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_kmeans_same_for_any_input_partitions(spark, folder):
    pts = c.points(spark, folder)
    seeds = c.seeds(spark, folder)
    runs = [km.kmeans(pts.repartition(n), seeds) for n in (1, 5, 16)]
    assert len({len(r.passes) for r in runs}) == 1
    for a, b in zip(runs, runs[1:]):
        assert [cl for cl, _ in a.centroids] == [cl for cl, _ in b.centroids]
        for (_, u), (_, v) in zip(a.centroids, b.centroids):
            assert max(abs(x - y) for x, y in zip(u, v)) < 1e-9


def test_spread_only_widens_narrow_inputs(spark):
    from tessera.plans.tables import spread

    want = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == want
    wide = spark.range(100).repartition(want + 3)
    assert spread(wide) is wide
    assert spread(narrow).count() == 100
