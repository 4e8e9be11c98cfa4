"""Approximate operators checked against exact answers within their stated error."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import graph, sketches


def test_heavy_hitters_keep_every_frequent_value(spark):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(1.1))}" for _ in range(20000)]
    exact = Counter(words)
    n = len(words)
    df = spark.createDataFrame([(w,) for w in words], "term string").repartition(6)
    got = {r["term"]: r["count_estimate"] for r in sketches.heavy_hitters(df, "term", 0.005, 0.001).collect()}
    for w, c in exact.items():
        if c > 0.005 * n:
            assert w in got
        if w in got:
            assert abs(got[w] - c) <= 0.001 * n
            assert c > 0.004 * n


def test_quantiles_within_rank_error(spark):
    values = list(range(1, 10001))
    random.Random(5).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = {r["q"]: r["value"] for r in sketches.approx_quantiles(df, "x", [0.25, 0.5, 0.99], 1000).collect()}
    for q, v in got.items():
        assert abs(v - q * 10000) <= 10000 / 1000 + 1


def test_colour_coded_triangles_estimate(spark):
    # Many small cliques: the colour-coded estimate stays near the exact count.
    rng = random.Random(11)
    pairs = []
    for c in range(400):
        nodes = [f"{c}-{i}" for i in range(6)]
        pairs += [(a, b) for a, b in itertools.combinations(nodes, 2) if rng.random() < 0.9]
    mutual = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in pairs], "src string, dst string")
    exact = graph.count_triangles(mutual).collect()[0][0]
    est = sketches.approx_triangle_count(mutual, colours=2).collect()[0]["triangles_estimate"]
    assert abs(est - exact) <= 0.2 * exact
    assert sketches.approx_triangle_count(mutual).collect()[0]["triangles_estimate"] == exact


def test_distinct_estimate(spark):
    df = spark.range(0, 50000).select((F.col("id") % 12345).cast("string").alias("t"))
    est = df.agg(sketches.approx_distinct(df, "t", 0.01)).collect()[0][0]
    assert abs(est - 12345) <= 0.03 * 12345
