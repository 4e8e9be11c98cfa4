"""Reports per day under other session time zones, and joins whose hot keys are split."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering, corpus_checks, graph, text
from tessera.operators.components import connected_components
from tessera.session import Scratch

ROWS = [(str(i % 7), str(i % 5), i) for i in range(200)]


@pytest.fixture
def settings(spark):
    """Sets session options for one test."""
    before = {}

    def put(**options):
        for key, value in options.items():
            name = key.replace("__", ".")
            before.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield put
    for name, value in before.items():
        spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def _daily(spark):
    at = F.timestamp_micros(F.lit(1_772_000_000_000_000) + F.col("n") * 7_000_000_000)
    rows = spark.createDataFrame(ROWS, "src string, dst string, n long").withColumn("at", at)
    docs = rows.select(F.lit("d").alias("doc"), F.col("src").alias("text"), "at")
    points = rows.select("at", F.array(F.col("n").cast("double")).alias("features"))
    return [
        text.daily_term_counts(docs, "at"),
        graph.mutual_links_per_day(rows, "at"),
        graph.late_arrivals(rows, "at", "at"),
        clustering.cluster_sizes_per_day(points, [(0, [0.0]), (1, [150.0])], "at"),
    ]


def test_days_do_not_depend_on_the_time_zone(spark, settings):
    found = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        settings(spark__sql__session__timeZone=zone)
        found.append([sorted(map(tuple, df.collect())) for df in _daily(spark)])
    assert found[0] == found[1] == found[2]
    assert {type(r[0]) for report in found[0] for r in report} == {datetime.date}


def _hub_graph(spark):
    """One node with thousands of partners, and some triangles."""
    r = random.Random(1)
    pairs = [("0", f"{i:05d}x") for i in range(6000)]
    pairs += [tuple(sorted((f"{r.randrange(6000):05d}x", f"{r.randrange(6000):05d}x"))) for _ in range(3000)]
    return spark.createDataFrame([p for p in set(pairs) if p[0] != p[1]], "src string, dst string").repartition(8)


def _looped_hub(spark):
    return spark.range(8000).select(F.lit("0").alias("src"), F.col("id").cast("string").alias("dst")).repartition(8)


def _common_term(spark):
    return spark.range(8000).select(F.when(F.col("id") % 4 > 0, "the").otherwise(F.col("id").cast("string")).alias("term"), F.col("id").cast("string").alias("doc"), F.lit(1).cast("long").alias("tf")).repartition(8)


def _large_file(spark):
    path = F.when(F.col("id") % 4 > 0, "a/large.txt").otherwise(F.concat(F.lit("b/"), "id"))
    return spark.range(8000).select(path.alias("path"), F.col("id").alias("line_no"), F.lit("x").alias("text"), F.timestamp_seconds(F.lit(1)).alias("written_at")).repartition(8)


JOBS = {
    "triangles": lambda spark: graph.count_triangles(_hub_graph(spark)),
    "triples at a node linked to itself": lambda spark: graph.transitive_triples(_looped_hub(spark)),
    "components": lambda spark: connected_components(_hub_graph(spark)),
    "tf-idf": lambda spark: text.tf_idf(_common_term(spark)),
    "newest versions": lambda spark: corpus_checks.newest_versions(_large_file(spark), deduplicated=True),
}


@pytest.mark.parametrize("name", JOBS)
def test_hot_keys_are_split(spark, settings, monkeypatch, name):
    skew = "spark__sql__adaptive__skewJoin__"
    settings(**{f"{skew}skewedPartitionThresholdInBytes": "4k", f"{skew}skewedPartitionFactor": "1.5"})
    settings(spark__sql__adaptive__advisoryPartitionSizeInBytes="4k", spark__sql__autoBroadcastJoinThreshold="-1")
    settings(spark__sql__adaptive__autoBroadcastJoinThreshold="-1", spark__sql__shuffle__partitions="16", spark__sql__files__maxPartitionBytes="4k", spark__sql__files__openCostInBytes="4k")
    settings(spark__sql__adaptive__coalescePartitions__enabled="false")
    plans, write = [], Scratch.table

    def ran(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def table(self, df):
        ran(df)
        return write(self, df)

    monkeypatch.setattr(Scratch, "table", table)
    ran(JOBS[name](spark))
    assert any("skew=true" in plan for plan in plans)
