"""PageRank of a directed link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import drop_null_ends
from tessera.session import Scratch

DAMPING = 0.85
TOLERANCE = 1e-6  # largest relative change of a rank in the last round
MAX_ROUNDS = 200
TARGETS = 1000  # about as many links of one node stand in one row


def pagerank(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``node, rank`` for every id in ``src, dst``; the ranks sum to 1.

    Repeated links count once and self-loops not at all; the rank of nodes
    without outgoing links is shared by all.  A round joins the ranks, one
    row per node, to the links and sums per target with partial aggregation,
    so no hub's links gather in one task.
    """
    scratch = Scratch(links.sparkSession, "pagerank")
    rows = drop_null_ends(links).select("src", "dst").distinct()
    edges = scratch.table(rows)
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    edges = edges.where("src <> dst")
    out = scratch.table(edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out")))
    part = F.expr(f"pmod(xxhash64(dst), ceil(out / {TARGETS}))")
    targets = edges.join(out.withColumnRenamed("node", "src"), "src").groupBy("src", part.alias("part")).agg(F.collect_list("dst").alias("targets"))
    targets = scratch.table(targets.drop("part"))
    nodes = scratch.table(nodes.join(out, "node", "left"))
    n = nodes.count()
    ranks = scratch.table(nodes.withColumn("rank", F.lit(1.0 / max(n, 1))))
    for _ in range(MAX_ROUNDS if n else 0):
        idle = ranks.where("out is null").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        shares = ranks.where("out is not null").select(F.col("node").alias("src"), (F.col("rank") / F.col("out")).alias("share"))
        given = targets.join(shares.hint("shuffle_hash"), "src").select(F.explode("targets").alias("node"), "share")
        gained = given.groupBy("node").agg(F.sum("share").alias("gained")).hint("shuffle_hash")
        rank = (1 - damping + damping * idle) / n + damping * F.coalesce("gained", F.lit(0.0))
        now = ranks.withColumnRenamed("rank", "before").join(gained, "node", "left").select("node", "out", "before", rank.alias("rank"))
        now = scratch.table(now)
        change = now.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
        scratch.drop(ranks)
        ranks = now.drop("before") if change > tolerance else now
        if change <= tolerance:
            break
    return ranks.select("node", "rank")
