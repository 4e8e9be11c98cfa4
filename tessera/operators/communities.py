"""Tightly knit groups of an undirected ``src<dst`` graph, and contacts they suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import triangles
from tessera.session import Scratch

# Partners from which on a node is a hub: pairing all partners of a node costs the square of their number.
HUB = 1000


def truss_numbers(mutual: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``src, dst, truss`` per pair: the largest k whose k-truss contains it.

    Starts from each pair's triangle count and lowers it to the largest h
    such that h of its triangles have two other pairs of at least h, until
    nothing changes (Sariyuce, Seshadhri and Pinar, "Local Algorithms for
    Hierarchical Dense Subgraph Discovery", PVLDB 2018).  The triangles are
    listed once; every round is a join and an aggregation over them.
    """
    scratch = Scratch(mutual.sparkSession, "truss")
    pairs = scratch.table(mutual.select(F.struct("src", "dst").alias("pair")))
    sides = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in ("ab", "ac", "bc")]
    corners = scratch.table(triangles(pairs.select("pair.*")).select(F.xxhash64("a", "b", "c").alias("triangle"), F.explode(F.array(*sides)).alias("pair")))
    level = scratch.table(corners.groupBy("pair").agg(F.count(F.lit(1)).alias("h")))
    for _ in range(max_rounds):
        seen = corners.join(level, "pair")
        # The other two sides' lower level is the lowest of the three, or the
        # second lowest for the lowest side itself, which cannot lower it.
        lowest = seen.groupBy("triangle").agg(F.min("h").alias("low"))
        values = seen.join(lowest, "triangle").groupBy("pair", "h", "low").agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("pair").orderBy(F.col("low").desc()))
        after = values.withColumn("h2", F.least("low", at_least)).groupBy("pair").agg(F.first("h").alias("before"), F.max("h2").alias("h"))
        after = scratch.table(after)
        changed = not after.where("h <> before").isEmpty()
        scratch.drop(level)
        level = after.drop("before") if changed else after
        if not changed:
            break
    else:
        raise RuntimeError(f"truss numbers did not settle in {max_rounds} rounds")
    truss = (F.coalesce("h", F.lit(0)) + 2).cast("long").alias("truss")
    return pairs.join(level.select("pair", "h"), "pair", "left").select("pair.src", "pair.dst", truss)


def _best(candidates: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows per node by most common partners, then smaller id, with their rank."""
    order = Window.partitionBy("node").orderBy(F.col("common").desc(), F.col("suggested").asc())
    return candidates.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)


def partner_suggestions(mutual: DataFrame, n: int = 10, hub: int = HUB) -> DataFrame:
    """``node, rank, suggested, common``: who shares most partners with a node without being one.

    Ties go to the smaller id.  The partners of a hub, a node of more than
    ``hub`` partners, are not all paired with each other.  Nodes that share
    some other partner are paired, and the hubs they share are added to their
    count.  Candidates that share nothing but hubs are alike wherever they
    have the same hubs; of each such group only the first few by id can be
    among the best of a node, as many as it has partners of its own and ``n``.
    """
    scratch = Scratch(mutual.sparkSession, "suggestions")
    both = mutual.select("src", "dst").unionByName(mutual.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = scratch.table(both)
    degrees = scratch.table(both.groupBy("src").agg(F.count(F.lit(1)).alias("degree")))
    hubs = scratch.table(degrees.where(F.col("degree") > hub).select(F.col("src").alias("hub")))
    to_hubs = both.join(hubs, F.col("dst") == F.col("hub"))
    shared = scratch.table(to_hubs.groupBy("src").agg(F.sort_array(F.collect_list("hub")).alias("hubs")))
    is_hub = hubs.select(F.col("hub").alias("src"), F.lit(True).alias("is_hub"))
    ends = scratch.table(both.join(shared, "src", "left").join(is_hub, "src", "left"))

    # A hub's own candidates are counted in full, so no hubs are added to them.
    no_hubs = F.when(F.col("is_hub").isNull(), F.col("hubs")).alias("hubs")
    to = ends.select(F.col("src").alias("node"), no_hubs, F.col("dst").alias("partner"), "is_hub")
    to = to.join(hubs, F.col("partner") == F.col("hub"), "left").where("hub is null or is_hub").drop("hub", "is_hub")
    back = ends.select(F.col("dst").alias("partner"), F.col("src").alias("suggested"), F.col("hubs").alias("theirs"))
    pairs = to.join(back, "partner").where("node <> suggested").groupBy("node", "suggested", "hubs", "theirs").agg(F.count(F.lit(1)).alias("n"))
    in_common = F.when(F.col("hubs").isNotNull() & F.col("theirs").isNotNull(), F.size(F.array_intersect("hubs", "theirs")))
    counted = pairs.select("node", "suggested", (F.col("n") + F.coalesce(in_common, F.lit(0))).alias("common"))

    # Per group of nodes with the same hubs, the best candidates by these hubs alone.
    plain = shared.join(hubs, F.col("src") == F.col("hub"), "left_anti")
    most = plain.join(degrees, "src").agg(F.max("degree")).first()[0] or 0
    enough = n + 1 + most  # the node itself and its partners are passed over
    by_id = Window.partitionBy("hubs").orderBy("src")
    first = shared.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= enough)
    first = scratch.table(first.select(F.col("hubs").alias("theirs"), F.col("src").alias("suggested")))
    groups = scratch.table(shared.select("hubs").distinct())
    of_hub = groups.select("hubs", F.explode("hubs").alias("hub"))
    alike = of_hub.join(of_hub.select(F.col("hubs").alias("theirs"), "hub"), "hub").groupBy("hubs", "theirs").agg(F.count(F.lit(1)).alias("common"))
    listed = _best(alike.join(first, "theirs").select(F.col("hubs").alias("node"), "suggested", "common"), enough)
    listed = scratch.table(listed.select(F.col("node").alias("hubs"), "suggested", "common"))
    by_hubs = plain.select(F.col("src").alias("node"), "hubs").join(listed, "hubs").where("node <> suggested").select("node", "suggested", "common")

    known = both.select(F.col("src").alias("node"), F.col("dst").alias("suggested"))
    strangers = counted.unionByName(by_hubs).join(known, ["node", "suggested"], "left_anti")
    # A candidate can come from both sides; the higher count is the whole one.
    twice = _best(strangers, 2 * n).groupBy("node", "suggested").agg(F.max("common").alias("common"))
    return _best(twice, n).select("node", "rank", "suggested", "common")
