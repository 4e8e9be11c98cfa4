"""Connected components of an undirected graph by alternating large-star and small-star.

The method of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii
("Connected Components in MapReduce and Beyond", SoCC 2014): each round
rewires every node's neighbourhood towards the smallest id it can see, so
the graph collapses into one star per component, centred on the component's
smallest id, in O(log^2 n) rounds.

An edge is kept once, from its larger end ``a`` to its smaller end ``b``, so a
node's smallest neighbour is one minimum over its own edges.  The minima hold
one row per node and are written before they are joined, which lets Spark
split the edges of a hub or of a giant component's centre over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import Scratch


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    joined = edges.join(smallest, edges["b"] == smallest["node"], "left")
    return joined.select("a", F.coalesce("m", "b").alias("b")).distinct()


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    joined = edges.join(smallest, edges["a"] == smallest["node"])
    spokes = joined.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(smallest.select(F.col("node").alias("a"), F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets, and for others only by a chance of 2^-64."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """``node, component, size`` for every node with at least one edge.

    ``component`` is the smallest id (binary order) reachable from the node.
    Each round's edges replace the last round's in the shared folder.
    """
    scratch = Scratch(edges.sparkSession, "components")
    x, y = F.col(src), F.col(dst)
    oriented = edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a <> b")
    now = scratch.table(oriented.distinct())
    seen = _fingerprint(now)
    for _ in range(max_rounds):
        low = scratch.table(_smallest(now))
        wide = scratch.table(_large_star(now, low))
        low_wide = scratch.table(_smallest(wide))
        after = scratch.table(_small_star(wide, low_wide))
        scratch.drop(now, low, wide, low_wide)
        now, before, seen = after, seen, _fingerprint(after)
        if seen == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    # Only stars are left: every node but a centre has one edge, to its centre.
    sizes = scratch.table(now.groupBy(F.col("b").alias("component")).agg((F.count(F.lit(1)) + 1).alias("size")))
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(sizes, "component").select("node", "component", "size").unionByName(
        sizes.select(F.col("component").alias("node"), "component", "size")
    )
