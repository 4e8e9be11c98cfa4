"""Which nodes of a directed graph reach each other, and over how many links.

Strongly connected components are nodes that can all reach each other.  Pairs of nodes linked both ways are merged first, which leaves a much smaller
graph.  Then every node takes the smallest id that reaches it (its colour).
A node that keeps its own id is the smallest of its component, and the
component is what leads back to it within its colour.  Found components are
taken out, edges between colours too, and the rest is coloured again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.graph import drop_null_ends, mutual_edges
from tessera.session import Scratch

# Nodes without links in or out are peeled off this often before each colouring; the colouring finds the others.
TRIMS = 3
# Levels of a search between two foldings of its tables into one.
FOLD_EVERY = 20


def _trimmed(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Edges that may lie on a cycle: something leads to their tail and away from their head."""
    for _ in range(TRIMS):
        tails = edges.select(F.col("a").alias("b")).distinct()
        heads = edges.select(F.col("b").alias("a")).distinct()
        kept = scratch.table(edges.join(heads, "a", "left_semi").join(tails, "b", "left_semi").select("a", "b"))
        same = kept.count() == edges.count()
        scratch.drop(edges)
        edges = kept
        if same:
            break
    return edges


def _colours(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """``node, colour``: the smallest node that reaches each node, itself included."""
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    colours = scratch.table(nodes.select("node", F.col("node").alias("colour"), F.lit(True).alias("new")))
    while True:
        # Only nodes whose colour has just changed pass it on.
        passed = edges.join(colours.where("new").select(F.col("node").alias("a"), "colour"), "a")
        least = scratch.table(passed.groupBy(F.col("b").alias("node")).agg(F.min("colour").alias("least")))
        better = F.coalesce(F.col("least") < F.col("colour"), F.lit(False))
        after = colours.join(least, "node", "left").select("node", F.when(better, F.col("least")).otherwise(F.col("colour")).alias("colour"), better.alias("new"))
        after = scratch.table(after)
        scratch.drop(colours, least)
        colours = after
        if colours.where("new").isEmpty():
            return colours.select("node", "colour")


def _led_back(scratch: Scratch, edges: DataFrame, colours: DataFrame) -> DataFrame:
    """``node, colour`` of the nodes that reach the node their colour is named after; ``edges`` join equal colours."""
    reached = front = scratch.table(colours.where("node = colour"))
    while not front.isEmpty():
        step = edges.join(front.select(F.col("node").alias("b")), "b", "left_semi").select(F.col("a").alias("node"), "colour").distinct()
        front = scratch.table(step.join(reached, "node", "left_anti"))
        reached = scratch.table(reached.unionByName(front))
    return reached


def strong_components(links: DataFrame) -> DataFrame:
    """``node, component, size`` for every node of the links ``src, dst``.

    ``component`` is the smallest id, in binary order, of the nodes that a node
    reaches and is reached by, itself included.  Links without a head are left
    out; self-loops and repeated links change nothing.
    """
    scratch = Scratch(links.sparkSession, "strong-components")
    ends = scratch.table(drop_null_ends(links).select("src", "dst").distinct())
    merged = scratch.table(connected_components(mutual_edges(ends)).select("node", F.col("component").alias("part")))

    def parts(edges: DataFrame, end: str, name: str) -> DataFrame:
        joined = edges.join(merged.withColumnRenamed("node", end), end, "left")
        return joined.withColumn(name, F.coalesce("part", end)).drop("part")

    edges = scratch.table(parts(parts(ends, "src", "a"), "dst", "b").where("a <> b").select("a", "b").distinct())
    found = None
    while True:
        edges = _trimmed(scratch, edges)
        if edges.isEmpty():
            break
        colours = _colours(scratch, edges)
        tail, head = colours.toDF("a", "colour"), colours.toDF("b", "head_colour")
        inside = scratch.table(edges.join(tail, "a").join(head, "b").where("colour = head_colour").select("a", "b", "colour"))
        back = _led_back(scratch, inside, colours)
        found = back if found is None else found.unionByName(back)
        done = back.select("node")
        rest = inside.join(done.toDF("a"), "a", "left_anti").join(done.toDF("b"), "b", "left_anti")
        edges = scratch.table(rest.select("a", "b"))

    nodes = ends.select(F.col("src").alias("node")).unionByName(ends.select(F.col("dst").alias("node"))).distinct()
    labelled = nodes.join(merged, "node", "left").withColumn("part", F.coalesce("part", "node"))
    if found is not None:
        labelled = labelled.join(found.toDF("part", "component"), "part", "left")
    else:
        labelled = labelled.withColumn("component", F.col("part"))
    labelled = scratch.table(labelled.select("node", F.coalesce("component", "part").alias("component")))
    sizes = scratch.table(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labelled.join(sizes, "component").select("node", "component", "size")


def hop_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """``source, node, hops``: the least number of links from each source to every node that it reaches.

    ``sources`` has a column ``source``; those that are in no link are left
    out, the others reach themselves with 0 hops.  All sources search at once,
    level by level, and only what the last level found is followed further.
    Repeated links and sources, self-loops and links without a head change nothing.
    """
    scratch = Scratch(links.sparkSession, "hops")
    edges = scratch.table(drop_null_ends(links).select("src", "dst").distinct())
    known = edges.select(F.explode(F.array("src", "dst")).alias("source"))
    start = sources.select("source").distinct().join(known, "source", "left_semi")
    reached = front = scratch.table(start.select("source", F.col("source").alias("node"), F.lit(0).cast("long").alias("hops")))
    level = 0
    while not front.isEmpty():
        level += 1
        step = front.join(edges, front["node"] == edges["src"]).select("source", F.col("dst").alias("node")).distinct()
        new = step.join(reached.select("source", "node"), ["source", "node"], "left_anti")
        front = scratch.table(new.withColumn("hops", F.lit(level).cast("long")))
        reached = reached.unionByName(front)
        if level % FOLD_EVERY == 0:
            reached = scratch.table(reached)
    return reached
