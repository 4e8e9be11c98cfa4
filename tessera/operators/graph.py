"""Graph operators on directed edge lists ``src, dst`` of string ids.

Ids are compared as stored, in binary string order ('10' < '2'), and never
parsed as numbers.  Most reports start from one aggregation, the pair
summary: every unordered pair of distinct ids with flags for the two
directions.  It needs a single shuffle, partial aggregation collapses
repeated links before the shuffle, and a hub's links spread over as many
keys as it has partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_day
from tessera.session import Scratch, reliable_checkpoint


def drop_null_ends(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def pair_summary(edges: DataFrame, time_col: str | None = None) -> DataFrame:
    """One row per unordered pair {lo, hi} of different ids linked either way.

    ``fwd``: lo->hi occurs; ``bwd``: hi->lo occurs; ``fwd_rows``/``bwd_rows``
    count the rows of each direction; with ``time_col``, ``fwd_first`` and
    ``bwd_first`` give each direction's earliest time.  Self-loops are
    left out.
    """
    e = drop_null_ends(edges).where(F.col("src") != F.col("dst"))
    forward = F.col("src") < F.col("dst")
    aggs = [
        F.sum(forward.cast("long")).alias("fwd_rows"),
        F.sum((~forward).cast("long")).alias("bwd_rows"),
    ]
    if time_col:
        aggs += [
            F.min(F.when(forward, F.col(time_col))).alias("fwd_first"),
            F.min(F.when(~forward, F.col(time_col))).alias("bwd_first"),
        ]
    summary = e.groupBy(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")
    ).agg(*aggs)
    return summary.withColumn("fwd", F.col("fwd_rows") > 0).withColumn("bwd", F.col("bwd_rows") > 0)


def self_loops(edges: DataFrame) -> DataFrame:
    """Distinct ids with a link to themselves, as ``node``."""
    return drop_null_ends(edges).where(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()


def _loop_pairs(edges: DataFrame) -> DataFrame:
    return self_loops(edges).select(F.col("node").alias("src"), F.col("node").alias("dst"))


def mutual_edges(edges: DataFrame, keep_self_loops: bool = False) -> DataFrame:
    """``src, dst``: each pair linked both ways, once, smaller id first.

    A self-loop is its own reverse; it is left out unless ``keep_self_loops``,
    which adds one ``(a, a)`` row per looped node.
    """
    s = pair_summary(edges)
    pairs = s.where("fwd AND bwd").select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    return pairs.unionByName(_loop_pairs(edges)) if keep_self_loops else pairs


def pairs_with_loops(edges: DataFrame) -> DataFrame:
    """``lo, hi, both`` for every unordered pair of linked ids, self-loops included.

    ``both`` is true when links run both ways; a self-loop is its own
    reverse.  One aggregation (partial per task) serves the mutual graph,
    the loops and the reciprocal links alike.
    """
    e = drop_null_ends(edges)
    return e.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).agg(
        (F.max(F.col("src") <= F.col("dst")) & F.max(F.col("src") >= F.col("dst"))).alias("both")
    )


def mutual_and_loops(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(mutual ``src, dst`` without loops, looped ``node``s) from ``pairs_with_loops``."""
    mutual = pairs.where(F.col("both") & (F.col("lo") < F.col("hi"))).select(
        F.col("lo").alias("src"), F.col("hi").alias("dst")
    )
    loops = pairs.where(F.col("lo") == F.col("hi")).select(F.col("lo").alias("node"))
    return mutual, loops


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed links whose reverse also occurs; a self-loop is its own reverse.

    Each qualifying pair is emitted in both directions, a loop once.
    """
    both_ways = F.array_distinct(
        F.array(F.struct(F.col("lo").alias("src"), F.col("hi").alias("dst")),
                F.struct(F.col("hi").alias("src"), F.col("lo").alias("dst")))
    )
    return pairs_with_loops(edges).where("both").select(F.explode(both_ways).alias("e")).select("e.src", "e.dst")


def canonical_edges(edges: DataFrame, keep_self_loops: bool = False) -> DataFrame:
    """Each linked pair once as (smaller, larger), one-way links included.

    Self-loops are left out unless ``keep_self_loops``.
    """
    e = drop_null_ends(edges)
    if not keep_self_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """``node, neighbors, out_degree``: distinct out-neighbours sorted, self-loops kept.

    Links are made distinct in their own shuffle first, so a node's
    repeated links never pile up in the task that builds its list.
    """
    distinct = drop_null_ends(edges).select("src", "dst").distinct()
    adj = distinct.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    return adj.select(
        F.col("src").alias("node"), "neighbors", F.size("neighbors").cast("long").alias("out_degree")
    )


def _per_node_directions(summary: DataFrame) -> DataFrame:
    """Two rows per pair: the node, whether it links out, in, and both ways."""
    return summary.select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("node"), F.col("fwd").alias("out"), F.col("bwd").alias("in")),
                F.struct(F.col("hi").alias("node"), F.col("bwd").alias("out"), F.col("fwd").alias("in")),
            )
        ).alias("d")
    ).select("d.node", "d.out", "d.in", (F.col("d.out") & F.col("d.in")).alias("mutual"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """``node, out_degree, in_degree, mutual``: distinct non-loop link counts per node."""
    per = _per_node_directions(pair_summary(edges))
    return per.groupBy("node").agg(
        F.sum(F.col("out").cast("long")).alias("out_degree"),
        F.sum(F.col("in").cast("long")).alias("in_degree"),
        F.sum(F.col("mutual").cast("long")).alias("mutual"),
    )


def reciprocity_by_node(edges: DataFrame) -> DataFrame:
    """``node, out_links, answered, ratio`` for nodes with a non-loop out-link."""
    per = _per_node_directions(pair_summary(edges)).where("out")
    agg = per.groupBy("node").agg(
        F.count(F.lit(1)).alias("out_links"), F.sum(F.col("mutual").cast("long")).alias("answered")
    )
    return agg.withColumn("ratio", F.col("answered") / F.col("out_links"))


def one_way_edges(edges: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Links never answered by a link back: ``src, dst, first_at, copies``."""
    s = pair_summary(edges, time_col).where(F.col("fwd") != F.col("bwd"))
    return s.select(
        F.when(F.col("fwd"), F.col("lo")).otherwise(F.col("hi")).alias("src"),
        F.when(F.col("fwd"), F.col("hi")).otherwise(F.col("lo")).alias("dst"),
        F.when(F.col("fwd"), F.col("fwd_first")).otherwise(F.col("bwd_first")).alias("first_at"),
        F.when(F.col("fwd"), F.col("fwd_rows")).otherwise(F.col("bwd_rows")).alias("copies"),
    )


def mutual_links_per_day(edges: DataFrame, time_col: str = "created_at") -> DataFrame:
    """``day, pairs``: pairs dated by the first link of their second direction."""
    s = pair_summary(edges, time_col).where("fwd AND bwd")
    became = F.greatest("fwd_first", "bwd_first")
    return s.groupBy(utc_day(became).alias("day")).agg(F.count(F.lit(1)).alias("pairs"))


def late_arrivals(edges: DataFrame, created: str = "created_at", loaded: str = "loaded_at", hours: int = 1) -> DataFrame:
    """``day, rows, late, max_delay_s`` per day of creation; every row counts."""
    delay_us = F.unix_micros(F.col(loaded)) - F.unix_micros(F.col(created))
    secs = F.floor(delay_us / 1_000_000).cast("long")
    return edges.groupBy(utc_day(created).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((delay_us > hours * 3_600_000_000).cast("long")).alias("late"),
        F.max(secs).alias("max_delay_s"),
    )


def hub_report(edges: DataFrame, threshold: int = 1000) -> DataFrame:
    """Nodes whose distinct out- or in-degree reaches ``threshold``."""
    d = node_degrees(edges)
    return d.where((F.col("out_degree") >= threshold) | (F.col("in_degree") >= threshold))


def top_followed(edges: DataFrame, n: int = 20) -> DataFrame:
    """``rank, node, in_degree, mutual``: the ``n`` nodes with most distinct followers."""
    d = node_degrees(edges).where(F.col("in_degree") > 0)
    order = [F.col("in_degree").desc(), F.col("node").asc()]
    top = d.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "node", "in_degree", "mutual"
    )


# ---------------------------------------------------------------- triangles


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("lo", "hi")).alias("node"))


def pair_degrees(pairs: DataFrame) -> DataFrame:
    """``node, degree`` in an undirected graph of ``lo, hi`` pairs."""
    return _ends(pairs).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def oriented_by_degree(pairs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Orient each pair from its lower-ranked to its higher-ranked end.

    The rank is (degree, id).  Every node then has at most sqrt(2m) out-edges
    (m pairs), so pairing a node's out-edges yields O(m^1.5) wedges overall
    however skewed the degrees are: a hub points only to other hubs.
    The degrees are written before they are joined, which lets Spark split a
    hub's pairs over many tasks, and so are the oriented edges, which the
    triangle search reads three times.
    ``carry`` names direction flags ``fwd``/``bwd`` (lo->hi, hi->lo) that
    are turned into ``f_uv``/``f_vu`` for the oriented edge u->v.
    """
    scratch = Scratch(pairs.sparkSession, "oriented-pairs")
    deg = scratch.table(pair_degrees(pairs))
    d_lo = deg.select(F.col("node").alias("lo"), F.col("degree").alias("d_lo"))
    d_hi = deg.select(F.col("node").alias("hi"), F.col("degree").alias("d_hi"))
    p = pairs.join(d_lo, "lo").join(d_hi, "hi")
    rank_lo = F.struct(F.col("d_lo").alias("d"), F.col("lo").alias("n"))
    rank_hi = F.struct(F.col("d_hi").alias("d"), F.col("hi").alias("n"))
    lo_first = rank_lo < rank_hi
    cols = [
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("v"),
        F.when(lo_first, rank_hi).otherwise(rank_lo).alias("rv"),
    ]
    if "fwd" in carry:
        cols += [
            F.when(lo_first, F.col("fwd")).otherwise(F.col("bwd")).alias("f_uv"),
            F.when(lo_first, F.col("bwd")).otherwise(F.col("fwd")).alias("f_vu"),
        ]
    return scratch.table(p.select(*cols))


def closed_wedges(pairs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every triangle of the undirected ``lo, hi`` pairs once, as ``u, v, w``.

    u is the lowest-ranked corner, v the middle and w the highest, by
    (degree, id).  With ``carry=('fwd',)`` the rows also hold the direction
    flags of the three sides: ``f_uv, f_vu, f_uw, f_wu, f_vw, f_wv``.
    """
    o = oriented_by_degree(pairs, carry)
    flags = "fwd" in carry
    o1 = o.select("u", "v", F.col("rv").alias("r1"), *(["f_uv", "f_vu"] if flags else []))
    o2 = o.select(
        "u", F.col("v").alias("w"), F.col("rv").alias("r2"),
        *([F.col("f_uv").alias("f_uw"), F.col("f_vu").alias("f_wu")] if flags else []),
    )
    wedges = o1.join(o2, "u").where(F.col("r1") < F.col("r2")).drop("r1", "r2")
    o3 = o.select(
        F.col("u").alias("v"), F.col("v").alias("w"),
        *([F.col("f_uv").alias("f_vw"), F.col("f_vu").alias("f_wv")] if flags else []),
    )
    return wedges.join(o3, ["v", "w"])


def _as_pairs(undirected: DataFrame) -> DataFrame:
    return undirected.select(F.col("src").alias("lo"), F.col("dst").alias("hi"))


def triangles(mutual: DataFrame) -> DataFrame:
    """``a, b, c`` with a < b < c: each triangle of an undirected ``src<dst`` graph once."""
    t = closed_wedges(_as_pairs(mutual))
    corners = F.sort_array(F.array("u", "v", "w"))
    return t.select(corners.alias("t")).select(
        F.col("t")[0].alias("a"), F.col("t")[1].alias("b"), F.col("t")[2].alias("c")
    )


def count_triangles(mutual: DataFrame) -> DataFrame:
    """One row ``triangles``: the triangle count of an undirected ``src<dst`` graph; 0 if none."""
    return closed_wedges(_as_pairs(mutual)).agg(F.count(F.lit(1)).alias("triangles"))


def two_hop_paths(mutual: DataFrame) -> DataFrame:
    """``a, b, c`` with a->b and b->c, edges oriented from smaller to larger id.

    The output itself has one row per path, so a node in the middle of many
    paths yields many rows; adaptive execution splits that join key.
    """
    ab = mutual.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    bc = mutual.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    return ab.join(bc, "b").select("a", "b", "c")


def mutual_degrees(mutual: DataFrame) -> DataFrame:
    """``node, degree``: mutual partners per node."""
    return pair_degrees(_as_pairs(mutual))


def triangles_per_node(mutual: DataFrame) -> DataFrame:
    """``node, degree, triangles`` for every node with a mutual partner."""
    t = closed_wedges(_as_pairs(mutual))
    per = t.select(F.explode(F.array("u", "v", "w")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return mutual_degrees(mutual).join(per, "node", "left").select(
        "node", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def clustering_coefficient(per_node: DataFrame) -> DataFrame:
    """``node, coefficient, average`` for nodes of degree 2 or more.

    The per-node table is checkpointed, so the average (a single number
    brought to the driver) and the rows share one computation.
    """
    c = per_node.where(F.col("degree") >= 2).select(
        "node", (F.col("triangles") * 2 / (F.col("degree") * (F.col("degree") - 1))).alias("coefficient")
    )
    c = reliable_checkpoint(c)
    avg = c.agg(F.avg("coefficient")).first()[0]
    return c.withColumn("average", F.lit(avg).cast("double"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``degree, nodes``: how many nodes have each degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


def transitive_triples(edges: DataFrame) -> DataFrame:
    """``a, b, c`` for every a->b, b->c and a->c all present in ``src, dst``.

    The triples that ``count_transitive_triples`` counts, found in the same
    way: those on three ids from the direction flags of each undirected
    triangle, those with repeated ids from the self-loops.
    """
    scratch = Scratch(edges.sparkSession, "triples")
    e = scratch.table(drop_null_ends(edges).select("src", "dst").distinct())
    tri = closed_wedges(pair_summary(e).select("lo", "hi", "fwd", "bwd"), carry=("fwd",))
    orders = [(a, b, c) for a in "uvw" for b in "uvw" for c in "uvw" if len({a, b, c}) == 3]

    def triple(a: str, b: str, c: str) -> F.Column:
        present = F.col(f"f_{a}{b}") & F.col(f"f_{b}{c}") & F.col(f"f_{a}{c}")
        return F.when(present, F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c")))

    distinct_ids = tri.select(F.explode(F.array_compact(F.array(*[triple(*o) for o in orders]))).alias("t")).select("t.*")
    loops = scratch.table(self_loops(e))  # written, so that a hub's join splits
    proper = e.where("src <> dst")
    own = loops.select(F.col("node").alias("a"), F.col("node").alias("b"), F.col("node").alias("c"))
    out = loops.join(proper, F.col("node") == F.col("src")).select(F.col("src").alias("a"), F.col("src").alias("b"), F.col("dst").alias("c"))
    into = loops.join(proper, F.col("node") == F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("dst").alias("c"))
    back = loops.join(reciprocal_edges(proper), F.col("node") == F.col("src")).select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("src").alias("c"))
    return distinct_ids.unionByName(own).unionByName(out).unionByName(into).unionByName(back)


def count_transitive_triples(edges: DataFrame) -> DataFrame:
    """One row ``triangles``: triples (a, b, c) with a->b, b->c and a->c all present.

    Links are taken as given (not reordered) and made distinct; ids may be
    equal, so self-loops take part.  Triples on three different ids are
    counted per undirected triangle from the direction flags of its sides,
    found by the degree-ordered enumeration; triples with repeated ids
    reduce to per-node degree sums.  A 3-cycle alone gives 0.
    """
    e = drop_null_ends(edges).select("src", "dst")
    summary = pair_summary(e)
    tri = closed_wedges(summary.select("lo", "hi", "fwd", "bwd"), carry=("fwd",))
    flag = {("u", "v"): "f_uv", ("v", "u"): "f_vu", ("u", "w"): "f_uw", ("w", "u"): "f_wu",
            ("v", "w"): "f_vw", ("w", "v"): "f_wv"}
    corners = ("u", "v", "w")
    orders = [(a, b, c) for a in corners for b in corners for c in corners if len({a, b, c}) == 3]
    per_triangle = sum(
        (F.col(flag[(a, b)]) & F.col(flag[(b, c)]) & F.col(flag[(a, c)])).cast("long") for a, b, c in orders
    )
    distinct_ids = tri.agg(F.coalesce(F.sum(per_triangle), F.lit(0)).alias("n"))
    # Triples with repeated ids: (a,a,a) per loop; (a,a,c) a loop at a and a->c;
    # (a,c,c) a loop at c and a->c; (a,b,a) a loop at a and both a->b, b->a.
    loops = self_loops(e)
    per = _per_node_directions(summary).groupBy("node").agg(
        F.sum(F.col("out").cast("long")).alias("o"),
        F.sum(F.col("in").cast("long")).alias("i"),
        F.sum(F.col("mutual").cast("long")).alias("m"),
    )
    repeated = loops.join(per, "node", "left").agg(
        F.coalesce(F.sum(1 + F.coalesce("o", F.lit(0)) + F.coalesce("i", F.lit(0)) + F.coalesce("m", F.lit(0))), F.lit(0))
        .alias("n")
    )
    total = distinct_ids.unionByName(repeated).agg(F.sum("n").cast("long").alias("triangles"))
    return total


def count_triangles_with_loops(mutual: DataFrame, loops: DataFrame) -> DataFrame:
    """Triangle total when each self-loop node also counts 1 plus its mutual partners.

    This is the count of triples a <= b <= c over the pairs and loops,
    which older jobs reported.
    """
    base = count_triangles(mutual).select(F.col("triangles").alias("n"))
    deg = mutual_degrees(mutual)
    extra = loops.join(deg, "node", "left").agg(
        F.coalesce(F.sum(1 + F.coalesce("degree", F.lit(0))), F.lit(0)).alias("n")
    )
    return base.unionByName(extra).agg(F.sum("n").cast("long").alias("triangles"))


def mutual_triangle_count(edges: DataFrame, keep_self_loops: bool = False) -> DataFrame:
    """One row ``triangles``: triangles of the mutual graph of directed ``edges``.

    With ``keep_self_loops`` every self-loop also counts, as 1 plus its
    node's mutual degree: the total of triples a <= b <= c when loops are
    kept as pairs (a, a).
    """
    if keep_self_loops:
        return count_triangles_with_loops(*mutual_and_loops(pairs_with_loops(edges)))
    return count_triangles(mutual_edges(edges))


def component_triangles(per_node: DataFrame, labels: DataFrame) -> DataFrame:
    """``component, nodes, pairs, triangles`` per connected component.

    ``per_node`` is ``triangles_per_node``'s table and ``labels`` is
    ``connected_components``' table; both hold one row per node, so the join
    is even, and partial aggregation keeps a giant component from gathering
    its nodes' rows in one task.  Each pair is seen from both ends and each
    triangle from its three corners.
    """
    joined = per_node.join(labels.select("node", "component"), "node")
    return joined.groupBy("component").agg(
        F.count(F.lit(1)).alias("nodes"),
        (F.sum("degree") / 2).cast("long").alias("pairs"),
        (F.sum("triangles") / 3).cast("long").alias("triangles"),
    )

