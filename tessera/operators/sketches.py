"""Approximate answers for very large inputs, each with a stated error bound."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import graph


def _colour(node: F.Column, colours: int, seed: int) -> F.Column:
    return F.pmod(F.xxhash64(node, F.lit(seed)), F.lit(colours))


def approx_triangle_count(mutual: DataFrame, colours: int = 1, seed: int = 17) -> DataFrame:
    """``triangles_estimate, mutual_pairs`` for an undirected ``src<dst`` graph.

    Colour-coding sparsification (Pagh and Tsourakakis, "Colorful triangle
    counting and a MapReduce implementation", 2012): every node gets one of
    ``colours`` hash colours and only pairs whose ends share a colour are
    kept.  A triangle survives with probability 1/colours^2, so the count of
    the sparse graph times colours^2 is unbiased, while the work drops roughly
    by ``colours``.  One colour, the default, gives the exact count; more
    are the caller's choice, as triangles around one hub survive or vanish
    together and no error bound holds for every graph.
    """
    pairs = mutual.select("src", "dst")
    kept = pairs.where(_colour(F.col("src"), colours, seed) == _colour(F.col("dst"), colours, seed)) if colours > 1 else pairs
    estimate = (F.col("triangles") * float(colours**2)).alias("triangles_estimate")
    total = pairs.agg(F.count(F.lit(1)).alias("mutual_pairs"))
    return graph.count_triangles(kept).select(estimate).join(total)  # one row each


def approx_distinct(values: DataFrame, column: str, rsd: float = 0.01) -> F.Column:
    return F.approx_count_distinct(column, rsd)


def approx_quantiles(values: DataFrame, column: str, qs: list[float], accuracy: int = 10_000,
                     q_name: str = "q", value_name: str = "value") -> DataFrame:
    """One row per q: a value of ``column`` whose rank is within n/accuracy of q*n.

    Uses Spark's mergeable quantile summaries (Greenwald-Khanna), so one pass
    and a bounded sketch per partition.
    """
    est = values.agg(F.percentile_approx(column, list(qs), accuracy).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", value_name)
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias(q_name), value_name)


def heavy_hitters(tokens: DataFrame, column: str, share: float = 0.005, slack: float = 0.001) -> DataFrame:
    """Values occurring more than ``share`` of all rows, with counts within ``slack`` of it.

    Spark's ``approx_top_k`` keeps a frequent-items sketch per task and merges
    them; with 8/slack tracked items no count is off by half of ``slack``.
    Every value above ``share`` is reported and none below ``share - slack``.
    Null values are not counted.
    """
    most = math.ceil(1 / (share - slack))  # no more values can be that frequent
    top = F.expr(f"approx_top_k({column}, {most}, {math.ceil(8 / slack)})")
    found = tokens.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") > (share - slack / 2) * F.col("n"))
        .select(F.col("item").alias(column), F.col("count").alias("count_estimate"))
    )
