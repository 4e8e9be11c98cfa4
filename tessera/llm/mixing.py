"""Mixing sources to target weights by repeating documents a Poisson number of times.

Each source has a repetition rate that brings its text to its target share.
A document's count is the Poisson quantile of a uniform number hashed from
the document, so runs agree, and no document waits for another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

# Without target weights, a source's share is its natural share to this power:
# 1 keeps the natural mix and 0 gives all sources the same share.
SMOOTHING = 0.7


def _poisson_cdf(rates: DataFrame) -> DataFrame:
    """``source, cdf``: cumulative Poisson probabilities from 0 up to where only 1 remains, for rates above 0."""
    rate, k = F.col("rate"), F.col("k")
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    upto = Window.partitionBy("source").orderBy("k")
    steps = rates.where(rate > 0).select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    log_factorial = F.sum(F.ln(F.greatest(k, F.lit(1)))).over(upto)
    likely = steps.select("source", "k", F.exp(k * F.ln(rate) - rate - log_factorial).alias("p"))
    total = likely.select("source", F.struct("k", F.sum("p").over(upto).alias("p")).alias("step"))
    return total.groupBy("source").agg(F.sort_array(F.collect_list("step"))["p"].alias("cdf"))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """``source, n_documents, n_bytes, rate`` per source, the null source included.

    The rates keep the mix at ``epochs`` times the input's bytes.  A source
    that ``weights`` does not name gets weight 0; so does one without text.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.coalesce(F.sum(F.octet_length(text).cast("long")), F.lit(0)).alias("n_bytes"),
    )
    if weights is None:
        weight = F.pow("n_bytes", F.lit(SMOOTHING))
    else:
        given = [v for name, w in weights.items() for v in (F.lit(name), F.lit(float(w)))]
        weight = F.coalesce(F.try_element_at(F.create_map(*given), F.coalesce("source", F.lit(""))), F.lit(0.0)) if given else F.lit(0.0)
    weight = F.when(F.col("n_bytes") > 0, weight).otherwise(0.0)
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    totals = sizes.agg(F.sum("weight").alias("all_weight"), F.sum("n_bytes").alias("all_bytes"))
    share = F.try_divide("weight", "all_weight")
    rate = F.coalesce(F.try_divide(share * F.col("all_bytes") * epochs, "n_bytes"), F.lit(0.0))
    return sizes.join(totals).select("source", "n_documents", "n_bytes", rate.alias("rate"))  # totals is one row


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, seed: int = 0, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``, in random order.

    A document occurs as often as drawn, which may be never.  Rows that agree
    in key and text are drawn alike; a null key or text is a value like any
    other.  An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, epochs, source, text)
    rates = stored(_poisson_cdf(rates.select("source", "rate")), "repetition-rates")
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).cast("string").alias("own"), chance.alias("chance"), F.monotonically_increasing_id().alias("row"))
    drawn = F.size(F.filter("cdf", lambda p: p <= F.col("chance")))
    place = F.xxhash64(F.lit(seed + 1), "chance", "copy", "row")  # equal rows part ways too
    return (
        rows.join(rates, F.col("own").eqNullSafe(F.col("source")))
        .where(drawn > 0)
        .select("doc", "chance", "row", F.explode(F.sequence(F.lit(1), drawn)).alias("copy"))
        .select("doc", place.alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("doc.*")
    )
