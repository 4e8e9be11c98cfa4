"""Quality rules on text statistics, and robust outliers among them.

Fixed rules reject texts that are too short or repeat themselves.  The others
are compared with their own language and source: a minimum covariance
determinant estimate finds the centre and spread of the half of the documents
that lie closest together, and a document far from it by Mahalanobis distance
is rejected.  Everything here is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of all words

# Transformed statistics and the least spread each is given, so that a
# statistic which is constant in most documents does not reject the others.
FEATURES = {
    "log_words": 0.5,
    "word_length": 0.5,
    "symbol_share": 0.05,
    "dup_line_share": 0.15,
    "repeat_share": 0.15,
}
LEAST_GROUP = 50
CORE = 0.5  # share of a group that the estimate rests on
STEPS = 6
# Median of a chi-squared variable with one degree of freedom per feature,
# and the squared distance that fewer than one in ten million would exceed.
CHI2_MEDIAN = 4.351
CHI2_LIMIT = 41.0


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found at least twice, the first time included."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _covered(hashes: Column) -> Column:
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    beside = F.arrays_zip(placed.alias("own"), F.slice(placed, 2, F.size(hashes)).alias("after"), F.concat(F.slice(placed, 1, 1), placed).alias("before"))
    same = F.filter(
        beside,
        lambda x: x["own"].isNotNull()
        & (x["own"]["h"].eqNullSafe(x["after"]["h"]) | (x["own"]["h"].eqNullSafe(x["before"]["h"]) & (x["own"]["i"] != x["before"]["i"]))),
    )
    starts = F.array_sort(F.transform(same, lambda x: x["own"]["i"]))
    zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    total = F.aggregate(starts, zero, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total["n"]).otherwise(0)


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``key``, ``groups`` and the counts that the rules use, for every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one) and ``n_repeat_words``; a null text has none of them.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return (
        docs.select(
            F.col(key).alias("key"),
            *[F.col(g).cast("string").alias(f"group{i}") for i, g in enumerate(groups)],
            F.array_remove(F.split(content, BLANKS), "").alias("words"),
            (F.char_length(content) - F.char_length(F.translate(content, SYMBOLS, ""))).alias("n_symbols"),
            lines.alias("lines"),
        )
        .withColumn("hashes", _repeated_words(F.col("words")))
        .select(
            "key",
            *[f"group{i}" for i in range(len(groups))],
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").cast("long").alias("n_lines"),
            _covered(F.col("hashes")).cast("long").alias("n_repeat_words"),
        )
    )


def _features() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = (F.ln(words), chars / words, F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), F.sqrt(F.col("n_repeat_words") / words))
    return [(v / spread).alias(name) for v, (name, spread) in zip(values, FEATURES.items(), strict=True)]


def _squared_distance(prefix: str = "") -> Column:
    """Mahalanobis distance from the centre ``m*`` with the factor ``l*`` of the spread."""
    names, solved = list(FEATURES), []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _estimate(core: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's core."""
    names = list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    out = core.groupBy("cell").agg(
        *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs],
    )
    for i, j in pairs:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        # Every feature is scaled to its least spread, so 1 is added to each variance.
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + 1.0) if i == j else rest / F.col(f"l{j}{j}"))
    return stored(out.select("cell", *[f"m{i}" for i in range(len(names))], *[f"l{i}{j}" for i, j in pairs]), "spread")


def robust_distances(stats: DataFrame) -> DataFrame:
    """``stats`` with ``distance``, squared and scaled to its group's core.

    Groups of fewer than ``LEAST_GROUP`` rows are measured against all rows.
    """
    groups = [c for c in stats.columns if c.startswith("group")]
    sizes = stored(stats.groupBy(*groups).count().select(F.struct(*groups).alias("own"), "count"), "group-sizes")
    cell = F.when(F.col("count") >= LEAST_GROUP, F.to_json("own", {"ignoreNullFields": "false"})).otherwise("")
    known = stats.withColumn("own", F.struct(*groups)).join(sizes, "own").select(*stats.columns, cell.alias("cell"), *_features())
    known = stored(known, "features")
    # Rows stand for their own group, and all rows together for the small ones.
    pool = known if known.where("cell = ''").isEmpty() else known.where("cell <> ''").unionByName(known.withColumn("cell", F.lit("")))

    middle = [F.percentile_approx(n, 0.5).alias(f"q{i}") for i, n in enumerate(FEATURES)]
    centres = stored(pool.groupBy("cell").agg(*middle), "medians")
    near = sum((F.pow(F.col(n) - F.col(f"q{i}"), F.lit(2)) for i, n in enumerate(FEATURES)), F.lit(0.0))
    measured = pool.join(centres, "cell").withColumn("distance", near)
    for _ in range(STEPS):
        limits = stored(measured.groupBy("cell").agg(F.percentile_approx("distance", CORE).alias("limit")), "core-limits")
        spread = _estimate(measured.join(limits, "cell").where(F.col("distance") <= F.col("limit")))
        measured = pool.join(spread, "cell").withColumn("distance", _squared_distance())
    scale = stored(measured.groupBy("cell").agg((F.percentile_approx("distance", 0.5) / CHI2_MEDIAN).alias("scale")), "scales")
    final = known.join(spread.join(scale, "cell"), "cell")
    return final.select(*stats.columns, (_squared_distance() / F.greatest("scale", F.lit(1.0))).alias("distance"))


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``key``, the statistics, ``distance``, ``base_failed`` and ``kept`` for every row.

    Null and empty texts have no words and fail the fixed rules; null groups
    form a group; null and repeated keys keep their rows; other columns are
    ignored; an empty table gives no rows.
    """
    measured = robust_distances(stored(text_statistics(docs, key, text, groups), "statistics"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distance",
        failed.alias("base_failed"),
        (~failed & (F.col("distance") <= CHI2_LIMIT)).alias("kept"),
    )
