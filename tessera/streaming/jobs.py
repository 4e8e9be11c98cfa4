"""Streaming versions of the batch jobs.

Every job takes a streaming DataFrame (rows arriving in load order), a
store folder for its output tables and a checkpoint folder.  Progress and
operator state live in the checkpoint, so a stopped job restarted with the
same folders continues where it stopped; outputs are written per
micro-batch id and replayed batches overwrite themselves.  Late rows count
in full: there is no watermark, so the state of the graph jobs keeps every
pair (use a RocksDB state store for large graphs).

Each ``start_*`` function returns the running ``StreamingQuery``; the
matching ``*_table`` function reads the current result from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import word_tokens
from tessera.functions.time import utc_day
from tessera.functions.vectors import Centroids, mean_vector
from tessera.operators import clustering as km
from tessera.operators import graph
from tessera.operators.text import term_stats
from tessera.session import Scratch
from tessera.sources.corpus import corpus_from_lines
from tessera.streaming.changelog import (
    batch_ids,
    latest_batch_before,
    read_batch,
    read_batches,
    read_history,
    write_batch,
    write_snapshot,
)

# Batches between two snapshots of a history that a job rereads each batch.
SNAPSHOT_EVERY = 20


def _start(df: DataFrame, name: str, checkpoint: str, sink, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------------------ text


TF_SCHEMA = "term string, doc string, tf bigint"
DAILY_SCHEMA = "day date, term string, n bigint"


def _summed(keys: tuple[str, ...], count: str):
    """Reduce the batches' own counts to one total per key."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(count).cast("long").alias(count))


def _counts_sink(table: str, schema: str, keys: tuple[str, ...], count: str, snapshot_every: int):
    """Write the counts of each batch's own tokens; every ``snapshot_every`` batches fold the history."""

    def sink(tokens: DataFrame, bid: int) -> None:
        write_batch(tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)), table, bid)
        if (bid + 1) % snapshot_every == 0:
            write_snapshot(tokens.sparkSession, table, schema, bid + 1, _summed(keys, count))

    return sink


def start_index_stream(lines: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                       snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep per-(term, doc) counts of a stream of corpus lines.

    Every micro-batch writes the counts of its own lines, so its work depends
    on the batch and not on all pairs seen so far; a pair's count is the sum
    over the batches.  Every ``snapshot_every`` batches the history is folded
    to one row per pair.
    """
    tokens = corpus_from_lines(lines).select("doc", F.explode(word_tokens("text")).alias("term"))
    sink = _counts_sink(f"{store}/tf", TF_SCHEMA, ("term", "doc"), "tf", snapshot_every)
    return _start(tokens, "index_stream", checkpoint, sink, trigger, mode="append")


def index_stream_table(spark: SparkSession, store: str) -> DataFrame:
    """``term, doc_freq, total_freq, avg_freq``: term statistics of every line consumed so far."""
    tf = _summed(("term", "doc"), "tf")(read_history(spark, f"{store}/tf", TF_SCHEMA))
    return term_stats(tf).select("term", "doc_freq", "total_freq", "avg_freq")


def publish_index_table(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the current term table to ``output`` (replacing it) and return it."""
    index_stream_table(spark, store).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def start_daily_term_counts_stream(lines: DataFrame, store: str, checkpoint: str,
                                   trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Per day of writing, running counts of each term; a late row still lands on its day."""
    tokens = corpus_from_lines(lines).select(
        utc_day("written_at").alias("day"), F.explode(word_tokens("text")).alias("term")
    )
    sink = _counts_sink(f"{store}/daily", DAILY_SCHEMA, ("day", "term"), "n", snapshot_every)
    return _start(tokens, "daily_term_counts_stream", checkpoint, sink, trigger, mode="append")


def daily_term_counts_table(spark: SparkSession, store: str) -> DataFrame:
    """``day, tokens, terms`` of every line consumed so far."""
    per = _summed(("day", "term"), "n")(read_history(spark, f"{store}/daily", DAILY_SCHEMA))
    return per.groupBy("day").agg(F.sum("n").cast("long").alias("tokens"), F.count(F.lit(1)).alias("terms"))


# ----------------------------------------------------------------- graph


def _pair_flags(links: DataFrame) -> DataFrame:
    e = graph.drop_null_ends(links).where(F.col("src") != F.col("dst"))
    return e.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
        F.max(F.col("src") < F.col("dst")).alias("fwd"), F.max(F.col("src") > F.col("dst")).alias("bwd")
    )


def start_mutual_edges_stream(links: DataFrame, store: str, checkpoint: str,
                              trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Maintain the mutual pairs of a stream of links.

    The state store keeps, per unordered pair, which directions have
    arrived; a pair is upserted into the edge table in the batch where its
    second direction arrives, however late.  Every ``snapshot_every`` batches
    the table is folded, so that readers open few of them.
    """
    flags = _pair_flags(links)
    schema = "src string, dst string"

    def sink(df: DataFrame, bid: int) -> None:
        write_batch(df.where("fwd AND bwd").select("src", "dst"), f"{store}/mutual", bid)
        if (bid + 1) % snapshot_every == 0:
            write_snapshot(df.sparkSession, f"{store}/mutual", schema, bid + 1, DataFrame.distinct)

    return _start(flags, "mutual_edges_stream", checkpoint, sink, trigger)


def mutual_edges_table(spark: SparkSession, store: str) -> DataFrame:
    """``src, dst``: every pair that has become mutual so far."""
    return read_history(spark, f"{store}/mutual", "src string, dst string").distinct()


def _new_triangles(spark: SparkSession, new: DataFrame, old: DataFrame) -> DataFrame:
    """Triangles of old+new that use at least one new pair, as one ``n`` row.

    Each (new pair, third node) match is weighted by 1/j, j being the
    number of new pairs in that triangle, so every triangle counts once;
    weights are kept as sixths to stay in integers.

    A new pair looks for third nodes among the neighbours of its end of
    lower (degree, id), and the neighbour table is cut to those ends before
    the join, so a hub's neighbourhood is scanned only for pairs whose other
    end is a bigger hub: O(m^1.5) matches in all, however skewed the degrees.
    """
    both = old.select("src", "dst", F.lit(0).alias("is_new")).unionByName(new.select("src", "dst", F.lit(1).alias("is_new")))
    sym = both.select(F.col("src").alias("a"), F.col("dst").alias("b"), "is_new").unionByName(
        both.select(F.col("dst").alias("a"), F.col("src").alias("b"), "is_new")
    )
    # Aggregates are written before they are joined, so that a hub's join splits.
    scratch = Scratch(spark, "new-triangles")
    deg = scratch.table(sym.groupBy("a").agg(F.count(F.lit(1)).alias("d")))
    ends = new.select("src", "dst").join(
        deg.select(F.col("a").alias("src"), F.col("d").alias("d_src")), "src"
    ).join(deg.select(F.col("a").alias("dst"), F.col("d").alias("d_dst")), "dst")
    src_first = F.struct("d_src", "src") < F.struct("d_dst", "dst")
    e = ends.select(
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
    )
    uw = sym.select(F.col("a").alias("u"), F.col("b").alias("w"), F.col("is_new").alias("n_uw"))
    uw = uw.join(scratch.table(e.select("u").distinct()), "u", "left_semi")
    vw = sym.select(F.col("a").alias("v"), F.col("b").alias("w"), F.col("is_new").alias("n_vw"))
    hits = e.join(uw, "u").join(vw, ["v", "w"])
    j = 1 + F.col("n_uw") + F.col("n_vw")
    sixths = F.when(j == 1, 6).when(j == 2, 3).otherwise(2)
    return hits.agg((F.coalesce(F.sum(sixths), F.lit(0)) / 6).cast("long").alias("n"))


def start_triangle_count_stream(links: DataFrame, store: str, checkpoint: str,
                                trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep the mutual triangle total of a stream of links.

    Each micro-batch finds the pairs that became mutual in it, counts the
    triangles they close against the pairs of earlier batches, and writes
    both the new pairs and the count under its batch id.  A replayed batch
    reads only earlier batches, so it writes the same rows again.  Every
    ``snapshot_every`` batches the pair history is folded into one snapshot,
    so a batch reads one snapshot and a few recent batches, not every
    batch so far.
    """
    flags = _pair_flags(links)
    schema = "src string, dst string"

    def sink(df: DataFrame, bid: int) -> None:
        spark = df.sparkSession
        old = read_history(spark, f"{store}/mutual", schema, before=bid)
        now = df.where("fwd AND bwd").select("src", "dst").distinct()
        write_batch(now.join(old, ["src", "dst"], "left_anti"), f"{store}/mutual", bid)
        new = read_batch(spark, f"{store}/mutual", schema, bid)
        write_batch(_new_triangles(spark, new, old), f"{store}/triangles", bid)
        if (bid + 1) % snapshot_every == 0:
            write_snapshot(spark, f"{store}/mutual", schema, bid + 1)

    return _start(flags, "triangle_count_stream", checkpoint, sink, trigger)


def triangle_count_table(spark: SparkSession, store: str) -> DataFrame:
    """One row ``triangles``: the mutual triangle total of every link consumed so far."""
    t = read_batches(spark, f"{store}/triangles", "n bigint")
    return t.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("triangles"))


FIRST_LINKS_SCHEMA = "a string, b string, there timestamp, back timestamp"
REMINDER_SCHEMA = "src string, dst string, linked_at timestamp, remind_at timestamp"


def _first_links(rows: DataFrame) -> DataFrame:
    """Per pair ``a < b`` when its first link in each direction arrived."""
    return rows.groupBy("a", "b").agg(F.min("there").alias("there"), F.min("back").alias("back"))


def start_link_reminders_stream(links: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                                snapshot_every: int = SNAPSHOT_EVERY, days: int = 7) -> StreamingQuery:
    """Issue one reminder for every link that has gone ``days`` without a link back.

    The stream must arrive in the order of ``loaded_at``, the only clock.  The
    state store keeps when each direction of a pair was first linked.  A batch
    moves the clock from the latest arrival before it to its own latest, and
    issues the reminders that fall due in between: by then every answer in
    time has arrived, and no other batch covers that stretch, so a replayed
    batch writes the same reminders again and none is issued twice.
    """
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    pairs = links.groupBy(a.alias("a"), b.alias("b")).agg(
        F.min(F.when(F.col("src") < F.col("dst"), F.col("loaded_at"))).alias("there"),
        F.min(F.when(F.col("src") > F.col("dst"), F.col("loaded_at"))).alias("back"),
        F.max("loaded_at").alias("latest"),
    )

    def sink(df: DataFrame, bid: int) -> None:
        spark = df.sparkSession
        df = Scratch(spark, "reminders").table(df)
        write_batch(df.where("there is not null or back is not null").drop("latest"), f"{store}/pairs", bid)
        # Links without a head and self-loops are no links, but they move the clock.
        write_batch(df.agg(F.max("latest").alias("now")), f"{store}/clock", bid)
        clock = read_batches(spark, f"{store}/clock", "now timestamp")
        before, now = clock.agg(F.max(F.when(F.col("batch_id") < bid, F.col("now"))), F.max(F.when(F.col("batch_id") <= bid, F.col("now")))).first()
        first = _first_links(read_history(spark, f"{store}/pairs", FIRST_LINKS_SCHEMA, before=bid + 1))
        both = first.select(F.explode(F.array(
            F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("there").alias("linked_at"), F.col("back").alias("answer")),
            F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), F.col("back").alias("linked_at"), F.col("there").alias("answer")),
        )).alias("link")).select("link.*").where("linked_at is not null")
        remind_at = F.col("linked_at") + F.make_dt_interval(F.lit(days))
        due = both.withColumn("remind_at", remind_at).where(F.col("remind_at") < F.lit(now))
        if before is not None:
            due = due.where(F.col("remind_at") >= F.lit(before))
        due = due.where(F.col("answer").isNull() | (F.col("answer") > F.col("remind_at")))
        write_batch(due.select("src", "dst", "linked_at", "remind_at"), f"{store}/reminders", bid)
        if (bid + 1) % snapshot_every == 0:
            write_snapshot(spark, f"{store}/pairs", FIRST_LINKS_SCHEMA, bid + 1, _first_links)

    return _start(pairs, "link_reminders_stream", checkpoint, sink, trigger)


def link_reminders_table(spark: SparkSession, store: str) -> DataFrame:
    """``src, dst, linked_at, remind_at`` of every reminder issued so far."""
    return read_batches(spark, f"{store}/reminders", REMINDER_SCHEMA).drop("batch_id")


# -------------------------------------------------------------- vectors


def start_assign_clusters_stream(points: DataFrame, seeds: Centroids, store: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Assign each arriving point to its nearest seed and append it to the assignment table.

    The file sink records committed files in its own log, so a restart
    neither loses nor repeats an assignment.
    """
    a = km.assign_clusters(points, seeds).select("point_id", "observed_at", "cluster", "sq_dist")
    writer = (
        a.writeStream.queryName("assign_clusters_stream")
        .outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", f"{store}/assignments")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def cluster_counts_table(spark: SparkSession, store: str) -> DataFrame:
    """``cluster, points``: running counts of the assignments appended so far."""
    a = spark.read.schema("point_id string, observed_at timestamp, cluster bigint, sq_dist double").parquet(
        f"{store}/assignments"
    )
    return a.groupBy("cluster").agg(F.count(F.lit(1)).alias("points"))


def start_streaming_kmeans(points: DataFrame, seeds: Centroids, store: str, checkpoint: str,
                           decay: float = 0.5, trigger: dict | None = None) -> StreamingQuery:
    """Update centroids with every micro-batch, old batches' weight decaying by ``decay``.

    For each cluster: c' = (c * w * decay + sum of new points) / (w * decay + n)
    and w' = w * decay + n, where w is the cluster's weight so far (the seeds
    start at weight 0).  A cluster that receives no point keeps its centroid
    while its weight decays.  Each batch's centroids are stored under its
    batch id; the next batch starts from the latest earlier version.
    """
    d = len(seeds[0][1])
    schema = "cluster bigint, weight double, centroid array<double>"

    def sink(df: DataFrame, bid: int) -> None:
        spark = df.sparkSession
        latest = latest_batch_before(spark, f"{store}/centroids", bid)
        if latest is None:
            state = {c: (0.0, v) for c, v in seeds}
        else:
            rows = read_batch(spark, f"{store}/centroids", schema, latest).collect()
            state = {int(r["cluster"]): (float(r["weight"]), list(r["centroid"])) for r in rows}
        current = sorted((c, v) for c, (_, v) in state.items())
        a = km.assign_clusters(df.select("features"), current)
        stats = a.where(F.col("cluster") >= 0).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), mean_vector("features", d).alias("mean")
        ).collect()
        batch = {int(r["cluster"]): (int(r["n"]), list(r["mean"])) for r in stats}
        out = []
        for c, (w, v) in sorted(state.items()):
            n, mean = batch.get(c, (0, None))
            w_old = w * decay
            w_new = w_old + n
            if n:
                v = [(x * w_old + m * n) / w_new for x, m in zip(v, mean)]
            out.append((c, w_new, [float(x) for x in v]))
        write_batch(spark.createDataFrame(out, schema), f"{store}/centroids", bid)

    return _start(points.select("features"), "streaming_kmeans", checkpoint, sink, trigger, mode="append")


def streaming_kmeans_table(spark: SparkSession, store: str) -> DataFrame:
    """``cluster, weight, centroid`` after the latest micro-batch."""
    schema = "cluster bigint, weight double, centroid array<double>"
    ids = batch_ids(spark, f"{store}/centroids")
    if not ids:
        return spark.createDataFrame([], schema)
    return read_batch(spark, f"{store}/centroids", schema, ids[-1])
