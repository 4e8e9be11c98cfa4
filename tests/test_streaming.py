"""Streaming jobs fed in chunks, stopped and restarted, compared with the batch operators."""

from __future__ import annotations

import datetime
import itertools
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from tessera.operators import clustering as km
from tessera.operators import graph, text
from tessera.sources.corpus import corpus_from_lines
from tessera.streaming import changelog, jobs


def run_in_two_halves(spark, chunks, schema, start):
    """Write chunks as files and run ``start`` twice on one checkpoint, with half the files each time."""
    base = tempfile.mkdtemp(prefix="stream-")
    source, store, checkpoint = (os.path.join(base, x) for x in ("source", "store", "checkpoint"))
    half = len(chunks) // 2
    for part in (chunks[:half], chunks[half:]):
        for i, rows in part:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/chunk-{i:04d}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/chunk-*")
        start(stream, store, checkpoint).awaitTermination()
    return store


def chunked(rows, size):
    return list(enumerate([rows[i:i + size] for i in range(0, len(rows), size)]))


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


LINK_SCHEMA = "src string, dst string, created_at timestamp, loaded_at timestamp"


def link_rows():
    t = datetime.datetime(2026, 3, 1)
    pairs = [(a, b) for a, b in itertools.permutations([str(i) for i in range(7)], 2) if (int(a) * 3 + int(b)) % 4 != 0]
    pairs += [("1", "2"), ("2", "2"), ("9", None)]  # a repeat, a self-loop, a missing end
    return [(a, b, t, t + datetime.timedelta(minutes=i)) for i, (a, b) in enumerate(pairs)]


def test_mutual_edges_and_triangles_stream(spark):
    rows = link_rows()
    batch = spark.createDataFrame(rows, LINK_SCHEMA)
    want_pairs = sorted_rows(graph.mutual_edges(batch))
    want_total = graph.count_triangles(graph.mutual_edges(batch)).collect()[0][0]
    assert want_total > 0

    store = run_in_two_halves(spark, chunked(rows, 6), LINK_SCHEMA, jobs.start_mutual_edges_stream)
    assert sorted_rows(jobs.mutual_edges_table(spark, store)) == want_pairs

    store = run_in_two_halves(spark, chunked(rows, 3), LINK_SCHEMA,
                              lambda s, st, cp: jobs.start_mutual_edges_stream(s, st, cp, snapshot_every=2))
    assert os.path.isdir(f"{store}/mutual_snapshots")
    assert sorted_rows(jobs.mutual_edges_table(spark, store)) == want_pairs

    store = run_in_two_halves(spark, chunked(rows, 5), LINK_SCHEMA, jobs.start_triangle_count_stream)
    assert jobs.triangle_count_table(spark, store).collect()[0][0] == want_total

    store = run_in_two_halves(spark, chunked(rows, 3), LINK_SCHEMA,
                              lambda s, st, cp: jobs.start_triangle_count_stream(s, st, cp, snapshot_every=2))
    assert changelog.batch_ids(spark, f"{store}/mutual")[-1] >= 4
    assert jobs.triangle_count_table(spark, store).collect()[0][0] == want_total
    assert sorted_rows(jobs.mutual_edges_table(spark, store)) == want_pairs


@pytest.mark.parametrize("start, read", [
    (jobs.start_mutual_edges_stream, jobs.mutual_edges_table),
    (jobs.start_triangle_count_stream, jobs.triangle_count_table),
])
def test_a_batch_that_failed_after_writing_is_not_counted_twice(spark, monkeypatch, start, read):
    rows = link_rows()
    want = sorted_rows(read(spark, run_in_two_halves(spark, chunked(rows, 9), LINK_SCHEMA, start)))
    write, written = jobs.write_batch, []

    def write_then_fail(df, table, bid):
        write(df, table, bid)
        written.append(bid)
        if len(written) == 3:
            raise OSError("made up for this test: lost after the write, before the commit")

    monkeypatch.setattr(jobs, "write_batch", write_then_fail)

    def start_again(stream, store, checkpoint):
        query = start(stream, store, checkpoint)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return start(stream, store, checkpoint)
        return query

    store = run_in_two_halves(spark, chunked(rows, 9), LINK_SCHEMA, start_again)
    assert len(written) > len(set(written))
    assert sorted_rows(read(spark, store)) == want


def test_history_snapshots(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="history-"), "t")
    for b in range(6):
        changelog.write_batch(spark.createDataFrame([(b, f"r{b}")], "n long, s string"), table, b)
    changelog.write_snapshot(spark, table, "n long, s string", 3)
    changelog.write_snapshot(spark, table, "n long, s string", 3)  # a replay rewrites it unchanged
    # A snapshot that stopped while writing (no completion marker) is ignored.
    os.makedirs(changelog.snapshot_path(table, 5))

    def ns(before):
        return sorted(r["n"] for r in changelog.read_history(spark, table, "n long, s string", before).collect())

    assert ns(None) == [0, 1, 2, 3, 4, 5]
    assert ns(5) == [0, 1, 2, 3, 4]
    assert ns(3) == [0, 1, 2]
    assert ns(2) == [0, 1]
    assert ns(0) == []
    assert changelog.latest_batch_before(spark, table, 4) == 3


LINE_SCHEMA = "path string, line_no long, text string, written_at timestamp, loaded_at timestamp"


def test_index_and_daily_streams(spark):
    t = datetime.datetime(2026, 3, 1, 12)
    texts = ["The cat", "the HAT, the cat", None, "", "dog 42", "Don't stop", "cat"]
    rows = []
    for i, body in enumerate(texts * 3):
        path = ["a/x.txt", "b/x.txt", "y.txt", "_hidden.txt"][i % 4]
        written = t + datetime.timedelta(days=i % 3)
        rows.append((path, i, body, written, written + datetime.timedelta(hours=100 if i % 5 == 0 else 0)))
    rows.append(rows[3])  # a row loaded twice counts twice
    rows.sort(key=lambda r: r[4])
    batch = spark.createDataFrame(rows, LINE_SCHEMA)

    want = sorted_rows(text.term_stats(text.term_frequencies(corpus_from_lines(batch))).select(
        "term", "doc_freq", "total_freq", "avg_freq"))
    store = run_in_two_halves(spark, chunked(rows, 4), LINE_SCHEMA, jobs.start_index_stream)
    assert sorted_rows(jobs.index_stream_table(spark, store)) == want

    want_daily = sorted_rows(text.daily_term_counts(corpus_from_lines(batch)).select("day", "tokens", "terms"))
    store = run_in_two_halves(spark, chunked(rows, 4), LINE_SCHEMA, jobs.start_daily_term_counts_stream)
    assert sorted_rows(jobs.daily_term_counts_table(spark, store)) == want_daily

    # The same with the change history folded every two batches.
    store = run_in_two_halves(spark, chunked(rows, 3), LINE_SCHEMA,
                              lambda s, st, cp: jobs.start_index_stream(s, st, cp, snapshot_every=2))
    assert changelog.batch_ids(spark, f"{store}/tf")[-1] >= 4
    assert sorted_rows(jobs.index_stream_table(spark, store)) == want
    store = run_in_two_halves(spark, chunked(rows, 3), LINE_SCHEMA,
                              lambda s, st, cp: jobs.start_daily_term_counts_stream(s, st, cp, snapshot_every=2))
    assert sorted_rows(jobs.daily_term_counts_table(spark, store)) == want_daily


@pytest.mark.parametrize("start, table, count", [
    (jobs.start_index_stream, "tf", "tf"),
    (jobs.start_daily_term_counts_stream, "daily", "n"),
])
def test_a_text_batch_costs_only_its_own_lines(spark, start, table, count):
    t = datetime.datetime(2026, 3, 1, 12)
    rows = [("x.txt", i, "the cat", t, t + datetime.timedelta(minutes=i)) for i in range(8)]
    store = run_in_two_halves(spark, chunked(rows, 2), LINE_SCHEMA, start)
    kept = spark.read.parquet(f"{store}/{table}").groupBy("batch_id").sum(count)
    assert sorted_rows(kept) == [(b, 4) for b in range(4)]
    assert not os.path.exists(os.path.join(os.path.dirname(store), "checkpoint", "state"))


POINT_SCHEMA = "point_id string, features array<double>, observed_at timestamp"


def test_cluster_scoring_and_streaming_kmeans(spark):
    t = datetime.datetime(2026, 3, 1)
    vectors = [[0.0, 0.0], [0.5, 0.1], [9.0, 9.0], [10.0, 9.5], [float("nan"), 1.0], None, [0.2, 0.3], [9.5, 9.0]]
    rows = [(f"p{i}", v, t + datetime.timedelta(minutes=i)) for i, v in enumerate(vectors * 2)]
    seeds = [(0, [0.0, 0.0]), (1, [10.0, 10.0]), (2, [50.0, 50.0])]
    batch = spark.createDataFrame(rows, POINT_SCHEMA)
    want = sorted_rows(km.assign_clusters(batch, seeds).groupBy("cluster").count())

    store = run_in_two_halves(spark, chunked(rows, 3), POINT_SCHEMA,
                              lambda s, st, cp: jobs.start_assign_clusters_stream(s, seeds, st, cp))
    assert sorted_rows(jobs.cluster_counts_table(spark, store)) == want

    store = run_in_two_halves(spark, chunked(rows, 4), POINT_SCHEMA,
                              lambda s, st, cp: jobs.start_streaming_kmeans(s, seeds, st, cp, decay=0.5))
    got = {r["cluster"]: r for r in jobs.streaming_kmeans_table(spark, store).collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[2]["weight"] == 0.0 and got[2]["centroid"] == [50.0, 50.0]
    assert all(abs(x) < 1 for x in got[0]["centroid"])
    assert all(abs(x - 9.5) < 1 for x in got[1]["centroid"])


def test_link_reminders_stream(spark):
    day = datetime.timedelta(days=1)
    start = datetime.datetime(2026, 3, 1)
    rows = [("1", "2", 0), ("3", "1", 0), ("2", "1", 7), ("1", "3", 7.5), ("1", "2", 8), ("5", "5", 8), ("4", "1", 9), ("1", "4", 9), ("7", None, 12), ("6", "1", 13), ("1", "6", 20), ("8", "1", 20), ("9", None, 20.5), ("9", None, 21)]
    rows = [(a, b, start, start + d * day) for a, b, d in rows]
    for size in (2, 5, 20):
        store = run_in_two_halves(spark, chunked(rows, size), LINK_SCHEMA, lambda *a: jobs.start_link_reminders_stream(*a, snapshot_every=2))
        got = sorted_rows(jobs.link_reminders_table(spark, store).selectExpr("src", "dst", "datediff(linked_at, '2026-03-01')", "datediff(remind_at, linked_at)"))
        assert got == [("3", "1", 0, 7)]
