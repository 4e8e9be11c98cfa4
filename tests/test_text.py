"""Text operators on small corpora built by the tests, checked exactly or by brute force."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import ratio_two_decimals
from tessera.operators import text
from tessera.sources import sinks
from tessera.sources.corpus import corpus_from_lines, read_corpus_files

TWO_FILES = [
    ("a.txt", "The cat, the HAT!"),
    ("a.txt", "cat"),
    ("b.txt", "Don't stop: the café"),
    ("b.txt", ""),
    ("b.txt", "中文 42"),
]

TWO_FILES_INDEX = [
    "42\t\t1.00,b.txt:1;",
    "caf\t\t1.00,b.txt:1;",
    "cat\t\t2.00,a.txt:2;",
    "don\t\t1.00,b.txt:1;",
    "hat\t\t1.00,a.txt:1;",
    "stop\t\t1.00,b.txt:1;",
    "t\t\t1.00,b.txt:1;",
    "the\t\t1.50,a.txt:2;b.txt:1;",
]


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc string, text string")


def test_index_lines(spark):
    index = text.inverted_index(docs(spark, TWO_FILES))
    lines = [r["line"] for r in index.orderBy("term").collect()]
    assert lines == TWO_FILES_INDEX


def test_index_file_is_sorted_and_exact(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="index-"), "out")
    sinks.write_index(text.inverted_index(docs(spark, TWO_FILES)), out)
    written = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                written += f.read().splitlines()
    assert written == TWO_FILES_INDEX


def test_tokens_ascii_only(spark):
    rows = [("d", "Don't stop: the café"), ("d", "中文"), ("d", None), ("d", "...!!"), ("d", "\tA1b2  C\r")]
    got = [r["term"] for r in text.tokenize(docs(spark, rows)).collect()]
    assert got == ["don", "t", "stop", "the", "caf", "a1b2", "c"]


def test_rounding_of_means(spark):
    df = spark.createDataFrame([(9, 8), (201, 200), (3, 2), (1, 3), (2, 3), (5, 1), (1000001, 1000000)], "n long, d long")
    got = [r[0] for r in df.select(ratio_two_decimals("n", "d")).collect()]
    assert got == ["1.13", "1.01", "1.50", "0.33", "0.67", "5.00", "1.00"]


def test_documents_by_base_name(spark):
    lines = spark.createDataFrame(
        [("x/a.txt", "one"), ("y/a.txt", "one two"), ("z/_h.txt", "hidden"), ("z/.x", "hidden"), ("a,b.txt", "comma")],
        "path string, text string",
    )
    tf = text.term_frequencies(corpus_from_lines(lines))
    got = sorted(tuple(r) for r in tf.collect())
    assert got == [("comma", "a,b.txt", 1), ("one", "a.txt", 2), ("two", "a.txt", 1)]


def test_read_files_with_odd_names(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name, body in [("a b+c.txt", "alpha beta"), ("100%.txt", "gamma"), ("_h.txt", "hidden"), ("UP.TXT", "Delta")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body + "\n")
    rows = read_corpus_files(spark, folder).select("doc", "text").collect()
    assert sorted((r["doc"], r["text"]) for r in rows) == [
        ("100%.txt", "gamma"), ("UP.TXT", "Delta"), ("a b+c.txt", "alpha beta"),
    ]


def test_search_all(spark):
    rows = [("a", "ka lo ka"), ("b", "ka"), ("c", "lo KA mi"), ("d", None)]
    tf = text.term_frequencies(docs(spark, rows))
    got = sorted(tuple(r) for r in text.search_all(tf, ["ka", "lo"]).collect())
    assert got == [("a", 3, 1), ("c", 2, 1)]
    assert text.search_all(tf, []).count() == 0


def test_daily_top_term_ties_to_smallest(spark):
    df = spark.createDataFrame(
        [("2026-03-01 10:00:00", "b a"), ("2026-03-01 23:59:59", "b a c"), ("2026-03-02 00:00:00", "z")],
        "written_at string, text string",
    ).withColumn("written_at", F.to_timestamp("written_at")).withColumn("doc", F.lit("d"))
    got = [tuple(r) for r in text.daily_term_counts(df).orderBy("day").collect()]
    assert [(str(d), tok, terms, top, n) for d, tok, terms, top, n in got] == [
        ("2026-03-01", 5, 3, "a", 2), ("2026-03-02", 1, 1, "z", 1),
    ]


def test_document_stats_keep_empty_documents(spark):
    rows = [("a", "x y x"), ("a", None), ("b", "!!")]
    got = sorted(tuple(r) for r in text.document_stats(docs(spark, rows)).collect())
    assert got == [("a", 2, 3, 2), ("b", 1, 0, 0)]


WORDS = st.sampled_from(["the", "Cat", "a1", "don't", "café", "中", "x", "", "  "])
LINES = st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.lists(WORDS, max_size=6).map(" ".join)), max_size=12)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_index_matches_counting_by_hand(spark, rows):
    tokens = Counter()
    for doc, line in rows:
        for term in re.findall("[a-z0-9]+", line.lower()):
            tokens[(term, doc)] += 1
    index = text.inverted_index(docs(spark, rows)).collect()
    by_term = {}
    for (term, doc), n in tokens.items():
        by_term.setdefault(term, []).append((doc, n))
    assert {r["term"] for r in index} == set(by_term)
    for r in index:
        postings = sorted(by_term[r["term"]])
        assert r["doc_freq"] == len(postings)
        assert r["total_freq"] == sum(n for _, n in postings)
        assert r["postings"] == "".join(f"{d}:{n};" for d, n in postings)
    assert sum(r["total_freq"] for r in index) == sum(tokens.values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_two_decimal_means_round_half_up(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_two_decimals("n", "d")).collect()]
    want = [str((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want
