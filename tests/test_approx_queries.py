"""The approximate jobs on whole tables, checked against exact DuckDB answers within their bounds."""

from __future__ import annotations

import os

import pytest

from oracle import duck
from tessera.plans import clustering as c
from tessera.plans import graph as g
from tessera.plans import text as t


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_top_terms(spark, folder):
    exact = duck(folder, f"select term, count(*) as n from ({t.TOKENIZE_SQL}) group by term")
    n = int(exact["n"].sum())
    counts = dict(zip(exact["term"], exact["n"]))
    got = {r["term"]: r["count_estimate"] for r in t.approx_top_terms(spark, folder).collect()}
    for term, cnt in counts.items():
        if cnt > 0.005 * n:
            assert term in got
    for term, est in got.items():
        assert counts[term] > 0.004 * n
        assert abs(est - counts[term]) <= 0.001 * n


def test_vocabulary_size(spark, folder):
    exact = duck(folder, f"select count(distinct term) as terms, count(*) as tokens from ({t.TOKENIZE_SQL})")
    row = t.approx_vocabulary_size(spark, folder).collect()[0]
    assert row["tokens"] == exact["tokens"][0]
    assert abs(row["terms_estimate"] - exact["terms"][0]) <= 0.03 * exact["terms"][0]


def within_rank(values, q, v, slack=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - slack * n <= q * n <= hi + slack * n


def test_doc_length_quantiles(spark, folder):
    lengths = list(duck(folder, t.DOCUMENT_STATS_SQL)["tokens"])
    got = {r["q"]: r["length"] for r in t.approx_doc_length_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.99]
    for q, v in got.items():
        assert within_rank(lengths, q, v)


def test_distance_quantiles(spark, folder):
    dists = [x for x in duck(folder, c.ASSIGN_CLUSTERS_SQL)["sq_dist"] if x == x]
    got = {r["q"]: r["value"] for r in c.approx_distance_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.99]
    for q, v in got.items():
        assert within_rank(dists, q, v)


def test_triangle_estimate(spark, folder):
    exact = duck(folder, g.MUTUAL_TRIANGLE_COUNT_SQL)["triangles"][0]
    pairs = len(duck(folder, g.MUTUAL_EDGES_SQL))
    row = g.approx_triangle_count(spark, folder).collect()[0]
    assert row["mutual_pairs"] == pairs
    assert abs(row["triangles_estimate"] - exact) <= 0.1 * exact
