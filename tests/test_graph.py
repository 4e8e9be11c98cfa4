"""Graph operators on small graphs built by the tests, checked by hand or by brute force."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import components, graph
from tessera.sources.edges import check_edge_lines, parse_edge_lines

LINES = [
    "1, 2", "2, 1", "2, 10", "10, 2", "1, 10", "10, 1", "1, 2", "2, 4", "4, 2", "1, 4", "5,6", "7, 8, 9",
]


def edges(spark, pairs):
    return spark.createDataFrame(list(pairs), "src string, dst string")


def lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def total(df):
    return df.collect()[0]["triangles"]


def test_edge_line_parsing(spark):
    parsed = parse_edge_lines(lines(spark, LINES))
    assert parsed.count() == 10
    # Made-up malformed lines for the test.
    odd = ["a, b, ", ", b", "a,  b", "a, ", "a, , b", "", "a,b"]
    assert rows(parse_edge_lines(lines(spark, odd))) == [("", "b"), ("a", " b"), ("a", "b")]
    reasons = {r["line"]: r["reason"] for r in check_edge_lines(lines(spark, odd)).collect()}
    assert reasons == {
        "a, b, ": None, ", b": None, "a,  b": None, "a, ": "too_few", "a, , b": "too_many", "": "empty", "a,b": "too_few",
    }


def test_mutual_graph_and_triangle(spark):
    e = parse_edge_lines(lines(spark, LINES))
    assert len(rows(graph.reciprocal_edges(e))) == 8
    mutual = graph.mutual_edges(e)
    assert rows(mutual) == [("1", "10"), ("1", "2"), ("10", "2"), ("2", "4")]
    assert rows(graph.triangles(mutual)) == [("1", "10", "2")]
    assert total(graph.count_triangles(mutual)) == 1


def test_self_loops(spark):
    e = parse_edge_lines(lines(spark, LINES + ["2, 2"]))
    mutual = graph.mutual_edges(e)
    assert total(graph.count_triangles(mutual)) == 1
    assert total(graph.count_triangles_with_loops(mutual, graph.self_loops(e))) == 5


def test_empty_graph_counts_zero(spark):
    e = edges(spark, [])
    assert total(graph.count_triangles(graph.mutual_edges(e))) == 0
    assert total(graph.count_transitive_triples(e)) == 0


def test_complete_graph(spark):
    n = 9
    nodes = [str(i) for i in range(n)]
    e = edges(spark, [(a, b) for a in nodes for b in nodes if a != b])
    assert total(graph.count_triangles(graph.mutual_edges(e))) == n * (n - 1) * (n - 2) // 6


def test_directed_triples(spark):
    assert total(graph.count_transitive_triples(edges(spark, [("a", "b"), ("b", "c"), ("c", "a")]))) == 0
    assert total(graph.count_transitive_triples(edges(spark, [("a", "b"), ("b", "c"), ("a", "c")]))) == 1


def test_hub_with_ring(spark):
    # A hub linked both ways to every node of a ring: one triangle per ring side.
    n = 300
    ring = [(str(i), str((i + 1) % n)) for i in range(n)]
    spokes = [("hub", str(i)) for i in range(n)]
    pairs = ring + spokes
    e = edges(spark, pairs + [(b, a) for a, b in pairs])
    mutual = graph.mutual_edges(e)
    assert total(graph.count_triangles(mutual)) == n
    per = {r["node"]: (r["degree"], r["triangles"]) for r in graph.triangles_per_node(mutual).collect()}
    assert per["hub"] == (n, n)
    assert per["0"] == (3, 2)


def test_components_smallest_id(spark):
    e = edges(spark, [("5", "3"), ("3", "9"), ("b", "a"), ("x", "x"), ("10", "9")])
    got = rows(components.connected_components(e))
    assert got == [
        ("10", "10", 4), ("3", "10", 4), ("5", "10", 4), ("9", "10", 4), ("a", "a", 2), ("b", "a", 2),
    ]


def test_plans_have_no_cartesian_product(spark):
    e = edges(spark, [("1", "2"), ("2", "1")])
    for df in (graph.count_triangles(graph.mutual_edges(e)), graph.count_transitive_triples(e),
               graph.triangles_per_node(graph.mutual_edges(e))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


NODES = st.sampled_from([str(i) for i in range(8)])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(NODES, NODES), max_size=30))
def test_random_graphs_match_brute_force(spark, pairs):
    present = set(pairs)
    mutual = {(min(a, b), max(a, b)) for a, b in present if a != b and (b, a) in present}
    nodes = sorted({x for p in mutual for x in p})
    tri = [t for t in itertools.combinations(nodes, 3)
           if all((min(x, y), max(x, y)) in mutual for x, y in itertools.combinations(t, 2))]
    triples = sum(1 for a, b, c in itertools.product({x for p in present for x in p}, repeat=3)
                  if (a, b) in present and (b, c) in present and (a, c) in present)
    e = edges(spark, pairs)
    assert rows(graph.reciprocal_edges(e)) == sorted((a, b) for a, b in present if (b, a) in present)
    m = graph.mutual_edges(e)
    assert rows(m) == sorted(mutual)
    assert rows(graph.triangles(m)) == sorted(tri)
    assert total(graph.count_transitive_triples(e)) == triples
    per = {r["node"]: r["triangles"] for r in graph.triangles_per_node(m).collect()}
    assert per == {n: sum(1 for t in tri if n in t) for n in nodes}
    looped = mutual | {(a, a) for a, b in present if a == b}
    ends = sorted({x for p in looped for x in p})
    with_loops = sum(1 for a, b, c in itertools.product(ends, repeat=3)
                     if a <= b <= c and (a, b) in looped and (b, c) in looped and (a, c) in looped)
    assert total(graph.mutual_triangle_count(e, keep_self_loops=True)) == with_loops


def test_keep_self_loops_switch(spark):
    e = parse_edge_lines(lines(spark, LINES + ["2, 2"]))
    assert ("2", "2") in rows(graph.mutual_edges(e, keep_self_loops=True))
    assert ("2", "2") not in rows(graph.mutual_edges(e))
    assert ("2", "2") in rows(graph.canonical_edges(e, keep_self_loops=True))
    assert total(graph.mutual_triangle_count(e)) == 1
    assert total(graph.mutual_triangle_count(e, keep_self_loops=True)) == 5


def test_edge_file_report(spark):
    from datetime import datetime

    from tessera.sources.edges import edge_file_report

    t = datetime(2026, 3, 1)
    # Made-up edge file lines, some malformed on purpose.
    rows = [
        ("edges/a.txt", "1, 2", t), ("edges/a.txt", "2, 2", t), ("edges/a.txt", "1,2", t), ("edges/a.txt", "", t),
        ("edges/a.txt", "3, 4, ", t), ("mutual/p-0", "1\t2", t), ("mutual/p-0", "5\t5\t", t),
        ("mutual/p-0", "1\t2\t3", t), ("other/x", "1, 2", t),
    ]
    df = spark.createDataFrame(rows, "path string, line string, loaded_at timestamp")
    got = sorted(tuple(r) for r in edge_file_report(df).select("path", "kind", "lines", "edges", "rejected", "self_loops").collect())
    assert got == [("edges/a.txt", "directed", 5, 3, 2, 1), ("mutual/p-0", "undirected", 3, 2, 1, 1)]
