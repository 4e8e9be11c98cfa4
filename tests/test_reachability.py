"""Strongly connected components and distances in links against plain searches on random graphs."""

from __future__ import annotations

import random

import pytest

from tessera.operators.reachability import hop_distances, strong_components


def plain_components(rows):
    nodes = {x for a, b in rows if b is not None for x in (a, b)}
    after = {v: {b for a, b in rows if a == v and b is not None} for v in nodes}

    def reached(v):
        seen, todo = {v}, [v]
        while todo:
            new = after[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    reach = {v: reached(v) for v in nodes}
    groups = {v: sorted(u for u in reach[v] if v in reach[u]) for v in nodes}
    return {(v, g[0], len(g)) for v, g in groups.items()}


@pytest.mark.parametrize(("nodes", "edges", "seed"), [(30, 34, 1), (40, 60, 2), (60, 75, 3), (5, 20, 4)])
def test_components_equal_plain_reachability(spark, nodes, edges, seed):
    r = random.Random(seed)
    rows = [(str(r.randrange(nodes)), str(r.randrange(nodes))) for _ in range(edges)]
    rows += [rows[0], ("3", "3"), ("99", "99"), ("98", None)]
    rows += [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)] + [("r4", "tail1"), ("tail1", "tail2")]  # a long ring with a tail
    for some in (rows, [(b, a) for a, b in rows if b is not None]):
        found = strong_components(spark.createDataFrame(some, "src string, dst string"))
        assert {tuple(x) for x in found.collect()} == plain_components(some)


def test_no_links(spark):
    assert strong_components(spark.createDataFrame([("1", None)], "src string, dst string")).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_hops_equal_a_plain_search(spark, seed):
    r = random.Random(seed)
    rows = [(str(r.randrange(40)), str(r.randrange(40))) for _ in range(70)]
    rows += [rows[0], ("3", "3"), ("99", "99"), ("98", None)]
    rows += [(f"r{i}", f"r{i + 1}") for i in range(24)]  # longer than the levels kept apart
    sources = ["3", "3", "7", "99", "98", "r0", "nobody"]
    nodes = {x for a, b in rows if b is not None for x in (a, b)}
    expected = set()
    for s in nodes & set(sources):
        hops, todo = {s: 0}, [s]
        for v in todo:
            for a, b in rows:
                if a == v and b is not None and b not in hops:
                    hops[b] = hops[v] + 1
                    todo.append(b)
        expected |= {(s, v, n) for v, n in hops.items()}
    found = hop_distances(spark.createDataFrame(rows, "src string, dst string"), spark.createDataFrame([(s,) for s in sources], "source string"))
    assert sorted(tuple(x) for x in found.collect()) == sorted(expected)
