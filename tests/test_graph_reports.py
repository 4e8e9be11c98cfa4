"""PageRank, truss numbers and transitive triples against plain versions on small graphs."""

from __future__ import annotations

import itertools
import os
import random
import tempfile

import numpy as np
import pytest

from tessera.operators import influence
from tessera.operators.communities import partner_suggestions, truss_numbers
from tessera.operators.graph import mutual_edges
from tessera.operators.influence import pagerank
from tessera.plans import files
from tessera.sources import sinks


def test_pagerank_solves_its_equations(spark):
    r = random.Random(2)
    rows = [(str(r.randrange(25)), str(min(r.randrange(30), r.randrange(30)))) for _ in range(120)]
    rows += [rows[0], ("40", "40"), ("41", None), ("3", "50")]
    edges = {(a, b) for a, b in rows if b is not None and a != b}
    nodes = sorted({x for a, b in rows if b is not None for x in (a, b)})
    at, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    step = np.zeros((n, n))
    for a, b in edges:
        step[at[b], at[a]] = 1 / sum(x == a for x, _ in edges)
    step[:, step.sum(axis=0) == 0] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = {x["node"]: x["rank"] for x in pagerank(spark.createDataFrame(rows, "src string, dst string")).collect()}
    assert [got[v] for v in nodes] == pytest.approx(want, rel=1e-4)
    assert pagerank(spark.createDataFrame([], "src string, dst string")).collect() == []


def _truss(pairs):
    found, left, k = {}, set(pairs), 2
    while left:
        around = {p: sum(tuple(sorted((x, q))) in left for q in {v for e in left for v in e} for x in [p[0]] if tuple(sorted((p[1], q))) in left) for p in left}
        weak = {p for p in left if around[p] < k - 1}
        if weak:
            found |= dict.fromkeys(weak, k)
            left -= weak
        else:
            k += 1
    return found


def test_pagerank_rounds_broadcast_nothing(spark, monkeypatch):
    plans, write = [], influence.Scratch.table

    def write_and_note(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df)

    monkeypatch.setattr(influence.Scratch, "table", write_and_note)
    pagerank(spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string"), tolerance=0.5)
    rounds = [p for p in plans if "gained" in p]
    assert rounds and not any("Broadcast" in p for p in rounds)


@pytest.mark.parametrize("hub", [0, 12, 1000])
def test_partner_suggestions_with_and_without_hubs(spark, hub):
    r = random.Random(4)
    ids = [str(i) for i in range(60)]
    pairs = {tuple(sorted(r.sample(ids, 2))) for _ in range(70)}
    pairs |= {tuple(sorted((h, x))) for h in ids[:4] for x in r.sample(ids, 30) if x != h}
    partners = {v: {x for p in pairs if v in p for x in p} - {v} for v in ids}
    want = set()
    for v in ids:
        common = {x: len(partners[v] & partners[x]) for x in set(ids) - partners[v] - {v}}
        best = sorted((x for x in common if common[x]), key=lambda x: (-common[x], x))[:4]
        want |= {(v, rank, x, common[x]) for rank, x in enumerate(best, 1)}
    got = partner_suggestions(spark.createDataFrame(list(pairs), "src string, dst string"), 4, hub)
    assert {tuple(x) for x in got.collect()} == want


def test_truss_numbers_match_peeling(spark):
    r = random.Random(4)
    pairs = {(str(a), str(b)) if str(a) < str(b) else (str(b), str(a)) for a, b in itertools.combinations(range(14), 2) if r.random() < 0.5}
    pairs |= {tuple(sorted(p)) for p in itertools.combinations("vwxyz", 2)} | {("0", "v")}
    got = {(x["src"], x["dst"]): x["truss"] for x in truss_numbers(spark.createDataFrame(list(pairs), "src string, dst string")).collect()}
    assert got == _truss(pairs)
    assert got[("v", "w")] == 5 and got[("0", "v")] == 2


def test_triples_of_a_written_graph(spark):
    r = random.Random(6)
    rows = [(str(r.randrange(9)), str(r.randrange(9))) for _ in range(45)]
    links = spark.createDataFrame(rows, "src string, dst string")
    base = tempfile.mkdtemp(prefix="triples-")
    sinks.write_edges(links, os.path.join(base, "given"))
    got = sorted(tuple(x) for x in files.transitive_triples_files(spark, os.path.join(base, "given"), os.path.join(base, "total")).collect())
    d = set(rows)
    assert got == sorted((a, b, c) for a, b in d for b2, c in d if b == b2 and (a, c) in d)
    assert spark.read.text(os.path.join(base, "total")).first()[0].endswith(f"\t{len(got)}")
    assert files.transitive_triple_count_files(spark, os.path.join(base, "given"), os.path.join(base, "count")).first()[0] == len(got)
    assert spark.read.text(os.path.join(base, "count")).first()[0].endswith(f"\t{len(got)}")

    sinks.write_edges(mutual_edges(links), os.path.join(base, "mutual"))
    triangles = files.transitive_triples_files(spark, os.path.join(base, "mutual"), os.path.join(base, "mutual-total")).collect()
    assert all(x["a"] < x["b"] < x["c"] for x in triangles)
