"""The file-to-file jobs on small files written by the tests; outputs compared as text."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.plans import files

# Made-up files for the test; the edge file ends with two malformed lines.
CORPUS = {"a.txt": "The cat, the HAT!\ncat\n", "b.txt": "Don't stop: the café\n\n中文 42\n", "_skip.txt": "hidden\n"}
INDEX = [
    "42\t\t1.00,b.txt:1;", "caf\t\t1.00,b.txt:1;", "cat\t\t2.00,a.txt:2;", "don\t\t1.00,b.txt:1;",
    "hat\t\t1.00,a.txt:1;", "stop\t\t1.00,b.txt:1;", "t\t\t1.00,b.txt:1;", "the\t\t1.50,a.txt:2;b.txt:1;",
]
EDGES = "1, 2\n2, 1\n2, 10\n10, 2\n1, 10\n10, 1\n1, 2\n2, 4\n4, 2\n1, 4\n5,6\n7, 8, 9\n"
LABEL = "a->b and b->a then a-b: TriangleSum = \t"


def folder_with(files_and_text):
    folder = tempfile.mkdtemp(prefix="files-in-")
    for name, body in files_and_text.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    return folder


def output_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                lines += f.read().splitlines()
    return lines


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="files-out-"), name)


def test_index_files(spark):
    out = fresh("index")
    files.index_files(spark, folder_with(CORPUS), out)
    assert output_lines(out) == INDEX
    with pytest.raises(FileExistsError):
        files.index_files(spark, folder_with(CORPUS), out)


def test_mutual_graph_and_triangle_files(spark):
    src = folder_with({"edges.txt": EDGES})
    out = fresh("mutual")
    files.mutual_graph_files(spark, src, out)
    assert sorted(output_lines(out)) == ["1\t10", "1\t2", "10\t2", "2\t4"]

    total, inter = fresh("total"), fresh("intermediate")
    files.triangle_count_files(spark, src, total, intermediate=inter)
    assert output_lines(total) == [LABEL + "1"]
    assert sorted(output_lines(inter)) == ["1\t10", "1\t2", "10\t2", "2\t4"]

    looped = folder_with({"edges.txt": EDGES + "2, 2\n"})
    plain, with_loops = fresh("plain"), fresh("loops")
    files.triangle_count_files(spark, looped, plain)
    files.triangle_count_files(spark, looped, with_loops, keep_self_loops=True)
    assert output_lines(plain) == [LABEL + "1"]
    assert output_lines(with_loops) == [LABEL + "5"]
    looped_graph = fresh("looped-mutual")
    files.mutual_graph_files(spark, looped, looped_graph, keep_self_loops=True)
    assert sorted(output_lines(looped_graph)) == ["1\t10", "1\t2", "10\t2", "2\t2", "2\t4"]


def test_kmeans_files(spark):
    pts = folder_with({"points.txt": "p1:0,0\np2: 0, 2\np3\t3,0\np4:10,0,\np5:10,2:extra\nnoise\np6:\n"})
    seeds = folder_with({"centroids.txt": "7:0,0\nheader\n3:4,0\n9:100,100\n"})
    out = fresh("kmeans")
    result = files.kmeans_files(spark, pts, os.path.join(seeds, "centroids.txt"), out)
    rows = sorted(tuple(r) for r in result.collect())
    assert rows == [(0, 3, [1.0, 2 / 3], 3, True), (1, 2, [10.0, 1.0], 3, True)]
    assert output_lines(os.path.join(out, "iteration-0")) == ["0\t0.0,1.0", "1\t7.666666666666667,0.6666666666666666"]
    assert output_lines(os.path.join(out, "iteration-2")) == ["0\t1.0,0.6666666666666666", "1\t10.0,1.0"]


def test_index_files_from_a_glob(spark):
    folder = folder_with({"a.txt": "one two\n", "b.txt": "two\n", "c.md": "three\n"})
    out = fresh("glob-index")
    files.index_files(spark, os.path.join(folder, "*.txt"), out)
    assert output_lines(out) == ["one\t\t1.00,a.txt:1;", "two\t\t1.00,a.txt:1;b.txt:1;"]
