"""Periodic runs against a plain search for every period, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from tessera.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs, runs_of_texts


def plain_lyndon(s):
    ends = []
    for i in range(len(s)):
        ends.append(max(j for j in range(i + 1, len(s) + 1) if all(s[i:j] < s[k:j] for k in range(i + 1, j))) - i)
    return ends


def plain_runs(words, least_length, least_repeats):
    """Stretches with a period, kept where no smaller period explains them."""
    n, found = len(words), {}
    for q in range(1, n // least_repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least_length, least_repeats * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng, n, kinds):
    words = [rng.choice("abcdefgh"[:kinds]) for _ in range(n)]
    while rng.random() < 0.7 and n > 4:
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 3))
        b = rng.randint(a, n)
        words[a:b] = [words[a + (i - a) % p] for i in range(a, b)]
    return words


def test_lyndon_words_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        s = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 24))]
        assert lyndon_lengths(s) == plain_lyndon(s)


@pytest.mark.parametrize(("least_length", "least_repeats"), [(2, 2), (6, 3), (24, 3)])
def test_runs_equal_a_plain_search(least_length, least_repeats):
    rng = random.Random(7)
    for _ in range(150):
        texts = [random_words(rng, rng.randint(0, 120), rng.randint(1, 8)) for _ in range(5)]
        found = runs_of_texts([" ".join(t) for t in texts], least_length, least_repeats)
        for words, got in zip(texts, found, strict=True):
            runs = [(r["start"], r["length"], r["period"]) for r in got["runs"]]
            assert runs == plain_runs(words, least_length, least_repeats)
            assert got["collapsed"].decode() == plain_collapse(words, runs)


def test_sequences_that_defeat_polynomial_hashes():
    s = [bin(i).count("1") % 2 for i in range(4096)]
    assert [tuple(r) for r in find_runs(s, 2, 2).tolist()][:50] == [r for r in plain_runs(s[:400], 2, 2)][:50]
    assert len(find_runs(s, 6, 3)) == 0


def test_long_repetitions():
    found = runs_of_texts(["x " * 200_000, " ".join(map(str, range(30_000))) + " a b c" * 10_000], 24, 3)
    assert [r["runs"] for r in found] == [[{"start": 0, "length": 200_000, "period": 1}], [{"start": 30_000, "length": 30_000, "period": 3}]]


def test_odd_rows_and_extra_columns(spark):
    song = "la la  la\n" * 9
    rows = [(1, song, "x"), (1, song, "x"), (None, None, None), (3, "", "y"), (4, " \t", "z"), (5, "La " + "la " * 23, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r.doc_id or 0, r.text or "", [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert found == sorted([(1, song, [(0, 27, 1)], "la")] * 2 + [(0, "", [], ""), (3, "", [], ""), (4, " \t", [], ""), (5, rows[5][1], [], rows[5][1].strip())])
    assert periodic_runs(docs.limit(0)).count() == 0
