"""Terms within two edits against a comparison of every word with every term."""

from __future__ import annotations

import random

import pytest

from tessera.operators.spelling import spelling_suggestions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("listed", [True, False])
def test_every_term_within_two_edits_is_found(spark, listed):
    r = random.Random(5)
    terms = {"".join(r.choices("abc", k=r.randrange(1, 6))) for _ in range(80)}
    for n in (13, 15, 16, 17, 18, 19, 40):  # about as long as the beginnings that are compared, and longer
        word = r.choices("abcdefgh", k=n)
        terms.add("".join(word))
        for _ in range(12):
            other = list(word)
            for _ in range(r.randrange(1, 4)):
                at = r.randrange(len(other))
                other[at : at + r.randrange(2)] = r.choices("abcdefgh", k=r.randrange(2))
            terms.add("".join(other))
    terms = sorted(terms)
    words = ["abcab", "abcab", "zz", terms[-1]] if listed else None
    table = spark.createDataFrame([(t, len(t)) for t in terms], "term string, total_freq long")
    found = spelling_suggestions(table, spark.createDataFrame([(w,) for w in words], "word string") if listed else None)
    expected = [(w, t, edits(w, t), len(t)) for w in set(words or terms) for t in terms if w != t and edits(w, t) <= 2]
    assert sorted(tuple(x) for x in found.collect()) == sorted(expected)
