"""Groups of near copies, benchmark passages, quality statistics, mixing and toxicity against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import near_duplicates
from tessera.llm.decontamination import benchmark_overlaps, decontaminate, longest_overlap
from tessera.llm.mixing import mix_sources, repetition_rates
from tessera.llm.near_duplicates import close_pairs, drop_near_duplicates, near_duplicate_groups, signature
from tessera.llm.quality import quality_verdicts, text_statistics
from tessera.llm.toxicity import ToxicityModel, fit, forward_backward, toxicity_scores


def _words(r, n, vocabulary=3000):
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def _plain_groups(texts):
    """Every pair compared; words are split at ASCII white space."""
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("tile", [near_duplicates.TILE, 4], ids=["whole tiles", "split tiles"])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    r = random.Random(3)
    texts, shared = {}, _words(r, 60)
    for _ in range(25):
        base = _words(r, r.choice([3, 5, 8, 40, 120, 300]))
        if r.random() < 0.4:
            base += shared  # a passage that unrelated texts have in common
        for _ in range(r.randrange(1, 9)):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 25)):
                copy[r.randrange(len(copy))] = "changed"
            texts[len(texts)] = r.choice([" ", "\n", " \t"]).join(copy).upper()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in near_duplicate_groups(docs).collect()}
    assert found == _plain_groups(texts)


def test_rows_with_one_id_are_one_node(spark):
    r = random.Random(4)
    one, other, third = (_words(r, 200) for _ in range(3))
    rows = [(7, one), (5, one), (5, other), (9, other), (9, other), (8, third), (11, [*third[:-2], "x"]), (None, other), (6, [])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = {(x["doc_id"], x["component_id"]) for x in near_duplicate_groups(docs).collect()}
    assert found == {(7, 5), (5, 5), (9, 5), (8, 8), (11, 8), (None, 5), (6, 6)}


def test_one_row_of_each_group_stays(spark):
    r = random.Random(8)
    one, other, third = (" ".join(_words(r, 80)) for _ in range(3))
    rows = [(2, one), (2, one), (3, one + " more"), (4, other), (None, other), (None, third), (None, third), (5, ""), (6, ""), (7, None)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, count string, `group` string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((x["doc_id"], x["text"]) for x in kept.collect()) == Counter([(2, one), (4, other), (None, third), (5, ""), (6, ""), (7, None)])
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_members_just_below_the_threshold_stay_apart(spark):
    r = random.Random(6)
    base = [f"long{k}" for k in range(6_000)]
    texts = {0: base}
    for i in range(1, 20):  # each differs from the first a little, and from one another by more than a link allows
        texts[i] = list(texts[0])
        for k in r.sample(range(0, 6_000, 5), 6_000 // 5 // (9 if i % 3 else 7)):
            texts[i][k] = f"new{i}-{k}"
    texts = {i: " ".join(w) for i, w in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in near_duplicate_groups(docs).collect()} == _plain_groups(texts)


def test_bit_counts_never_lose_a_link():
    r = np.random.default_rng(0)
    sets = []
    for n in (1, 7, 8, 60, 64, 200, 1000):
        base = r.integers(0, 2**64, n, dtype=np.uint64)
        sets += [np.unique(np.concatenate([base[k:], r.integers(0, 2**64, k, dtype=np.uint64)])) for k in range(0, n // 9 + 1, max(1, n // 40))]
    sets.sort(key=len)
    near = {(i, j) for i, found, _ in close_pairs(np.array([len(s) for s in sets]), [signature(s) for s in sets], 80) for j in found.tolist()}
    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                assert (i, j) in near


def test_benchmark_passages_are_found_with_replaced_words(spark):
    r = random.Random(5)
    passages = {i: _words(r, r.randrange(15, 50)) for i in range(30)}
    rows, expected = [], set()
    for i, passage in passages.items():
        hidden = [w if k % 6 != 3 else "other" for k, w in enumerate(passage)]
        rows.append((i, " ".join(_words(r, 80) + hidden + _words(r, 80))))
        expected.add((i, i))
        rows.append((100 + i, " ".join(_words(r, 80) + passage[:6] + _words(r, 80))))  # a phrase is no passage
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(i, ", ".join(p).title()) for i, p in passages.items()], "item_id long, text string")
    assert {(x["doc_id"], x["item"]) for x in benchmark_overlaps(docs, tests).collect()} == expected
    assert {x["doc_id"] for x in decontaminate(docs, tests).collect()} == {100 + i for i in passages}


def test_a_passage_of_shared_wording_only_is_found_whole(spark):
    r = random.Random(8)
    source = _words(r, 90)
    passages = {i: source[i : i + 45] for i in range(46)}  # every stretch of the middle ones is in more than 8
    texts = {1: passages[22], 2: passages[22][:-1], 3: passages[22][:20] + _words(r, 25)}
    tests = spark.createDataFrame([(i, " ".join(p)) for i, p in passages.items()], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(_words(r, 30) + t + _words(r, 30))) for i, t in texts.items()], "doc_id long, text string")
    assert {(x["doc_id"], x["item"]) for x in benchmark_overlaps(docs, tests).collect()} == {(1, 22)}


def test_instructions_that_questions_share_prove_nothing(spark):
    r = random.Random(9)
    instruction = _words(r, 13)
    questions = {i: instruction + _words(r, 12 + i % 20) for i in range(60)}
    rows = [(i, _words(r, 40) + instruction + _words(r, 40)) for i in range(20)]
    rows += [(100 + i, _words(r, 40) + q + _words(r, 40)) for i, q in questions.items()]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(q)) for i, q in questions.items()], "item_id long, text string")
    assert {(x["doc_id"], x["item"]) for x in benchmark_overlaps(docs, tests).collect()} == {(100 + i, i) for i in questions}


def test_short_passages_and_scripts_without_spaces(spark):
    questions = [(1, "Who wrote the oldest novel?"), (2, "世界上最高的山峰是哪一座？"), (3, "Yes"), (4, "Why is ice lighter?"), (5, "why is ICE lighter"), (6, None), (7, "")]
    texts = [(1, "They asked: who wrote the oldest novel? Nobody knew."), (2, "他问我世界上最高的山峰是哪一座？我不知道。"), (3, "Yes, who wrote the novel?"), (4, "Why is ice lighter?"), (5, "世界上有很多山。"), (6, None), (7, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    tests = spark.createDataFrame(questions, "item_id long, text string")
    assert {(x["doc_id"], x["item"]) for x in benchmark_overlaps(docs, tests).collect()} == {(1, 1), (2, 2), (4, 4), (4, 5)}


@pytest.mark.parametrize("replaced", [0, 1, 3])
def test_overlaps_match_a_comparison_at_every_shift(spark, replaced):
    r = random.Random(replaced)
    passages = [_words(r, n) for n in (4, 5, 6, 7, 9, 12, 30, 60)]
    texts = []
    for p in passages * 3:
        part = list(p[: r.randrange(len(p) // 4, len(p) + 1)])
        for k in r.sample(range(len(part)), min(replaced, len(part) // 8)):
            part[k] = "other"
        texts.append(_words(r, 30) + part + _words(r, 30))

    def contains(text, passage):
        for shift in range(-len(passage) + 1, len(text)):
            lo, hi = max(0, shift), min(len(text), shift + len(passage))
            _, _, n = longest_overlap(np.array([text[k] == passage[k - shift] for k in range(lo, hi)], bool))
            if n >= max(min(10, len(passage)), len(passage) / 3):
                return True
        return False

    expected = {(i, j) for i, t in enumerate(texts) for j, p in enumerate(passages) if contains(t, p)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(j, " ".join(p)) for j, p in enumerate(passages)], "item_id long, text string")
    assert expected and {(x["doc_id"], x["item"]) for x in benchmark_overlaps(docs, tests).collect()} == expected


def test_longest_overlap_bridges_single_mismatches():
    assert longest_overlap(np.array([0, 1, 1, 1, 0, 1, 1, 1, 0, 0, 0, 1], bool)) == (1, 8, 6)
    assert longest_overlap(np.zeros(4, bool))[2] == 0


def test_text_statistics_match_plain_counts(spark):
    r = random.Random(7)
    texts = {}
    for i in range(120):
        lines = [" ".join(r.choices(["a", "b#", "c", "é|", "d"], k=r.randrange(0, 14))) for _ in range(r.randrange(1, 9))]
        texts[i] = r.choice(["\n", " \n", "\n\n", "\r\n\t"]).join(lines + r.sample(lines, r.randrange(0, len(lines))))
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    for x in text_statistics(docs).collect():
        text = texts[x["key"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k : k + 8])].append(k)
        covered = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(x[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_outliers_of_their_group_are_rejected(spark):
    r = random.Random(9)
    rows = [(i, " ".join(_words(r, r.randrange(60, 400))), "en", "s") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "#$%&|" * 3 for w in _words(r, 200)), "en", "s") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {x["doc_id"] for x in quality_verdicts(docs).where("kept").collect()}
    assert kept == set(range(300))


def test_outliers_are_rejected_where_they_are_two_fifths_of_a_group(spark):
    # Made-up junk: words followed by differing runs of symbols.
    r = random.Random(10)
    rows = [(i, " ".join(_words(r, r.randrange(60, 400))), "en", "s") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "#$%&|" * r.randrange(1, 4) for w in _words(r, 200)), "en", "s") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {x["doc_id"] for x in quality_verdicts(docs).where("kept").collect()}
    assert kept == set(range(300))


def test_sources_reach_their_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("some text of one length").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source")
    )
    rates = {x["source"]: x["rate"] for x in repetition_rates(docs, {"small": 1.0, "large": 1.0}).collect()}
    assert rates == pytest.approx({"small": 5.0, "large": 1 / 1.8})
    mixed = mix_sources(docs, {"small": 1.0, "large": 1.0}).groupBy("doc_id", "source").count().collect()
    times = Counter(x["count"] for x in mixed if x["source"] == "small")
    for k in range(1, 10):
        expected = 2000 * math.exp(-5) * 5**k / math.factorial(k)
        assert abs(times[k] - expected) < 5 * math.sqrt(expected) + 5
    assert mix_sources(docs, {"small": 1.0}).select("source").distinct().collect() == [("small",)]
    assert mix_sources(docs).exceptAll(mix_sources(docs)).isEmpty()


def test_repeated_rows_are_mixed_too(spark):
    docs = spark.createDataFrame([(i % 3, f"text {i % 3}", "a") for i in range(1200)], "doc_id long, text string, source string")
    ids = [x["doc_id"] for x in mix_sources(docs, epochs=4.0).collect()]
    kinds = len(set(ids))
    changes = sum(a != b for a, b in zip(ids, ids[1:], strict=False))
    assert kinds > 1 and changes > len(ids) / 5


def test_rates_of_thousands(spark):
    docs = spark.createDataFrame([(i, "x", "rare" if i < 5 else "common") for i in range(20_005)], "doc_id long, text string, source string")
    n = mix_sources(docs, {"rare": 1.0, "common": 1.0}).where("source = 'rare'").count()
    assert abs(n - 10_002) < 600  # 5 documents, 2,000 times each


def test_marginals_match_all_taggings():
    r = np.random.default_rng(1)
    potentials, moves = r.normal(size=(5, 1)), r.normal(size=3)
    found, steps = forward_backward(potentials, np.ones((5, 1), bool), moves)
    total, marginal, expected = 0.0, np.zeros(5), np.zeros(3)
    for tags in np.ndindex(*[2] * 5):
        seen = [sum(tags[i : i + 2] == m for i in range(4)) for m in ((0, 1), (1, 0), (1, 1))]
        weight = np.exp(potentials[:, 0] @ np.array(tags) + moves @ seen)
        total, marginal, expected = total + weight, marginal + weight * np.array(tags), expected + weight * np.array(seen)
    assert found[:, 0] == pytest.approx(marginal / total)
    assert steps == pytest.approx(expected / total)


@pytest.mark.parametrize("cut", [1, 3, 7])
def test_marginals_do_not_depend_on_where_a_text_is_cut(cut):
    r = np.random.default_rng(cut)
    potentials, moves = r.normal(size=21), np.array([-1.0, 0.5, 3.0])
    whole, whole_steps = forward_backward(potentials[:, None], np.ones((21, 1), bool), moves)
    parts = potentials.reshape(-1, cut).T
    found, steps = forward_backward(parts, np.ones(parts.shape, bool), moves, np.arange(21 // cut) > 0)
    assert found.T.ravel() == pytest.approx(whole[:, 0], rel=1e-4)
    assert steps == pytest.approx(whole_steps, rel=1e-4)


def test_toxic_words_are_learnt_and_located(spark):
    # Stand-ins for insults, made up for this test.
    r = random.Random(11)
    rows = []
    for i in range(1200):
        words = _words(r, r.randrange(5, 300))
        if toxic := i % 6 == 0:
            for _ in range(3):
                words.insert(r.randrange(len(words)), r.choice(["grubble", "GRUBBLE", "Snorkfaced", "snorkish", "snorker"]))
        rows.append((i, ", ".join(words), int(toxic)))
    model = fit([t for _, t, _ in rows[:800]], np.array([y for _, _, y in rows[:800]]))
    docs = spark.createDataFrame(rows[800:], "doc_id long, text string, toxic int")
    found = {x["doc_id"]: x for x in toxicity_scores(docs, model).collect()}
    for i, text, toxic in rows[800:]:
        assert (found[i]["score"] >= 0.7) == bool(toxic)
        assert all(re.fullmatch(r"(grubble|snork\w+)(, (grubble|snork\w+))*", text[s["start"] : s["end"]].lower()) for s in found[i]["spans"])
        assert bool(found[i]["spans"]) == bool(toxic)
    assert toxicity_scores(docs, ToxicityModel()).agg(F.max("score")).first()[0] < 0.01
