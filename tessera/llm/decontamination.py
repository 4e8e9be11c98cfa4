"""Documents that contain benchmark passages, found even where words were replaced.

Spaced seeds are windows of which a fixed mask ignores some words.  Hashes of
the kept words are joined between benchmark and documents, so a replaced word
breaks only the seeds that keep it.  Around every hit the aligned words are
then compared, and an overlap counts if enough of them agree.

Many test questions open with the same instruction, which ordinary documents
use as well.  Such shared wording leads to no passage and proves none.  A
passage that is made up of nothing else is found where all its words follow
each other, from the least common one of its seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import slices
from tessera.llm.hashing import LETTERS_DIGITS, normalize, window_hashes, word_hashes
from tessera.llm.storage import bitmap, in_bitmap, stored

# 1 keeps a word and 0 ignores it.  Each mask keeps six words.
MASKS = ("1111011", "1101111", "11011011", "1110010101", "1010011011", "110100010011")
LEAST_MATCHED = 10  # words that agree; all of them in a shorter passage
SHARE = 1 / 3  # of the words that are the passage's own
SHARED = 8  # passages; wording found in more of them is the own wording of none
SHORTEST = 4  # words; a shorter passage is an everyday phrase
MISMATCH = 2  # agreeing words that make up for one replaced word
REACH = 24  # words compared on either side of a hit

# Passages too short for any mask are looked for whole.
WHOLE = tuple("1" * n for n in range(SHORTEST, min(map(len, MASKS))))

# Thai, Lao, Burmese, Khmer, kana and Chinese characters: no spaces between words.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")


def _positions(mask: str) -> list[int]:
    return [i for i, kept in enumerate(mask) if kept == "1"]


def seeds(words: np.ndarray, offsets: np.ndarray, masks: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per mask, the start of every window within one text and its hash."""
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    for mask in masks:
        positions = _positions(mask)
        hashes = window_hashes(words, positions) + np.uint64(int(mask, 2))
        starts = np.flatnonzero(np.arange(len(hashes)) + positions[-1] < text_end[: len(hashes)])
        yield starts, hashes[starts]


def longest_overlap(same: np.ndarray) -> tuple[int, int, int]:
    """Start, end and agreeing words of the best stretch of an alignment."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH))])
    low = np.minimum.accumulate(total)
    end = int(np.argmax(total - low))
    start = int(np.flatnonzero(total[: end + 1] == low[end])[-1])
    return start, end, int(same[start:end].sum())


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    spaced = [_UNSPACED.sub(r" \g<0> ", t) if t and not t.isascii() else t for t in texts]
    words, offsets = word_hashes([normalize(t, LETTERS_DIGITS) for t in spaced])
    return words[:, 0], offsets


def _test_tables(benchmark: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Seeds that lead to a passage, all hashes to look for, the passages' words, and the items that hold them."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, offsets = _words(batch["text"].tolist())
            found = [[] for _ in range(len(batch))]
            masks = (*MASKS, *WHOLE)
            for mask, (starts, hashes) in zip(masks, seeds(words, offsets, masks), strict=True):
                owner = np.searchsorted(offsets, starts, side="right") - 1
                fits = np.diff(offsets)[owner] == len(mask) if mask in WHOLE else np.ones(len(owner), bool)
                for o, s, h in zip(owner[fits].tolist(), starts[fits].tolist(), hashes[fits].view(np.int64).tolist(), strict=True):
                    found[o].append({"hash": h, "place": s - int(offsets[o]), "mask": mask})
            own = [words[a:b].view(np.int64) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pd.DataFrame({"item": batch["item"], "words": own, "seeds": found})

    @F.pandas_udf("array<boolean>")
    def own_words(words: pd.Series, shared: pd.Series) -> pd.Series:
        marks = [np.ones(len(w), bool) for w in words]
        for mark, places in zip(marks, shared, strict=True):
            for seed in places if places is not None else ():
                mark[[seed["place"] + p for p in _positions(seed["mask"])]] = False
        return pd.Series(marks)

    rows = benchmark.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    schema = "item string, words array<long>, seeds array<struct<hash: long, place: int, mask: string>>"
    items = stored(rows.mapInPandas(split, schema).select(F.xxhash64("words").alias("passage"), "*"), "passages")
    # Equal passages are searched once, however many items hold them.
    passages = items.dropDuplicates(["passage"])
    places = stored(passages.select("passage", F.inline("seeds")), "passage-seeds")
    frequent = stored(places.groupBy("hash").agg(F.count_distinct("passage").alias("n")).where(F.col("n") > SHARED), "shared-seeds")
    shared = places.join(frequent, "hash").groupBy("passage").agg(F.collect_list(F.struct("place", "mask")).alias("shared"))
    expected = passages.select("passage", "words").join(shared, "passage", "left")
    texts = stored(expected.select("passage", F.col("words").alias("expected"), own_words("words", "shared").alias("own")), "passage-words")
    own = stored(places.join(frequent, "hash", "left_anti"), "own-seeds")
    # Passages without a seed of their own: one seed leads to each, the others show how far a copy reaches.
    common = stored(places.join(own.select("passage").distinct(), "passage", "left_anti").join(frequent, "hash"), "common-seeds")
    rarest = common.groupBy("passage").agg(F.min(F.struct("n", "hash", "place", "mask")).alias("seed")).select("passage", "seed.*")
    leading = own.unionByName(rarest.drop("n")).select("passage", "hash", F.col("place").alias("at"), "mask")
    known = own.select("hash").union(common.select("hash")).distinct()
    return stored(leading, "search-seeds"), stored(known, "known-seeds"), texts, items.select("passage", "item").distinct()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, content, item, first_word, n_words, n_matched``: one row per document and passage found.

    ``content`` is ``xxhash64`` of the text and tells rows with null or equal
    keys apart.  Words are runs of letters and digits in lower case;
    ``n_words`` of the document overlap the passage from ``first_word`` on and
    ``n_matched`` of them agree.  In scripts without spaces every character is
    a word.  Passages of fewer than ``SHORTEST`` words are not looked for; those
    made up of wording that more than ``SHARED`` passages have in common are
    found where they stand whole.
    Null and empty texts contain nothing, and an empty table on either side
    gives no rows.
    """
    tests, looked_for, passages, items = _test_tables(benchmark, item_key, item_text)
    known = bitmap(looked_for, "hash")
    # Windows as short as some passage are only read if there is such a passage.
    masks = (*MASKS, *(r["mask"] for r in tests.where(F.col("mask").isin(*WHOLE)).select("mask").distinct().collect()))
    id_type = docs.schema[key].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for s in slices(texts):
                words, offsets = _words(texts[s])
                found = [(at[hit], h[hit]) for at, h in seeds(words, offsets, masks) for hit in [in_bitmap(known, h)]]
                places = np.concatenate([f[0] for f in found])
                order = np.argsort(places, kind="stable")
                places, hashes = places[order], np.concatenate([f[1] for f in found])[order].view(np.int64)
                owner = np.searchsorted(offsets, places, side="right") - 1
                # A region holds hits that are near each other in one document.
                cuts = np.flatnonzero((np.diff(places) > REACH) | (np.diff(owner) > 0)) + 1
                rows = []
                for a, b in zip([0, *cuts], [*cuts, len(places)], strict=True):
                    if a == b:
                        continue
                    o = owner[a]
                    start, end = max(offsets[o], places[a] - REACH), min(offsets[o + 1], places[b - 1] + len(MASKS[-1]) + REACH)
                    hits = [{"hash": h, "place": p} for h, p in zip(hashes[a:b].tolist(), (places[a:b] - start).tolist(), strict=True)]
                    rows.append((s.start + o, int(start - offsets[o]), words[start:end].view(np.int64), hits))
                out = pd.DataFrame(rows, columns=["row", "start", "words", "hits"])
                out.insert(0, "content", batch["content"].to_numpy()[out["row"].to_numpy(np.int64)])
                out.insert(0, "id", batch["id"].to_numpy()[out.pop("row").to_numpy(np.int64)])
                yield out

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                start, end = max(0, r.shift), min(len(r.words), r.shift + len(r.expected))
                same = r.words[start:end] == r.expected[start - r.shift : end - r.shift]
                a, b, n = longest_overlap(same)
                own = r.own[start - r.shift : end - r.shift]
                proven = (same & own)[a:b].sum() >= max(1, SHARE * r.own.sum()) if r.own.any() else n == len(r.expected)
                if n >= min(LEAST_MATCHED, len(r.expected)) and proven:
                    rows.append((r.id, r.content, r.passage, r.start + start + a, b - a, n))
            yield pd.DataFrame(rows, columns=["id", "content", "passage", "first_word", "n_words", "n_matched"])

    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text")).where("text is not null")
    schema = f"id {id_type}, content long, start long, words array<long>, hits array<struct<hash: long, place: int>>"
    regions = stored(rows.mapInPandas(search, schema).select(F.monotonically_increasing_id().alias("region"), "*"), "regions")
    hits = regions.select("region", F.inline("hits")).join(tests.drop("mask"), "hash")
    aligned = stored(hits.select("region", "passage", (F.col("place") - F.col("at")).alias("shift")).distinct(), "alignments")
    pairs = aligned.join(regions.drop("hits"), "region").join(passages, "passage")
    checked = pairs.select("id", "content", "start", "words", "passage", "expected", "own", "shift").mapInPandas(
        verify, f"id {id_type}, content long, passage long, first_word long, n_words long, n_matched long"
    )
    best = checked.groupBy("id", "content", "passage").agg(F.max(F.struct("n_matched", "n_words", "first_word")).alias("best"))
    item_type = benchmark.schema[item_key].dataType.simpleString()
    return best.join(items, "passage").select(F.col("id").alias(key), "content", F.col("item").cast(item_type).alias("item"), "best.first_word", "best.n_words", "best.n_matched")


def decontaminate(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage was found, unchanged."""
    found = benchmark_overlaps(docs, benchmark, key, text, item_key, item_text)
    found = stored(found.select(F.col(key).alias("id"), "content").distinct(), "contaminated")
    same = docs[key].eqNullSafe(found["id"]) & (F.xxhash64(docs[text]) == found["content"])
    return docs.join(found, same, "left_anti")
