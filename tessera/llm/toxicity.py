"""Toxic spans, tagged by a linear-chain conditional random field.

Documents are labelled as a whole, so labelled tokens are derived first: in a
toxic document, a word is toxic if its form or beginning is found in toxic
documents far more often than chance allows.  The field learns from these tokens
which words, beginnings and neighbours are toxic, and forward-backward
marginals give each word's probability.  A document's score is that of its
most toxic word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.encoding import slices
from tessera.llm.hashing import LETTERS_DIGITS, normalize, word_hashes

# The field is fitted on at most this many labelled rows, picked by a hash of
# their keys whatever their length, and on this many characters in all.
TRAINING_ROWS = 3_000
TRAINING_CHARACTERS = 30_000_000

PREFIXES = (4, 5, 6)  # beginnings of a word, in bytes
FEATURE_BITS = 18
CHAIN = 256  # words handled side by side; longer texts pass messages from one part to the next
FALSE_FEATURES = 0.05  # toxic forms expected to be found by chance alone
ROUNDS = 60
STEP = 0.25
PENALTY = 1e-3
FLAGGED = 0.5

# The words of ``normalize`` in the text as it is, upper-case letters included.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@dataclass
class ToxicityModel:
    """Log potentials of the toxic state; the other state's are 0."""

    bias: float = -8.0
    # From a clean word to a toxic one, from toxic to clean, and between toxic words.
    moves: np.ndarray = field(default_factory=lambda: np.zeros(3))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS, dtype=np.float32))

    def potentials(self, features: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[features].sum(axis=1)


def _read(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([normalize(t, LETTERS_DIGITS) for t in texts], PREFIXES)


def _features(hashes: np.ndarray) -> np.ndarray:
    # A word and its beginnings are different features even where they are equal.
    kinds = np.arange(hashes.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes + kinds) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions by place and part of a text, which of them exist, and which parts continue the one before."""
    counts = -(-np.diff(offsets) // CHAIN)
    ends = np.repeat(offsets[1:], counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(offsets[:-1], counts) + CHAIN * within
    places = starts + np.arange(min(CHAIN, int((ends - starts).max(initial=0))))[:, None]
    real = places < ends
    return np.where(real, places, 0), real, within > 0


def forward_backward(potentials: np.ndarray, real: np.ndarray, moves: np.ndarray, joined: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probability of the toxic state, and the expected number of each move.

    Rows are places and columns are parts of texts; a ``joined`` part continues
    the column before it.  Both passes keep the odds of the toxic state, which
    is all that two states need.  They are repeated with the odds found at the
    parts' ends until these no longer change, so the marginals are those of
    whole texts; a word's influence fades quickly, so that takes few repeats.
    """
    into, out_of, stay = np.exp(moves)
    odds = np.exp(np.clip(potentials, -30, 30))
    columns = odds.shape[1]
    joined = np.zeros(columns, dtype=bool) if joined is None else joined
    tail, head = np.flatnonzero(joined) - 1, np.flatnonzero(joined)

    def from_before(x: np.ndarray) -> np.ndarray:
        return (into + stay * x) / (1 + out_of * x)

    def from_after(x: np.ndarray) -> np.ndarray:
        return (out_of + stay * x) / (1 + into * x)

    before, after = odds.copy(), np.ones_like(odds)
    first, last = np.ones(columns), np.ones(columns)
    while True:
        before[0] = odds[0] * first
        after[-1] = last
        for t in range(1, len(odds)):
            before[t] = odds[t] * from_before(before[t - 1])
        for t in range(len(odds) - 2, -1, -1):
            after[t] = np.where(real[t + 1], from_after(odds[t + 1] * after[t + 1]), 1.0)
        entering, leaving = from_before(before[-1, tail]), from_after(odds[0, head] * after[0, head])
        settled = np.allclose(entering, first[head], rtol=1e-6, atol=0) and np.allclose(leaving, last[tail], rtol=1e-6, atol=0)
        first[head], last[tail] = entering, leaving
        if settled:
            break

    def expected(x: np.ndarray, ahead: np.ndarray, exists: np.ndarray | bool) -> np.ndarray:
        steps = np.stack([into * ahead, out_of * x, stay * x * ahead])
        return (steps / (1 + steps.sum(axis=0)) * exists).reshape(3, -1).sum(axis=1)

    both = before * after
    ahead = odds * after
    return both / (1 + both), expected(before[:-1], ahead[1:], real[1:]) + expected(before[-1, tail], ahead[0, head], True)


def token_labels(hashes: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents have a form that chance does not explain."""
    owner = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    share = toxic.mean() if len(toxic) else 0.0
    labels = np.zeros(len(hashes), dtype=bool)
    if not 0 < share < 1:
        return labels
    for column in range(hashes.shape[1]):
        forms, which = np.unique(hashes[:, column], return_inverse=True)
        seen = np.unique(which * np.int64(len(toxic)) + owner)
        form, document = seen // len(toxic), seen % len(toxic)
        bad = np.bincount(form, toxic[document], len(forms))
        all_ = np.bincount(form, minlength=len(forms))
        good = all_ - bad
        evidence = bad * np.log(np.maximum(bad, 1) / (all_ * share)) + good * np.log(np.maximum(good, 1) / (all_ * (1 - share)))
        needed = np.log(max(1, np.count_nonzero(bad >= 3)) * hashes.shape[1] / FALSE_FEATURES)
        labels |= ((evidence > needed) & (bad > 0.8 * all_))[which]
    return labels & toxic.astype(bool)[owner]


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """The field of greatest penalised likelihood, by Adam steps on whole passes."""
    model = ToxicityModel()
    hashes, offsets = _read(texts)
    truth = token_labels(hashes, offsets, np.asarray(toxic, dtype=float))
    if not truth.any():
        return model
    # Words are few and tokens many: features are looked up once per word.
    _, first, word = np.unique(hashes[:, 0], return_index=True, return_inverse=True)
    features = _features(hashes[first])
    places, real, joined = _chains(offsets)
    known = truth[places] & real
    a, b = truth[:-1], truth[1:]
    same_text = np.diff(np.repeat(np.arange(len(texts)), np.diff(offsets))) == 0
    seen_moves = np.array([(m & same_text).sum() for m in (~a & b, a & ~b, a & b)], dtype=float)
    values = np.concatenate([[-4.0], model.moves, model.weights]).astype(np.float64)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    model.bias = -4.0
    for n in range(1, ROUNDS + 1):
        by_word = model.potentials(features)
        marginals, moves = forward_backward(by_word[word][places], real, model.moves, joined)
        surprise = np.bincount(word[places[real]], (known - marginals)[real], len(features))
        slope = np.concatenate([[surprise.sum()], seen_moves - moves, np.bincount(features.ravel(), np.repeat(surprise, features.shape[1]), 1 << FEATURE_BITS)])
        slope = slope / truth.sum() - PENALTY * values
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope * slope - square)
        values += STEP * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.999**n)) + 1e-6)
        model.bias, model.moves, model.weights = float(values[0]), values[1:4], values[4:].astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; without labels nothing is toxic.

    The sample is drawn from the labels alone, so only its own texts move.  In
    the order in which they are drawn, texts are taken while all of them
    together stay within ``TRAINING_CHARACTERS``.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("toxic")).where("key is not null and toxic is not null")
    drawn = known.orderBy(F.xxhash64("key"), "toxic").limit(TRAINING_ROWS)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    order = (F.xxhash64("key"), F.xxhash64("text"))
    size = F.sum(F.length("text")).over(Window.orderBy(*order))
    chosen = texts.join(F.broadcast(drawn), "key").orderBy(*order).limit(TRAINING_ROWS)
    sample = chosen.withColumn("size", size).where(F.col("size") <= TRAINING_CHARACTERS).select("text", "toxic").toPandas()
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy(float))


def _spans(text: str, flagged: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of flagged words."""
    runs: list[dict[str, int]] = []
    last = -2
    for i, m in enumerate(_WORD.finditer(text)):
        if flagged[i]:
            if i == last + 1:
                runs[-1]["end"] = m.end()
            else:
                runs.append({"start": m.start(), "end": m.end()})
            last = i
    return runs


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """``struct<score, spans>`` of a text column.

    ``spans`` are the offsets of toxic words, adjoining ones joined, in code
    points with the end exclusive.  Null and empty texts score 0.
    """

    @F.pandas_udf("score double, spans array<struct<start: long, end: long>>")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        every = texts.tolist()
        scores, spans = np.zeros(len(every)), [[] for _ in every]
        for s in slices(every):
            hashes, offsets = _read(every[s])
            places, real, joined = _chains(offsets)
            if not real.size:
                continue
            marginals, _ = forward_backward(model.potentials(_features(hashes))[places], real, model.moves, joined)
            by_word = np.empty(len(hashes))
            by_word[places[real]] = marginals[real]
            full = np.flatnonzero(np.diff(offsets))
            scores[s.start + full] = np.maximum.reduceat(by_word, offsets[full])
            for i in full[scores[s.start + full] >= FLAGGED]:
                spans[s.start + i] = _spans(every[s.start + i], by_word[offsets[i] : offsets[i + 1]] >= FLAGGED)
        return pd.DataFrame({"score": scores, "spans": spans})

    return tagged(text)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score, spans`` for every row.

    Null and repeated keys keep their rows; other columns are ignored; an empty
    table gives no rows.
    """
    found = toxicity(model, F.col(text)).alias("found")
    return docs.select(F.col(key).alias("key"), found).select(F.col("key").alias(key), "found.*")
