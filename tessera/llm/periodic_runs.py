"""Periodic runs: stretches of a text in which a group of words repeats again and again.

Every run contains its smallest repeated group as a Lyndon word: a word
sequence smaller than each of its own proper suffixes, in one of two opposite
orders of the words.  The longest Lyndon word at every position of a text (its
Lyndon array) therefore names a period for every run; how far the text keeps
that period to both sides gives the run itself.

The Lyndon arrays come from the first phase of Baier's suffix sorter, which
groups suffixes by just these Lyndon words.  How far a period holds is read
from names of all substrings whose lengths are powers of two, so no text can
mislead a hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import slices
from tessera.llm.hashing import mix, window_hashes, word_hashes

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def lyndon_lengths(symbols: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes are grouped by the part of their Lyndon word known so far, at
    first one symbol.  The highest group is complete.  Each of its words
    continues the word of the nearest open position to its left, which thereby
    moves up, the further the more words it gains; then the next group follows.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, size, length = [0] * n, [0] * n, [0] * n, [1] * n
    start = 0
    for at, i in enumerate(order):
        if at and symbols[i] != symbols[order[at - 1]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    # nearest[i + 1] leads to the nearest open position at or before i, counted from 1; 0 is none.
    nearest = list(range(n + 1))
    high = n
    while high:
        low = group[order[high - 1]]
        complete = order[low:high]
        for i in complete:
            nearest[i + 1] = i
        gains: Counter[int] = Counter()
        for i in complete:
            while nearest[i] != i:
                nearest[i] = i = nearest[nearest[i]]
            if i:
                gains[i - 1] += 1
        word = length[complete[0]]
        for gain in sorted(set(gains.values()), reverse=True):
            moved: dict[int, list[int]] = {}
            for i in (i for i, g in gains.items() if g == gain):
                old = group[i]
                size[old] -= 1
                last = old + size[old]
                other = order[last]
                order[place[i]], place[other] = other, place[i]
                order[last], place[i] = i, last
                length[i] += gain * word
                moved.setdefault(old, []).append(i)
            for old, members in moved.items():
                new = old + size[old]
                size[new] = len(members)
                for i in members:
                    group[i] = new
        high = low
    return length


def _names(symbols: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number per start that is equal exactly for equal substrings of that length."""
    names = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
    width = 1
    while 2 * width <= len(symbols):
        last = names[-1]
        both = last[:-width] * len(symbols) + last[width:]
        values, found = np.unique(both, return_inverse=True)
        if len(values) == len(both):
            break
        names.append(found.astype(np.int64))
        width *= 2
    return names


def _common(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from ``left`` and ``right`` on, forwards (step 1) or backwards (-1)."""
    total = np.zeros(len(left), dtype=np.int64)
    for level in range(len(names) - 1, -1, -1):
        width, own = 1 << level, names[level]
        a = left + step * total - (width - 1 if step < 0 else 0)
        b = right + step * total - (width - 1 if step < 0 else 0)
        inside = (a >= 0) & (b < len(own))
        same = inside & (own[np.where(inside, a, 0)] == own[np.where(inside, b, 0)])
        total += same * width
    return total


def find_runs(symbols: Sequence[int], least_length: int, least_repeats: int) -> np.ndarray:
    """``start, length, period`` of every run, one row each, by start and period.

    ``symbols`` are integers; negative ones must each occur once and be smaller
    than all before them, and separate texts from one another.
    """
    forward = np.asarray(symbols, dtype=np.int64)
    backward = np.where(forward < 0, forward, forward.max(initial=0) - forward)
    names = _names(forward)
    found = []
    for ordered in (forward, backward):
        period = np.array(lyndon_lengths(ordered.tolist()), dtype=np.int64)
        start = np.flatnonzero((forward >= 0) & (np.arange(len(forward)) + period < len(forward)))
        period = period[start]
        before = _common(names, start - 1, start + period - 1, -1)
        after = _common(names, start, start + period, 1)
        length = before + period + after
        kept = length >= np.maximum(least_length, least_repeats * period)
        found.append(np.stack([start - before, length, period], axis=1)[kept])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating_parts(texts: Sequence[bytes], window: int) -> list[tuple[int, int, int]]:
    """``text, start, end`` of the parts whose words all lie in windows that their text repeats."""
    words, offsets = word_hashes(texts)
    hashes = window_hashes(words[:, 0], range(window))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(hashes)]
    whole = np.flatnonzero(np.arange(len(hashes)) + window <= offsets[text + 1])
    keys = mix(hashes[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = whole[np.union1d(order[1:][same], order[:-1][same])]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[repeated] += 1
    edges[repeated + window] -= 1
    inside = np.cumsum(edges)[:-1] > 0
    first = np.zeros(len(words) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = 1 + np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]])))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return [(t, s - offsets[t], e - offsets[t]) for t, s, e in zip(owner.tolist(), starts.tolist(), ends.tolist(), strict=True)]


def runs_of_texts(texts: Sequence[str | None], least_length: int, least_repeats: int) -> list[dict]:
    """The runs of each text, and the text with every run cut to its first period."""
    plain = [b" ".join((t or "").encode("utf-8").split()) for t in texts]
    out = [{"runs": [], "collapsed": p} for p in plain]
    # The words of a run repeat one period further on or back, in windows of at
    # least this many words.  All other words are in no run and are not sorted.
    window = max(1, -(-least_length * (least_repeats - 1) // least_repeats))
    parts = _repeating_parts(plain, window)
    if not parts:
        return out
    split = {t: plain[t].split(b" ") for t, _, _ in parts}
    number: dict[bytes, int] = {}
    symbols, firsts = [], []
    for k, (t, start, end) in enumerate(parts):
        firsts.append(len(symbols))
        symbols += [number.setdefault(w, len(number)) for w in split[t][start:end]]
        symbols.append(-1 - k)
    runs = find_runs(symbols, least_length, least_repeats)
    part = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    for (start, length, period), p in zip(runs.tolist(), part.tolist(), strict=True):
        t, offset, _ = parts[p]
        out[t]["runs"].append({"start": int(start - firsts[p] + offset), "length": length, "period": period})
    for t, words in split.items():
        covered = np.zeros(len(words) + 1, dtype=np.int64)
        for run in out[t]["runs"]:
            covered[run["start"] + run["period"]] += 1
            covered[run["start"] + run["length"]] -= 1
        kept = np.cumsum(covered)[:-1] == 0
        out[t]["collapsed"] = b" ".join(w for w, k in zip(words, kept.tolist(), strict=True) if k)
    return out


def periodic_runs(docs: DataFrame, text: str = "text", least_length: int = 24, least_repeats: int = 3) -> DataFrame:
    """``docs`` with all periodic runs of each whole text, and the text without the repeats.

    Words are separated by ASCII white space and compared as they are.  A run
    is a stretch in which words one period apart are equal, that no
    neighbouring word continues, with at least ``least_length`` words and
    ``least_repeats`` (2 or more) periods.  ``runs`` lists them as ``start,
    length, period`` in words, by start and period; ``collapsed`` holds the
    words that are in no run after its first period, one space apart.

    Null, empty and blank texts have no runs and collapse to an empty text.
    Every row stays, repeated ones too; an empty table stays empty; columns
    called ``runs`` or ``collapsed`` are replaced.
    """
    if least_repeats < 2:
        raise ValueError("a run has at least two periods")

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        found = [r for s in slices(values) for r in runs_of_texts(values[s], least_length, least_repeats)]
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        runs = pa.array([r["runs"] for r in found], pa.list_(run))
        return pa.StructArray.from_arrays([runs, pa.array([r["collapsed"] for r in found], pa.string())], ["runs", "collapsed"])

    found = docs.withColumn("runs", find(F.col(text)))
    return found.withColumns({"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})
