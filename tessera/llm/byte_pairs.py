"""Byte-level BPE: texts to token ids by a table of ranks, and back to bytes.

A text is split into pre-tokens.  Most of them are tokens of the vocabulary
themselves and are found in one vectorised look-up: a minimal perfect hash
gives every token a slot of its own, and the bytes in that slot are compared.
The others are merged byte by byte, always the pair of least rank first: short
ones many at a time in arrays, long ones with a heap of pairs over linked
parts, so a pre-token of any length takes O(n log n) steps.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Collection, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import KnownIds, ids_by_piece, slices
from tessera.llm.hashing import mix, span_hashes

# How texts are split before merging: contractions, words, numbers and signs, each with one space before it, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEYS_PER_BUCKET = 2
TRIES_AT_ONCE = 64
# Words up to this many bytes are merged together, so many at a time.
SHORT_WORD = 32
WORDS_AT_ONCE = 4096
NO_PAIR = 1 << 31
# Memory for the ids of words seen before, per Python worker and kind of word.
KEPT_BYTES = 128 << 20


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return span_hashes(np.frombuffer(b"".join(words), dtype=np.uint8), starts, ends)


def _slots(hashes: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    return (mix(hashes ^ mix(shifts.astype(np.uint64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A slot of 0 to n-1 for each of n keys, without gaps or collisions.

    Keys are dealt into small buckets.  Bucket by bucket, the largest first, a
    shift is searched that sends all its keys to free slots; a bucket of one
    key names its slot directly (as a negative shift).
    """

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.shifts = np.zeros(self.size // KEYS_PER_BUCKET + 1, dtype=np.int64)
        bucket = self._bucket(hashes)
        by_bucket = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=len(self.shifts))
        firsts = np.cumsum(counts) - counts
        free = np.ones(self.size, dtype=bool)
        largest_first = np.argsort(-counts, kind="stable")
        for b in largest_first[counts[largest_first] > 1]:
            keys = hashes[by_bucket[firsts[b] : firsts[b] + counts[b]]]
            if len(np.unique(keys)) < len(keys):
                raise ValueError("two tokens have one hash")
            tried = 0
            while True:
                shifts = np.arange(tried, tried + TRIES_AT_ONCE)
                slots = np.sort(_slots(keys, shifts[:, None], self.size), axis=1)
                fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    found = fits.argmax()
                    self.shifts[b] = shifts[found]
                    free[slots[found]] = False
                    break
                tried += TRIES_AT_ONCE
        single = np.flatnonzero(counts == 1)
        self.shifts[single] = -1 - np.flatnonzero(free)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.shifts))).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Each key's slot; a hash that belongs to no key gets the slot of some key."""
        shifts = self.shifts[self._bucket(hashes)]
        return np.where(shifts < 0, -1 - shifts, _slots(hashes, np.maximum(shifts, 0), self.size))


class Vocabulary:
    """The tokens of a rank file: a few MB, shipped to the tasks inside the job."""

    def __init__(self, tokens: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in tokens]
        if missing:
            raise ValueError(f"{len(missing)} single bytes have no token")
        self.words = list(tokens)
        self.ids = np.fromiter(tokens.values(), np.int32, len(tokens))
        hashes = _hashes(self.words)
        self.name = hashlib.sha256(hashes.tobytes() + self.ids.tobytes()).hexdigest()
        self.hash = PerfectHash(hashes)
        self.at_slot = np.empty(len(tokens), dtype=np.int64)
        self.at_slot[self.hash.slots(hashes)] = np.arange(len(tokens))

    def __getstate__(self) -> dict:
        # What is derived below is built again by each worker that needs it.
        return {k: v for k, v in self.__dict__.items() if k not in ("ranks", "pairs", "by_id")}

    @functools.cached_property
    def ranks(self) -> dict[bytes, int]:
        return dict(zip(self.words, self.ids.tolist(), strict=True))

    @functools.cached_property
    def by_id(self) -> pa.Array:
        words = dict(zip(self.ids.tolist(), self.words, strict=True))
        return pa.array([words.get(i) for i in range(max(words) + 1)], pa.binary())

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """The id of every word that is a token, -1 for the others."""
        entry = self.at_slot[self.hash.slots(_hashes(words))]
        same = np.fromiter((self.words[e] == w for e, w in zip(entry.tolist(), words, strict=True)), bool, len(words))
        return np.where(same, self.ids[entry], -1).astype(np.int32)

    @functools.cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every two tokens that make up a third, as sorted 64-bit numbers, and the ids of the third."""
        ranks = self.ranks
        found = [(ranks[w[:i]] << 32 | ranks[w[i:]], r) for w, r in ranks.items() for i in range(1, len(w)) if w[:i] in ranks and w[i:] in ranks]
        keys, ids = np.array(sorted(found), np.int64).reshape(-1, 2).T
        return np.ascontiguousarray(keys), np.ascontiguousarray(ids)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id, which is also the rank, of each two tokens joined; NO_PAIR where that is no token."""
        keys, ids = self.pairs
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ids[at], NO_PAIR) if len(keys) else np.full(len(wanted), NO_PAIR)

    def merge_short(self, words: Sequence[bytes]) -> list[bytes]:
        """As ``merge`` for many short words, one merge in all of them at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max(initial=0)) + 1
        inside = np.arange(width) < sizes[:, None]
        singles = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        part = np.full((len(words), width), -1, np.int64)
        part[inside] = singles[np.frombuffer(b"".join(words), np.uint8)]
        pair = np.full((len(words), width), NO_PAIR, np.int64)
        both = np.nonzero(inside[:, 1:])
        pair[both] = self._joined(part[:, :-1][both], part[:, 1:][both])
        after = np.tile(np.arange(1, width + 1), (len(words), 1))
        before = np.tile(np.arange(-1, width - 1), (len(words), 1))
        row = np.arange(len(words))
        while len(row):
            at = pair[row].argmin(axis=1)
            least = pair[row, at]
            going = least != NO_PAIR
            row, at, least = row[going], at[going], least[going]
            middle = after[row, at]
            end = after[row, at] = after[row, middle]
            part[row, at], part[row, middle] = least, -1
            pair[row, at] = pair[row, middle] = NO_PAIR
            more = end < sizes[row]
            r, a, e = row[more], at[more], end[more]
            before[r, e] = a
            pair[r, a] = self._joined(part[r, a], part[r, e])
            left = before[row, at]
            more = left >= 0
            r, a, b = row[more], at[more], left[more]
            pair[r, b] = self._joined(part[r, b], part[r, a])
        kept = part >= 0
        raw = part[kept].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []

    def merge(self, word: bytes) -> bytes:
        """Ids of a word that is no token, as 32-bit integers."""
        rank_of, size = self.ranks.get, len(word)
        # Parts start at the offsets that are still linked.  ``pair`` is the rank of a part joined with the next one.
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pair = [rank_of(word[i : i + 2], -1) for i in range(size - 1)] + [-1]
        heap = [rank << 32 | i for i, rank in enumerate(pair) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            least = heapq.heappop(heap)
            start = least & 0xFFFFFFFF
            if pair[start] != least >> 32:
                continue  # one of the two parts has changed since
            middle = after[start]
            end = after[start] = after[middle]
            pair[middle] = pair[start] = -1
            if end < size:
                before[end] = start
                rank = pair[start] = rank_of(word[start : after[end]], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << 32 | start)
            left = before[start]
            if left >= 0:
                rank = pair[left] = rank_of(word[left:end], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << 32 | left)
        ids, start = [], 0
        while start < size:
            ids.append(rank_of(word[start : after[start]]))
            start = after[start]
        return np.array(ids, np.int32).tobytes()

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, found pre-token by pre-token."""
        split = regex.compile(SPLIT).findall
        pieces = [split(t) for t in texts]
        number = {p: i for i, p in enumerate(dict.fromkeys(chain.from_iterable(pieces)))}
        if not number:
            return [b""] * len(texts)
        words = [p.encode("utf-8") for p in number]
        found = self.find(words)
        raw = found.tobytes()
        ids = [raw[i : i + 4] for i in range(0, len(raw), 4)]
        merged = _kept(self.name).merged
        others = np.flatnonzero(found < 0).tolist()
        new = [words[i] for i in others if words[i] not in merged]
        short = [w for w in new if len(w) <= SHORT_WORD]
        for i in range(0, len(short), WORDS_AT_ONCE):
            some = short[i : i + WORDS_AT_ONCE]
            merged.add_all(some, self.merge_short(some))
        for w in new:
            if len(w) > SHORT_WORD:
                merged.add(w, self.merge(w))
        for i in others:
            ids[i] = merged[words[i]]
        return [b"".join([ids[number[p]] for p in some]) for some in pieces]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each whole text as 32-bit integers; null and empty texts have none.

        No pre-token goes past a single space, so texts are cut there and the
        ids of words that this worker has seen are used again.  White space
        next to a space may belong together; such texts are not cut.
        """
        kept = _kept(self.name)
        out = ids_by_piece(texts, True, kept.words, self._learn, self._ids)
        kept.words.trim(KEPT_BYTES)
        kept.merged.trim(KEPT_BYTES)
        return out

    def _learn(self, pieces: Collection[str]) -> None:
        """Keep the ids of new pieces, each with a space before it."""
        words = _kept(self.name).words
        whole = [p for p in pieces if p and not p[0].isspace()]
        words.update(dict.fromkeys(set(pieces).difference(whole)))
        words.add_all(whole, self._ids([" " + p for p in whole]))


class _Kept:
    """What this Python worker knows of one vocabulary; it outlasts a task."""

    def __init__(self) -> None:
        self.words, self.merged = KnownIds(), KnownIds()


@functools.lru_cache(maxsize=1)
def _kept(name: str) -> _Kept:
    return _Kept()


def read_ranks(path: str) -> Vocabulary:
    """The vocabulary of a rank file: per line a token in base64 and its rank, which is also its id."""
    with open(path, "rb") as f:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())})


def encode_column(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in a new column ``ids``.

    No special tokens are added, and their names inside a text are ordinary
    text.  Null and empty texts have no ids; rows are never dropped or merged,
    an empty table stays empty, and a column that is called ``ids`` already is
    replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        found = [i for s in slices(values) for i in vocabulary.encode(values[s])]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return docs.withColumn(ids, encode(F.col(text)))


def decode_column(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's token ids stand for in a new column ``decoded``.

    Null gives no bytes.  An id that the vocabulary lacks is an error.
    """

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        found = vocabulary.by_id.take(tokens.flatten())
        if found.null_count:
            raise ValueError("a token id is not in the vocabulary")
        _, ends, data = found.buffers()
        ends = np.frombuffer(ends, np.int32, len(found) + 1)
        rows = np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        # The tokens' bytes already lie one after another; only the row ends are new.
        return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends[rows.astype(np.int64)]), data])

    return docs.withColumn(decoded, decode(F.col(ids)))
