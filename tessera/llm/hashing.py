"""64-bit hashes of words and word windows, computed for whole batches with NumPy.

A word's hash is a polynomial over its bytes, read off running sums, so the
cost per byte is a table look-up, a product and an addition.  Windows are
weighted sums of word hashes.  All hashes depend only on the text, so they
agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes hashed at a time; bounds the memory of one step, not the length of a text.
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

_SPACE = 32
_DIGITS_LETTERS = {*range(0x30, 0x3A), *range(0x61, 0x7B)}

# Byte tables for ``normalize``: ASCII letters fold to lower case in both.
# LETTERS_DIGITS keeps letters, digits and everything beyond ASCII as words;
# NOT_BLANK separates words at ASCII white space only.
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
LETTERS_DIGITS = bytes(b if b > 0x7F or b in _DIGITS_LETTERS else _SPACE for b in _LOWER)
NOT_BLANK = _LOWER


def normalize(text: str | None, table: bytes) -> bytes:
    """The text's words in lower case, one space apart; null gives no words."""
    if not text:
        return b""
    return b" ".join(text.encode("utf-8", "surrogatepass").translate(table).split())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_INVERSE = pow(BASE, -1, 1 << 64)
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES + 1, n + 1)
    if size not in _tables:
        if size > BLOCK_BYTES + 1:
            return _powers(BASE, size), _powers(_INVERSE, size)
        _tables[size] = _powers(BASE, size), _powers(_INVERSE, size)
    return _tables[size]


def _blocks(joined: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(joined):
        end = start + BLOCK_BYTES
        if end < len(joined):
            cut = joined.rfind(b" ", start, end)
            end = cut if cut > start else joined.find(b" ", end)
            end = len(joined) if end < 0 else end
        yield joined[start:end]
        start = end + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of bytes; equal bytes have equal hashes wherever they stand."""
    power, inverse = _power_tables(len(raw))
    running = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[: len(raw)], out=running[1:])
    return mix((running[ends] - running[starts]) * inverse[starts])


def word_hashes(texts: Sequence[bytes], prefixes: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of normalized texts, and where each text begins.

    Returns an array of one row per word and one column for the whole word
    plus one per entry of ``prefixes`` (the word's first so many bytes), and
    ``len(texts) + 1`` offsets into its rows.
    """
    counts = np.fromiter((t.count(b" ") + 1 if t else 0 for t in texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty((offsets[-1], 1 + len(prefixes)), dtype=np.uint64)
    done = 0
    for block in _blocks(b" ".join(t for t in texts if t)):
        raw = np.frombuffer(block, dtype=np.uint8)
        power, inverse = _power_tables(len(raw))
        running = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * power[: len(raw)], out=running[1:])
        gaps = np.flatnonzero(raw == _SPACE)
        starts = np.concatenate([[0], gaps + 1])
        ends = np.concatenate([gaps, [len(raw)]])
        for column, length in enumerate((None, *prefixes)):
            stops = ends if length is None else np.minimum(ends, starts + length)
            out[done : done + len(starts), column] = mix((running[stops] - running[starts]) * inverse[starts])
        done += len(starts)
    return out, offsets


def window_hashes(words: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """One hash per window start over the words at ``positions`` of the window.

    The last ``max(positions)`` starts have no whole window and are left out;
    windows that cross from one text into the next are the caller's to drop.
    """
    n = max(0, len(words) - max(positions))
    total = np.zeros(n, dtype=np.uint64)
    factor = 1
    for p in positions:
        factor = factor * _INVERSE % (1 << 64)
        total += words[p : p + n] * np.uint64(factor)
    return mix(total)
