"""Encoding whole texts with a ``tokenizers`` file, reusing the ids of repeated words.

The tokenizer families handled here never let a token span the gap between
two words, so a text's ids are those of its space-separated pieces in order.
Most of the library's time goes into normalising and splitting, so pieces in
common characters are split here, and only words not seen before go through the
library's model.  Where no word holds white space, texts in common characters
are cut into words at once, without looking at pieces.  Each Python worker keeps
the pieces and words it has seen (bounded); anything the rules do not cover is
encoded by the whole library, so ids always equal the library's.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Memory for known pieces per Python worker, and twice as much for pieces and words together; about 180 bytes of each are overhead.
KEPT_BYTES = 32 << 20
OVERHEAD = 180
PIECES_PER_CALL = 64
# Longer texts are encoded by piece, which takes less memory for each character.
LONGEST_CUT_AT_ONCE = 2_000_000

# Common letters, numbers and signs: every Unicode version agrees on their class, and no normal form changes them.
LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f\u4e00-\u9fa5"
NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
SIGNS = r"!-/:-@\[-`{-~" + "\u00a1-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u00d7\u00f7\u2010-\u2027"
# How the byte-level pre-tokenizer splits texts.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The letters that byte-level vocabularies write for bytes without a printable character.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = "".join(chr(256 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256))

LETTER, NUMBER, SIGN, BLANK = 1, 2, 3, 4

_encoders: dict[str, TextEncoder] = {}


def read_tokenizer(path: str) -> str:
    """The definition at ``path``, to be shipped inside a job (a few MB at most)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _steps(part: dict | None, name: str) -> list[dict]:
    if part is None:
        return []
    return part[name] if part["type"] == "Sequence" else [part]


def _piece_prefix(spec: dict) -> str | None:
    """What to put before every piece but the first, or None if texts can't be cut."""
    normal = _steps(spec["normalizer"], "normalizers")
    if any(s["type"] not in ("NFC", "Lowercase", "Replace") for s in normal):
        return None
    if any(s["type"] == "Replace" and s["pattern"] != {"Regex": "\\s+"} for s in normal):
        return None
    first, *rest = _steps(spec["pre_tokenizer"], "pretokenizers") or [{"type": None}]
    if first["type"] == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"] and not normal:
        return " "  # a word carries the one space before it
    blanks_dropped = first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"]
    if blanks_dropped and all(s["type"] == "ByteLevel" and not s["use_regex"] and not s["add_prefix_space"] for s in rest):
        return "" if " " not in "".join(first["pattern"].values()) else None
    return None


def _splitter(spec: dict) -> re.Pattern | None:
    """How the definition splits pieces in common characters into words, or None if that is not known."""
    first = _steps(spec["pre_tokenizer"], "pretokenizers")[0]
    split = BYTE_LEVEL_SPLIT if first["type"] == "ByteLevel" else first["pattern"].get("Regex")
    if spec["model"]["type"] != "BPE" or split not in (BYTE_LEVEL_SPLIT, WORD_SPLIT):
        return None
    if split == WORD_SPLIT and len(_steps(spec["pre_tokenizer"], "pretokenizers")) != 2:
        return None  # words do not reach the model as bytes
    return re.compile(split.replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS))


@cache
def _kinds() -> np.ndarray:
    """The kind of every common character by its code; 0 for all others."""
    kinds = np.zeros(1 << 16, dtype=np.uint8)
    characters = "".join(map(chr, range(0xD800)))
    for kind, some in ((LETTER, LETTERS), (NUMBER, NUMBERS), (SIGN, SIGNS), (BLANK, r" \t\n\r")):
        kinds[[ord(c) for c in re.findall(f"[{some}]", characters)]] = kind
    return kinds


def cut_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """The words that ``WORD_SPLIT`` finds in texts of common characters.

    Returns the words of all texts in order, and where each text's words begin
    among them, with their number at the end.
    """
    codes = np.frombuffer("  ".join([*texts, ""]).encode("utf-16-le"), dtype="<u2")  # blanks let a quote look two ahead
    kinds = _kinds()[codes]
    inked = kinds != BLANK
    first = np.ones(len(codes), dtype=bool)
    np.not_equal(kinds[1:], kinds[:-1], out=first[1:])
    first = (first | (kinds == NUMBER)) & inked
    quotes = np.flatnonzero(first & (codes == ord("'")))
    one, two = codes[quotes + 1], codes[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    for at, size in ((quotes[short], 2), (quotes[long], 3)):
        first[at + 1] = False
        first[at + size] |= kinds[at + size] == LETTER
    starts = np.cumsum([0, *[len(t) + 2 for t in texts]])
    rows = np.searchsorted(np.flatnonzero(first), starts)
    data = codes[inked].tobytes().decode("utf-16-le").encode()
    at = np.flatnonzero(first[inked])
    if not data.isascii():
        at = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)[at]
    ends = np.append(at, len(data)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data)), rows


class KnownIds(dict):
    """Ids of words seen before; ``trim`` empties it once it takes more than a number of bytes."""

    size = 0

    def add(self, text: str | bytes, ids: bytes | None) -> bytes | None:
        self[text] = ids
        self.size += OVERHEAD + len(text) + len(ids or b"")
        return ids

    def add_all(self, texts: Collection[str], ids: Collection[bytes]) -> None:
        self.update(zip(texts, ids, strict=True))
        self.size += OVERHEAD * len(texts) + sum(map(len, texts)) + sum(map(len, ids))

    def trim(self, most: int = KEPT_BYTES) -> None:
        if self.size > most:
            self.clear()
            self.size = 0


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, four bytes each."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        added = spec["added_tokens"]
        marks = [t for t in added if t["special"] and not (t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"])]
        self.prefix = _piece_prefix(spec) if marks and not any(" " in t["content"] for t in added) else None
        self.added = [t["content"] for t in added]
        self.mark, self.mark_id = (marks[-1]["content"], marks[-1]["id"]) if marks else ("", -1)
        # Ids of known pieces, each with the prefix in front; None where a text can't be cut.
        self.kept = KnownIds()
        self.words = KnownIds()
        self.splitter = _splitter(spec) if self.prefix is not None else None
        self.common = re.compile(f"[{LETTERS}{NUMBERS}{SIGNS}][{LETTERS}{NUMBERS}{SIGNS}\\t\\n\\r]*").fullmatch
        self.all_common = re.compile(f"[{LETTERS}{NUMBERS}{SIGNS} \\t\\n\\r]+").fullmatch
        self.lower = any(s["type"] == "Lowercase" for s in _steps(spec["normalizer"], "normalizers"))
        self.model = self.tokenizer.model

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _cut(self, pieces: Sequence[str], raw: bytes, mark_id: int) -> None:
        """Keep the ids of pieces that were encoded together with a mark between them."""
        cuts = (4 * np.flatnonzero(np.frombuffer(raw, dtype="<u4") == mark_id)).tolist()
        self.kept.add_all(pieces, [raw[a:b] for a, b in zip([0, *[c + 4 for c in cuts]], [*cuts, len(raw)], strict=True)])

    def _learn_words(self, words: Collection[str]) -> None:
        """Encode new words in common characters with the model alone."""
        letters = codecs.charmap_decode("\0".join(words).encode(), "strict", BYTE_LETTERS)[0].split(BYTE_LETTERS[0])
        tokenize = self.model.tokenize
        self.words.add_all(words, [array("I", [t.id for t in tokenize(w)]).tobytes() for w in letters] if words else [])

    def _learn_common(self, pieces: Sequence[str]) -> None:
        """Split new pieces in common characters into words, and encode the new ones among these."""
        mark = (self.prefix + "\0", 0xFFFFFFFF)  # stands alone between spaces, and is no id
        text = (" \0" if self.prefix else " \0 ").join([self.prefix + p for p in pieces])
        words = self.splitter.findall(text.lower() if self.lower else text)
        self.words[mark[0]] = mark[1].to_bytes(4, "little")
        self._learn_words(set(words).difference(self.words))
        self._cut(pieces, b"".join(map(self.words.__getitem__, words)), mark[1])

    def _learn(self, pieces: Collection[str]) -> None:
        """Encode new pieces: word by word, or together, told apart by a special token between them."""
        if self.splitter:
            common = list(filter(self.common, pieces))
            if any(a in "\0".join(common) for a in self.added):
                common = [p for p in common if not any(a in p for a in self.added)]
            if common:
                self._learn_common(common)
                pieces = set(pieces).difference(common)
        plain = []
        for p in pieces:
            if self.prefix and (not p or p[0].isspace()):
                self.kept.add(p, None)
            elif any(a in p for a in self.added):
                self.kept.add(p, self._whole([self.prefix + p])[0])
            else:
                plain.append(p)
        for i in range(0, len(plain), PIECES_PER_CALL):
            some = plain[i : i + PIECES_PER_CALL]
            self._cut(some, self._whole([self.mark.join([self.prefix + p for p in some])])[0], self.mark_id)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each whole text; null and empty texts have none."""
        if self.prefix is None:
            return self._whole([t or "" for t in texts])
        self.kept.trim()
        self.words.trim(2 * KEPT_BYTES - self.kept.size)
        if self.prefix or not self.splitter:
            return self._by_piece(texts)
        at_once = [self._can_cut(t) for t in texts]
        common = [t for t, yes in zip(texts, at_once, strict=True) if yes]
        words, rows = cut_words([t.lower() for t in common] if self.lower else common)
        by_word = iter(_joined(_found(words, self.words, self._learn_words), rows))
        by_piece = iter(self._by_piece([t for t, yes in zip(texts, at_once, strict=True) if not yes]))
        return [next(by_word if yes else by_piece) for yes in at_once]

    def _can_cut(self, text: str | None) -> bool:
        return bool(text) and len(text) <= LONGEST_CUT_AT_ONCE and bool(self.all_common(text)) and not any(a in text for a in self.added)

    def _by_piece(self, texts: Sequence[str | None]) -> list[bytes]:
        return ids_by_piece(texts, bool(self.prefix), self.kept, self._learn, self._whole)


def _found(words: pa.Array, known: KnownIds, learn: Callable[[Collection[str]], None]) -> pa.Array:
    """The ids of each word, after ``learn`` has added the new ones to ``known``."""
    words = words.dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    learn(set(distinct).difference(known))
    return pa.array([known[w] for w in distinct], pa.large_binary()).take(words.indices)


def _joined(found: pa.Array, rows: np.ndarray) -> list[bytes]:
    """The ids of each text, whose words begin at ``rows``."""
    _, ends, data = found.buffers()
    ends = np.frombuffer(ends, np.int64, len(found) + 1)[rows].tolist() if len(found) else [0] * len(rows)
    data = memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


def ids_by_piece(texts: Sequence[str | None], own_start: bool, known: KnownIds, learn: Callable[[Collection[str]], None], whole: Callable[[Sequence[str]], list[bytes]]) -> list[bytes]:
    """The ids of each text, put together from those of its space-separated pieces.

    ``learn`` adds new pieces to ``known``.  A text with a piece that is known
    as None goes through ``whole``; with ``own_start`` so does every text's
    first piece, which has no space before it.
    """
    heads = [b""] * len(texts)
    if own_start:
        cut = [(t or "").partition(" ") for t in texts]
        heads = whole([head for head, _, _ in cut])
        rests = [rest if space else None for _, space, rest in cut]
    else:
        rests = [t or None for t in texts]
    cut = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
    found = _found(cut.flatten(), known, learn)
    rows = np.concatenate([[0], np.cumsum(cut.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    out = [head + ids for head, ids in zip(heads, _joined(found, rows), strict=True)]
    if found.null_count:  # spaces next to other white space
        uncut = np.unique(np.searchsorted(rows, np.flatnonzero(found.is_null().to_numpy(zero_copy_only=False)), side="right") - 1).tolist()
        for i, ids in zip(uncut, whole([texts[i] for i in uncut]), strict=True):
            out[i] = ids
    return out


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a definition; it keeps its pieces between batches."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = TextEncoder(definition)
    return _encoders[definition]


def slices(texts: Sequence[str | None], most: int = 1_000_000) -> Iterable[slice]:
    """Consecutive runs of rows with about ``most`` characters in all, to bound memory."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
