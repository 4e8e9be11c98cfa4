"""Secrets in texts: fixed formats, and values in credential contexts that are hard to guess.

A value next to a word such as *password* is a secret only if it would take
many guesses.  Its guess cost is the cheapest way to cut it into common
words, dates, repeats, keyboard walks and brute-force spans, found by dynamic
programming over its positions.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_VALUE = 6
# Runs of at least this length; a shorter run holds no match of its own.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# A credential word with the rest of its name (secret_key, authToken, but not
# author), up to two short words, a separator, and the value.  A name without
# a value matches too, so that a long one is read only once.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|api[ _-]?key|private[ _-]?key|auth)s?(?-i:(?![a-z]|(?<=[A-Z])[A-Z]))[A-Za-z0-9_-]*+(?:["']?(?:\x20+[a-z]{1,6}){0,2}\x20*(?:[:=]|\x20is\x20)\x20*["'`]?([^\s"'`<>]{6,}))?""",
    re.IGNORECASE | re.ASCII,
)
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "key", "auth")

# Most guessed first: a word's cost is its place in the list.
COMMON_WORDS = """
password qwerty admin welcome login letmein monkey dragon master secret test user guest root changeme default
example sample demo hello love sunshine princess football baseball shadow superman batman summer winter spring
autumn monday friday january december access server database system token value string null none true false your
my the new old key pass word code name here
""".split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")

# Base-10 logarithms of guesses.
PER_CHARACTER = 1.0
PER_CHANGE = 3.0  # more for a character of another class than the one before
PER_PART = 0.3
DATE_COST = math.log10(365 * 120)
LEAST_COST = 10.0

CLOSING = ".,;:!?)]}"
JOINT = re.compile(r"[^\W\d_][-/._][^\W\d_]")  # words put together, as in and/or

KINDS = ("assign", "access", "hex", "credential")
_RANK = {word: math.log10(i + 2) for i, word in enumerate(COMMON_WORDS)}
_LONGEST = max(map(len, COMMON_WORDS))
_NEXT = {a + b for row in KEY_ROWS for a, b in (*zip(row, row[1:], strict=False), *zip(row[1:], row, strict=False))}


def _changes(value: str, i: int, closing: int) -> bool:
    """Whether the class of characters changes at ``i`` otherwise than in capitalised or joined words or from ``closing`` on."""
    if i == 0 or i >= closing or JOINT.match(value, i - 1) or (i > 1 and JOINT.match(value, i - 2)):
        return False
    before, own = (("upper" if c.isupper() else "letter" if c.isalpha() else "digit" if c.isdigit() else "symbol") for c in value[i - 1 : i + 1])
    return own != before and (before, own) != ("upper", "letter")


def guess_cost(value: str) -> float:
    """Logarithm of the guesses that the cheapest segmentation of ``value`` needs, ``LEAST_COST`` at most."""
    low = value.lower()
    closing = len(value.rstrip(CLOSING))
    best = [0.0] + [LEAST_COST] * len(value)
    cheap_until = same_from = walk_from = 0
    for i in range(len(value)):
        if i > cheap_until:
            break  # every open segmentation has reached the limit
        if i and low[i] != low[i - 1]:
            same_from = i
        if i and low[i - 1 : i + 1] not in _NEXT:
            walk_from = i
        if best[i] >= LEAST_COST:
            continue
        here = best[i] + (PER_PART if i else 0.0)

        def offer(end: int, cost: float) -> None:
            nonlocal cheap_until
            if cost < best[end]:
                best[end] = cost
                cheap_until = max(cheap_until, end)

        offer(i + 1, best[i] + PER_CHARACTER + PER_CHANGE * _changes(value, i, closing))  # a brute-force span goes on at no extra cost
        for end in range(i + 2, min(len(value), i + _LONGEST) + 1):
            if low[i:end] in _RANK:
                offer(end, here + _RANK[low[i:end]] + (0.3 if value[i:end] != low[i:end] else 0.0))
        if date := DATE.match(low, i):
            offer(date.end(), here + DATE_COST)
        # No word or date ends deep inside a repeat or a walk, so one that starts there is never the cheapest.
        end = i + 1
        while i - same_from <= _LONGEST and end < len(value) and low[end] == low[i]:
            end += 1
            offer(end, here + 1.0 + math.log10(end - i))
        end = i + 1
        while i - walk_from <= _LONGEST and end < len(value) and low[end - 1 : end + 1] in _NEXT:
            end += 1
            offer(end, here + 1.5 + math.log10(end - i))
    return best[-1]


def _covered(start: int, end: int, spans: list[tuple[str, int, int]]) -> bool:
    """Whether ``spans``, sorted by start, leave nothing of the stretch out."""
    for _, a, b in spans:
        if a <= start < b:
            start = b
    return start >= end


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind.

    Offsets count code points, the end exclusive.  ``credential`` spans cover
    hard-to-guess values that the other kinds have not found whole.
    """
    if not text:
        return []
    low = text.lower()
    spans = []
    if any(w in low for w in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(w in low for w in CONTEXT_WORDS):
        known = sorted(spans, key=lambda s: s[1])
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            if m[1] and not _covered(start, end, known) and guess_cost(m[1]) >= LEAST_COST:
                spans.append(("credential", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, secrets`` for every row: an array of ``kind, start, end``.

    Null and empty texts have an empty array; null and repeated keys keep
    their rows; other columns are ignored.
    """

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts], dtype=object)

    return docs.select(F.col(key), found(F.col(text)).alias("secrets"))
