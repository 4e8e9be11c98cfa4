"""Licence notices in texts: phrases, SPDX identifier tags and what they permit together.

One Aho-Corasick automaton finds every phrase and tag in a single pass over a
text's words.  The expression after an identifier tag is evaluated with the
shunting-yard algorithm: ``or`` lets the reader choose, ``and`` binds to both
sides, and ``with`` adds an exception to the licence before it.
"""

from __future__ import annotations

import re
from functools import cache
from typing import TYPE_CHECKING

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import LETTERS_DIGITS, normalize

if TYPE_CHECKING:
    import ahocorasick

# Phrase, in lower-case words, and the label it gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely a text under the licence may be used for training, from 0 to 1.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by": 1.0,
    "0bsd": 1.0, "bsl": 1.0, "wtfpl": 1.0, "artistic": 0.6, "ofl": 0.6, "eupl": 0.3, "osl": 0.3,
    "mpl": 0.6, "lgpl": 0.6, "epl": 0.6, "cc-by-sa": 0.6,
    "gpl": 0.3, "agpl": 0.3,
    "cc-by-nc": 0.0, "cc-by-nd": 0.0, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.5
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_SYMBOL = re.compile(r"[()]|[^\s()]+")
_EXCEPTION = re.compile(r"[a-z0-9.]+(-[a-z0-9.]+)+")
OWN_LICENCES = ("licenseref-", "documentref-")  # names that a project gives to licences of its own

SCAN_TYPE = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"


def licence_family(identifier: str) -> str:
    """``apache-2.0`` and ``apache`` are one family, as are ``cc-by-nc-4.0`` and ``cc-by-nc-sa-4.0``."""
    known = [f for f in FREEDOM if identifier == f or identifier.startswith((f + "-", f + "+"))]
    return max(known, key=len, default=identifier)


def _names_licence(symbol: str) -> bool:
    return symbol.startswith(OWN_LICENCES) or licence_family(symbol) in FREEDOM


def _expression_symbols(text: str) -> list[str]:
    """The symbols of the longest licence expression that ``text`` begins with; words after it are no part of it."""
    symbols: list[str] = []
    length = depth = 0
    operand_next = True
    for word in _SYMBOL.findall(text.lower()):
        symbol = word.rstrip(".,;")
        after_with = symbols[-1:] == ["with"]
        if operand_next and symbol == "(" and not after_with:
            depth += 1
        elif operand_next and (_EXCEPTION.fullmatch(symbol) if after_with else _names_licence(symbol)):
            operand_next = False
            length = len(symbols) + 1
        elif not operand_next and symbol == ")" and depth:
            depth -= 1
            length = len(symbols) + 1
        elif not operand_next and symbol in PRECEDENCE:
            operand_next = True
        else:
            break
        symbols.append(symbol)
        if symbol != word:
            break  # the sentence goes on without it
    return symbols[:length]


def evaluate(expression: str) -> tuple[float, set[str]]:
    """Freedom under the licence expression that a text begins with, and the licences it names.

    Brackets left open close at its end.  Without an expression nothing is
    named and the freedom is ``UNKNOWN``.
    """
    symbols = _expression_symbols(expression)
    values: list[float] = []
    waiting: list[str] = []
    names: set[str] = set()

    def apply() -> None:
        operator = waiting.pop()
        if operator != "(":
            right, left = values.pop(), values.pop()
            values.append({"or": max(left, right), "and": min(left, right), "with": left}[operator])

    for i, s in enumerate(symbols):
        if s == "(":
            waiting.append(s)
        elif s == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif s in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[s]:
                apply()
            waiting.append(s)
        else:
            family = licence_family(s)
            values.append(FREEDOM.get(family, UNKNOWN))
            if symbols[i - 1 : i] != ["with"]:
                names.add(family)
    while waiting:
        apply()
    return (values.pop() if values else UNKNOWN), names


@cache
def _automaton() -> ahocorasick.Automaton:
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """The fields of ``SCAN_TYPE`` for one whole text."""
    words = normalize(text, LETTERS_DIGITS)
    padded = f" {words.decode('latin-1')} "
    places, base, more, score = [], set(), set(), 1.0
    tagged = False
    spaces = counted = 0
    for end, phrase in _automaton().iter(padded):
        if phrase in PHRASES:
            spaces += padded.count(" ", counted, end)
            counted = end
            places.append(spaces - 1 - phrase.count(" "))
            base.add(PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            more.add(MORE_PHRASES[phrase])
    for label in base | more:
        score = min(score, FREEDOM[label])
    for expression in _EXPRESSION.findall(text) if tagged else ():
        freedom, names = evaluate(expression)
        if names:
            score = min(score, freedom)
            more |= names
    return (
        words.count(b" ") + 1 if words else 0,
        len(places),
        min(places, default=None),
        max(places, default=None),
        sorted(base),
        sorted(base | more),
        score if base or more else UNKNOWN,
    )


def licence_scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every row: ``key`` and the fields of ``SCAN_TYPE``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases of ``PHRASES``, overlapping ones included; ``labels`` adds further
    phrases and tagged identifiers.  ``score`` is the freedom that all notices
    leave, or ``UNKNOWN`` without one.  Null and empty texts have no words;
    null and repeated keys keep their rows; other columns are ignored; an
    empty table gives no rows.
    """
    names = [f.split()[0] for f in SCAN_TYPE.split(", ")]

    @F.pandas_udf(SCAN_TYPE)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([scan(t) for t in texts], columns=names)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    found = scanned(F.col(text))
    return docs.select(F.col(key).alias("key"), found.alias("found")).select(F.col("key").alias(key), "found.*")
