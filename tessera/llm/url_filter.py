"""Filtering web pages by their url: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds the vocabulary's terms in one pass over a url.
A term counts only where no letter adjoins it.  One strict term rejects a
url, and so do several different soft ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import ahocorasick

STRICT_TERMS = ("adult", "casino", "escort", "porn", "spam", "viagra", "xxx")
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "crack", "dating", "deals", "free", "jackpot", "loan", "loans",
    "pills", "poker", "prize", "replica", "track", "warez", "win",
)
SOFT_HITS = 2

_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for stop in "?#":
        rest = rest.partition(stop)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def matching_rule(host: str, path: str, rules: Mapping[str, Mapping[str, str]]) -> str | None:
    """The longest rule for the host or a domain above it whose path begins the url's path."""
    best = None
    domain = host
    while domain:
        for start in rules.get(domain, ()):
            if path.startswith(start) and (best is None or len(domain + start) > len(best)):
                best = domain + start
        domain = domain.partition(".")[2]
    return best


def url_filter(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    key: str = "page_id",
    url: str = "url",
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """``key, host, path, rule, terms, verdict`` for every row.

    ``rules`` are ``(verdict, host, path)``; each fits its host and all
    subdomains where the url's path begins with its own, and the longest
    wins.  Without one, the terms found in the url decide.  A null url has an
    empty host and path, no terms, and is allowed; null and repeated keys keep
    their rows; other columns are ignored.
    """
    by_host: dict[str, dict[str, str]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, {})[path] = verdict
    verdicts = {host + path: verdict for verdict, host, path in rules}
    strict_terms = frozenset(strict)
    terms = sorted({*strict, *soft})

    def build() -> ahocorasick.Automaton:
        import ahocorasick

        found = ahocorasick.Automaton()
        for term in terms:
            found.add_word(term, term)
        found.make_automaton()
        return found

    def judge(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
        host, path = split_url(text)
        padded = f" {(text or '').translate(_LOWER)} "
        hits = set()
        for end, term in automaton.iter(padded):
            if not (padded[end + 1].isalpha() or padded[end - len(term)].isalpha()):
                hits.add(term)
        rule = matching_rule(host, path, by_host)
        rejected = hits & strict_terms or len(hits) >= soft_hits
        return host, path, rule, sorted(hits), verdicts[rule] if rule else "block" if rejected else "allow"

    @F.pandas_udf("host string, path string, rule string, terms array<string>, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        automaton = build()
        return pd.DataFrame([judge(u, automaton) for u in urls], columns=["host", "path", "rule", "terms", "verdict"])

    return pages.select(F.col(key).alias("key"), judged(F.col(url)).alias("found")).select(F.col("key").alias(key), "found.*")
