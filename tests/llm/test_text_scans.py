"""Licence, secret and url scans against plain versions of their rules."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.licences import PHRASES, evaluate, scan
from tessera.llm.secrets import LEAST_COST, find_secrets, guess_cost
from tessera.llm.url_filter import split_url, url_filter

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_PARTS = ["gnu", "General", "PUBLIC", "license", "apache", "cc", "by", "mit", "nc", "\u00e9", "\u4e2d", " ", "-", "\n", "\x7f", "1", ""]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(_PARTS), max_size=30), st.sampled_from([" ", "", "--"]))
def test_phrase_places_match_a_word_by_word_search(parts, gap):
    text = gap.join(parts)
    words = _WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    n_words, n_base, first, last, base, more, score = scan(text)
    assert (n_words, n_base, first, last) == (len(words), len(places), min(places, default=None), max(places, default=None))
    assert base == sorted(labels) and set(base) <= set(more) and 0 <= score <= 1


@pytest.mark.parametrize(
    ("expression", "freedom", "names"),
    [
        ("MIT", 1.0, {"mit"}),
        ("GPL-3.0-only OR MIT", 1.0, {"gpl", "mit"}),
        ("GPL-3.0-only AND MIT", 0.3, {"gpl", "mit"}),
        ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", 1.0, {"mit", "gpl", "cc-by-nc"}),
        ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", 0.0, {"mit", "gpl", "cc-by-nc"}),
        ("GPL-2.0 WITH Classpath-exception-2.0 OR MPL-2.0", 0.6, {"gpl", "mpl"}),
        ("GPL-2.0 OR", 0.3, {"gpl"}),
        ("(MIT", 1.0, {"mit"}),
        ("", 0.5, set()),
        ("MIT -->", 1.0, {"mit"}),
        ("MIT. See the LICENSE file for details.", 1.0, {"mit"}),
        ("MIT and see the file", 1.0, {"mit"}),
        ("Apache-2.0 with changes", 1.0, {"apache"}),
        ("((MIT OR LicenseRef-Own) AND ISC) */", 1.0, {"mit", "isc", "licenseref-own"}),
        ("see LICENSE", 0.5, set()),
    ],
)
def test_licence_expressions(expression, freedom, names):
    assert evaluate(expression) == (freedom, names)


def test_time_grows_with_the_text():
    def seconds(n):
        start = time.process_time()
        assert scan("cc by " * n)[:4] == (2 * n, n, 0, 2 * n - 2)
        return time.process_time() - start

    seconds(1000)
    assert seconds(160_000) < 30 * max(seconds(20_000), 0.01)


def test_tagged_identifiers_add_labels():
    found = scan("// SPDX-License-Identifier: Apache-2.0 OR GPL-2.0\nApache License text")
    assert found[4] == ["apache"] and found[5] == ["apache", "gpl"] and found[6] == 1.0


def _plain_secrets(text):
    assign = [m for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    access = [m for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    hexes = [m for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    spans = [(k, *m.span()) for k, ms in (("assign", assign), ("access", access), ("hex", hexes)) for m in ms]
    return sorted(spans, key=lambda s: s[1])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["secret", "TOKEN", "api_key", "\u017fecret", "=", ":", " ", '"', "'", "abc", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "-", "\u00e9", "\n"]), max_size=14))
def test_fixed_formats_match_the_plain_patterns(parts):
    text = "".join(parts)
    found = find_secrets(text)
    assert [s for s in found if s[0] != "credential"] == _plain_secrets(text)


def test_guess_costs_tell_secrets_from_common_values():
    # Values made up for this test.
    for easy in ("password123", "changeme", "2024-01-31", "aaaaaaaaaaaaaaaa", "qwertyuiop", "SunshineSummer"):
        assert guess_cost(easy) < LEAST_COST
    for hard in ("xV9#qLw2!mZr", "t7Gk-Pq0z-Bn4W"):
        assert guess_cost(hard) >= LEAST_COST
    text = "the passphrase is xV9#qLw2!mZr and the pwd: password123"
    assert [(k, text[a:b]) for k, a, b in find_secrets(text)] == [("credential", "xV9#qLw2!mZr")]


def _found(text):
    return [(k, text[a:b]) for k, a, b in find_secrets(text)]


def test_long_values_are_found_whole():
    # Values made up for this test.
    value = "Zx8+Kq2/Wv" * 20
    assert _found(f"private key: {value} end") == [("credential", value)]
    assert _found(f"credentials={value}") == [("credential", value)]
    assert guess_cost("a" * 100_000) < LEAST_COST and guess_cost("qw" * 50_000) < LEAST_COST


def test_random_values_of_usual_length_are_found():
    # Values made up for this test.
    assert ("credential", "X7#kQ9!z") in _found("pwd: X7#kQ9!z")
    assert _found("the passcode is k7Xm2Qa9") == [("credential", "k7Xm2Qa9")]
    assert _found("the password is required. The token is Missing, the pwd: qwerty12, auth: and/or") == []


def test_values_that_a_fixed_format_cuts_short_are_found_whole():
    # Values made up for this test.
    assert _found("password=hT4kQz!Gh9$kLm2") == [("assign", "password=hT4kQz"), ("credential", "hT4kQz!Gh9$kLm2")]
    assert _found("password=hT4kQzGh9kLm2") == [("assign", "password=hT4kQzGh9kLm2")]


def test_credential_words_may_begin_a_longer_name():
    # Values made up for this test.
    for name in ("secret_key = ", "aws_secret_access_key = ", "authToken: ", "AUTH_KEY=", "credentials-file: ", "secret the token is "):
        assert _found(f"{name}xV9#qLw2!mZr") == [("credential", "xV9#qLw2!mZr")]
    for name in ("author: ", "AUTHOR: ", "secretary is "):
        assert _found(f"{name}xV9#qLw2!mZr") == []
    assert _found("token" * 200_000) == []


def test_url_rules_and_vocabulary(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    cases = {
        "HTTP://Blog.Example.NET/en/1?x=2": ("blog.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://anet/": ("anet", "/", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.example.com/de/#f": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
        "http://casino.example.org/de/": ("casino.example.org", "/de/", None, "block"),
        "http://casinos.example.org/": ("casinos.example.org", "/", None, "allow"),
        "http://x.org/cheap": ("x.org", "/cheap", None, "allow"),
        "http://x.org/cheap/cheap": ("x.org", "/cheap/cheap", None, "allow"),
        "http://x.org/cheap-pills": ("x.org", "/cheap-pills", None, "block"),
        "no url": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter(pages, rules).collect()}
    for i, expected in enumerate(cases.values()):
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == expected
    assert split_url("a://b#c/d") == ("b", "")
