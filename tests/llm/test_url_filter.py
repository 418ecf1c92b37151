"""Web addresses judged by rules and vocabulary. All addresses are made up."""

import re

import pytest

from starloom.llm.url_filter import BLOCKED, VOCABULARY, UrlFilter, split_url, url_verdicts

URLS = {
    "http://A.net": ("a.net", "", None, "allow"),
    "http://a.NET/en/": ("a.net", "/en/", "net/", "block"),
    "https://www.example.net/en/3?q": ("www.example.net", "/en/3", "example.net/en/", "allow"),
    "https://www.example.net/En/3": ("www.example.net", "/En/3", "net/", "block"),
    "http://x.org/fr/casino/free": ("x.org", "/fr/casino/free", "org/fr/", "allow"),
    "http://example.com/de/#/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "a://ÄB?://c/d": ("Äb", "", None, "allow"),
    "plain words, casino free": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_and_parts(spark):
    rows = [(i, u, "x", "y") for i, u in enumerate([*URLS, *URLS])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = sorted(map(tuple, url_verdicts(pages).collect()))
    assert got == [(i, *want) for i, want in enumerate([*URLS.values(), *URLS.values()])]
    assert url_verdicts(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "verdict"),
    [
        ("free-casino7.example.com/", "block"),
        ("freecasino.example.com/", "block"),
        ("example.com/%70orn/1", "block"),
        ("example.com/casino-guide", "allow"),
        ("example.com/casino/casino/casino", "allow"),
        ("casinova-free.example.com/", "allow"),
        ("sussex-freedom.example.com/adults", "allow"),
        ("winx.example.com/", "allow"),
        ("cheap-flights.example.com/?ref=x&free=1", "allow"),
    ],
)
def test_vocabulary(text, verdict):
    assert UrlFilter(BLOCKED, (), VOCABULARY).judge("https://" + text)[3] == verdict


def test_weights_match_a_search_for_each_term():
    judge, terms = UrlFilter((), (), VOCABULARY), list(VOCABULARY)
    for i in range(2000):
        text = ("-", "/", ".", "q-q", "7")[i % 5].join((terms[i % len(terms)], "rest", terms[i * 7 % len(terms)], "más"))
        found = {t for t in terms if re.search(rf"(?<![^\W\d_]){t}(?![^\W\d_])", text)}
        assert judge.weight(text) == sum(VOCABULARY[t] for t in found)


def test_long_address():
    url = "https://example.com/" + "freecasino" * 100_000
    assert UrlFilter(BLOCKED, (), VOCABULARY).judge(url)[3] == "block" and len(split_url(url)[1]) == 1_000_001
