"""Tests for the URL rule trie against a linear scan of the rules. All URLs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortcast.llm import urls
from cohortcast.llm.queries import URL_RULES
from cohortcast.llm.urls import ALLOW, BLOCK, Rule, RuleTrie, classify_urls

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.text("x/", max_size=5)
LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/es/" * 50_000
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.com/en/1": ("", "", None, ALLOW),
    "http://": ("", "", None, ALLOW),
    "http://example.com": ("example.com", "", None, ALLOW),
    "http://example.com?x=/en/": ("example.com", "", None, ALLOW),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://anexample.com/en/": ("anexample.com", "/en/", "com/", ALLOW),
    "x://É.Example.COM/en/\n#a?b": (
        "É.example.com",
        "/en/\n",
        "example.com/en/",
        BLOCK,
    ),
    "://m.www.example.com/en/?a": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://net/fr/http://com/": ("net", "/fr/http://com/", "net/fr/", BLOCK),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "net/es/", BLOCK),
}


@given(
    st.lists(st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    matches.sort(key=lambda r: (len(r.host + r.path), r.verdict == BLOCK, len(r.host)))
    assert RuleTrie(rules).longest(host, path) == (matches[-1] if matches else None)


def test_classifies_edge_case_and_duplicate_urls_with_conflicting_columns(spark):
    duplicated_rows = [(url, 1, 2) for url in CASES] * 2
    pages_df = spark.createDataFrame(duplicated_rows, "url string, host int, rule int")
    verdicts_df = classify_urls(pages_df, URL_RULES, bare_hosts=False)
    rows = verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    assert [(row[0], row[1:]) for row in rows] == list(CASES.items()) * 2
    assert classify_urls(pages_df.limit(0), URL_RULES).isEmpty()


def test_port_credentials_and_trailing_dot_do_not_bypass_rules(spark):
    hosts = [
        "example.com:8080",
        "www.example.com@example.com",
        "example.com.",
        "example.org",
    ]
    pages_df = spark.createDataFrame(
        [(f"http://{host}/en/",) for host in hosts], "url string"
    )
    verdicts = classify_urls(pages_df, URL_RULES, default=BLOCK)[
        "rule", "verdict"
    ].collect()
    assert verdicts == [("example.com/en/", BLOCK)] * 3 + [(None, BLOCK)]


def test_rejects_rules_that_are_invalid_or_exceed_broadcast_limit(monkeypatch):
    monkeypatch.setattr(urls, "MAX_RULE_CHARS", 20)
    for rules in ([Rule("deny", "com")], [Rule(BLOCK, "")], URL_RULES):
        with pytest.raises(ValueError):
            RuleTrie(rules)
