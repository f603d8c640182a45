"""Tests that token-indexed URL filtering matches brute-force evaluation of every rule."""

import re
from itertools import product

import pytest

from candlemill.llm.url_filter import find_candidate_rules, filter_urls, index_rules
from candlemill.operators import joins
from tests.llm.texts import documents, with_conflicting_columns

PAGES = "page_id long, url string"
RULE_COLUMNS = "host string, path string, verdict string"

RULES = [
    ("test", "/", "block"),
    ("Site.test", "/en/", "allow"),
    ("site.test", "/en/", "block"),
    ("a.site.test", "/e", "allow"),
    ("ads*.example", None, "block"),
    (None, "/*/ban", "block"),
    ("é.example", "/a+b(", "block"),
    ("*x*", "", "allow"),
    ("example", "/", None),
]
HOSTS = [
    "",
    *"test contest A.SITE.test mysite.test site.test:80 x.ads7.example é.example É.example".split(),
]
PATHS = [
    "",
    "/",
    "/en/",
    "/EN/",
    "/english",
    "/x/banner?q=/en/",
    "/a+b(c)",
    "#/en/",
    "?u=http://site.test/en/",
    "/\n",
]
URLS = [
    None,
    "",
    "site.test/en/",
    f"http://test/{'a/' * 50_000}",
    *(f"x://{h}{p}" for h, p in product(HOSTS, PATHS)),
]


def brute_force_url_verdict(url: str | None) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )

    def compile_wildcard(pattern: str) -> re.Pattern:
        return re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)

    matching_rules = [
        (-len(domain + path_prefix), verdict != "block", domain + path_prefix, verdict)
        for domain, path_prefix, verdict in (
            ((h or "*").lower(), p or "", v) for h, p, v in RULES if v
        )
        if compile_wildcard(f"*.{domain}").fullmatch(f".{host}")
        and compile_wildcard(path_prefix).match(path)
    ]
    return host, path, *min(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["small index", "large index"]
)
def test_longest_matching_rule_determines_verdict(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [*enumerate(URLS), *[(None, "http://site.test/en/")] * 2000]
    rules_df = with_conflicting_columns(documents(spark, RULES * 2, RULE_COLUMNS))

    results = filter_urls(
        with_conflicting_columns(documents(spark, rows, PAGES)), rules_df
    ).collect()

    assert len(results) == len(rows) and {row.token for row in results} == {"extra"}
    assert {row.url: row[-4:] for row in results} == {
        url: brute_force_url_verdict(url) for _, url in rows
    }


def test_indexing_by_rare_tokens_limits_candidate_rules(spark):
    rules_df = documents(
        spark,
        [(f"shop{n}.example", "/cart/", "block") for n in range(300)],
        RULE_COLUMNS,
    )
    urls_df = documents(
        spark,
        [(f"shop{n}.example", "/cart/1") for n in range(200)],
        "host string, path string",
    )

    index_df = index_rules(rules_df, urls_df)

    assert {row.token for row in index_df.collect()} == {f"shop{n}" for n in range(300)}
    assert find_candidate_rules(urls_df, index_df).count() == 200


def test_handles_empty_pages_and_empty_rules(spark):
    pages_df = documents(spark, [(1, "http://test/")], PAGES)
    rules_df = documents(spark, RULES, RULE_COLUMNS)

    assert filter_urls(pages_df.limit(0), rules_df).collect() == []
    assert filter_urls(pages_df, rules_df.limit(0), default="block").first()[-2:] == (
        None,
        "block",
    )
