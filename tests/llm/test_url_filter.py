"""Tests for URL filtering. All URLs are fictitious."""

from pyspark.sql import functions as F

from lapcast.llm.recipe import build_url_rules
from lapcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    find_candidate_rules,
    filter_urls,
    compile_pattern_rules,
)
from tests.support import assert_rows_equal, executed_plan, table

LONG_PATH = "/x" * 50_000
# Each case is (URL, host, path, site rule, verdict).
CASES = [
    (
        "https://WWW.Example.ORG/es/1?a=b",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    (
        "https://example.org/en/123#top",
        "example.org",
        "/en/123",
        "example.org/en/1",
        BLOCK,
    ),
    ("https://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("https://exampleXorg/es/", "examplexorg", "/es/", None, ALLOW),
    ("https://example.org?to=/es/", "example.org", "", None, ALLOW),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
    ("x://a.net/?u=http://b.com/de/", "a.net", "/", None, ALLOW),
    ("://com/de/\n", "com", "/de/\n", "com/de/", BLOCK),
    ("http://É.Casino.com/fr/1", "É.casino.com", "/fr/1", "com/fr/", ALLOW),
    ("http://casino-win.com/en/", "casino-win.com", "/en/", None, BLOCK),
    ("http://occasinos.net/roads/", "occasinos.net", "/roads/", None, ALLOW),
    ("http://a.net/Banner/big/1.GIF", "a.net", "/Banner/big/1.GIF", None, BLOCK),
    (f"http://a.net{LONG_PATH}?sessionid=1", "a.net", LONG_PATH, None, BLOCK),
    ("casino.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_site_rules_take_precedence_over_pattern_rules(spark):
    cases = CASES + CASES[:2]
    conflicting_columns = {
        name: F.lit(7) for name in ("row", "address", "host", "token", "verdict")
    }
    pages_df = table(spark, "url string", [case[:1] for case in cases]).withColumns(
        conflicting_columns
    )
    verdicts_df = filter_urls(pages_df, build_url_rules(spark)).select(
        "url", "host", "path", "rule", "verdict", "address"
    )
    assert_rows_equal(verdicts_df, [(*case, 7) for case in cases])
    assert "Python" not in executed_plan(verdicts_df)


def test_exception_rules_and_patterns_without_complete_token(spark, as_if_large):
    patterns = [
        (BLOCK, "track"),
        (ALLOW, "^race*track^"),
        (BLOCK, "a+b(c)[d]\\$"),
        (BLOCK, None),
        (None, "net"),
    ]
    rules = compile_pattern_rules(
        table(spark, "action string, pattern string", patterns)
    )
    cases = [
        ("h://tracker.net/", "track", BLOCK),
        ("h://racetrack.net/", "^race*track^", ALLOW),
        ("h://x.net/a+b(c)[d]\\$", "a+b(c)[d]\\$", BLOCK),
        ("h://x.net/aabcd", None, "review"),
    ]
    verdicts_df = filter_urls(
        table(spark, "url string", [case[:1] for case in cases]),
        rules,
        default="review",
    )
    assert_rows_equal(verdicts_df.select("url", "pattern", "verdict"), cases)


def test_only_rules_indexed_by_a_url_token_are_candidates(spark):
    patterns = [(BLOCK, f"/catalogue/p{n}/") for n in range(500)]
    rules = compile_pattern_rules(
        table(spark, "action string, pattern string", patterns)
    )
    addresses_df = table(
        spark, "address string", [(f"a.net/catalogue/p{n}/",) for n in range(498, 600)]
    )
    candidates_df = find_candidate_rules(addresses_df, rules).select("address", "token")
    assert_rows_equal(
        candidates_df,
        [("a.net/catalogue/p498/", "p498"), ("a.net/catalogue/p499/", "p499")],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(table(spark, "url string", []), build_url_rules(spark)).collect()
        == []
    )
