"""Tests for URL filtering against a linear scan of the rules. All URLs are synthetic."""

import random
import re

import pytest

from hushgate.llm import url_filters
from hushgate.llm.queries import URL_RULES, url_verdicts
from hushgate.llm.url_filters import filter_urls
from hushgate.specification import get_sql_path
from tests.llm.support import lower_ascii
from tests.support.comparing import assert_tables_equal, run_sql, to_tuples
from tests.support.tables import make_df

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_match_url(url, rules):
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = lower_ascii(host)
    matching_rules = [
        (
            len(suffix + prefix),
            verdict == "block",
            len(suffix),
            suffix + prefix,
            verdict,
        )
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_known_urls_get_expected_verdicts(spark):
    cases = {
        "https://WWW.Example.org/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org/ES/#top": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://É.com/de/\nmore": ("É.com", "/de/\nmore", "com/de/", "block"),
        "https://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = filter_urls(
        make_df(spark, PAGES, enumerate(cases)), make_df(spark, RULES, URL_RULES)
    )
    assert {row[1]: row[2:] for row in to_tuples(verdicts_df)} == cases


def test_matches_reference_with_rule_ties_and_hash_collisions(
    either_spark, monkeypatch
):
    monkeypatch.setattr(url_filters, "_SHORT_HASH_DIGITS", 1)
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randrange(1, 5)))

    def generate_path():
        return "".join(
            f"/{rng.choice(['x', 'xy', 'é', ''])}" for _ in range(rng.randrange(4))
        )

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(400)] + [
        "http://a.b/x"
    ] * 200
    urls.append(f"http://{'a.' * 20_000}b{'/x' * 20_000}")
    pages_df = make_df(
        either_spark, PAGES, [(rng.choice([None, 1]), url) for url in urls]
    )
    conflicting_columns_df = pages_df.selectExpr(
        "*", "0 AS host", "0 AS verdict", "0 AS address", "0 AS _winner"
    )
    edge_case_rules = [
        (None, "/", "block"),
        ("a", "/x/x/x/x", None),
        ("AB", None, "block"),
    ]
    verdict_rows = filter_urls(
        conflicting_columns_df, make_df(either_spark, RULES, rules + edge_case_rules)
    ).collect()
    assert sorted(row.url for row in verdict_rows) == sorted(urls)
    for row in verdict_rows:
        assert (row.host, row.path, row.rule, row.verdict) == reference_match_url(
            row.url, [*rules, ("ab", "", "block")]
        )
        assert row.address == row["_winner"] == 0


@pytest.mark.parametrize("urls", [[], ["http://a.com/"]])
def test_uses_default_verdict_without_rules(spark, urls):
    verdicts_df = filter_urls(
        make_df(spark, PAGES, enumerate(urls)),
        make_df(spark, RULES, []),
        default="block",
    )
    assert to_tuples(verdicts_df.select("rule", "verdict")) == [(None, "block")] * len(
        urls
    )


def test_job_matches_reference_sql(spark, sample_data):
    expected = run_sql(
        get_sql_path(url_verdicts).read_text(), sample_data("sf0.1"), ["pages"]
    )
    assert_tables_equal(url_verdicts(spark, sample_data("sf0.1")).toArrow(), expected)
