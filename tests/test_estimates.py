"""Tests that approximate results stay within their stated error bounds."""

import itertools
from collections import Counter
from pathlib import Path

import pytest

from hushgate.plans.rule_tables import approx_block_prefilter
from hushgate.reports.rule_history import LIFETIME_PERCENTILES, approx_rule_lifetimes
from hushgate.reports.traffic import approx_affected_users
from hushgate.reports.words import approx_frequent_tokens
from tests.support.comparing import query_rows, to_tuples
from tests.support.tables import write_tables


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request, sample_data, awkward_data, tmp_path):
    return {
        "sample": sample_data("sf0.01"),
        "awkward": awkward_data,
        "empty": write_tables(tmp_path),
    }[request.param]


def test_affected_user_counts_are_within_five_percent(spark, data):
    exact_rows = query_rows(
        """SELECT sent_day, verdict, count(*), count(DISTINCT sender), count(DISTINCT receiver),
                  (SELECT count(DISTINCT sender) FROM judged week
                   WHERE week.verdict = day.verdict AND day.sent_day - week.sent_day BETWEEN 0 AND 6)
           FROM judged day GROUP BY sent_day, verdict""",
        data,
    )
    for estimate, exact in zip(
        sorted(to_tuples(approx_affected_users(spark, data))),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_lifetime_percentiles_are_within_one_percent_rank_error(spark, data):
    lifetimes = dict(
        query_rows(
            """SELECT source, list_sort(list(greatest(epoch_us(to_sent_at) - epoch_us(from_sent_at), 0) // 1000000))
               FROM spans WHERE to_seq IS NOT NULL GROUP BY source""",
            data,
        )
    )
    estimates = sorted(to_tuples(approx_rule_lifetimes(spark, data)))
    assert [row[:2] for row in estimates] == sorted(
        itertools.product(lifetimes, LIFETIME_PERCENTILES)
    )
    for source, pct, span_count, seconds in estimates:
        assert span_count == len(lifetimes[source])
        ranks = [
            rank
            for rank, value in enumerate(lifetimes[source], start=1)
            if value == seconds
        ]
        assert (
            min(abs(rank - span_count * pct / 100) for rank in ranks)
            <= 0.01 * span_count + 1
        )


def test_frequent_tokens_include_heavy_hitters_and_exclude_rare_tokens(spark, data):
    exact = Counter(
        token
        for (token,) in query_rows(
            "SELECT unnest($tokens) FROM marked WHERE dropped", data
        )
    )
    max_error = sum(exact.values()) / 1000
    estimates = dict(to_tuples(approx_frequent_tokens(spark, data)))
    assert {
        token for token, count in exact.items() if count >= 2 * max_error
    } <= estimates.keys()
    assert all(
        exact[token] >= max_error and abs(count - exact[token]) <= max_error
        for token, count in estimates.items()
    )


def test_block_prefilter_is_compact_and_has_no_false_negatives(spark, data, tmp_path):
    blocked = set(query_rows("SELECT blocker, blocked_user FROM final_blocks", data))
    pairs = set(query_rows("SELECT receiver, sender FROM messages", data))
    results = to_tuples(approx_block_prefilter(spark, data, f"{tmp_path}/output"))
    assert sorted(row[:2] for row in results) == sorted(pairs)
    maybe_blocked = {row[:2] for row in results if row[2]}
    assert pairs & blocked <= maybe_blocked
    assert len(maybe_blocked - blocked) <= 0.02 * len(pairs - blocked) + 5
    stored_bytes = sum(
        file.stat().st_size for file in Path(tmp_path, "output/block_filter").iterdir()
    )
    assert stored_bytes <= 4 * len(blocked) + 4096
