"""Check every report against hand-computed results on a small synthetic chat dataset."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from hushgate.catalog import JOBS
from tests.support.comparing import to_multiset, to_tuples
from tests.support.tables import BASE_TIME, write_logs, write_tables

DAY_1 = BASE_TIME.date()
DAY_2 = BASE_TIME.date() + timedelta(days=1)

# Each record is (seq, key, value, partition, send time in seconds after BASE_TIME). The second day starts at 7200.
MESSAGES = [
    (4, "bo", "m1|ann|bo|spam, Spam", 0, 4),  # Censored.
    (
        5,
        "bo",
        "m1|ann|bo|spam, Spam",
        0,
        4,
    ),  # Duplicate, blocked by the event with the same seq.
    (
        8,
        "",
        "m2|cy||a bad word",
        0,
        8,
    ),  # Censored, empty receiver. Masking "bad" stops "bad word" from matching.
    (
        10,
        "BO",
        "m3||bo|spam",
        0,
        7400,
    ),  # Clean, with an empty sender and a wrong record key.
    (11, "cy", "m4|bo|cy|spam", 0, 9),  # Clean only because it arrives late.
    (
        12,
        "ann",
        "m2|bo|ann|hi",
        1,
        7500,
    ),  # Blocked by an event in another partition. Reuses a message ID.
    (14, None, " ", 1, 7600),
]
BLOCKS = [
    (5, "bo", "bo|ann|BLOCK", 0, 5),
    (6, None, "bo|ann|block", 0, 6),
    (7, "ann", "ann|bo|BLOCK", 0, 7),
    (13, "cy", "cy|cy|BLOCK", 0, 7600),
]
WORDS = [
    (1, "Spam", "Spam|ADD", 0, 1),
    (2, "bad", "bad|ADD", 0, 2),
    (3, "bad word", "bad word|add", 0, 3),
    (
        9,
        "spam",
        "spam|ADD ",
        0,
        7300,
    ),  # The trailing space makes this a removal, exactly at the cutoff.
    (15, None, "broken", 0, 7600),
    (16, " ", " |ADD", 0, 7600),
]
PENDING_WORDS = [(1, "BAD", False), (2, "hi|", True), (3, "hi", None)]
VOTES = [
    (4, True),
    (5, True),
    (5, True),
    (5, False),
    (8, False),
    (10, True),
    (11, None),
    (12, True),
    (99, True),
]
EXPECTED_REPLAY_ORDER = [
    *(
        ("word", 1, 1),
        ("word", 2, 2),
        ("word", 3, 3),
        ("message", 4, 4),
        ("message", 5, 4),
        ("block", 5, 5),
    ),
    *(
        ("block", 6, 6),
        ("block", 7, 7),
        ("message", 8, 8),
        ("word", 9, 7300),
        ("message", 10, 7400),
    ),
    *(
        ("message", 11, 7400),
        ("message", 12, 7500),
        ("block", 13, 7600),
        ("word", 15, 7600),
        ("word", 16, 7600),
    ),
    ("message", 14, 7600),
]

# Ann messages ten users, three of whom block her. Cy sends the same text to one of those three.
CAMPAIGN_RECORDS = [
    (1, "word", None, "loser|ADD"),
    (2, "message", None, "a|ann|u0|Win a brand new phone"),
    *((3 + user, "block", None, f"u{user}|ann|BLOCK") for user in range(3)),
    (6, "message", None, "b|cy|u0|Win a brand new phone"),
    *((6 + user, "block", None, f"u{user}|cy|BLOCK") for user in range(1, 4)),
    *(
        (10 + user, "message", None, f"c|ann|u{user}|WIN a brand-new phone!")
        for user in range(1, 10)
    ),
    (20, "message", None, "d||u9|Win a brand new phone"),
    (21, "message", None, "e|dee|u9|loser L0.o.5er! Losers lsoer"),
]


def at(offset_seconds):
    return BASE_TIME + timedelta(seconds=offset_seconds)


EXPECTED_CHAT_REPORTS = {
    "daily_verdicts": [
        (str(DAY_1), 4, 1, 2, 1, 2),
        (str(DAY_2), 2, 1, 0, 1, 1),
        ("all", 6, 2, 2, 2, 3),
    ],
    "approx_affected_users": [
        (DAY_1, "censored", 2, 2, 2, 2),
        *((DAY_1, verdict, 1, 1, 1, 1) for verdict in ("blocked", "clean")),
        *((DAY_2, verdict, 1, 1, 1, 2) for verdict in ("blocked", "clean")),
    ],
    "rejudge_changes": [(4, "m1", "censored", "blocked", "****, ****", None)],
    "late_verdict_changes": [
        (5, "m1", "blocked", "censored", None, "****, ****"),
        (11, "m4", "clean", "censored", "spam", "****"),
    ],
    "partition_state_misses": [(12, 1, "blocked", "clean", None, "hi")],
    "proposed_words_impact": [(8, "m2", "a *** word", "a ********")],
    "sender_scorecard": [
        ("ann", 2, 1, 1, 1, 1.0, 1),
        ("bo", 2, 2, 1, 0, 0.5, 1),
        ("cy", 1, 1, 0, 1, 1.0, 0),
        ("", 1, 1, 0, 0, 0.0, 0),
    ],
    "receiver_exposure": [
        ("bo", 3, 1, 1, 1, "ann", True),
        ("ann", 1, 1, 0, 1, "bo", True),
        ("", 1, 0, 1, 1, "cy", False),
    ],
    "top_blocked_users": [(1, "ann", 1, 1), (2, "bo", 1, 1)],
    "mutual_blocks": [("ann", "bo", "bo", 7)],
    "block_evidence": [(5, "bo", "ann", 1, 4, "spam, Spam")],
    "rules_as_of": [
        ("block", "bo|ann", 5),
        ("block", "ann|bo", 7),
        ("word", "bad", 2),
        ("word", "bad word", 3),
    ],
    "rule_changes_daily": [
        ("block", DAY_1, 2, 0, 1, 2),
        ("block", DAY_2, 1, 0, 0, 3),
        ("word", DAY_1, 3, 0, 0, 3),
        ("word", DAY_2, 0, 1, 1, 2),
    ],
    "unknown_actions": [("word", 9, "spam", "ADD ", True)],
    "approx_rule_lifetimes": [
        ("word", percent, 1, 7299) for percent in (10, 25, 50, 75, 90, 99)
    ],
    "mask_hits": [(4, "m1", "spam", 2), (8, "m2", "bad", 1)],
    "word_effectiveness": [("bad", 1, 1, 1, 0), ("bad word", 0, 0, 0, 1)],
    "approx_frequent_tokens": [("spam", 2), ("hi", 1)],
    "order_records": [
        (source, seq, at(second), rank)
        for rank, (source, seq, second) in enumerate(EXPECTED_REPLAY_ORDER, 1)
    ],
    "topic_health": [
        ("message", 0, 5, 0, 0, 0, 1, "bo", 2),
        ("message", 1, 2, 1, 0, 1, 0, "ann", 1),
        ("block", 0, 4, 0, 0, 1, 0, "ann", 1),
        ("word", 0, 6, 0, 1, 1, 0, " ", 1),
    ],
    "misrouted_records": [
        ("block", 6, None, "bo", "missing"),
        ("message", 10, "BO", "bo", "wrong"),
    ],
    "repeated_message_ids": [("m1", 2, 1, 1, 4, 5), ("m2", 2, 2, 1, 8, 12)],
    "conflict_groups": [("ann", "ann", 2, 2), ("bo", "ann", 2, 2)],
    "censored_exchange_cores": [("ann", 1, 1), ("bo", 1, 1)],
    "rule_accuracy": [
        ("block", "", 1, 0, 1.0, 1 / 3),
        ("word", "", 1, 1, 0.5, 1 / 3),
        ("all", "", 2, 1, 2 / 3, 2 / 3),
        ("entry", "spam", 1, 0, 1.0, 1 / 3),
        ("entry", "bad", 0, 1, 0.0, 0.0),
        ("entry", "bad word", 0, 0, None, 0.0),
    ],
}
EXPECTED_CAMPAIGN_REPORTS = {
    "mass_mailings": [("win a brand new phone", 12, 3, 10, 2, at(2), at(20))],
    "block_evasion_suspects": [("ann", "cy", 1, 1, 6)],
    "account_clusters": [("ann", "ann", 2, 4), ("cy", "ann", 2, 4)],
    "approx_similar_blocked_users": [("ann", "cy", 2, 0.5)],
    "disguised_words": [("loser", "L0.o.5er!", 1)],
    "near_miss_words": [("loser", "losers", 1, 1)],
}


@pytest.fixture(scope="module")
def chat(tmp_path_factory):
    logs = {"message_log": MESSAGES, "block_log": BLOCKS, "word_log": WORDS}
    return write_tables(
        tmp_path_factory.mktemp("chat"),
        **{
            name: [(*record, at(second)) for *record, second in records]
            for name, records in logs.items()
        },
        word_outbox=PENDING_WORDS,
        message_reviews=[(seq, None, None, abusive) for seq, abusive in VOTES],
    )


@pytest.fixture(scope="module")
def reports(request, spark, chat, tmp_path_factory):
    """Yield a future for each selected report's rows. Jobs this small are mostly idle, so they run concurrently."""
    campaign_dir = write_logs(tmp_path_factory.mktemp("campaign"), CAMPAIGN_RECORDS)

    def run_report(report):
        return to_multiset(
            JOBS[report](
                spark, chat if report in EXPECTED_CHAT_REPORTS else campaign_dir
            )
        )

    selected_reports = [
        item.callspec.params["report"]
        for item in request.session.items
        if "reports" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {report: pool.submit(run_report, report) for report in selected_reports}


@pytest.mark.parametrize("report", EXPECTED_CHAT_REPORTS | EXPECTED_CAMPAIGN_REPORTS)
def test_report_matches_expected_rows(reports, report):
    assert reports[report].result() == Counter(
        (EXPECTED_CHAT_REPORTS | EXPECTED_CAMPAIGN_REPORTS)[report]
    )


def test_reputation_propagates_only_through_clean_messages(spark, chat):
    raw_scores = {"ann": 1, "": 1, "bo": 1 + 0.85, "cy": 1 + 0.85 * (1 + 0.85)}
    expected = {
        user: score / sum(raw_scores.values()) for user, score in raw_scores.items()
    }
    assert dict(to_tuples(JOBS["user_reputation"](spark, chat))) == pytest.approx(
        expected, abs=1e-4
    )
