"""Tests for the machine learning jobs, evaluated on held-out data and small cases with synthetic chat text."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from hushgate import limits
from hushgate.formats import BLOCK
from hushgate.learning.abuse import abuse_classifier
from hushgate.learning.recommendations import (
    NUM_HASHES,
    _assign_cohorts,
    _generate_candidates,
    _compute_cohort_support,
    recommend_blocks,
    suggest_blocks,
)
from hushgate.learning.risk import block_risk, build_first_contact_features
from hushgate.learning.scoring import MAX_ITERATIONS, log_convergence
from hushgate.learning.segments import sender_segments
from hushgate.logs import ChatLogs
from hushgate.sources.datasets import read_table
from hushgate.sources.workspace import materialize
from tests.support.comparing import query_rows, to_multiset, to_tuples
from tests.support.sessions import create_session_with_settings
from tests.support.tables import make_df, write_logs


def area_under_roc(labelled_scores):
    labels, scores = map(np.array, zip(*labelled_scores))
    differences = scores[labels][:, None] - scores[~labels]
    return (differences > 0).mean() + (differences == 0).mean() / 2


def test_abuse_classifier_meets_auc_threshold_on_held_out_data(
    spark, sample_data, tmp_path
):
    data = sample_data("sf0.1")
    scores = to_tuples(abuse_classifier(spark, data, str(tmp_path)))
    expected = query_rows(
        """SELECT seq, nullif(avg(CAST(abusive AS INTEGER)), 0.5) > 0.5
           FROM messages LEFT JOIN (SELECT DISTINCT * FROM message_reviews) ON message_seq = seq
           WHERE seq > (SELECT cut FROM cut) GROUP BY seq""",
        data,
    )
    assert sorted(row[:2] for row in scores) == sorted(expected)
    assert all(0 <= score <= 1 for _, _, score in scores)
    auc = area_under_roc(
        (label, score) for _, label, score in scores if label is not None
    )
    assert auc >= 0.75
    assert spark.read.parquet(f"{tmp_path}/quality").first()[
        "roc_auc"
    ] == pytest.approx(auc, abs=0.005)


def test_held_out_labels_do_not_leak_into_abuse_model(spark, awkward_data):
    reviews_df = read_table(spark, awkward_data, "message_reviews")
    is_held_out = col("message_seq") > ChatLogs(spark, awkward_data).cut()
    flipped_df = reviews_df.withColumn("abusive", col("abusive") != is_held_out)
    flipped_data = {
        "message_log": f"{awkward_data}/message_log.parquet",
        "message_reviews": flipped_df,
    }
    scores, flipped_scores = (
        dict(to_tuples(abuse_classifier(spark, data).drop("label")))
        for data in (awkward_data, flipped_data)
    )
    assert flipped_scores == pytest.approx(scores, abs=1e-6)


def test_block_risk_outperforms_verdict_baseline(spark, sample_data):
    data = sample_data("sf0.01")
    contacts = query_rows(
        """SELECT seq, sender, receiver,
                  EXISTS (SELECT 1 FROM block_events e
                          WHERE e.blocked AND blocker = receiver AND blocked_user = sender AND e.seq > c.seq), verdict
           FROM (SELECT * FROM judged QUALIFY seq = min(seq) OVER (PARTITION BY sender, receiver)) c
           WHERE sender <> receiver AND NOT dropped AND seq > (SELECT cut FROM cut)""",
        data,
    )
    risks = to_tuples(block_risk(spark, data))
    assert sorted(row[:4] for row in risks) == sorted(row[:4] for row in contacts)
    baseline_auc = area_under_roc(
        (blocked, float(verdict == "censored")) for *_, blocked, verdict in contacts
    )
    assert area_under_roc(row[3:] for row in risks) > baseline_auc + 0.05


def test_contact_features_are_point_in_time_correct(spark, awkward_data):
    full_logs = ChatLogs(spark, awkward_data)
    as_of_logs = ChatLogs(spark, awkward_data, up_to_seq=0)
    full_df, as_of_df = (
        build_first_contact_features(logs.judged(), logs.parsed(BLOCK))
        for logs in (full_logs, as_of_logs)
    )
    assert to_multiset(full_df.filter("seq <= 0")) == to_multiset(as_of_df) != Counter()


def test_segments_are_compact_and_converged(spark, sample_data):
    data = sample_data("sf0.01")
    rows = sorted(to_tuples(sender_segments(spark, data)))
    expected_features = query_rows(
        """SELECT ln(count(*)), ln(count(DISTINCT receiver)), avg(CAST(dropped AS INTEGER)),
                  avg(CAST(verdict = 'censored' AS INTEGER)) FROM judged GROUP BY sender ORDER BY sender""",
        data,
    )
    features = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    assert features == pytest.approx(np.array(expected_features))
    scaled = (features - features.mean(0)) / features.std(0)
    distances = np.array(
        [
            ((scaled - scaled[segments == segment].mean(0)) ** 2).sum(1)
            for segment in range(5)
        ]
    )
    assert (distances.argmin(0) == segments).mean() >= 0.95
    assert distances[segments, np.arange(len(rows))].sum() <= 0.6 * (scaled**2).sum()


def test_senders_with_identical_features_share_a_segment(spark, tmp_path):
    data = write_logs(
        tmp_path, [(seq, "message", None, f"m|user{seq}|ann|hi") for seq in range(3)]
    )
    assert len({row[-1] for row in to_tuples(sender_segments(spark, data))}) == 1


def test_block_recommendations_outperform_popularity_baseline(spark, sample_data):
    data = sample_data("sf0.1")
    train_blocks = query_rows(
        """SELECT blocker, blocked_user FROM block_events WHERE seq <= (SELECT cut FROM cut)
           GROUP BY ALL HAVING arg_max(blocked, seq)""",
        data,
    )
    final_pairs = set(
        query_rows("SELECT blocker, blocked_user FROM final_blocks", data)
    )
    train_pairs = set(train_blocks)
    popular = [
        user
        for user, _ in Counter(sorted(user for _, user in train_blocks)).most_common(
            500
        )
    ]
    blockers = {blocker for blocker, _ in train_blocks}
    candidates = {
        blocker: [
            u for u in popular if u != blocker and (blocker, u) not in train_pairs
        ]
        for blocker in blockers
    }
    suggested = {
        (blocker, user) for blocker, _, user in to_tuples(recommend_blocks(spark, data))
    }
    assert len(suggested) == 5 * len(blockers) and not suggested & train_pairs
    baseline = {
        (blocker, user) for blocker in blockers for user in candidates[blocker][:5]
    }
    assert len(suggested & final_pairs) > len(baseline & final_pairs)


def test_every_blocker_gets_maximum_available_suggestions(spark):
    rng = random.Random(1)
    users = ["", *(f"user{i}" for i in range(19))]
    block_lists = {
        blocker: set(rng.sample(users, size))
        for size, blocker in enumerate(users, start=1)
    }
    block_lists["loner"] = {"stranger"}
    blocks = [
        (blocker, user, rng.randrange(10**9))
        for blocker in block_lists
        for user in block_lists[blocker]
    ]
    suggested = defaultdict(dict)
    blocks_df = make_df(
        spark, "blocker string, blocked_user string, last_seq bigint", blocks
    )
    for blocker, rank, user in to_tuples(suggest_blocks(blocks_df)):
        suggested[blocker][user] = rank
    for blocker, blocked in block_lists.items():
        candidates = {*users, "stranger"} - blocked - {blocker}
        assert suggested[blocker].keys() <= candidates
        assert sorted(suggested[blocker].values()) == list(
            range(1, min(5, len(candidates)) + 1)
        )


def test_suggestions_do_not_truncate_oldest_blocks_or_lowest_ranked_candidates(spark):
    blocks = [("ann", "oldest"), *(("ann", f"later{i}") for i in range(8))]
    blocks += [
        (blocker, f"known{i}") for blocker in ("bo", "cy") for i in range(22)
    ] + [("cy", "last")]
    blocks += [
        (f"user{i}", account) for i in range(3) for account in ("oldest", "twin")
    ]
    blocks += [(f"other{i}", f"popular{i // 4}") for i in range(40_000)]
    blocks_with_seq = [(*block, seq) for seq, block in enumerate(blocks)]
    top_df = suggest_blocks(
        make_df(
            spark,
            "blocker string, blocked_user string, last_seq bigint",
            blocks_with_seq,
        ),
        count=1,
    )
    assert sorted(to_tuples(top_df.filter("blocker IN ('ann', 'bo')"))) == [
        ("ann", 1, "twin"),
        ("bo", 1, "last"),
    ]


@pytest.mark.parametrize("count", [1, 5])
def test_suggestions_have_highest_total_scores_across_cohorts(spark, count):
    rng = random.Random(1)
    pairs = {
        (f"user{user}", f"account{account}")
        for user in range(200)
        for account in rng.sample(range(90), 15)
    }
    blocks_df = make_df(spark, "blocker string, account string", sorted(pairs))
    memberships_df = materialize(_assign_cohorts(blocks_df, NUM_HASHES))
    scores = defaultdict(Counter)
    grouped_support = memberships_df.join(
        _compute_cohort_support(blocks_df, memberships_df), "cohort"
    ).groupBy("blocker", "account")
    for blocker, account, score in to_tuples(
        grouped_support.agg(expr("sum(share * support)"))
    ):
        if (blocker, account) not in pairs:
            scores[blocker][account] = score
    suggested = to_tuples(
        suggest_blocks(blocks_df.toDF("blocker", "blocked_user"), count)
    )
    assert len(suggested) == count * len(scores)
    for blocker, rank, account in suggested:
        assert scores[blocker][account] == pytest.approx(
            scores[blocker].most_common(rank)[-1][1], abs=1e-11
        )


def test_candidates_for_skewed_cohort_are_spread_across_partitions(spark):
    session = create_session_with_settings(
        spark, {limits.ROWS_PER_SLICE.setting: "5000"}
    )
    memberships_df = session.range(2000).selectExpr(
        "string(id) AS blocker", "0L AS cohort"
    )
    support_df = session.range(50).selectExpr(
        "0L AS cohort", "string(id) AS account", "id + 1 AS rank"
    )
    candidates_df, _ = _generate_candidates(
        40, materialize(memberships_df), materialize(support_df)
    )
    assert to_multiset(candidates_df) == Counter(
        (str(blocker), str(account)) for blocker in range(2000) for account in range(40)
    )
    assert (
        max(to_multiset(candidates_df.select(spark_partition_id())).values()) < 3 * 5000
    )


def test_logs_non_convergence_at_max_iterations(caplog):
    log_convergence("The fit", MAX_ITERATIONS)
    assert "had not converged" in caplog.text
