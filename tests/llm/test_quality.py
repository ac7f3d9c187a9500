"""Tests for quality metrics against brute force and the isolation forest on held-out labels. Junk text is synthetic."""

import random
from collections import Counter

import numpy as np

from hushgate.llm.isolation_forest import IsolationForest
from hushgate.llm.quality import fit_quality_model, evaluate_quality
from hushgate.llm.queries import quality_verdicts, read
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support.comparing import to_tuples
from tests.support.tables import make_df

LABEL_SCHEMA = "doc_id bigint, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_distant_outlier_scores_higher_than_all_inliers():
    points = np.random.default_rng(1).normal(size=(1000, 3))
    forest = IsolationForest(points, trees=100, points_per_tree=256, seed=1)
    near_score, far_score = forest.scores(np.array([[6.0, 0, 0], [60.0, 0, 0]]))
    assert (
        np.median(forest.scores(points)) < 0.5 < near_score < far_score
        and far_score > forest.scores(points).max()
    )


def test_edge_case_metrics_match_reference_without_labels(spark):
    unique_prefix = " ".join(f"u{index}" for index in range(25))
    texts = [
        "a b c A b c",
        "a a a a",
        "x\n\nx\n \n \nx\r\nx",
        "<a>#é|",
        f"{unique_prefix}{' z' * 25}",
        f"{unique_prefix}{' z' * 26}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(100)]
    documents_df = make_documents_df(spark, rows, "kept", "anomaly", "label", "draw")
    evaluated_rows = evaluate_quality(
        documents_df,
        fit_quality_model(
            documents_df, make_df(spark, LABEL_SCHEMA, [(None, 0), (4, None)])
        ),
    ).collect()
    assert len(evaluated_rows) == len(rows)
    for row in evaluated_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_quality_metrics(
            row.text
        )
        assert row.kept != row.base_failed and row.label == "mine"


def test_rejects_junk_patterns_absent_from_labels(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randrange(60, 300)) for _ in range(200)]
    labelled_junk = [generate_text(rng, 100).replace(" ", " | ") for _ in range(10)]
    unlabelled_junk = [
        generate_text(rng, 100).upper().replace(" ", "!!!!!! ") for _ in range(10)
    ]
    documents_df = make_documents_df(
        spark, enumerate(clean_texts + labelled_junk + unlabelled_junk)
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 200)) for doc_id in range(100, 210)]
    )
    kept_ids = {
        row.doc_id
        for row in evaluate_quality(
            documents_df, fit_quality_model(documents_df, labels_df)
        )
        .filter("kept")
        .collect()
    }
    assert len(kept_ids) >= 198 and max(kept_ids) < 200


def test_model_generalizes_to_held_out_labels(spark, sample_data):
    documents_df, labels_df = (
        read(spark, sample_data("sf0.01"), name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        documents_df,
        fit_quality_model(documents_df, labels_df.filter("doc_id % 2 = 0")),
    )
    held_out_df = evaluated_df.filter("not base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(to_tuples(held_out_df.select("quality", "kept")))
    assert (
        confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = make_documents_df(spark, [])
    assert evaluate_quality(
        documents_df,
        fit_quality_model(documents_df, make_df(spark, LABEL_SCHEMA, [(1, 1)])),
    ).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = sample_data("sf0.001")
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert sorted(
        to_tuples(quality_verdicts(spark, data_dir).select("doc_id", *METRIC_COLUMNS))
    ) == sorted(expected)
