"""Tests for the language model: exact counts, normalised probabilities and held-out fit."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hushgate.llm.language_model import TokenBatch, fit_language_model, score_texts
from hushgate.llm.log_bilinear import LogBilinear, SoftmaxScorer, Trainer
from hushgate.llm.queries import language_model_scores
from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)


def tokens(text):
    return [*split_on_whitespace(lower_ascii(text)), None]


def build_unigram_scorer(training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
        )

    return score, counts.total()


@pytest.fixture
def network():
    model = LogBilinear(np.array([0.1, 0.2, 0.3, 0.4]), context=2, dimensions=3, seed=1)
    model.weights *= 8
    return model


def test_probabilities_sum_to_one_for_every_context(network):
    trigrams = np.array(
        [
            (first, second, target)
            for first in range(4)
            for second in range(4)
            for target in range(4)
        ]
    )
    scorer = SoftmaxScorer(network)
    for _ in ("computed", "remembered"):
        log_probs = scorer.logarithms(trigrams[:, :2], trigrams[:, 2])
        assert np.exp(log_probs).reshape(16, 4).sum(axis=1) == pytest.approx(1)


def test_gradient_matches_finite_differences_of_nce_loss(network):
    contexts = np.array([[0, 1], [1, 1], [3, 2], [0, 1]])
    targets = np.array([2, 2, 0, 3])
    noise_samples = np.array([[0, 0], [1, 3]])

    def compute_loss():
        logits = network.predict(contexts)[1].astype(float) @ network.parts(
            network.weights
        )[-1].T - math.log(2)
        noise_logits = np.take_along_axis(
            logits, np.repeat(noise_samples, 2, axis=0), axis=1
        )
        return (
            np.logaddexp(0, -logits[np.arange(4), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    gradient = Trainer(network, 0.1, np.random.default_rng(1)).gradient(
        contexts, targets, noise_samples
    )
    for index, derivative in enumerate(gradient):
        network.weights[index] += 0.01
        loss_plus = compute_loss()
        network.weights[index] -= 0.02
        assert (loss_plus - compute_loss()) / 0.02 == pytest.approx(
            derivative, abs=0.005
        )
        network.weights[index] += 0.01


def test_contexts_do_not_cross_document_boundaries():
    shortlist = np.sort(TokenBatch([b"a b c"]).distinct)
    standalone_contexts, batched_contexts = (
        TokenBatch(texts).examples(shortlist, 3)[0]
        for texts in ([b"a b"], [b"c c c", b"a b"])
    )
    assert standalone_contexts.tolist() == batched_contexts[4:].tolist()


def test_learns_word_order_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    cycle = "red green blue cyan pink grey".split()
    training_rows = [
        (doc_id, " ".join(cycle * 20) + " " + generate_text(rng, 20))
        for doc_id in range(900)
    ] + make_edge_case_rows(1000, 3000)
    model = fit_language_model(
        make_documents_df(spark, training_rows, "token", "count"), shortlist_tokens=20
    )
    rows = [
        (-1, " ".join(cycle * 5)),
        (-2, " ".join(cycle[::-1] * 5)),
        (-3, "never seen"),
        *make_edge_case_rows(1000),
    ]
    scored = score_texts(
        make_documents_df(spark, rows, "score", "row"), model, broadcast_tokens=50
    ).collect()
    score_unigram, _ = build_unigram_scorer(text for _, text in training_rows)
    expected = np.array(sorted(score_unigram(text) for _, text in rows))
    assert np.array(sorted(row[1:4] for row in scored)) == pytest.approx(expected)
    scores = {row.doc_id: row.score for row in scored}
    assert scores[-2] < score_unigram(rows[0][1])[2] < scores[-1] and all(
        -math.inf < row.score < 0 for row in scored
    )


def test_handles_empty_training_and_scoring_data(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert score_texts(make_documents_df(spark, []), model).isEmpty()
    row = score_texts(make_documents_df(spark, [(1, "a b")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_data
):
    texts = dict(read_sample_rows(sample_data("sf0.01"), "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    score_unigram, num_train_tokens = build_unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scored = language_model_scores(spark, sample_data("sf0.01")).collect()
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            num_train_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            score_unigram(texts[row.doc_id]), rel=1e-9
        )
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.9
