"""Tests for toxicity scoring. All insults, quotations and misspellings are synthetic."""

import random
import zlib
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hushgate.llm.lexicon_trie import LexiconTrie
from hushgate.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from hushgate.llm.toxicity import SEED_TERMS, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.tables import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
TERMS = st.lists(st.text("ab😀", min_size=1, max_size=7), unique=True)


@cache
def distance(one, other):
    if not (one and other):
        return len(one + other)
    costs = [distance(one[1:], other) + 1, distance(one, other[1:]) + 1]
    costs.append(distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(distance(one[2:], other[2:]) + 1)
    return min(costs)


@settings(deadline=None, max_examples=300)
@given(TERMS, st.lists(st.text("ab😀c", max_size=8)), st.integers(0, 3))
def test_trie_matches_exactly_the_terms_within_edit_distance(terms, words, max_edits):
    pairs = [
        (word_index, term_index, distance(word, term))
        for word_index, word in enumerate(words)
        for term_index, term in enumerate(terms)
    ]
    assert list(zip(*LexiconTrie(terms).matches(words, max_edits))) == [
        pair for pair in pairs if pair[2] <= max_edits
    ]


def test_seed_terms_distinguish_abuse_from_quotation_without_labels(spark):
    abusive = [
        "You IDIOT!",
        "what a worthles idoit you are",
        'He is a moron, that 12" fool',
    ]
    harmless = [
        'She wrote "idiot" on the board.',
        "Il a lu « quel moron » hier.",
        "The word idiot is Greek.",
        "A scam",
    ]
    rows = [*enumerate(abusive + harmless), *make_edge_case_rows(100)]
    documents_df = make_documents_df(spark, rows, "score", "hits", "label", "held")
    model = fit_toxicity_model(
        documents_df, make_df(spark, LABEL_SCHEMA, [(None, 1), (0, None)])
    )
    scored_rows = score_toxicity(documents_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert {row.text for row in scored_rows if row.score >= TOXICITY_THRESHOLD} == set(
        abusive
    )
    hits = next(row.hits for row in scored_rows if row.text == abusive[1])
    assert hits == [(2, "worthless", 1, 1.5), (3, "idiot", 1, 1.5)]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_learns_new_terms_and_harmless_near_matches_from_labels(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{generate_text(rng, 40)} {'closer' if doc_id % 4 else 'GRÜNZLER'}")
        for doc_id in range(400)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1010)]
    )
    model = fit_toxicity_model(
        make_documents_df(spark, rows + make_edge_case_rows(1000, 100)), labels_df
    )
    test_df = make_documents_df(
        spark, enumerate(["ein grünzler", "ein grünzzler", "come closer", ""])
    )
    exact_score, misspelled_score, harmless_score, empty_score = (
        row.score for row in sorted(score_toxicity(test_df, model).collect())
    )
    assert (
        exact_score >= TOXICITY_THRESHOLD
        and misspelled_score > harmless_score == empty_score
    )


def test_lexicon_includes_every_predictive_word(spark):
    toxic_words = [f"rant{index}" for index in range(4100)]
    texts = [" ".join([*toxic_words, suffix]) for suffix in "abc"] + [
        "ein grünzler",
        "so grünzler",
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(len(texts))]
    )
    model = fit_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df)
    assert set(model.lexicon.terms) == {*SEED_TERMS, *toxic_words, "grünzler"}


def test_duplicate_labelled_texts_count_once(spark):
    texts = ["grünzler with a teapot"] * 50 + ["ein grünzler"]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(len(texts))] * 2
    )
    model = fit_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df)
    assert set(model.lexicon.terms) == {*SEED_TERMS, "grünzler"}


def test_matches_elongated_and_obfuscated_spellings(spark):
    expected = {
        "so stuuupid": [(1, "stupid", 1)],
        "wurthles": [(0, "worthless", 2)],
        "scuum": [(0, "scum", 1)],
        "an ID!OT, a moron!": [(1, "idiot", 1), (4, "moron", 0)],
        "worthless-y": [(0, "worthless", 0)],
        "id! !ot": [],
        "a scam, a stipend, a melon": [],
        "mor'n": [],
    }
    documents_df = make_documents_df(spark, enumerate(expected))
    model = fit_toxicity_model(
        documents_df, make_df(spark, LABEL_SCHEMA, [(len(expected) - 1, 0)])
    )
    assert {
        row.text: [hit[:3] for hit in row.hits]
        for row in score_toxicity(documents_df, model).collect()
    } == expected


def test_job_predicts_held_out_labels(spark, sample_data):
    labels = dict(read_sample_rows(sample_data("sf0.1"), "labels", "doc_id", "toxic"))
    scored_rows = toxicity_scores(spark, sample_data("sf0.1")).collect()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.01
