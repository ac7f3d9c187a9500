"""Tests for license template matching against equivalent regular expressions. The copyright holders are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hushgate.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from hushgate.llm.licenses import TokenAutomaton, scan_licenses
from hushgate.llm.queries import license_labels
from hushgate.llm.words import ALPHANUMERIC, WordBatch
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    split_normalized_words,
    read_sample_rows,
)

BSD_LICENSE_TEXT = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * {}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS AND CONTRIBUTORS "AS IS"
"""
NO_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Widgets, Ltd. nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def join_template_parts(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def optional(parts):
    markup, pattern = join_template_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


# Strategies for template parts over single-letter words, each paired with its equivalent regular expression.
LETTERS = st.sampled_from([("a", "a"), ("B,", "b")])
VARIABLES = st.sampled_from(
    [("<<var;min=0;max=1>>", ".?"), ("<<var;name=x;max=3>>", ".{1,3}")]
)
TEMPLATE_PARTS = st.lists(
    st.recursive(
        LETTERS | VARIABLES,
        lambda children: st.lists(children, max_size=2).map(optional),
        max_leaves=3,
    )
)


@settings(deadline=None)
@given(
    TEMPLATE_PARTS,
    LETTERS,
    TEMPLATE_PARTS,
    st.lists(st.text("abc", max_size=8), max_size=3),
)
def test_automaton_matches_equivalent_regex(prefix_parts, letter, suffix_parts, texts):
    markup, pattern = join_template_parts(
        [*prefix_parts[:3], letter, *suffix_parts[:3]]
    )
    word_batch = WordBatch([" ".join(text).encode() for text in texts], ALPHANUMERIC)
    expected = []
    for text, offset in zip(texts, word_batch.offsets):
        spans = [
            (i, j)
            for i in range(len(text))
            for j in range(i, len(text) + 1)
            if re.fullmatch(pattern, text[i:j])
        ]
        expected += [
            (i + offset, j + offset)
            for i, j in spans
            if sum(start <= i and j <= end for start, end in spans) == 1
        ]
    assert list(zip(*TokenAutomaton(markup).matches(word_batch))) == expected


@pytest.mark.parametrize(
    "template",
    ["a <<beginOptional>> b", "a <<endOptional>>", "a <<bold>>", "<<var>>", "..."],
)
def test_rejects_invalid_markup(template):
    with pytest.raises(ValueError):
        TokenAutomaton(template)


def test_required_text_determines_label_and_edge_case_rows_do_not_match(spark):
    expected_labels = {
        BSD_LICENSE_TEXT.format(""): ["bsd-2-clause"],
        BSD_LICENSE_TEXT.format(NO_ENDORSEMENT_CLAUSE): ["bsd-3-clause"],
        BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"): [],
        "# Licensed under the Apache\n# License 2.0": ["apache-2.0"],
        "Copyright (c) Ann. All rights reserved. Under a CC BY-SA 4.0": [
            "all-rights-reserved",
            "cc-by-sa-4.0",
        ],
    }
    rows = [*enumerate(expected_labels), *make_edge_case_rows(100)]
    result = scan_licenses(
        make_documents_df(spark, rows, "matches", "_fields"), LICENSE_NOTICES
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [match.label for match in row.matches] == expected_labels.get(
            row.text, []
        )
        assert row.n_words == len(split_normalized_words(row.text))


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(make_documents_df(spark, []), LICENSE_NAMES).isEmpty()
    assert (
        scan_licenses(make_documents_df(spark, [(1, "MIT License")]), [])
        .first()
        .matches
        == []
    )


def test_job_matches_brute_force_license_name_search(spark, sample_data):
    texts = dict(read_sample_rows(sample_data("sf0.01"), "documents", "doc_id", "text"))
    phrases = [(label, split_normalized_words(name)) for label, name in LICENSE_NAMES]
    result = license_labels(spark, sample_data("sf0.01")).collect()
    assert len(result) == len(texts) and any("gpl-3.0" in row.labels for row in result)
    for row in result:
        words = split_normalized_words(texts[row.doc_id])
        labels_by_start = {
            start: label
            for label, phrase in phrases
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        labels = sorted(set(labels_by_start.values()))
        assert row[1:5] == (
            len(words),
            len(labels_by_start),
            min(labels_by_start, default=None),
            max(labels_by_start, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score < 1 if row.labels else row.score == 0
        )
