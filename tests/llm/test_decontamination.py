"""Tests for benchmark decontamination against a brute-force reference. The items and documents are synthetic."""

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hushgate.llm.decontamination import decontaminate
from hushgate.llm.fm_index import FMIndex, build_suffix_array
from hushgate.llm.queries import benchmark_overlap
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    split_normalized_words,
    generate_text,
    read_sample_rows,
)
from tests.support.comparing import to_tuples
from tests.support.tables import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def build_reference_matcher(items):
    """Return a function that maps a text to its per-word hit mask and the matched benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))

    def find_matches(text):
        words = split_normalized_words(text)
        matched_ids = set()
        hit_mask = [False] * len(words)
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids
        return hit_mask, sorted(map(str, matched_ids - {None}))

    return find_matches


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(sequence, phrase):
    with_sentinel = [*sequence, 0]
    assert build_suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )
    index = FMIndex(np.array(sequence, np.int64))
    symbols = np.array([symbol if symbol in sequence else -1 for symbol in phrase])
    (range_start,), (count,) = index.search(
        symbols, np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(sequence))
        if sequence[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(range_start, range_start + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "block_bytes": 500}])
def test_hits_spans_and_items_match_brute_force(spark, sizes):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.randrange(10, 40))) for item_id in range(12)
    ]
    items += [
        (12, "w2, W3!"),
        (13, None),
        (14, "..."),
        (None, generate_text(rng, 10)),
        (15, items[0][1]),
        items[1],
    ]
    rows = make_edge_case_rows(1000)
    for doc_id in range(80):
        excerpts = [
            " ".join(split_normalized_words(text)[rng.randrange(4) :])
            for _, text in rng.sample(items, rng.randrange(4))
        ]
        rows.append(
            (
                doc_id,
                rng.choice([" ", ".\n"])
                .join([generate_text(rng, 20), *excerpts])
                .upper(),
            )
        )
    documents_df = make_documents_df(
        spark, rows, "spans", "item_ids", "N_WORDS", "_fields"
    )
    result = decontaminate(
        documents_df, make_df(spark, BENCHMARK_SCHEMA, items), **sizes
    ).collect()

    find_matches = build_reference_matcher(items)
    assert len(result) == len(rows) and sum(row.n_hit > 0 for row in result) > 40
    for row in result:
        hit_mask, matched_ids = find_matches(row.text)
        runs = [
            list(run)
            for is_hit, run in itertools.groupby(
                range(len(hit_mask)), hit_mask.__getitem__
            )
            if is_hit
        ]
        assert (row.n_words, row.n_hit, row.item_ids, row["_fields"]) == (
            len(hit_mask),
            sum(hit_mask),
            matched_ids,
            "mine",
        )
        assert row.spans == [(run[0], run[-1] + 1) for run in runs]
        assert len(split_normalized_words(row.clean_text)) == len(hit_mask) - sum(
            hit_mask
        ) + len(runs)
        assert not any(find_matches(row.clean_text)[0]) and (
            runs or row.clean_text == row.text
        )


def test_preserves_unmatched_text_and_does_not_match_across_documents(spark):
    rows = [
        (1, "Ça: ONE, two! Voilà one one two two."),
        (2, "one"),
        (3, "two"),
        (4, "one two"),
        (5, "one two"),
    ]
    single_shard_df = make_documents_df(spark, rows).orderBy("doc_id").coalesce(1)
    cleaned_df = decontaminate(
        single_shard_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "one two")])
    )
    assert [row.clean_text for row in cleaned_df.collect()] == [
        "Ça: […]! Voilà one […] two.",
        "one",
        "two",
        "[…]",
        "[…]",
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert decontaminate(
        make_documents_df(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
    assert (
        decontaminate(
            make_documents_df(spark, [(1, "a")]), make_df(spark, BENCHMARK_SCHEMA, [])
        )
        .first()
        .n_hit
        == 0
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = sample_data("sf0.01")
    find_matches = build_reference_matcher(
        read_sample_rows(data_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        hit_mask, matched_ids = find_matches(text)
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(hit_mask),
                sum(hit_mask),
                len(matched_ids),
                digest,
                any(hit_mask),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(
        to_tuples(benchmark_overlap(spark, data_dir).drop("spans"))
    ) == sorted(expected)
