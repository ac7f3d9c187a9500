"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hushgate.llm.chosen_path import (
    ChosenPathConfig,
    _link_bucket,
    compute_minhash_sketches,
)
from hushgate.llm.near_duplicates import deduplicate_by_cluster, cluster_near_duplicates
from hushgate.llm.queries import near_duplicate_classes
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support.comparing import to_multiset


def reference_near_duplicates(rows):
    """Return a multiset of (document ID, cluster ID, link count) rows and the number of clusters."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (_, text) in enumerate(rows):
        words = split_on_whitespace(lower_ascii(text))
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    clusters = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for left, shingles in enumerate(shingle_sets):
        for right, overlap in Counter(
            right for shingle in shingles for right in inverted_index[shingle]
        ).items():
            if right != left and 5 * overlap >= 4 * (
                len(shingles) + len(shingle_sets[right]) - overlap
            ):
                link_counts[left] += 1
                for member in (merged := clusters[left] | clusters[right]):
                    clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    expected = Counter(
        (doc_id, cluster_ids[index], link_counts[index])
        for index, (doc_id, _) in enumerate(rows)
    )
    return expected, len(set(map(frozenset, clusters)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    hot_text = generate_text(rng, 250)
    shared_prefix = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    unique_words = [f"n{index}" for index in range(104)]
    texts = [
        *(replace_random_words(rng, hot_text, rng.randrange(6)) for _ in range(90)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randrange(10, 200))}"
            for _ in range(70)
        ),
        *edit_chain,
        *(" ".join(unique_words[:n_words]) for n_words in (104, 84, 83)),
        *(generate_text(rng, 60) for _ in range(40)),
        *("two words", "TWO\twords", "two", hot_text.upper()),
    ]
    return [
        *enumerate(rng.sample(texts, len(texts))),
        (None, hot_text),
        *make_edge_case_rows(1000),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "search": ChosenPathConfig(brute_force_sets=4, sets_per_task=40),
            "tile_elements": 5000,
        },
    ],
)
def test_clusters_and_links_match_brute_force(spark, rows, options):
    documents_df = make_documents_df(
        spark, rows, "document", "_document", "class_id", "digest"
    )
    clusters_df, (expected, cluster_count) = cluster_near_duplicates(
        documents_df, **options
    ), reference_near_duplicates(rows)
    assert to_multiset(clusters_df.select("doc_id", "class_id", "n_links")) == expected
    deduplicated_df = deduplicate_by_cluster(documents_df, clusters_df)
    assert (
        deduplicated_df.columns == documents_df.columns
        and deduplicated_df.count() == cluster_count
    )


def test_single_run_meets_recall_target_at_threshold():
    """Check recall within a large bucket in which all sets share half of their elements."""
    rng = np.random.default_rng(1)
    config = ChosenPathConfig(brute_force_sets=2)
    n_pairs = 300
    bucket_elements = rng.integers(2**62, size=90)
    sets = []
    for _ in range(n_pairs):
        pair_elements = np.append(bucket_elements, rng.integers(2**62, size=70))
        sets += [
            np.append(pair_elements, rng.integers(2**62, size=20)) for _ in range(2)
        ]
    sketches = [
        row.tobytes()
        for row in compute_minhash_sketches(
            np.concatenate(sets), np.arange(len(sets)) * 180
        )
    ]
    links = set(_link_bucket(1, range(len(sets)), sketches, config))
    assert links <= {(2 * pair + 1, 2 * pair) for pair in range(n_pairs)}
    assert len(links) / n_pairs >= config.recall_per_run
    assert 1 - (1 - config.recall_per_run) ** config.runs >= config.recall


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    expected, _ = reference_near_duplicates(
        read_sample_rows(sample_data("sf0.01"), "documents", "doc_id", "text")
    )
    assert to_multiset(near_duplicate_classes(spark, sample_data("sf0.01"))) == expected
