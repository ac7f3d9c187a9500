"""Tests comparing graph and similarity operators with brute-force reference implementations."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from hushgate.operators.graphs import connected_components, core_numbers
from hushgate.operators.similarity import find_single_edit_pairs, find_similar_sets
from hushgate.reports.network import censored_exchange_cores
from tests.support.comparing import query_rows, to_tuples
from tests.support.tables import make_df, write_tables

EDGE_SCHEMA = "node string, neighbour string"


def reference_core_numbers(edges):
    """Return (node, degree, core number) tuples, computed by repeatedly removing the minimum-degree node."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    degrees = {node: len(adjacent) for node, adjacent in neighbours.items()}
    core, result = 0, set()
    while neighbours:
        node = min(neighbours, key=lambda name: len(neighbours[name]))
        core = max(core, len(neighbours[node]))
        result.add((node, degrees[node], core))
        for dst in neighbours.pop(node):
            neighbours[dst].remove(node)
    return result


def test_connected_components_handle_long_chains_and_large_stars(spark):
    ordered, shuffled, star = (
        [f"{prefix}{i:04}" for i in range(300)] for prefix in "abc"
    )
    random.Random(1).shuffle(shuffled)
    edges = [
        *itertools.pairwise(ordered),
        *itertools.pairwise(shuffled),
        *((star[-1], leaf) for leaf in star[:-1]),
    ]
    components_df = connected_components(make_df(spark, EDGE_SCHEMA, edges + edges[:5]))
    assert sorted(to_tuples(components_df)) == sorted(
        (node, f"{node[0]}0000") for node in ordered + shuffled + star
    )


def test_core_numbers_match_reference(either_spark):
    rng = random.Random(1)
    edges = [
        *itertools.combinations("abcdef", 2),
        *itertools.pairwise("fghijk"),
        *(("hub", f"n{i}") for i in range(60)),
        *(tuple(f"n{i}" for i in rng.sample(range(40), 2)) for _ in range(70)),
    ]
    assert set(
        to_tuples(core_numbers(make_df(either_spark, EDGE_SCHEMA, edges)))
    ) == reference_core_numbers(edges)


def test_core_numbers_converge_on_long_chains(spark):
    ring, tail, left, right = (
        [f"{prefix}{i}" for i in range(2000)] for prefix in "abcd"
    )
    ladder = [*itertools.pairwise(left), *itertools.pairwise(right), *zip(left, right)]
    edges = [*itertools.pairwise([*ring, ring[0], *tail]), *ladder]
    assert set(
        to_tuples(core_numbers(make_df(spark, EDGE_SCHEMA, edges)))
    ) == reference_core_numbers(edges)


@pytest.mark.parametrize("scenario", ["sample", "awkward", "empty"])
def test_censored_exchange_cores_match_reference(
    spark, sample_data, awkward_data, tmp_path, scenario
):
    data = {
        "sample": sample_data("sf0.001"),
        "awkward": awkward_data,
        "empty": write_tables(tmp_path),
    }[scenario]
    edges_sql = """SELECT sender, receiver FROM judged
                   WHERE verdict = 'censored' AND receiver <> '' AND sender NOT IN ('', receiver)"""
    assert set(
        to_tuples(censored_exchange_cores(spark, data))
    ) == reference_core_numbers(query_rows(edges_sql, data))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(1)
    sets = {
        f"o{n:03}": {"everywhere", *rng.sample("abcdefghijkl", rng.randrange(9))}
        for n in range(120)
    }
    memberships_df = make_df(
        spark,
        "owner string, member string",
        [(owner, m) for owner in sets for m in sets[owner]],
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    ]
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in overlaps
        if overlap >= threshold * union
    ]
    assert sorted(to_tuples(find_similar_sets(memberships_df, threshold))) == expected


def test_single_edit_pairs_match_brute_force(spark):
    alphabet = "aя𐐨"
    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product(alphabet, repeat=size)
    ]
    targets = words[::5]

    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edited = {
            head + char + rest
            for head, tail in splits
            for char in ["", *alphabet]
            for rest in (tail, tail[1:])
        }
        return edited - {word}

    pairs_df = find_single_edit_pairs(
        make_df(spark, "word string", zip(words)),
        make_df(spark, "target string", zip(targets)),
    )
    assert sorted(to_tuples(pairs_df)) == sorted(
        (target, word)
        for target in targets
        for word in generate_edits(target) & set(words)
    )
