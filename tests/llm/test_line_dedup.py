"""Tests for fuzzy line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import xxhash64

from hushgate.llm.frames import document_key
from hushgate.llm.line_dedup import (
    _compute_word_frequencies,
    _distinct_word_sets,
    _rebuild_texts,
    _split_postings_by_frequency,
    _prune_postings,
    remove_similar_lines,
)
from hushgate.llm.queries import deduplicated_lines
from hushgate.sources.workspace import materialize
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support.comparing import to_multiset, to_tuples
from tests.support.sessions import LARGE_SCALE_SETTINGS, create_session_with_settings

RESULT_COLUMNS = ("doc_id", "n_lines", "n_removed", "text")


def reference_line_dedup(ordered_rows, threshold=Fraction(4, 5)):
    seen_word_sets, results = [], {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            words = set(split_on_whitespace(line))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
                if words
            )
            if not any(
                overlap * threshold.denominator
                >= (total_size - overlap) * threshold.numerator
                for overlap, total_size in overlaps
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(lines) - len(kept_lines),
            None if text is None else "\n".join(kept_lines),
        )
    return Counter(results[row] for row in ordered_rows)


def test_removes_similar_lines_in_known_examples(spark):
    rows = [
        (2, "a b c d\n\na b c\ne d\tc  b a a\r\nA B C D E\n"),
        (1, "a b c d e\nx\nx"),
        (3, "a b c d e f\na b c d e f g"),
    ]
    assert sorted(
        to_tuples(
            remove_similar_lines(
                make_documents_df(spark, rows), frequency_bits=8
            ).select(*RESULT_COLUMNS)
        )
    ) == [
        (1, 3, 1, "a b c d e\nx"),
        (2, 6, 2, "\na b c\nA B C D E\n"),
        (3, 2, 2, ""),
    ]


@pytest.mark.parametrize(
    ("share", "hot_token_lines"), [(Fraction(4, 5), 2000), (Fraction(3, 5), 20)]
)
def test_removals_match_brute_force(spark, share, hot_token_lines):
    rng = random.Random(1)
    hot_line = generate_text(rng, 20, 50)
    lines = [generate_text(rng, int(300 ** rng.random()), 2000) for _ in range(150)]
    for _ in range(500):
        base_line = rng.choice([hot_line, rng.choice(lines), rng.choice(lines)])
        mutated_line = replace_random_words(
            rng, base_line, rng.randrange(2 + base_line.count(" ") // 8)
        )
        lines.append(mutated_line + rng.choice(["", " w1", " w2 w3"]))
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ] + make_edge_case_rows(1000, 20_000)
    session = create_session_with_settings(
        spark, LARGE_SCALE_SETTINGS if hot_token_lines < 100 else {}
    )
    documents_df = make_documents_df(
        session, rows, "document", "n_lines", "_lines", "_listed", "line_numbers"
    )
    deduplicated_df = remove_similar_lines(
        documents_df, float(share), frequency_bits=12, hot_token_lines=hot_token_lines
    )
    expected = reference_line_dedup(
        to_tuples(documents_df.orderBy(document_key()).select("doc_id", "text")), share
    )
    assert sum(row[2] for row in expected) > 150
    assert (
        to_multiset(
            deduplicated_df.where("_lines = 'mine' AND document = 'mine'").select(
                *RESULT_COLUMNS
            )
        )
        == expected
    )


def test_similarity_threshold_is_inclusive_at_every_line_length(spark):
    def make_line_pair(prefix, size, n_dropped):
        words = [f"{prefix}{size}-{position}" for position in range(size)]
        lines = [" ".join(words), " ".join(words[n_dropped:])]
        return "\n".join(lines if size % 2 else reversed(lines))

    sizes = range(2, 300)
    at_threshold = [(size, make_line_pair("on", size, size // 5)) for size in sizes]
    below_threshold = [
        (-size, make_line_pair("below", size, size // 5 + 1)) for size in sizes
    ]
    deduplicated_df = remove_similar_lines(
        make_documents_df(spark, at_threshold + below_threshold)
    )
    removed_counts = dict(to_tuples(deduplicated_df.select("doc_id", "n_removed")))
    assert removed_counts == {
        doc_id: int(doc_id > 0) for doc_id, _ in at_threshold + below_threshold
    }


def test_tokens_sort_by_frequency_and_identify_frequent_words(spark):
    counts = {f"word{count}": count for count in range(1, 12)}
    text = "\t".join(word for word, count in counts.items() for _ in range(count))
    frequencies = _compute_word_frequencies(
        make_documents_df(spark, [(1, text)]).withColumn("document", document_key()),
        bits=12,
    )
    token = frequencies.token(xxhash64("text"))
    ranked_df = (
        make_documents_df(spark, enumerate(counts))
        .orderBy(token)
        .select("text", frequencies.may_exceed(token, 7))
    )
    assert to_tuples(ranked_df) == [(word, count > 7) for word, count in counts.items()]


def test_frequency_table_is_not_inlined_in_query_plan(spark, capsys):
    texts_df = make_documents_df(spark, [(1, "a b")]).withColumn(
        "document", document_key()
    )
    _distinct_word_sets(
        texts_df, _compute_word_frequencies(texts_df, bits=16), Fraction(4, 5)
    ).explain()
    assert len(capsys.readouterr().out) < 200_000


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(
        make_documents_df(spark, []), frequency_bits=8
    ).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    expected = reference_line_dedup(
        sorted(read_sample_rows(sample_data("sf0.001"), "documents", "doc_id", "text"))
    )
    assert to_multiset(deduplicated_lines(spark, sample_data("sf0.001"))) == expected


def test_filtering_result_does_not_resplit_text_per_line(spark, capsys):
    kept_lines_df = spark.createDataFrame(
        [],
        "document struct<doc_id: bigint, text_hash: bigint>, line_numbers array<int>",
    )
    _rebuild_texts(make_documents_df(spark, [(1, "a")]), kept_lines_df).where(
        "text != '' OR n_removed = 0"
    ).explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_pruning_shuffles_postings_once_without_python_udfs(spark, capsys):
    session = create_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    )
    threshold = Fraction(4, 5)
    rng = random.Random(1)
    near_duplicates = [
        f"{line}\n{line} more" for line in (generate_text(rng, 30) for _ in range(150))
    ]
    texts_df = make_documents_df(session, enumerate(near_duplicates)).withColumn(
        "document", document_key()
    )
    frequencies = _compute_word_frequencies(texts_df, bits=4)
    pruned_df = _prune_postings(
        materialize(_distinct_word_sets(texts_df, frequencies, threshold)),
        frequencies,
        threshold,
        2000,
    )
    pruned_df.collect()
    pruned_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"ReusedExchange.*hashpartitioning\(token", plan
    ) and not re.search("Python|Pandas|Arrow", plan)


def test_rebuild_sort_does_not_rehash_texts_per_comparison(spark, capsys):
    session = create_session_with_settings(spark, LARGE_SCALE_SETTINGS)
    kept_lines_df = session.createDataFrame(
        [],
        "document struct<doc_id: bigint, text_hash: bigint>, line_numbers array<int>",
    )
    _rebuild_texts(make_documents_df(session, [(1, "a")]), kept_lines_df).explain()
    sorts = re.findall(r"- Sort \[.*", capsys.readouterr().out)
    assert sorts and not any("xxhash64" in sort for sort in sorts)


def test_only_postings_of_frequent_tokens_are_ranked(spark):
    rows = [(n_sets, origin) for n_sets in (2, 16, 17, 40) for origin in range(n_sets)]
    infrequent_df, frequent_df = _split_postings_by_frequency(
        spark.createDataFrame(rows, "token bigint, origin bigint")
    )
    assert to_multiset(infrequent_df.select("token")) == {(2,): 2, (16,): 16}
    assert to_multiset(frequent_df.select("token", "sets")) == {
        (17, 17): 17,
        (40, 40): 40,
    }
    assert to_multiset(frequent_df.where("turn = 0").select("token", "origin")) == {
        (17, 0): 1,
        (40, 0): 1,
    }


def test_only_ascii_whitespace_counts_as_blank(spark):
    text = "\n".join(
        [
            "",
            " ",
            "\t",
            "\v",
            "\f",
            "\r",
            " \t\v\f\r ",
            "\u00a0",
            "\u2003",
            "\x1f",
            "\x00",
            "\t x",
        ]
    )
    deduplicated_df = remove_similar_lines(
        make_documents_df(spark, [(1, text), (2, text)], "_key"), frequency_bits=8
    )
    assert sorted(
        to_tuples(deduplicated_df.where("_key = 'mine'").select(*RESULT_COLUMNS))
    ) == [
        (1, 12, 0, text),
        (2, 12, 5, "\n \n\t\n\v\n\f\n\r\n \t\v\f\r "),
    ]
