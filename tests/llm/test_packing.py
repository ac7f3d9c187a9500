"""Tests for tokenization and sequence packing, using an exact round trip and a linear-scan first-fit reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hushgate.llm.packing import first_fit, pack, tokenize_into_pieces
from hushgate.llm.queries import default_tokenizer_path, packed_pieces
from hushgate.llm.tokenizing import WordwiseTokenizer, read_tokenizer
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.comparing import to_multiset
from tests.support.tables import make_df

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint"
FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u2003",
        "\x1c",
        "'s",
        "'",
        ".",
        ",",
        "the",
        "7",
        "é",
        "😀",
    ]
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise():
    return WordwiseTokenizer(read_tokenizer(default_tokenizer_path()))


def reference_chunk_documents(rows, encode, capacity):
    for doc_id, text in rows:
        token_ids = [*encode(text), 1]
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start, len(piece), len(token_ids), np.array(
                piece, "<u4"
            ).tobytes()


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wordwise_tokenization_matches_full_text_tokenization(encode, wordwise, texts):
    batches = [[text.encode() for text in texts], [b"a <|endoftext|>"]]
    encoded = [
        token_ids.tolist() for batch in wordwise.encode(batches) for token_ids in batch
    ]
    assert encoded == list(map(encode, [*texts, "a <|endoftext|>"]))


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        first_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((first_bin, bin_loads[first_bin]))
        bin_loads[first_bin] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packs_every_token_of_edge_case_documents_exactly_once(spark, encode):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(80))) for doc_id in range(300)
    ] + make_edge_case_rows(1000, 5000)
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows, "ids", "length"),
        default_tokenizer_path(),
        end_id=1,
        capacity=64,
    )
    packed_rows = pack(
        pieces_df.selectExpr("*", "0 AS offset", "0 AS _group"),
        capacity=64,
        group_pieces=200,
    ).collect()
    assert Counter(tuple(piece[:5]) for piece in packed_rows) == Counter(
        reference_chunk_documents(rows, encode, 64)
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) == 64 and sum(lengths) > 0.97 * 64 * len(lengths)


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = make_df(
        spark, PIECE_SCHEMA, [(doc_id, 0, 1 + doc_id % 7) for doc_id in range(200)]
    )
    assert to_multiset(pack(pieces_df.coalesce(1), 10, 50)) == to_multiset(
        pack(pieces_df.repartition(5), 10, 50)
    )


def test_skewed_doc_id_is_distributed_across_groups(spark):
    pieces_df = make_df(
        spark,
        PIECE_SCHEMA,
        [(None if index % 3 == 0 else index, 0, 3) for index in range(600)],
    )
    packed_rows = pack(pieces_df, capacity=10, group_pieces=60).collect()
    assert sum(sequence_lengths(packed_rows)) == 1800
    assert max(Counter(piece.sequence_id % 10 for piece in packed_rows).values()) < 100


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack(
        tokenize_into_pieces(
            make_documents_df(spark, []), default_tokenizer_path(), end_id=1
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            make_df(spark, PIECE_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 10)]),
            capacity=10,
        )


def test_job_packs_sample_data_efficiently(spark, sample_data, encode):
    data_dir = sample_data("sf0.001")
    packed_rows = packed_pieces(spark, data_dir).collect()
    expected = reference_chunk_documents(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), encode, 2048
    )
    assert sorted(piece[:5] for piece in packed_rows) == sorted(
        (*rest, zlib.crc32(token_bytes), n_tokens)
        for *rest, n_tokens, token_bytes in expected
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) == 2048 and len(lengths) <= sum(lengths) / 2048 + 2
