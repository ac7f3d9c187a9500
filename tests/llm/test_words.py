"""Tests for vectorized word splitting and hashing against a regex reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hushgate.llm.words import ALPHANUMERIC, NON_SPACE, WordBatch
from tests.llm.support import lower_ascii, split_normalized_words, split_on_whitespace

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "B",
        "abcdefgh",
        "É",
        "😀",
        "7",
        " ",
        "\n",
        "\x0b",
        "\x00",
        "\x1f",
        "\u00a0",
        "_",
        ".",
    ]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=5)


def is_one_to_one(hashes, values) -> bool:
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_words_and_ngrams_match_regex_reference(texts, whitespace_delimited):
    expected = [
        (
            split_on_whitespace(lower_ascii(text))
            if whitespace_delimited
            else split_normalized_words(text)
        )
        for text in texts
    ]
    all_words = [word for words in expected for word in words]
    batch = WordBatch(
        [text.encode() for text in texts],
        NON_SPACE if whitespace_delimited else ALPHANUMERIC,
    )
    word_ids, vocabulary = batch.numbered()
    assert batch.counts.tolist() == list(map(len, expected))
    assert [
        word.decode() for word in vocabulary.take(word_ids).to_pylist()
    ] == all_words
    assert is_one_to_one(batch.hashes, all_words)
    ngrams = [
        tuple(words[start : start + 3])
        for words in expected
        for start in range(max(len(words) - 2, bool(words)))
    ]
    assert is_one_to_one(batch.window_hashes(3)[batch.windows(3)[1]], ngrams)
