"""Text masking: known cases, plus random cases checked against a reference implementation. All text is synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, size

from hushgate import limits
from hushgate.functions.text import lower_case, tokens
from hushgate.operators.censoring import (
    with_masked_text,
    mask_with_row_entries,
    with_stable_mask,
    with_replacement_counts,
)
from hushgate.operators.timeline import ON_ARRIVAL
from tests.support import sequential
from tests.support.comparing import to_tuples
from tests.support.tables import make_df

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

# Each case is (word list entries, input text, expected masked text).
CASES = [
    (["spam"], "SPAM Spam spam", "**** **** ****"),
    (
        ["spam"],
        "spammer spam_x spam1 spam-x (spam)",
        "spammer spam_x spam1 ****-x (****)",
    ),
    (["spam"], "spam|spam\nspam", "****|****\n****"),
    (["spam"], "", ""),
    (["spam"], None, None),
    ([], "spam", "spam"),
    (None, "spam", "spam"),
    (["", " ", None], "a b", "a b"),
    (["спам"], "спам СПАМ Спам спамер", "**** СПАМ Спам спамер"),
    (["café"], "café CAFé CAFÉ", "**** **** CAFÉ"),
    (["la"], "la éla laé 𐐨la la𐐨", "** éla laé 𐐨la la𐐨"),
    (
        ["la"],
        f"la{COMBINING_ACUTE} e{COMBINING_ACUTE * 40}la 𐐨{COMBINING_ACUTE}la",
        f"la{COMBINING_ACUTE} e{COMBINING_ACUTE * 40}la 𐐨{COMBINING_ACUTE}la",
    ),
    (
        ["la"],
        f"{COMBINING_ACUTE}la _{COMBINING_ACUTE}la ❤️la",
        f"{COMBINING_ACUTE}** _{COMBINING_ACUTE}** ❤️**",
    ),
    (["c++"], "c++ c++x", "c++ ***x"),
    (["a.b"], "a.b axb", "*** axb"),
    (["a\\eb"], "a\\Eb", "****"),
    (["a😀b"], "a😀b", "****"),
    (["bad word", "bad"], "bad word", "*** word"),
    (["z a", "a b"], "z a b", "z ***"),
    (["b", "x * y"], "x b y", "*****"),
    (["a * c", "b"], "a b c", "a * c"),
    (["spam "], "spam x spam ", "*****x spam "),
    (["a a"], "a a a", "*** a"),
]

ALPHABET = f"aabAéÉя𐐨𐐀1_  *-\\$\n😀{COMBINING_ACUTE}"
CASED_ALPHABET = "iIıİsSſσςΣkK\N{KELVIN SIGN}ⓐⒶ   "


def mask_with_per_row_entries(spark, rows):
    df = spark.createDataFrame(rows, "words array<string>, text string")
    return [row["masked"] for row in mask_with_row_entries(df).collect()]


def generate_random_case(seed, alphabet):
    """Return random texts and entries. Most entries are substrings of the texts so that they can match."""
    rng = random.Random(seed)
    texts = sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(600)}
    )
    substrings = (
        text[rng.randrange(4) :][: rng.randrange(1, 5)]
        for text in rng.sample(texts, 80)
    )
    return texts, sorted({substring.lower() for substring in substrings} | {"* *"})


def make_input_dfs(spark, texts, entries):
    return make_df(spark, "text string", zip(texts)), make_df(
        spark, "entry string", zip(entries)
    )


def test_known_cases(spark):
    assert mask_with_per_row_entries(spark, [case[:2] for case in CASES]) == [
        case[2] for case in CASES
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.text(ALPHABET, max_size=3), max_size=5), st.text(ALPHABET)
        ),
        min_size=20,
    )
)
def test_per_row_masking_matches_reference_implementation(spark, rows):
    assert mask_with_per_row_entries(spark, rows) == [
        sequential.mask(text, entries) for entries, text in rows
    ]


@pytest.mark.parametrize(
    ("alphabet", "unicode_case"),
    [(ALPHABET, False), (ALPHABET, True), (CASED_ALPHABET, True)],
)
def test_prefiltering_entries_preserves_all_matches(
    either_spark, alphabet, unicode_case
):
    texts, entries = generate_random_case(1, alphabet)
    masked_df = with_masked_text(
        *make_input_dfs(either_spark, texts, entries), unicode_case=unicode_case
    )
    expected = {text: sequential.mask(text, entries, unicode_case) for text in texts}
    assert sum(before != after for before, after in expected.items()) > 100
    assert dict(to_tuples(masked_df)) == expected


def test_replacements_are_counted_per_entry_in_order(spark):
    texts, entries = generate_random_case(2, ALPHABET)
    expected = set()
    for original in texts:
        text = original
        for entry in filter(str.strip, entries):
            text, count = sequential.mask_entry(text, entry)
            if count:
                expected.add((original, entry, count))
    counts_df = with_replacement_counts(*make_input_dfs(spark, texts, entries)).select(
        "text", inline("turns")
    )
    assert set(to_tuples(counts_df.filter("replacements > 0"))) == expected


def test_stable_mask_iterates_to_fixed_point(spark):
    entries = [
        "z",
        *(
            f"{letter} {'*' * mask_length} {letter}"
            for letter, mask_length in zip("dcba", (1, 5, 9, 13))
        ),
    ]
    masked_df = with_stable_mask(
        *make_input_dfs(spark, ["a b c d z d c b a", "z", "", "clean"], entries)
    )
    assert to_tuples(masked_df) == [("*" * 17, 5), ("*", 1), ("", 0), ("clean", 0)]


def test_stable_mask_handles_very_long_text(spark):
    filler = "ok " * 700_000
    assert to_tuples(
        with_stable_mask(*make_input_dfs(spark, [f"{filler}a z a"], ["z", "a * a"]))
    ) == [(f"{filler}*****", 2)]


def test_banned_word_applies_from_its_seq_until_removed(either_spark):
    events = [(2, "spam", True), (4, "spam", False), (6, "spam", True)]
    words_df = make_df(either_spark, "seq bigint, entry string, active boolean", events)
    texts_df = make_df(
        either_spark, "seq bigint, text string", [(seq, "spam") for seq in range(1, 8)]
    )
    masked_rows = sorted(
        to_tuples(with_masked_text(texts_df, words_df, ON_ARRIVAL, into="text"))
    )
    assert [seq for seq, text in masked_rows if text == "****"] == [2, 3, 6, 7]


def test_long_texts_and_entries_are_masked_without_truncation(spark):
    long_entry = "x" * (limits.INLINE_ENTRY_BYTES.default + 1)
    filler = f"w_{COMBINING_ACUTE}" + f"a{COMBINING_ACUTE}_" * 50_000 + " ok" * 50_000
    masked_df = with_masked_text(
        *make_input_dfs(spark, [f"{filler} {long_entry} spam"], [long_entry, "spam"])
    )
    assert masked_df.first()["masked"] == f"{filler} {'*' * len(long_entry)} ****"
    assert masked_df.select(size(tokens(col("masked")))).first()[0] == 50_002


def test_lower_case_is_locale_independent(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        lowercased = (
            make_df(spark, "text string", [("IDIOT É",)])
            .select(lower_case(col("text")))
            .first()[0]
        )
    finally:
        locale.setDefault(original_locale)
    assert lowercased == "idiot é"
