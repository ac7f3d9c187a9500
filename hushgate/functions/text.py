"""Whitespace handling, tokenization and case normalization for chat text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    translate,
    unhex,
    upper,
)

# Java regex character classes. WHITESPACE excludes non-breaking spaces.
WHITESPACE = r"\p{javaWhitespace}"
LETTER_OR_DIGIT = r"\p{javaLetterOrDigit}"
COMBINING_MARK = r"\p{Mn}"

# A run of word characters: letters, digits, their combining marks, and underscores.
TOKEN_PATTERN = rf"(?:{LETTER_OR_DIGIT}++{COMBINING_MARK}*+|_)++"


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text. Never returns null."""
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE}]")


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode's default rules. Plain `lower` would depend on each executor's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def fold_case(text: Column) -> Column:
    """Case-fold text for case-insensitive comparison, including letters with two lowercase forms."""
    # The intermediate step also stops Spark from simplifying upper(lower(x)) to upper(x), which is not equivalent.
    undotted = replace(lower_case(text), lit("\N{COMBINING DOT ABOVE}"))
    return upper(collate(undotted, "UNICODE")).cast("string")


def normalize_text(text: Column) -> Column:
    """Return the text's tokens, lowercased and joined by single spaces."""
    return lower_case(array_join(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), " "))


def tokens(text: Column) -> Column:
    """Tokenize text into maximal runs of word characters, lowercased and in order."""
    return array_remove(split(normalize_text(text), " "), "")


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)


def normalize_spelling(text: Column) -> Column:
    """Lowercase text, map leetspeak digits to letters, strip non-letters and collapse repeated letters."""
    letters = regexp_replace(
        translate(lower_case(text), "01345", "oieas"), r"\P{L}+", ""
    )
    return regexp_replace(letters, r"(.)(?=\1)", "")


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a fixed-size key in joins and state."""
    return unhex(sha2(text, 256))
