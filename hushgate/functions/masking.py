"""Masking of banned entries with asterisks.

Entries are applied sequentially in UTF-8 byte order, each to the output of the previous one. Order matters: masking
"bad" prevents "bad word" from matching, and "x * y" matches "x b y" once "b" is masked. A match requires a word
boundary at both ends. Boundaries are defined explicitly because the semantics of `\\b` changed in Java 19.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    encode,
    exists,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    repeat,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from hushgate.functions.text import LETTER_OR_DIGIT, COMBINING_MARK

MASK = "*"

# Matches after a word character. Java lookbehinds count UTF-16 code units and need a bounded length: the short
# quantifiers allow for surrogate pairs, and the long lookbehind to the base letter runs only after a combining mark.
_AFTER_WORD_PATTERN = (
    rf"(?<=[{LETTER_OR_DIGIT}_]{{1,2}})"
    rf"|(?<=[{LETTER_OR_DIGIT}{COMBINING_MARK}]{COMBINING_MARK}{{1,3}})(?<={LETTER_OR_DIGIT}{COMBINING_MARK}{{1,1000000000}})"
)


def _leading_boundary(entry: Column) -> Column:
    return (
        when(entry.rlike(rf"\A[{LETTER_OR_DIGIT}_]"), f"(?!{_AFTER_WORD_PATTERN})")
        .when(entry.rlike(rf"\A{COMBINING_MARK}"), "(?<=_)")
        .otherwise(f"(?={_AFTER_WORD_PATTERN})")
    )


def _trailing_boundary(entry: Column) -> Column:
    return (
        when(
            entry.rlike(rf"{LETTER_OR_DIGIT}{COMBINING_MARK}*\z"),
            f"(?![{LETTER_OR_DIGIT}{COMBINING_MARK}_])",
        )
        .when(entry.endswith("_"), f"(?![{LETTER_OR_DIGIT}_])")
        .otherwise(f"(?=[{LETTER_OR_DIGIT}_])")
    )


def entry_pattern(entry: Column, unicode_case: bool = False) -> Column:
    """Build the regular expression that matches whole-word occurrences of an entry.

    Matching is case-insensitive for ASCII letters only, unless `unicode_case` is set.
    """
    escaped_entry = regexp_replace(entry, r"\p{Punct}", r"\\$0")
    # The leading boundary is expensive, so check it last, with a lookbehind from the end of the match.
    leading_check = concat(
        lit("(?<="), _leading_boundary(entry), escaped_entry, lit(")")
    )
    return concat(
        lit("(?iu)" if unicode_case else "(?i)"),
        escaped_entry,
        _trailing_boundary(entry),
        leading_check,
    )


def _mask_entry(text: Column, entry: Column, unicode_case: bool = False) -> Column:
    utf16_length = shiftright(octet_length(encode(entry, "UTF-16LE")), 1)
    return regexp_replace(
        text, entry_pattern(entry, unicode_case), repeat(lit(MASK), utf16_length)
    )


def mask(text: Column, entries: Column, unicode_case: bool = False) -> Column:
    """Mask the text in a single pass over `entries`, a sorted array of distinct non-blank strings."""
    return aggregate(
        entries, text, lambda acc, entry: _mask_entry(acc, entry, unicode_case)
    )


def replacement_counts(text: Column, entries: Column) -> Column:
    """Apply the sorted `entries` sequentially and return an array of replacement counts in the same order."""

    def mask_and_count(state: Column, entry: Column) -> Column:
        match_count = regexp_count(state["text"], entry_pattern(entry)).cast("bigint")
        return struct(
            _mask_entry(state["text"], entry).alias("text"),
            concat(state["counts"], array(match_count)).alias("counts"),
        )

    initial_state = struct(
        text.alias("text"), array().cast("array<bigint>").alias("counts")
    )
    return aggregate(
        entries, initial_state, mask_and_count, lambda state: state["counts"]
    )


def mask_until_stable(text: Column, entries: Column) -> Column:
    """Apply `mask` to a fixed point. Return a struct of the final `text` and the number of `passes` that changed it.

    Masking never creates a word boundary, so only entries containing an asterisk can match after the first pass.
    `F.aggregate` cannot exit early, so passes run in batches of 1, 2, 4, ..., and a batch runs only if the text is
    still changing. Each change adds an asterisk, so the maximum string length keeps the number of changes within the
    total number of passes.
    """

    def make_state(current_text: Column, passes: Column) -> Column:
        return struct(current_text.alias("text"), passes.alias("passes"))

    def run_pass(state: Column, pass_index: Column) -> Column:
        masked = array(mask(state["text"], entries))
        next_state = transform(
            masked,
            lambda new_text: make_state(
                new_text, state["passes"] + (new_text != state["text"]).cast("int")
            ),
        )
        return when(state["passes"] == pass_index, next_state[0]).otherwise(state)

    def run_batch(state: Column, start_index: Column) -> Column:
        batch_result = aggregate(
            sequence(start_index, 2 * start_index), state, run_pass
        )
        return when(state["passes"] == start_index, batch_result).otherwise(state)

    may_repeat = exists(entries, lambda entry: entry.contains(MASK))
    batch_starts = when(
        may_repeat, lit([2**power - 1 for power in range(31)])
    ).otherwise(lit([0]))
    return aggregate(batch_starts, make_state(text, lit(0)), run_batch)
