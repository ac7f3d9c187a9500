"""Assign a moderation verdict to each message: blocked, censored or clean.

Text is masked before the block list join. This runs the expensive step on evenly sized input splits rather than
after a shuffle by user pair, and reports that only need verdicts shuffle no text. When the block list is large,
messages whose user pair is not on it bypass the join.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from hushgate.concurrency import run_concurrently
from hushgate.operators.blocking import (
    BlockHistory,
    split_by_possible_block,
    with_blocked,
)
from hushgate.operators.candidates import WordIndex
from hushgate.operators.censoring import mask_with_index
from hushgate.operators.joins import is_broadcastable
from hushgate.operators.timeline import ON_ARRIVAL, AsOf

BLOCKED, CENSORED, CLEAN = VERDICTS = ("blocked", "censored", "clean")


def judge(
    messages: DataFrame,
    block_events: DataFrame,
    word_events: DataFrame,
    asof: AsOf = ON_ARRIVAL,
    unicode_case: bool = False,
) -> DataFrame:
    """Add `verdict` and `text_after` (null if blocked) using the rules active when each message arrived."""
    word_index, block_history = run_concurrently(
        messages.sparkSession,
        lambda: WordIndex(word_events, asof, unicode_case),
        lambda: BlockHistory(block_events, asof),
    )
    return _moderate_splits(
        *split_by_possible_block(messages, block_events, block_history.pair_count),
        word_index,
        block_history.mark
    )


def judge_by_lists(
    messages: DataFrame,
    block_list: DataFrame,
    word_list: DataFrame,
    unicode_case: bool = False,
) -> DataFrame:
    """Add `verdict` and `text_after` using a static block list and word list."""
    splits = (
        (messages, None)
        if is_broadcastable(block_list)
        else split_by_possible_block(messages, block_list, block_list.count())
    )
    return _moderate_splits(
        *splits,
        WordIndex(word_list, None, unicode_case),
        partial(with_blocked, block_list=block_list)
    )


def _moderate_splits(
    possibly_blocked: DataFrame,
    not_blocked: DataFrame | None,
    word_index: WordIndex,
    mark_blocked: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    moderated = assign_verdicts(
        mask_with_index(possibly_blocked, word_index), mark_blocked
    )
    if not_blocked is None:
        return moderated
    return moderated.union(
        assign_verdicts(
            mask_with_index(not_blocked, word_index),
            lambda df: df.withColumn("blocked", lit(False)),
        )
    )


def assign_verdicts(
    masked: DataFrame, mark_blocked: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Derive `verdict` and `text_after` from the `masked` column. `mark_blocked` must add the `blocked` column."""
    marked = mark_blocked(masked.withColumn("_changed", col("masked") != col("text")))
    verdict = (
        when(col("blocked"), BLOCKED).when(col("_changed"), CENSORED).otherwise(CLEAN)
    )
    text_after = when(~col("blocked"), col("masked"))
    return marked.select(
        *masked.drop("masked").columns,
        verdict.alias("verdict"),
        text_after.alias("text_after")
    )


def get_delivered_messages(moderated: DataFrame) -> DataFrame:
    """Return the messages that were not blocked, with `text` replaced by the moderated text."""
    delivered = moderated.filter(~has_verdict(BLOCKED))
    return delivered.withColumn("text", col("text_after")).drop("verdict", "text_after")


def has_verdict(verdict: str) -> Column:
    """Return a predicate for messages with the given verdict."""
    return col("verdict") == verdict


def is_flagged() -> Column:
    """Return a predicate for messages that were blocked or censored."""
    return ~has_verdict(CLEAN)


def verdict_counts(*verdicts: str) -> list[Column]:
    """Return aggregate expressions for the total `messages` count and one count per given verdict, named after it."""
    return [
        count("*").alias("messages"),
        *(count_if(has_verdict(name)).alias(name) for name in verdicts),
    ]
