"""Mask a text column using a static word list, a word changelog, or a per-row word list."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    sort_array,
)

from hushgate.functions.evaluation import with_optimizer_barrier
from hushgate.functions.masking import mask, mask_until_stable, replacement_counts
from hushgate.functions.text import is_blank
from hushgate.operators.candidates import CANDIDATES_COLUMN, WordIndex
from hushgate.operators.timeline import AsOf


def with_masked_text(
    df: DataFrame,
    words: DataFrame,
    asof: AsOf | None = None,
    *,
    text: str = "text",
    into: str = "masked",
    unicode_case: bool = False,
) -> DataFrame:
    """Add the masked text as the column `into`. `words` is a static word list or, with `asof`, a word changelog."""
    return mask_with_index(
        df, WordIndex(words, asof, unicode_case), text=text, into=into
    )


def mask_with_index(
    df: DataFrame, index: WordIndex, *, text: str = "text", into: str = "masked"
) -> DataFrame:
    """Mask text like `with_masked_text`, using a prebuilt index that can be reused across DataFrames."""
    return (
        index.with_candidates(df, text)
        .withColumn(into, _mask_candidates(text, index.unicode_case))
        .drop(CANDIDATES_COLUMN)
    )


@cache
def _mask_candidates(text: str, unicode_case: bool) -> Column:
    return with_optimizer_barrier(mask(col(text), col(CANDIDATES_COLUMN), unicode_case))


def mask_with_row_entries(
    df: DataFrame,
    *,
    text: str = "text",
    words: str = "words",
    into: str = "masked",
    unicode_case: bool = False,
) -> DataFrame:
    """Mask each row using the array of entries in its own `words` column, which may be unsorted or null."""
    valid_entries = F.filter(
        coalesce(col(words), array()), lambda entry: ~is_blank(entry)
    )
    return df.withColumn(
        into,
        with_optimizer_barrier(
            mask(col(text), sort_array(array_distinct(valid_entries)), unicode_case)
        ),
    )


def with_stable_mask(df: DataFrame, word_list: DataFrame) -> DataFrame:
    """Mask `text` in place until it reaches a fixed point, and add the number of `passes` that changed it."""
    mask_result = with_optimizer_barrier(
        mask_until_stable(col("text"), col(CANDIDATES_COLUMN))
    )
    masked_df = (
        WordIndex(word_list)
        .with_candidates(df)
        .select(*df.columns, mask_result.alias("_stable"))
    )
    return masked_df.withColumns(
        {"text": col("_stable.text"), "passes": col("_stable.passes")}
    ).drop("_stable")


def with_replacement_counts(
    df: DataFrame, words: DataFrame, asof: AsOf | None = None
) -> DataFrame:
    """Add `turns`: an array of each candidate `entry` and its number of `replacements` when applied in order."""
    counts = replacement_counts(col("text"), col(CANDIDATES_COLUMN))
    entry_counts = arrays_zip(CANDIDATES_COLUMN, counts).cast(
        "array<struct<entry: string, replacements: bigint>>"
    )
    return (
        WordIndex(words, asof)
        .with_candidates(df)
        .select(*df.columns, with_optimizer_barrier(entry_counts).alias("turns"))
    )
