"""Set and string similarity joins that avoid comparing all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from hushgate.operators.joins import skew_aware_join
from hushgate.operators.running import with_running_aggregates
from hushgate.sources.workspace import materialize


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`.

    `memberships` must contain distinct (`owner`, `member`) rows. The result has `owner_a` < `owner_b`, the
    intersection size `shared`, and the `similarity`.

    Uses prefix filtering: with members sorted by ascending frequency, two similar sets must have overlapping prefixes.
    Only the prefixes are joined, so very frequent members do not generate candidate pairs. The method is exact; see
    Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    sizes = (
        memberships.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    sets = materialize(skew_aware_join(memberships, sizes, ["owner"], "inner"))
    small_sets, large_sets = (
        sets.select(col("owner").alias(side), "member") for side in ("small", "large")
    )
    candidate_members = skew_aware_join(
        _get_candidate_pairs(sets, threshold), small_sets, ["small"], "inner"
    )
    shared_members = skew_aware_join(
        candidate_members, large_sets, ["large", "member"], "left_semi"
    )
    overlaps = shared_members.groupBy("small", "large", "both_sizes").agg(
        F.count("*").alias("shared")
    )
    union_size = col("both_sizes") - col("shared")
    return overlaps.filter(
        _meets_threshold(col("shared"), threshold, union_size)
    ).select(
        least("small", "large").alias("owner_a"),
        greatest("small", "large").alias("owner_b"),
        "shared",
        (col("shared") / union_size).alias("similarity"),
    )


def _get_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a prefix member and both have enough remaining members to reach the threshold."""
    # The hash fraction breaks ties between equally frequent members, so a very large set can be bucketed by frequency.
    frequency = F.count("*") + pmod(xxhash64("member"), lit(2**20)) / 2**20
    with_frequency = skew_aware_join(
        sets, sets.groupBy("member").agg(frequency.alias("rarity")), ["member"], "inner"
    )
    ranked = with_running_aggregates(
        with_frequency, ["owner"], ["rarity", "member"], rarer=(F.sum, lit(1))
    )
    ranked = ranked.select(
        "member",
        "owner",
        "size",
        (col("size") - coalesce("rarer", lit(0))).alias("left"),
    )
    prefixes = materialize(
        ranked.filter(_meets_threshold(col("left"), threshold, col("size")))
    )

    min_overlap_ratio = threshold / (1 + threshold)
    large_prefixes = prefixes.toDF("member", "large", "large_size", "large_left")
    small_prefixes = prefixes.filter(
        _meets_threshold(col("left"), 2 * min_overlap_ratio, col("size"))
    )
    small_prefixes = small_prefixes.toDF("member", "small", "small_size", "small_left")
    combined_size = col("small_size") + col("large_size")
    is_smaller = (col("small_size") < col("large_size")) | (
        (col("small_size") == col("large_size")) & (col("small") < col("large"))
    )
    can_reach_threshold = _meets_threshold(
        least("small_left", "large_left"), min_overlap_ratio, combined_size
    )
    candidate_pairs = skew_aware_join(
        large_prefixes,
        small_prefixes,
        ["member"],
        "inner",
        is_smaller & can_reach_threshold,
    )
    return candidate_pairs.select(
        "small", "large", combined_size.alias("both_sizes")
    ).distinct()


def find_single_edit_pairs(words: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the (target, word) pairs with a Levenshtein distance of exactly 1.

    Each input must have one column of distinct, non-empty strings. Strings one edit apart become equal after deleting
    at most one character from each, so these deletion variants serve as the join key.
    """
    (word_col,), (target_col,) = words.columns, targets.columns

    def explode_deletions(df: DataFrame, column: str) -> DataFrame:
        variants = transform(
            sequence(lit(1), length(column) + 1),
            lambda pos: overlay(column, lit(""), pos, 1),
        )
        return df.select(column, explode(array_distinct(variants)).alias("_form"))

    lengths = targets.select(
        explode(sequence(length(target_col) - 1, length(target_col) + 1)).alias(
            "_length"
        )
    )
    candidate_words = words.join(
        lengths.distinct(), length(word_col) == col("_length"), "left_semi"
    )
    candidate_pairs = skew_aware_join(
        explode_deletions(candidate_words, word_col),
        explode_deletions(targets, target_col),
        ["_form"],
        "inner",
    )
    return (
        candidate_pairs.filter(levenshtein(word_col, target_col, 1) == 1)
        .select(target_col, word_col)
        .distinct()
    )
