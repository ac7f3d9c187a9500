"""Block recommendations using collaborative filtering over users' block lists.

Users are clustered into cohorts by the MinHash of their full block lists, so two users share a cohort with
probability equal to the Jaccard similarity of their lists. Each member's blocks count as votes in the cohort. Vote
aggregation is linear in the size of the block list, even if a user blocks everyone. See Das et al., "Google News
Personalization: Scalable Online Collaborative Filtering" (2007).

Cohort rankings are scanned with the threshold algorithm, which stops once no unseen account can enter a user's top
results. See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003).
"""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    ifnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from hushgate import limits
from hushgate.logs import ChatLogs
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.running import top_n_per_key, with_row_number
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import IterationTable, materialize

NUM_SUGGESTIONS = 5
NUM_HASHES = 32

# Added to the cohort size when normalizing votes, to down-weight very small cohorts.
COHORT_SMOOTHING = 3

# Every user also belongs to a global cohort, whose votes measure overall account popularity.
_GLOBAL_COHORT = 0
POPULARITY_WEIGHT = 2.0

# Factor by which the scan depth grows on each iteration.
_DEPTH_GROWTH_FACTOR = 8

# Salted slices are hash-partitioned, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 8


def suggest_blocks(
    block_list: DataFrame, count: int = NUM_SUGGESTIONS, num_hashes: int = NUM_HASHES
) -> DataFrame:
    """Return each blocker's top `count` accounts that others block and they do not, ranked by 1-based `place`.

    Candidates are the top-ranked accounts in each of the user's cohorts, scored across all of those cohorts. The scan
    depth grows until no other account can rank higher. Increasing `num_hashes` improves the user similarity estimate.
    """
    blocks_df = materialize(
        block_list.select("blocker", col("blocked_user").alias("account"))
    )
    memberships_df = materialize(_assign_cohorts(blocks_df, num_hashes))
    support_df = materialize(_compute_cohort_support(blocks_df, memberships_df))
    excluded_df = blocks_df.union(blocks_df.select("blocker", "blocker"))

    resolved_dfs, depth = [], count
    while not (resolved_dfs and memberships_df.isEmpty()):
        depth *= _DEPTH_GROWTH_FACTOR
        top_df = materialize(
            _top_candidates_at_depth(
                depth, excluded_df, memberships_df, support_df, count
            )
        )
        unresolved_df = _find_unresolved_blockers(
            top_df.filter(col("place") == count), depth, memberships_df, support_df
        )
        memberships_df = materialize(
            memberships_df.join(unresolved_df, "blocker", "left_semi")
        )
        resolved_dfs.append(top_df.join(memberships_df, "blocker", "left_anti"))
    return reduce(DataFrame.union, resolved_dfs).select(
        "blocker", "place", col("account").alias("suggested_user")
    )


def _assign_cohorts(blocks_df: DataFrame, num_hashes: int) -> DataFrame:
    """Return each blocker's cohorts, with the `share` of hashes mapping to each and the blocker's `blocks` count."""
    hashed_df = blocks_df.withColumn("account", xxhash64("account"))
    signature = array(
        *(
            min_by("account", xxhash64("account", lit(seed)))
            for seed in range(num_hashes)
        )
    )
    signatures_df = hashed_df.groupBy("blocker").agg(
        F.count("*").alias("blocks"), signature.alias("least")
    )
    exploded_df = signatures_df.select(
        "blocker", "blocks", explode("least").alias("cohort")
    )
    memberships_df = exploded_df.groupBy(*exploded_df.columns).agg(
        (F.count("*") / num_hashes).alias("share")
    )
    return memberships_df.union(
        signatures_df.select(
            "blocker", "blocks", lit(_GLOBAL_COHORT), lit(POPULARITY_WEIGHT)
        )
    )


def _compute_cohort_support(
    blocks_df: DataFrame, memberships_df: DataFrame
) -> DataFrame:
    """Compute the `support` and 1-based `rank`, per cohort, of every account that a member blocks."""
    # Each member's vote is split across their blocks, so a user who blocks everyone adds little to any one account.
    grouped_votes = skew_aware_join(
        blocks_df, memberships_df, ["blocker"], "inner"
    ).groupBy("cohort", "account")
    vote_totals_df = grouped_votes.agg(
        F.sum(col("share") / col("blocks")).alias("votes")
    )
    with_size_df = skew_aware_join(
        vote_totals_df,
        memberships_df.groupBy("cohort").agg(F.sum("share").alias("size")),
        ["cohort"],
        "inner",
    )
    support = F.round(col("votes") / (col("size") + COHORT_SMOOTHING), 12).alias(
        "support"
    )
    support_df = with_size_df.select("cohort", "account", support)
    numbered_df = with_row_number(
        support_df, "row", "cohort", desc("support"), "account"
    )
    with_first_row_df = skew_aware_join(
        numbered_df,
        numbered_df.groupBy("cohort").agg(F.min("row").alias("first_row")),
        ["cohort"],
        "inner",
    )
    return with_first_row_df.select(
        "cohort",
        "account",
        "support",
        (col("row") - col("first_row") + 1).alias("rank"),
    )


def _candidate_score() -> Column:
    return F.round(F.sum(col("share") * col("support")), 12)


def _generate_candidates(
    depth: int, memberships_df: DataFrame, support_df: DataFrame
) -> tuple[DataFrame, int]:
    """Pair each `blocker` with the top `depth` accounts of each of their cohorts. Also return the partition count.

    The join output is far larger than its inputs, so Spark cannot size the partitions itself. Large cohorts, such as
    the global one, are salted: their members are split into slices and the ranking is replicated to every slice.
    """
    spark = memberships_df.sparkSession
    top_accounts_df = support_df.filter(col("rank") <= depth)
    rows_per_task = limits.ROWS_PER_SLICE.of(spark)
    member_counts_df = memberships_df.groupBy("cohort").agg(
        F.count("*").alias("members")
    )
    output_rows = col("members") * col("count")
    cohort_stats = IterationTable(
        member_counts_df.join(top_accounts_df.groupBy("cohort").count(), "cohort"),
        load=zeroifnull(F.sum(output_rows)),
    )
    num_partitions = max(
        math.ceil(cohort_stats.totals["load"] / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )

    required_slices = least(
        "members", ceil(output_rows * _SLICES_PER_TASK / rows_per_task)
    ).alias("slices")
    large_cohorts_df = broadcast(
        cohort_stats.rows.select("cohort", required_slices).filter("slices > 1")
    )
    num_slices = ifnull("slices", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(large_cohorts_df, "cohort", "left")
            .withColumn("slice", salt)
            .repartition(num_partitions, "cohort", "slice")
        )

    salted_members_df = salt_and_repartition(
        memberships_df, pmod(xxhash64("blocker"), num_slices)
    )
    replicated_accounts_df = salt_and_repartition(
        top_accounts_df, explode(sequence(lit(0), num_slices - 1))
    )
    return (
        salted_members_df.join(
            replicated_accounts_df.hint("merge"), ["cohort", "slice"]
        ).select("blocker", "account"),
        num_partitions,
    )


def _top_candidates_at_depth(
    depth: int,
    excluded_df: DataFrame,
    memberships_df: DataFrame,
    support_df: DataFrame,
    count: int,
) -> DataFrame:
    """Return each blocker's top `count` eligible accounts among the top `depth` of any of their cohorts."""
    candidates_df, num_partitions = _generate_candidates(
        depth, memberships_df, support_df
    )
    candidates_df, excluded_df = (
        df.repartition(num_partitions, "blocker", "account")
        for df in (candidates_df, excluded_df)
    )
    eligible_df = candidates_df.distinct().join(
        excluded_df.hint("merge"), excluded_df.columns, "left_anti"
    )
    votes_df = skew_aware_join(
        skew_aware_join(eligible_df, memberships_df, ["blocker"], "inner"),
        support_df,
        ["cohort", "account"],
        "inner",
    )
    scores_df = votes_df.groupBy("blocker", "account").agg(
        _candidate_score().alias("score")
    )
    return top_n_per_key(
        scores_df, ["blocker"], [desc("score"), "account"], count, "place"
    )


def _find_unresolved_blockers(
    last_ranked_df: DataFrame,
    depth: int,
    memberships_df: DataFrame,
    support_df: DataFrame,
) -> DataFrame:
    """Return blockers whose last rank could be filled or displaced by an account beyond `depth` in all their cohorts.

    In each cohort, an unseen account's support is bounded by that of the account at rank `depth + 1`. If the supports
    are equal, the unseen account cannot sort before it.
    """
    next_ranked_df = skew_aware_join(
        memberships_df, support_df.filter(col("rank") == depth + 1), ["cohort"], "inner"
    )
    upper_bounds_df = next_ranked_df.groupBy("blocker").agg(
        _candidate_score().alias("bound"), F.max("account").alias("earliest")
    )
    is_unresolved = (
        "score IS NULL OR score < bound OR (score = bound AND account > earliest)"
    )
    return (
        upper_bounds_df.join(last_ranked_df, "blocker", "left")
        .filter(is_unresolved)
        .select("blocker")
    )


def recommend_blocks(
    spark: SparkSession, data: InputData, cut: int | None = None
) -> DataFrame:
    """Recommend up to five accounts for each blocker, based on the block list as of the cutoff."""
    logs = ChatLogs(spark, data)
    return suggest_blocks(replace(logs, up_to_seq=logs.cut(cut)).block_list())
