"""Graph reports on users, with blocks and messages as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode

from hushgate.logs import ChatLogs
from hushgate.operators.blocking import PAIR_COLUMNS
from hushgate.operators.graphs import (
    connected_components,
    core_numbers,
    build_edges,
    page_rank,
)
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.verdicts import CENSORED, CLEAN, has_verdict
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import materialize

REPUTATION_ITERATIONS = 20
REPUTATION_DAMPING = 0.85


def _edges_between_nonempty_users(
    df: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    return build_edges(
        df.filter((col(src_column) != "") & (col(dst_column) != "")),
        src_column,
        dst_column,
    )


def conflict_groups(spark: SparkSession, data: InputData) -> DataFrame:
    """Return each user's connected component in the current block graph, with its member and block counts."""
    edges_df = materialize(
        _edges_between_nonempty_users(
            ChatLogs(spark, data).block_list(), "blocker", "blocked_user"
        )
    )
    users_df = connected_components(edges_df)
    by_component = users_df.join(
        edges_df.groupBy("node").count(), "node", "left"
    ).groupBy("component")
    sizes_df = by_component.agg(
        count("*").alias("members"), F.sum("count").alias("blocks")
    )
    return skew_aware_join(users_df, sizes_df, ["component"], "inner").toDF(
        "user_name", "group_id", "members", "blocks"
    )


def user_reputation(spark: SparkSession, data: InputData) -> DataFrame:
    """Score users with PageRank, where a clean message endorses its receiver unless the sender blocks them."""
    logs = ChatLogs(spark, data)
    pairs_df = materialize(
        logs.judged()
        .groupBy(*PAIR_COLUMNS)
        .agg(bool_or(has_verdict(CLEAN)).alias("any_clean"))
    )
    users_df = pairs_df.select(explode(array(*PAIR_COLUMNS)).alias("node")).distinct()
    block_edges_df = build_edges(logs.block_list(), "blocker", "blocked_user")
    clean_edges_df = build_edges(pairs_df.filter("any_clean"), "sender", "receiver")
    endorsements_df = clean_edges_df.join(
        block_edges_df, block_edges_df.columns, "left_anti"
    )
    return page_rank(
        users_df, endorsements_df, REPUTATION_ITERATIONS, REPUTATION_DAMPING
    ).toDF("user_name", "score")


def censored_exchange_cores(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute each user's k-core number in the censored message graph. A lone sender with many receivers scores 1."""
    censored_df = ChatLogs(spark, data).judged().filter(has_verdict(CENSORED))
    cores_df = core_numbers(
        _edges_between_nonempty_users(censored_df, "sender", "receiver")
    )
    return cores_df.select("node", "degree", col("core").cast("int")).toDF(
        "user_name", "neighbours", "core"
    )
