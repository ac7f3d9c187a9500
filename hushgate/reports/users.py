"""User-level reports on abusive senders, affected receivers and block relationships."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
)

from hushgate.formats import BLOCK, MESSAGE
from hushgate.logs import ChatLogs
from hushgate.operators.blocking import PAIR_COLUMNS, as_message_pairs
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.rules import get_open_rule_intervals, spans
from hushgate.operators.running import top_n_per_key, with_running_aggregates
from hushgate.operators.verdicts import BLOCKED, CENSORED, verdict_counts
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import materialize

MAX_EVIDENCE_MESSAGES = 3


def _count_by_user_pair(logs: ChatLogs) -> DataFrame:
    """Count messages and verdicts per sender-receiver pair.

    Pre-aggregating by pair spreads a hot user across tasks and turns distinct counts into plain counts.
    """
    pair_counts = (
        logs.judged().groupBy(*PAIR_COLUMNS).agg(*verdict_counts(BLOCKED, CENSORED))
    )
    return pair_counts.withColumn("flagged", col(BLOCKED) + col(CENSORED))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _exclude_self_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.filter(col("blocker") != col("blocked_user"))


def sender_scorecard(spark: SparkSession, data: InputData) -> DataFrame:
    """Return one row per sender with message counts, flagged share and the number of users currently blocking them."""
    logs = ChatLogs(spark, data)
    pair_counts = _count_by_user_pair(logs)
    sender_stats = pair_counts.groupBy("sender").agg(
        *_sum_columns("messages"),
        F.count("*").alias("receivers"),
        *_sum_columns(BLOCKED, CENSORED),
        (F.sum("flagged") / F.sum("messages")).alias("flagged_share"),
    )
    blocker_counts = (
        as_message_pairs(_exclude_self_blocks(logs.block_list()))
        .groupBy("sender")
        .agg(F.count("*").alias("blocked_by"))
    )
    return sender_stats.join(blocker_counts, "sender", "left").fillna({"blocked_by": 0})


def receiver_exposure(spark: SparkSession, data: InputData) -> DataFrame:
    """Return one row per receiver of flagged messages, with their most-flagged sender and the current block status."""
    logs = ChatLogs(spark, data)
    pair_counts = _count_by_user_pair(logs)
    receiver_stats = pair_counts.groupBy("receiver").agg(
        *_sum_columns("messages", BLOCKED, CENSORED),
        count_if(col("flagged") > 0).alias("flagged_senders"),
        min_by("sender", struct(-col("flagged"), "sender")).alias("worst_sender"),
    )
    blocks = (
        logs.block_list()
        .select(*BLOCK.keys, lit(True))
        .toDF("receiver", "worst_sender", "worst_is_blocked")
    )
    exposed_receivers = receiver_stats.filter(col("flagged_senders") > 0)
    return skew_aware_join(
        exposed_receivers, blocks, ["receiver", "worst_sender"]
    ).fillna({"worst_is_blocked": False})


def top_blocked_users(
    spark: SparkSession, data: InputData, count: int = 100
) -> DataFrame:
    """Rank the top users by current blocker count, and include their all-time blocker count."""
    events_by_pair = _exclude_self_blocks(ChatLogs(spark, data).parsed(BLOCK)).groupBy(
        *BLOCK.keys
    )
    block_states = events_by_pair.agg(
        max_by("blocked", "seq").alias("now"), bool_or("blocked").alias("ever")
    )
    blocker_counts = block_states.groupBy("blocked_user").agg(
        count_if("now").alias("blockers"), count_if("ever").alias("ever_blockers")
    )
    sort_order = (desc("blockers"), "blocked_user")
    top_users = (
        blocker_counts.filter(col("blockers") > 0).orderBy(*sort_order).limit(count)
    )
    return top_users.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def mutual_blocks(spark: SparkSession, data: InputData) -> DataFrame:
    """Return user pairs that currently block each other, with the first blocker and the seq when it became mutual."""
    active_blocks = get_open_rule_intervals(
        _exclude_self_blocks(ChatLogs(spark, data).parsed(BLOCK)), BLOCK
    )
    user_pairs = active_blocks.groupBy(
        least(*BLOCK.keys).alias("user_a"), greatest(*BLOCK.keys).alias("user_b")
    ).agg(
        min_by("blocker", "since_seq").alias("first_blocker"),
        F.max("since_seq").alias("mutual_since_seq"),
        F.count("*").alias("directions"),
    )
    return user_pairs.filter(col("directions") == 2).drop("directions")


def _get_evidence_candidates(logs: ChatLogs, blocks: DataFrame) -> DataFrame:
    """Return the last three delivered messages between a pair's consecutive block events. Only these can be evidence."""
    messages = skew_aware_join(
        logs.parsed(MESSAGE),
        blocks.select(*PAIR_COLUMNS).distinct(),
        PAIR_COLUMNS,
        "left_semi",
    )
    delivered = logs.block_history().mark(messages).filter(~col("blocked"))
    recent = top_n_per_key(
        delivered,
        [*PAIR_COLUMNS, "rule_seq"],
        [desc("seq")],
        MAX_EVIDENCE_MESSAGES,
        "place",
    )
    return recent.select(*PAIR_COLUMNS, "seq", "text")


def block_evidence(spark: SparkSession, data: InputData) -> DataFrame:
    """For each new block, return the last three messages the blocker had received from the blocked user.

    Messages are numbered within each pair, and each block is joined to the three message numbers that precede it.
    """
    logs = ChatLogs(spark, data)
    block_intervals = as_message_pairs(spans(logs.parsed(BLOCK), BLOCK))
    blocks = materialize(
        block_intervals.select(*PAIR_COLUMNS, col("from_seq").alias("seq"))
    )
    events = materialize(
        _get_evidence_candidates(logs, blocks).unionByName(
            blocks, allowMissingColumns=True
        )
    )

    is_message = col("text").isNotNull()
    numbered = with_running_aggregates(
        events, PAIR_COLUMNS, ["seq"], number=(F.sum, is_message.cast("int"))
    ).fillna({"number": 0})
    messages = numbered.filter(is_message).select(
        *PAIR_COLUMNS, "number", col("seq").alias("message_seq"), "text"
    )
    recency = explode(sequence(lit(1), lit(MAX_EVIDENCE_MESSAGES))).alias("recency")
    lookups = numbered.filter(~is_message).select(
        col("seq").alias("block_seq"), *PAIR_COLUMNS, "number", recency
    )

    evidence = lookups.withColumn("number", col("number") - col("recency")).join(
        messages, [*PAIR_COLUMNS, "number"]
    )
    renamed = evidence.withColumnsRenamed(dict(zip(PAIR_COLUMNS, BLOCK.keys)))
    return renamed.select("block_seq", *BLOCK.keys, "recency", "message_seq", "text")
