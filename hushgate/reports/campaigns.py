"""Reports that detect coordinated activity: mass mailings, block evasion and linked accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    substring_index,
    xxhash64,
)

from hushgate.formats import BLOCK, MESSAGE
from hushgate.functions.evaluation import with_optimizer_barrier
from hushgate.functions.text import digest, normalize_text
from hushgate.logs import ChatLogs
from hushgate.operators.blocking import PAIR_COLUMNS, as_message_pairs
from hushgate.operators.graphs import connected_components, build_edges
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.similarity import find_similar_sets
from hushgate.operators.timeline import Timeline
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import materialize

MASS_MAILING_MIN_RECEIVERS = 10
MASS_MAILING_MIN_TOKENS = 3

# Shorter texts match by chance too often to be evidence that accounts are linked.
MIN_DISTINCTIVE_TEXT_LENGTH = 20

MIN_BLOCKERS = 3
MIN_BLOCKER_SIMILARITY = Fraction(1, 2)

_TEXT_JOIN_KEYS = ("receiver", "text")


def mass_mailings(spark: SparkSession, data: InputData) -> DataFrame:
    """Find texts sent to ten or more receivers, ignoring case and punctuation.

    A first pass counts hashes of the normalized texts, to avoid grouping the many one-off messages by full text.
    """
    logs = ChatLogs(spark, data)
    normalized_df = logs.texts().select(
        "seq",
        *PAIR_COLUMNS,
        "sent_at",
        with_optimizer_barrier(normalize_text(col("text"))).alias("wording")
    )
    has_min_tokens = substring_index(
        "wording", " ", MASS_MAILING_MIN_TOKENS - 1
    ) != col("wording")
    normalized_df = normalized_df.filter(has_min_tokens).withColumn(
        "hash", xxhash64("wording")
    )
    frequent_hashes_df = materialize(
        normalized_df.groupBy("hash")
        .count()
        .filter(col("count") >= MASS_MAILING_MIN_RECEIVERS)
    )
    marked_df = logs.block_history().mark(
        skew_aware_join(normalized_df, frequent_hashes_df, ["hash"], "left_semi")
    )
    mailings_df = marked_df.groupBy("wording").agg(
        count("*").alias("messages"),
        count_distinct("sender").alias("senders"),
        count_distinct("receiver").alias("receivers"),
        count_if("blocked").alias("dropped"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return mailings_df.filter(col("receivers") >= MASS_MAILING_MIN_RECEIVERS)


def _hash_long_messages(logs: ChatLogs) -> DataFrame:
    """Return the messages that meet the minimum text length, with the text replaced by its digest."""
    long_messages_df = logs.parsed(MESSAGE).filter(
        length("text") >= MIN_DISTINCTIVE_TEXT_LENGTH
    )
    return long_messages_df.select(
        "seq", *PAIR_COLUMNS, digest(col("text")).alias("text")
    )


def _get_original_messages(
    messages_df: DataFrame, block_events_df: DataFrame
) -> DataFrame:
    """Return the first seq at which each `author` sent each text to a receiver who has ever blocked them."""
    ever_blocked_df = block_events_df.filter("blocked").select(*PAIR_COLUMNS).distinct()
    blocked_user_messages_df = skew_aware_join(
        messages_df, ever_blocked_df, PAIR_COLUMNS, "left_semi"
    ).withColumnRenamed("sender", "author")
    return blocked_user_messages_df.groupBy(*_TEXT_JOIN_KEYS, "author").agg(
        F.min("seq").alias("original_seq")
    )


def _find_copied_messages(messages_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return the messages whose receiver and text match an original from a different author."""
    authors_df = originals_df.groupBy(*_TEXT_JOIN_KEYS).agg(
        F.min("author").alias("least"), F.max("author").alias("greatest")
    )
    has_other_author = (col("sender") != col("least")) | (
        col("sender") != col("greatest")
    )
    return skew_aware_join(
        messages_df, authors_df, _TEXT_JOIN_KEYS, "left_semi", has_other_author
    )


def _deduplicate_messages(messages_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Deduplicate messages between a receiver's consecutive changes, returning the minimum seq and `copies` count."""
    change_timeline = Timeline(changes_df.withColumn("phase", col("seq")), ["receiver"])
    duplicate_groups = change_timeline.join(messages_df).groupBy(
        *PAIR_COLUMNS, "text", "phase"
    )
    return duplicate_groups.agg(F.min("seq").alias("seq"), count("*").alias("copies"))


def block_evasion_suspects(spark: SparkSession, data: InputData) -> DataFrame:
    """Find accounts that delivered a copy of a blocked user's text to the receiver who blocks that user.

    Copies of a message have the same outcome until the receiver's next block event or original message, so they are
    deduplicated before the join with the originals.
    """
    logs = ChatLogs(spark, data)
    block_history = logs.block_history()
    block_events_df = as_message_pairs(logs.parsed(BLOCK))
    messages_df = _hash_long_messages(logs)
    originals_df = materialize(_get_original_messages(messages_df, block_events_df))
    copies_df = materialize(_find_copied_messages(messages_df, originals_df))
    originals_df = skew_aware_join(
        originals_df,
        copies_df.select(*_TEXT_JOIN_KEYS).distinct(),
        _TEXT_JOIN_KEYS,
        "left_semi",
    )
    changes_df = block_events_df.select("receiver", "seq").union(
        originals_df.select("receiver", "original_seq")
    )
    delivered_df = block_history.passing(_deduplicate_messages(copies_df, changes_df))

    is_later_copy = (col("sender") != col("author")) & (
        col("seq") > col("original_seq")
    )
    later_copies_df = skew_aware_join(
        delivered_df, originals_df, _TEXT_JOIN_KEYS, "inner", is_later_copy
    )
    author_as_sender_df = later_copies_df.withColumnRenamed(
        "sender", "suspect"
    ).withColumnRenamed("author", "sender")
    evasions_df = block_history.mark(author_as_sender_df).filter("blocked")
    return evasions_df.groupBy(col("sender").alias("blocked_user"), "suspect").agg(
        F.sum("copies").alias("messages"),
        count_distinct("receiver").alias("receivers"),
        F.min("seq").alias("first_seq"),
    )


def account_clusters(spark: SparkSession, data: InputData) -> DataFrame:
    """Cluster non-empty senders linked by identical texts, and count the users who block any cluster member.

    Each sender of a text is linked to that text's minimum sender, which connects them all with one edge per sender.
    """
    logs = ChatLogs(spark, data)
    text_senders_df = materialize(
        _hash_long_messages(logs)
        .filter(col("sender") != "")
        .select("text", "sender")
        .distinct()
    )
    texts_df = text_senders_df.groupBy("text").agg(
        F.min("sender").alias("least_sender"), count("*").alias("senders")
    )
    links_df = skew_aware_join(
        text_senders_df, texts_df.filter(col("senders") > 1), ["text"], "inner"
    )
    members_df = connected_components(
        build_edges(links_df, "sender", "least_sender")
    ).toDF("sender", "cluster_id")

    blocks_df = skew_aware_join(
        logs.block_list().withColumnRenamed("blocked_user", "sender"),
        members_df,
        ["sender"],
        "inner",
    )
    sizes_df = members_df.groupBy("cluster_id").agg(count("*").alias("members"))
    blocker_counts_df = blocks_df.groupBy("cluster_id").agg(
        count_distinct("blocker").alias("blockers")
    )
    clusters_df = sizes_df.join(blocker_counts_df, "cluster_id", "left").fillna(
        {"blockers": 0}
    )
    return skew_aware_join(members_df, clusters_df, ["cluster_id"], "inner")


def approx_similar_blocked_users(spark: SparkSession, data: InputData) -> DataFrame:
    """Find pairs of accounts that share at least half of their blockers, with no false negatives."""
    blocks_df = (
        ChatLogs(spark, data).block_list().filter(col("blocker") != col("blocked_user"))
    )
    blocker_sets_df = blocks_df.select(
        col("blocked_user").alias("owner"), col("blocker").alias("member")
    )
    similar_pairs_df = find_similar_sets(
        blocker_sets_df, MIN_BLOCKER_SIMILARITY, MIN_BLOCKERS
    )
    return similar_pairs_df.toDF("user_a", "user_b", "shared_blockers", "similarity")
