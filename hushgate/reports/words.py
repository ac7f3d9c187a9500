"""Reports on word list matches and on words that evade masking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    rlike,
    spark_partition_id,
    when,
)

from hushgate.formats import MESSAGE
from hushgate.functions.evaluation import with_optimizer_barrier
from hushgate.functions.masking import entry_pattern
from hushgate.functions.text import (
    TOKEN_PATTERN,
    normalize_spelling,
    split_on_whitespace,
    tokens,
)
from hushgate.logs import ChatLogs
from hushgate.operators.censoring import with_masked_text, with_replacement_counts
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.similarity import find_single_edit_pairs
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import materialize

MIN_SKELETON_LENGTH = 4
MIN_NEAR_MISS_LENGTH = 5

# At this sketch size, the error is below 0.03% of all occurrences. A 0.15% threshold therefore includes every
# token with a share of at least 0.2% and excludes every token below 0.1%.
MAX_TRACKED_TOKENS = 10_000
FREQUENT_TOKEN_MIN_SHARE = 0.0015
_MAX_FREQUENT_TOKENS = 1000
_SKETCH_MERGE_GROUPS = 256


def mask_hits(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the entries masked in each censored message, with their replacement counts."""
    return (
        ChatLogs(spark, data)
        .mask_hits()
        .select("seq", "message_id", "entry", "replacements")
    )


def word_effectiveness(spark: SparkSession, data: InputData) -> DataFrame:
    """Count each current entry's matches in all historical messages, and how often another entry preempts it."""
    logs = ChatLogs(spark, data)
    is_replaced = col("replacements") > 0
    is_preempted = ~is_replaced & rlike("text", entry_pattern(col("entry")))
    replacement_counts = with_replacement_counts(logs.texts(), logs.word_list()).select(
        "sender", "text", inline("turns")
    )
    entry_stats = replacement_counts.groupBy("entry").agg(
        count_if(is_replaced).alias("messages"),
        F.sum("replacements").alias("replacements"),
        count_distinct(when(is_replaced, col("sender"))).alias("senders"),
        count_if(is_preempted).alias("preempted"),
    )
    return logs.word_list().select("entry").join(entry_stats, "entry", "left").fillna(0)


def disguised_words(spark: SparkSession, data: InputData) -> DataFrame:
    """Find obfuscated spellings, such as "S.p.4.aam", that evade masking but normalize to a banned word."""
    logs = ChatLogs(spark, data)
    masked = with_masked_text(logs.texts(), logs.word_list())
    spellings = masked.select(
        explode(array_distinct(split_on_whitespace(col("masked")))).alias("spelling")
    )
    # Aggregate first so that each distinct spelling is normalized only once.
    spelling_counts = spellings.groupBy("spelling").agg(count("*").alias("messages"))
    alphabetic_entries = logs.word_list().filter(col("entry").rlike(r"\A\p{L}+\z"))
    normalized_entries = alphabetic_entries.select(
        "entry", normalize_spelling(col("entry")).alias("skeleton")
    )
    matches = skew_aware_join(
        spelling_counts.withColumn(
            "skeleton", with_optimizer_barrier(normalize_spelling(col("spelling")))
        ),
        normalized_entries.filter(length("skeleton") >= MIN_SKELETON_LENGTH),
        ["skeleton"],
        "inner",
    )
    return matches.select("entry", "spelling", "messages")


def near_miss_words(spark: SparkSession, data: InputData) -> DataFrame:
    """Find unlisted words that are one edit away from a banned word, with their message and sender counts.

    The first pass shuffles only the distinct tokens, and the second only the occurrences of the few that matched.
    """
    logs = ChatLogs(spark, data)
    occurrences = logs.texts().select(
        "sender", explode(array_distinct(tokens(col("text")))).alias("token")
    )
    entries = logs.word_list().select("entry")
    targets = entries.filter(
        col("entry").rlike(rf"\A{TOKEN_PATTERN}\z")
        & (length("entry") >= MIN_NEAR_MISS_LENGTH)
    )
    near_misses = find_single_edit_pairs(
        occurrences.select("token").distinct(), targets
    )
    near_misses = materialize(
        near_misses.join(entries.toDF("token"), "token", "left_anti")
    )
    return (
        skew_aware_join(occurrences, near_misses, ["token"], "inner")
        .groupBy("entry", "token")
        .agg(count("*").alias("messages"), count_distinct("sender").alias("senders"))
    )


def approx_frequent_tokens(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate the most frequent tokens in blocked messages.

    Each task keeps one fixed-size frequent-items sketch, and the sketches are merged in two stages.
    """
    logs = ChatLogs(spark, data)
    blocked_messages = logs.block_history().mark(logs.parsed(MESSAGE)).filter("blocked")
    occurrences = blocked_messages.select(explode(tokens(col("text"))).alias("token"))
    partial_sketches = occurrences.groupBy(
        spark_partition_id() % _SKETCH_MERGE_GROUPS
    ).agg(
        call_function(
            "approx_top_k_accumulate", col("token"), lit(MAX_TRACKED_TOKENS)
        ).alias("sketch"),
        count("*").alias("total"),
    )
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_TOKENS)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(_MAX_FREQUENT_TOKENS)
    )
    token_counts = merged_sketch.select(
        "total", inline(estimates).alias("token", "occurrences")
    )
    return token_counts.filter(
        col("occurrences") >= FREQUENT_TOKEN_MIN_SHARE * col("total")
    ).drop("total")
