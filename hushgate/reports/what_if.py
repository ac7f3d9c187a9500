"""What-if reports on messages whose outcome changes under alternative rules. Both outcomes are computed in one pass."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, unix_micros

from hushgate.formats import BLOCK, WORD, RuleFormat
from hushgate.logs import ChatLogs
from hushgate.operators.blocking import BlockHistory, with_blocked
from hushgate.operators.censoring import with_masked_text
from hushgate.operators.ingest import with_entry
from hushgate.operators.outbox import get_valid_rows
from hushgate.operators.rules import latest_events
from hushgate.operators.timeline import AsOf
from hushgate.operators.verdicts import assign_verdicts, judge
from hushgate.sources.datasets import InputData, read_table

Transform = Callable[[DataFrame], DataFrame]


def _find_outcome_differences(
    logs: ChatLogs, label_column: str, mask_text: Transform, mark_blocked: Transform
) -> DataFrame:
    """Return messages whose outcome differs under the given masking and blocking transforms.

    The columns are seq, the label column, both verdicts and both texts, with the actual outcome first in each pair.
    Both masking steps run before either join can shuffle a hot pair into one partition.
    """
    alternative = mask_text(logs.texts()).withColumnRenamed("masked", "other_masked")
    actual = judge(
        alternative, logs.parsed(BLOCK), logs.parsed(WORD)
    ).withColumnsRenamed(
        {"verdict": "real_verdict", "text_after": "real_text", "other_masked": "masked"}
    )
    differences = assign_verdicts(actual, mark_blocked).filter(
        ~col("real_text").eqNullSafe(col("text_after"))
    )
    return differences.select(
        "seq", label_column, "real_verdict", "verdict", "real_text", "text_after"
    )


def rejudge_changes(spark: SparkSession, data: InputData) -> DataFrame:
    """Return historical messages whose outcome would differ under the current block and word lists."""
    logs = ChatLogs(spark, data)
    return _find_outcome_differences(
        logs,
        "message_id",
        lambda messages: with_masked_text(messages, logs.word_list()),
        lambda messages: with_blocked(messages, logs.block_list()),
    ).toDF("seq", "message_id", "verdict_then", "verdict_now", "text_then", "text_now")


def late_verdict_changes(spark: SparkSession, data: InputData) -> DataFrame:
    """Return messages whose outcome would differ if records were processed by event time instead of arrival order."""
    logs = ChatLogs(spark, data)
    event_time = unix_micros("sent_at").alias("sent")
    as_of_event_time = AsOf(at="sent")

    def get_rules_by_event_time(rule_format: RuleFormat) -> DataFrame:
        grouped = logs.parsed(rule_format).groupBy(*rule_format.keys, event_time)
        return grouped.agg(
            F.max("seq").alias("seq"),
            max_by(rule_format.flag, "seq").alias(rule_format.flag),
        )

    return _find_outcome_differences(
        logs,
        "message_id",
        lambda messages: with_masked_text(
            messages.select("*", event_time),
            get_rules_by_event_time(WORD),
            as_of_event_time,
        ),
        BlockHistory(get_rules_by_event_time(BLOCK), as_of_event_time).mark,
    ).toDF("seq", "message_id", "verdict", "timely_verdict", "text", "timely_text")


def partition_state_misses(spark: SparkSession, data: InputData) -> DataFrame:
    """Return messages whose outcome would differ if each topic partition kept its own block and word lists."""
    logs = ChatLogs(spark, data)
    per_partition = AsOf(scope=["topic_partition"])
    return _find_outcome_differences(
        logs,
        "topic_partition",
        lambda messages: with_masked_text(messages, logs.parsed(WORD), per_partition),
        BlockHistory(logs.parsed(BLOCK), per_partition).mark,
    ).toDF("seq", "topic_partition", "verdict", "local_verdict", "text", "local_text")


def proposed_words_impact(spark: SparkSession, data: InputData) -> DataFrame:
    """Return messages that would be masked differently after applying the pending changes in the word outbox."""
    logs = ChatLogs(spark, data)
    changes = latest_events(
        with_entry(get_valid_rows(read_table(spark, data, WORD.outbox), WORD)), WORD
    )
    current_words = logs.word_list().select("entry")
    proposed_words = current_words.join(changes, "entry", "left_anti").unionByName(
        changes.filter("active").select("entry")
    )
    masked = with_masked_text(
        with_masked_text(logs.texts(), current_words, into="text_current"),
        proposed_words,
        into="text_proposed",
    )
    differences = masked.filter(col("text_current") != col("text_proposed"))
    return differences.select("seq", "message_id", "text_current", "text_proposed")
