"""Batch moderation jobs for stored logs: the full pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from hushgate.concurrency import run_concurrently
from hushgate.formats import MESSAGE, MESSAGE_COLUMNS, WORD
from hushgate.logs import ChatLogs
from hushgate.operators.blocking import drop_blocked_messages
from hushgate.operators.censoring import with_masked_text, with_stable_mask
from hushgate.operators.ingest import parse_records
from hushgate.operators.outbox import to_filtered_records
from hushgate.operators.timeline import ON_ARRIVAL
from hushgate.operators.verdicts import get_delivered_messages, judge_by_lists
from hushgate.sources.datasets import InputData, OutputFolder


def _write_filtered_messages(
    logs: ChatLogs, verdicts_df: DataFrame, output: str | None
) -> DataFrame:
    folder = OutputFolder(logs.spark, output)
    filtered_df, _ = run_concurrently(
        logs.spark,
        lambda: folder.write(
            "filtered", to_filtered_records(get_delivered_messages(verdicts_df))
        ),
        lambda: folder.write("rejects", logs.rejects()),
    )
    return filtered_df


def write_filtered(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    unicode_case: bool = False,
) -> DataFrame:
    """Moderate each message using the rules active when it arrived, and return the filtered records.

    Delivered messages are written to the `filtered` table as serialized lines with their original keys, and
    malformed records to `rejects`. A rerun overwrites both tables.
    """
    logs = ChatLogs(spark, data)
    return _write_filtered_messages(logs, logs.judged(unicode_case), output)


def moderate_history(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    unicode_case: bool = False,
) -> DataFrame:
    """Backfill moderation with `write_filtered`, and return the delivered messages parsed into columns."""
    return parse_records(
        write_filtered(spark, data, output, unicode_case), MESSAGE
    ).select(*MESSAGE_COLUMNS)


def moderate(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    unicode_case: bool = False,
) -> DataFrame:
    """Moderate all messages against the current lists, regardless of age. Writes `filtered` and `rejects`."""
    logs = ChatLogs(spark, data)
    verdicts_df = judge_by_lists(
        logs.texts(), logs.block_list(), logs.word_list(), unicode_case
    )
    return parse_records(
        _write_filtered_messages(logs, verdicts_df, output), MESSAGE
    ).select(*MESSAGE_COLUMNS)


def filter_blocked(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the messages whose sender is not currently blocked by the receiver."""
    logs = ChatLogs(spark, data)
    return drop_blocked_messages(logs.parsed(MESSAGE), logs.block_list()).select(
        *MESSAGE_COLUMNS
    )


def mark_blocked_asof(spark: SparkSession, data: InputData) -> DataFrame:
    """Flag whether each message was blocked as of its arrival, with the seq of the matching block event."""
    logs = ChatLogs(spark, data)
    marked_df = logs.block_history().mark(logs.parsed(MESSAGE))
    return marked_df.select(
        "seq", "message_id", "sender", "receiver", "blocked", "rule_seq"
    )


def drop_suppressed(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the messages that were not blocked as of their arrival, without masking their text."""
    logs = ChatLogs(spark, data)
    return logs.block_history().passing(logs.parsed(MESSAGE)).select(*MESSAGE_COLUMNS)


def censor(
    spark: SparkSession, data: InputData, unicode_case: bool = False
) -> DataFrame:
    """Mask the currently banned words in every message."""
    logs = ChatLogs(spark, data)
    return with_masked_text(
        logs.texts(), logs.word_list(), into="text", unicode_case=unicode_case
    ).select(*MESSAGE_COLUMNS)


def censor_unicode_case(spark: SparkSession, data: InputData) -> DataFrame:
    """Mask the currently banned words in every message, using Unicode case-insensitive matching."""
    return censor(spark, data, unicode_case=True)


def censor_asof(spark: SparkSession, data: InputData) -> DataFrame:
    """Mask the words that were banned as of each message's arrival."""
    logs = ChatLogs(spark, data)
    return with_masked_text(
        logs.texts(), logs.parsed(WORD), ON_ARRIVAL, into="text"
    ).select(*MESSAGE_COLUMNS)


def mask_until_stable(spark: SparkSession, data: InputData) -> DataFrame:
    """Mask each message with the current word list until it reaches a fixed point, and count the passes."""
    logs = ChatLogs(spark, data)
    return with_stable_mask(logs.texts(), logs.word_list()).select(
        "seq", "message_id", "text", "passes"
    )
