"""Jobs that publish the typed outbox tables to their topics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hushgate.concurrency import run_concurrently
from hushgate.formats import (
    MIN_SEQ,
    BLOCK,
    MESSAGE,
    RULE_FORMATS,
    WORD,
    RecordFormat,
    RuleFormat,
)
from hushgate.operators.outbox import get_valid_rows, get_rejected_rows, to_records
from hushgate.operators.running import with_row_number
from hushgate.sources.datasets import InputData, OutputFolder, read_table
from hushgate.sources.schemas import RECORD_COLUMNS
from hushgate.sources.topics import Broker, BrokerTopic, Topic
from hushgate.streaming.inputs import FolderInput
from hushgate.streaming.live import LiveModeration


def publish(
    df: DataFrame,
    record: RecordFormat,
    topic: Topic,
    folder: OutputFolder,
    seq: Column | None = None,
) -> None:
    """Publish typed rows as keyed records. Rows that would not round-trip go to `<source>_rejected` with a reason.

    Each record keeps its row's seq unless `seq` overrides it.
    """
    records_df = to_records(
        get_valid_rows(df if seq is None else df.withColumn("seq", seq), record), record
    )
    run_concurrently(
        df.sparkSession,
        lambda: folder.write(
            f"{record.source}_rejected", get_rejected_rows(df, record)
        ),
        # Rule events are last-write-wins, so they must arrive in order even for consumers that ignore seq.
        lambda: topic.publish(records_df, in_order=isinstance(record, RuleFormat)),
    )


def _get_topic_folder_input(folder: OutputFolder) -> FolderInput:
    return FolderInput.under(folder.table("topics"))


def _publish_outbox(
    spark: SparkSession,
    data: InputData,
    record: RecordFormat,
    output: str | None,
    broker: Broker | None = None,
) -> DataFrame:
    folder = OutputFolder(spark, output)
    topic = (
        BrokerTopic(broker, record.topic)
        if broker
        else _get_topic_folder_input(folder).topics[record]
    )
    publish(read_table(spark, data, record.outbox), record, topic, folder)
    return topic.read(spark).select(*RECORD_COLUMNS)


def publish_messages(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Publish the message outbox, keyed by receiver, to the broker or `topics` folder; return the topic's records."""
    return _publish_outbox(spark, data, MESSAGE, output, broker)


def publish_block_events(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Publish the block outbox, keyed by blocker, to the broker or `topics` folder; return the topic's records."""
    return _publish_outbox(spark, data, BLOCK, output, broker)


def publish_word_events(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Publish the word outbox, keyed by the raw word, to the broker or `topics` folder; return the topic's records."""
    return _publish_outbox(spark, data, WORD, output, broker)


def publish_and_moderate(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Publish all three outboxes to topic folders, run streaming moderation, and return the filtered records.

    Each outbox has an independent seq, so a rule outbox is renumbered if its events would not precede every message.
    """
    folder = OutputFolder(spark, output)
    folder_input = _get_topic_folder_input(folder)
    (first_message_seq,) = (
        read_table(spark, data, MESSAGE.outbox).agg(F.min("seq")).first()
    )

    def publish_rule_outbox(rule_format: RuleFormat) -> None:
        outbox_df = read_table(spark, data, rule_format.outbox)
        topic = folder_input.topics[rule_format]
        seq = None
        if not outbox_df.filter(col("seq") > lit(first_message_seq)).isEmpty():
            outbox_df = with_row_number(outbox_df, "place", "seq")
            seq = col("place") + (MIN_SEQ + topic.read(spark).count())
        publish(outbox_df, rule_format, topic, folder, seq)

    publish_message_outbox = partial(_publish_outbox, spark, data, MESSAGE, folder.path)
    run_concurrently(
        spark,
        *(partial(publish_rule_outbox, rule_format) for rule_format in RULE_FORMATS),
        publish_message_outbox,
    )
    job = LiveModeration(spark, folder.path)
    job.catch_up(folder_input)
    return job.result()
