"""Streaming jobs for individual moderation stages: blocking, masking, auditing and rule table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from hushgate.formats import BLOCK, MESSAGE, RULE_FORMATS, WORD
from hushgate.operators.blocking import BlockHistory
from hushgate.operators.censoring import with_masked_text
from hushgate.operators.ingest import union_all, with_source
from hushgate.operators.rules import rule_key
from hushgate.operators.timeline import ON_ARRIVAL
from hushgate.sources.datasets import InputData
from hushgate.sources.schemas import MESSAGE_SCHEMA
from hushgate.sources.tables import BatchTable
from hushgate.streaming.batches import Batch
from hushgate.streaming.jobs import RuleTrackingJob
from hushgate.streaming.replay import replay


class MessageStage(RuleTrackingJob):
    """A streaming job that appends parsed messages to the `messages` table."""

    schema = MESSAGE_SCHEMA

    @property
    def messages(self) -> BatchTable:
        """The job's output table."""
        return BatchTable(self.spark, self.output.table("messages"), self.schema)

    def result(self) -> DataFrame:
        return self.messages.read()


class LiveBlockFilter(MessageStage):
    """Drops blocked messages. Scales to any block list size: a batch reads only the buckets for its user pairs."""

    formats = (MESSAGE, BLOCK)

    def emit(self, batch: Batch) -> None:
        block_history = BlockHistory(self.rules.blocks_through(batch))
        self.messages.write(batch.id, block_history.passing(batch.parsed(MESSAGE)))


class LiveCensor(MessageStage):
    """Masks message text using a word list that can change while the job runs."""

    formats = (MESSAGE, WORD)

    def emit(self, batch: Batch) -> None:
        word_events = self.rules.words_through(batch)
        masked = with_masked_text(
            batch.texts(),
            word_events,
            ON_ARRIVAL,
            into="text",
            unicode_case=self.unicode_case,
        )
        self.messages.write(batch.id, masked)


class LiveAudit(MessageStage):
    """Records each message's verdict as it is processed, with the text before and after moderation."""

    schema = (
        "seq bigint, message_id string, sender string, receiver string, "
        "verdict string, text_before string, text_after string"
    )

    def emit(self, batch: Batch) -> None:
        self.messages.write(
            batch.id, self.judge(batch).withColumnRenamed("text", "text_before")
        )


class LiveRuleTables(RuleTrackingJob):
    """Maintains the two rule tables under `lists` for downstream jobs and ad hoc queries."""

    formats = RULE_FORMATS

    def emit(self, batch: Batch) -> None:
        """Do nothing: this job reads no messages and writes only the rule tables."""

    def result(self) -> DataFrame:
        return union_all(
            with_source(
                self.rules.table(rule_format)
                .read()
                .select(rule_key(rule_format), "last_seq"),
                rule_format,
            )
            for rule_format in RULE_FORMATS
        )


def stream_filter_blocked(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the message and block logs through the streaming block filter."""
    return replay(LiveBlockFilter(spark, output), data)


def stream_censor(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the message and word logs through the streaming masking job."""
    return replay(LiveCensor(spark, output), data)


def stream_message_audit(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs through the streaming audit job."""
    return replay(LiveAudit(spark, output), data)


def stream_rule_tables(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay both rule logs into the rule tables and return their contents."""
    return replay(LiveRuleTables(spark, output), data)
