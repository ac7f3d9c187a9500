"""Base classes for streaming jobs: output paths, query lifecycle, and evaluating batches against the stored rules."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hushgate.concurrency import run_concurrently
from hushgate.formats import (
    MAX_SEQ,
    ALL_FORMATS,
    MIN_SEQ,
    MESSAGE,
    RULE_FORMATS,
    RecordFormat,
    RuleFormat,
)
from hushgate.operators.verdicts import judge
from hushgate.session import stream_state_settings
from hushgate.sources.datasets import OutputFolder
from hushgate.sources.schemas import REJECT_SCHEMA
from hushgate.sources.tables import BatchTable
from hushgate.sources.workspace import ScratchFolder, scratch_scope
from hushgate.streaming.batches import Batch, open_batch
from hushgate.streaming.inputs import BrokerInput, StreamInput
from hushgate.streaming.rule_store import RuleStore

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.1


class LiveJob(ABC):
    """A streaming query over the topics in `formats`.

    Tables are written to `output`. The checkpoint and other recovery state go to `progress`, which defaults to a
    subfolder of the output.
    """

    formats: Sequence[RecordFormat] = ALL_FORMATS

    # Whether the job stores seq in streaming state, where a broker's per-partition offsets cannot replace a global seq.
    needs_shared_seq = False

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
    ):
        self.spark = spark
        self.output = OutputFolder(spark, output)
        self.progress = progress or self.output.table("progress")

    @abstractmethod
    def writer(self, records: DataFrame, source: StreamInput) -> DataStreamWriter:
        """Apply the job's transformations to the record stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, source: StreamInput, interval: str | None = "1 second"
    ) -> StreamingQuery:
        """Start or resume the job. Without an interval, it processes all available records and stops."""
        if self.needs_shared_seq and isinstance(source, BrokerInput):
            raise ValueError(
                f"{type(self).__name__} needs topic folders, whose records arrive with a shared seq."
            )
        checkpoint = f"{self.progress}/query"
        self.output.reserve(
            checkpoint, type(self).__name__, source.topic_names(self.formats)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(
            source.stream(self.spark, self.formats, self.progress), source
        ).trigger(**trigger)
        with stream_state_settings(self.spark):
            return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self, source: StreamInput) -> None:
        """Process all records that have arrived since the last run, then stop."""
        self.wait_for(self.start(source, interval=None))

    def run_until(
        self,
        source: StreamInput,
        stop_event: threading.Event,
        interval: str = "1 second",
    ) -> None:
        """Run until the event is set, then finish the in-flight batch and stop."""
        query = self.start(source, interval)
        while query.isActive and not stop_event.wait(_POLL_SECONDS):
            continue
        last_completed_id = _last_batch_id(query)
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and _last_batch_id(query) == last_completed_id
        ):
            self.wait_for(query, _POLL_SECONDS)
        query.stop()
        self.wait_for(query)

    def wait_for(
        self, query: StreamingQuery, timeout_seconds: float | None = None
    ) -> None:
        """Wait for the query to terminate or the timeout to elapse, raising the query's exception if it failed."""
        query.awaitTermination(timeout_seconds)

    def on_updates(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a sink for a stateful stream that passes each batch of updated rows to `handler`.

        The batch is materialized first. Spark must compute it in full exactly once to advance the state, regardless of
        how much `handler` reads. The materialized rows also belong to the job's session, which can adapt its query
        plans to skew.
        """

        def materialize_and_handle(updates_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(ScratchFolder(self.spark).write(updates_df), batch_id)

        return stream_df.writeStream.outputMode("update").foreachBatch(
            materialize_and_handle
        )


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None


class MicroBatchJob(LiveJob):
    """A streaming job that processes each micro-batch with the batch operators and quarantines malformed records.

    Every write is keyed by batch id, so retrying a batch after a crash is idempotent. There is no watermark, so late
    records are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
    ):
        super().__init__(spark, output, progress)
        self.rejects = BatchTable(spark, self.output.table("rejects"), REJECT_SCHEMA)

    def writer(self, records: DataFrame, source: StreamInput) -> DataStreamWriter:
        def sequence_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(source.sequence(batch_df, batch_id), batch_id)

        return records.writeStream.foreachBatch(sequence_and_process)

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and log its record counts."""
        with scratch_scope(), open_batch(records, batch_id, self.formats) as batch:
            self.handle(batch)
        counts_by_source = {fmt.source: count for fmt, count in batch.counts.items()}
        logger.info(
            "Batch %d took %s and set %d malformed records aside.",
            batch_id,
            counts_by_source,
            batch.malformed,
        )

    def handle(self, batch: Batch) -> None:
        """Run the batch's writes concurrently."""
        run_concurrently(self.spark, *self.writes(batch))

    def writes(self, batch: Batch) -> list[Callable[[], None]]:
        """Return the write operations for a batch. Each must be idempotent, and none may read another's output."""
        return (
            [lambda: self.rejects.write(batch.id, batch.rejects())]
            if batch.malformed
            else []
        )


class RuleTrackingJob(MicroBatchJob):
    """A streaming job that keeps the rule lists up to date.

    Each message is evaluated against the rules as of its own seq, regardless of which batch the rule events arrived in.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        unicode_case: bool = False,
    ):
        super().__init__(spark, output, progress)
        self.unicode_case = unicode_case
        self.rules = RuleStore(spark, self.output.table("lists"))

    @abstractmethod
    def emit(self, batch: Batch) -> None:
        """Write the output for a batch's messages. Must be idempotent."""

    def writes(self, batch: Batch) -> list[Callable[[], None]]:
        def apply_rule_events(rule_format: RuleFormat) -> None:
            self.rules.apply(
                rule_format,
                batch.id,
                batch.parsed(rule_format),
                self._passed_seq(batch),
            )

        output_writes = [partial(self.emit, batch)] if batch.message_count else []
        rule_writes = [
            partial(apply_rule_events, rule_format)
            for rule_format in RULE_FORMATS
            if batch.counts.get(rule_format)
        ]
        return output_writes + rule_writes + super().writes(batch)

    def judge(self, batch: Batch, messages: DataFrame | None = None) -> DataFrame:
        """Return the verdicts for a batch's messages, or for the given subset of them."""
        blocks = self.rules.blocks_through(batch)
        words = self.rules.words_through(batch)
        return judge(
            batch.texts() if messages is None else messages,
            blocks,
            words,
            unicode_case=self.unicode_case,
        )

    def _passed_seq(self, batch: Batch) -> int:
        """Return a lower bound on the seq of any message in a later batch."""
        if MESSAGE not in self.formats:
            return MAX_SEQ
        return MIN_SEQ if batch.first_message_seq is None else batch.first_message_seq
