"""Streaming moderation: reads the three input topics and writes the delivered, masked messages."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hushgate.logs import ChatLogs
from hushgate.operators.ordering import source_precedence
from hushgate.operators.outbox import to_filtered_records
from hushgate.operators.verdicts import get_delivered_messages
from hushgate.sources import files
from hushgate.sources.datasets import InputData
from hushgate.sources.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from hushgate.sources.tables import BatchTable
from hushgate.sources.topics import Topic
from hushgate.streaming.batches import Batch
from hushgate.streaming.inputs import StartMode
from hushgate.streaming.jobs import RuleTrackingJob
from hushgate.streaming.replay import Replay, replay

logger = logging.getLogger(__name__)


class MalformedRecordError(ValueError):
    """Raised when a job in strict mode encounters a record with too few fields."""

    def __init__(self, source: str, seq: int, line: str):
        super().__init__(f"Malformed {source} record at seq {seq}: {line!r}")
        self.source = source
        self.seq = seq
        self.line = line


class LiveModeration(RuleTrackingJob):
    """Drops blocked messages, masks the rest, and emits them as lines with their original record keys.

    Output is written to the `filtered` table exactly once, or to a `topic` at least once. In `strict` mode, the job
    delivers everything before the first malformed record and then fails, as does every strict restart. To skip the
    record, restart without `strict`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        unicode_case: bool = False,
        strict: bool = False,
        topic: Topic | None = None,
    ):
        super().__init__(spark, output, progress, unicode_case)
        self.strict = strict
        self.topic = topic
        self.filtered = BatchTable(spark, self.output.table("filtered"), RECORD_SCHEMA)
        self._halt: MalformedRecordError | None = None

    def handle(self, batch: Batch) -> None:
        if not (self.strict and batch.malformed):
            super().handle(batch)
            return
        first_reject = batch.rejects().orderBy("seq", source_precedence()).first()
        files.write_json_if_absent(
            self.spark, self._halt_note(batch), first_reject.asDict()
        )
        self.emit(batch.before(first_reject["seq"]))
        self._halt = MalformedRecordError(
            first_reject["source"], first_reject["seq"], first_reject["record_value"]
        )
        raise self._halt

    def emit(self, batch: Batch) -> None:
        if self.topic:
            self.topic.publish(self.deliveries(batch))
        else:
            self.filtered.write(
                batch.id, self.deliveries(batch), replace=self.was_cut_short(batch)
            )

    def deliveries(self, batch: Batch) -> DataFrame:
        """Return the filtered records for a batch."""
        return to_filtered_records(get_delivered_messages(self.judge(batch)))

    def was_cut_short(self, batch: Batch) -> bool:
        """Return whether this non-strict run is reprocessing a batch that a strict run only partially wrote."""
        return not self.strict and files.exists(self.spark, self._halt_note(batch))

    def wait_for(
        self, query: StreamingQuery, timeout_seconds: float | None = None
    ) -> None:
        try:
            super().wait_for(query, timeout_seconds)
        except StreamingQueryException as exc:
            malformed_error, self._halt = self._halt, None
            if malformed_error:
                raise malformed_error from exc
            raise

    def result(self) -> DataFrame:
        return (
            self.topic.read(self.spark).select(*RECORD_COLUMNS)
            if self.topic
            else self.filtered.read()
        )

    def _halt_note(self, batch: Batch) -> str:
        return f"{self.progress}/halts/{batch.id}.json"


def moderate_stream(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs through streaming moderation and return the filtered records."""
    return replay(LiveModeration(spark, output), data)


def moderate_strict(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs through strict streaming moderation and return the records delivered before it halted."""
    job = LiveModeration(spark, output, strict=True)
    try:
        replay(job, data)
    except MalformedRecordError as exc:
        logger.error("Moderation halted. %s", exc)
    return job.result()


def stream_resume(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    cut: int | None = None,
) -> DataFrame:
    """Replay the logs up to the cutoff, then resume with a new job using only the first job's persisted state."""
    logs = ChatLogs(spark, data)
    initial_job = LiveModeration(spark, output)
    with Replay(logs, initial_job.formats) as topics:
        topics.feed(initial_job, logs.cut(cut))
        resumed_job = LiveModeration(
            spark, initial_job.output.path, initial_job.progress
        )
        topics.feed(resumed_job)
    return resumed_job.result()


def stream_from_latest(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    cut: int | None = None,
) -> DataFrame:
    """Publish the logs up to the cutoff, start streaming moderation at the latest position, then replay the rest."""
    logs = ChatLogs(spark, data)
    job = LiveModeration(spark, output)
    with Replay(logs, job.formats, start=StartMode.LATEST) as topics:
        topics.publish(logs.cut(cut))
        job.catch_up(topics.input)
        topics.feed(job)
    return job.result()
