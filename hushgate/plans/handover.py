"""Cut over from a batch backfill to the streaming job without gaps or duplicates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hushgate.concurrency import run_concurrently
from hushgate.formats import ALL_FORMATS, BLOCK, WORD
from hushgate.logs import ChatLogs
from hushgate.operators.outbox import to_filtered_records
from hushgate.operators.verdicts import get_delivered_messages
from hushgate.sources.datasets import InputData
from hushgate.sources.tables import INITIAL_BATCH
from hushgate.streaming.inputs import StartPosition
from hushgate.streaming.live import LiveModeration
from hushgate.streaming.replay import Replay


def prepare_handover(job: LiveModeration, logs: ChatLogs, cut: int) -> None:
    """Backfill the logs up to the cutover seq `cut`, and initialize a new streaming job to continue from there.

    The output, rejects and both rule lists are written as the initial batch of the job's tables. An interrupted
    backfill can be rerun with the same `cut`, and the streaming job refuses to start until it completes.
    """
    with StartPosition(job.spark, job.progress).after_backfill(
        {record_format.source: cut for record_format in ALL_FORMATS}
    ):
        history = replace(logs, up_to_seq=cut)
        filtered = to_filtered_records(
            get_delivered_messages(history.judged(job.unicode_case))
        )
        run_concurrently(
            job.spark,
            lambda: job.filtered.write(INITIAL_BATCH, filtered),
            lambda: job.rejects.write(INITIAL_BATCH, history.rejects()),
            lambda: job.rules.start_from(BLOCK, history.block_list()),
            lambda: job.rules.start_from(WORD, history.word_list()),
        )


def backfill(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    progress: str | None = None,
    cut: int | None = None,
    unicode_case: bool = False,
) -> DataFrame:
    """Moderate the logs up to `cut`. A streaming job on topic folders with the same `output` continues from there."""
    logs = ChatLogs(spark, data)
    job = LiveModeration(spark, output, progress, unicode_case)
    prepare_handover(job, logs, logs.cut(cut))
    return job.result()


def backfill_then_stream(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    cut: int | None = None,
) -> DataFrame:
    """Backfill the logs up to `cut`, replay the rest as a stream, and return each record with its `phase`."""
    logs = ChatLogs(spark, data)
    job = LiveModeration(spark, output)
    cut = logs.cut(cut)
    prepare_handover(job, logs, cut)
    with Replay(logs, job.formats, after_seq=cut) as replay:
        replay.feed(job)
    phase = when(col("batch") == INITIAL_BATCH, "backfill").otherwise("live")
    return job.filtered.read_with_batch().withColumn("phase", phase).drop("batch")
