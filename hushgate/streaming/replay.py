"""Replay stored logs through a streaming job, to test it on real traffic or rebuild its tables."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hushgate.concurrency import run_concurrently
from hushgate.formats import MAX_SEQ, RecordFormat
from hushgate.logs import ChatLogs
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import ScratchFolder
from hushgate.streaming.inputs import FolderInput, StartMode
from hushgate.streaming.jobs import LiveJob

DEFAULT_BATCHES = 3


class Replay:
    """Copies stored logs, unmodified and in seq order, to temporary topic directories one seq range at a time.

    Use as a context manager; the copies are deleted on exit.
    """

    def __init__(
        self,
        logs: ChatLogs,
        formats: Sequence[RecordFormat],
        num_batches: int = DEFAULT_BATCHES,
        after_seq: int | None = None,
        start: StartMode = StartMode.EARLIEST,
    ):
        self._copies = ScratchFolder(logs.spark)
        self.input = FolderInput.under(self._copies.path, start)
        self._logs = logs
        self._formats = formats
        self._range_ends = logs.split_points(num_batches, formats[0])
        self._position = after_seq

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._copies.remove()

    def publish(self, up_to_seq: int) -> None:
        """Publish the remaining records up to `up_to_seq` to the topics."""
        run_concurrently(
            self._logs.spark,
            *(
                partial(self._copy, record_format, up_to_seq)
                for record_format in self._formats
            )
        )
        self._position = up_to_seq

    def feed(self, job: LiveJob, up_to_seq: int = MAX_SEQ) -> None:
        """Publish the remaining ranges up to `up_to_seq`, letting the job process each before publishing the next."""
        for end_seq in sorted({*self._range_ends, up_to_seq}):
            if end_seq <= up_to_seq and (
                self._position is None or end_seq > self._position
            ):
                self.publish(end_seq)
                job.catch_up(self.input)

    def _copy(self, record_format: RecordFormat, up_to_seq: int) -> None:
        log_df = replace(self._logs, up_to_seq=up_to_seq).raw(record_format)
        self.input.topics[record_format].append(
            log_df
            if self._position is None
            else log_df.filter(col("seq") > self._position)
        )


def replay(
    job: LiveJob, data: InputData, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Run a new streaming job over the full stored logs and return its result."""
    with Replay(ChatLogs(job.spark, data), job.formats, num_batches) as replayer:
        replayer.feed(job)
    return job.result()
