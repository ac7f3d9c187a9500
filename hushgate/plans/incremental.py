"""Incremental moderation in scheduled batch runs, each processing the next seq range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hushgate.formats import MESSAGE, MESSAGE_COLUMNS
from hushgate.logs import ChatLogs
from hushgate.operators.ingest import parse_records
from hushgate.sources import files
from hushgate.sources.datasets import InputData
from hushgate.streaming.live import LiveModeration


class IncrementalModeration:
    """Processes ranges of stored logs with the streaming job's micro-batch logic, tracking runs in a write-ahead log.

    Each run records its range before writing any output and writes a commit marker afterwards. An uncommitted run
    is retried with the same range before a new one starts, so an interruption causes no data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.step = LiveModeration(spark, output)
        self._ledger = f"{self.step.progress}/runs"
        self.step.output.reserve(self._ledger, type(self).__name__)

    def run(self, data: InputData, up_to_seq: int | None = None) -> None:
        """Moderate the records added since the last run, up to `up_to_seq` or, by default, the end of the logs.

        All three logs must be complete up to that point.
        """
        records = ChatLogs(self.spark, data).all_records()
        if up_to_seq is None:
            (up_to_seq,) = records.agg(F.max("seq")).first()
        last_run_id, last_seq = self._last_run()
        if last_seq is not None:
            self._finish(last_run_id, records)
        if up_to_seq is not None and (last_seq is None or up_to_seq > last_seq):
            files.write_json_atomic(
                self.spark,
                self._note(last_run_id + 1, "range"),
                {"after": last_seq, "up_to": up_to_seq},
            )
            self._finish(last_run_id + 1, records)

    def result(self) -> DataFrame:
        """Return the messages delivered by all runs so far."""
        return parse_records(self.step.result(), MESSAGE).select(*MESSAGE_COLUMNS)

    def _last_run(self) -> tuple[int, int | None]:
        for run_id in reversed(
            files.list_partition_values(self.spark, self._ledger, "run")
        ):
            if seq_range := files.read_json_file(
                self.spark, self._note(run_id, "range")
            ):
                return run_id, seq_range["up_to"]
        return -1, None

    def _finish(self, run_id: int, records: DataFrame) -> None:
        if files.exists(self.spark, self._note(run_id, "done")):
            return
        seq_range = files.read_json_file(self.spark, self._note(run_id, "range"))
        records = records.filter(col("seq") <= seq_range["up_to"])
        if seq_range["after"] is not None:
            records = records.filter(col("seq") > seq_range["after"])
        self.step.process(records, run_id)
        files.write_json_atomic(self.spark, self._note(run_id, "done"), seq_range)

    def _note(self, run_id: int, name: str) -> str:
        return f"{self._ledger}/run={run_id}/{name}.json"


def moderate_next_range(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    up_to_seq: int | None = None,
) -> DataFrame:
    """Run one incremental batch, moderating the records added since the last run with the same `output`."""
    job = IncrementalModeration(spark, output)
    job.run(data, up_to_seq)
    return job.result()


def moderate_incremental(
    spark: SparkSession, data: InputData, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Moderate the logs in consecutive batch runs, carrying rule state over from one run to the next."""
    job = IncrementalModeration(spark, output)
    for up_to_seq in ChatLogs(spark, data).split_points(runs):
        job.run(data, up_to_seq)
    job.run(data)
    return job.result()
