"""Streaming job inputs: a job's topics merged into one stream of records, each tagged with its `source`.

A single query reads all topics, because separate queries for rules and messages would race each other.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from hushgate import limits
from hushgate.formats import ALL_FORMATS, RecordFormat
from hushgate.operators.ingest import split_by_source, union_all, with_source
from hushgate.operators.ordering import (
    PARTITION_COLUMNS,
    with_replay_rank,
    with_global_seq,
)
from hushgate.sources import files
from hushgate.sources.datasets import InputData
from hushgate.sources.topics import Broker, FolderTopic, with_source_column
from hushgate.sources.workspace import IterationTable, materialize

# Records from a broker get `batch id * SEQS_PER_BATCH + rank` as their seq.
SEQS_PER_BATCH = 2**35


class StartMode(StrEnum):
    """Where a job starts reading on its first run. Later runs resume from the checkpoint.

    A job that starts at the latest position also skips all earlier rule events, so its rule lists start empty.
    """

    EARLIEST = "earliest"
    LATEST = "latest"


@dataclass(frozen=True)
class StartPosition:
    """The last seq that a job skips in each source. Written once, to the job's progress folder."""

    spark: SparkSession
    progress: str

    def saved(self) -> dict[str, int] | None:
        """Return the saved position, or None if the job has none yet."""
        position = files.read_json_file(self.spark, f"{self.progress}/start.json")
        if position is None and files.exists(
            self.spark, f"{self.progress}/backfill.json"
        ):
            raise ValueError(
                f"The backfill for {self.progress} has not finished. Run it again first."
            )
        return position

    def save(self, position: dict[str, int]) -> None:
        """Persist the position. Raises ValueError if a different one is already saved."""
        self._insist("start.json", position)

    @contextmanager
    def after_backfill(self, position: dict[str, int]) -> Iterator[None]:
        """Prevent the job from starting until the `with` block has backfilled all records up to the position."""
        if files.exists(self.spark, f"{self.progress}/start.json"):
            self.save(position)
        self._insist("backfill.json", position)
        yield
        self.save(position)

    def _insist(self, name: str, position: dict[str, int]) -> None:
        saved_position = files.write_json_if_absent(
            self.spark, f"{self.progress}/{name}", position
        )
        if saved_position != position:
            raise ValueError(
                f"The job in {self.progress} starts after {saved_position}, not after {position}."
            )


@dataclass(frozen=True)
class FolderInput:
    """Topic folders whose records have a global `seq` and are written in that order.

    Spark lists the message folder first, so a batch may include rule events later than its last message but never
    misses earlier ones.
    """

    topics: Mapping[RecordFormat, FolderTopic]
    start: StartMode = StartMode.EARLIEST

    @classmethod
    def under(
        cls,
        folder: str,
        start: StartMode = StartMode.EARLIEST,
        file_format: str = "parquet",
    ) -> "FolderInput":
        """Create an input that reads the three topics from subfolders of `folder`, using the default topic names."""
        return cls(
            {
                fmt: FolderTopic(f"{folder}/{fmt.topic}", file_format)
                for fmt in ALL_FORMATS
            },
            start,
        )

    def topic_names(self, formats: Sequence[RecordFormat]) -> list[str]:
        """Return the folder paths for the given formats."""
        return [self.topics[fmt].path for fmt in formats]

    def stream(
        self, spark: SparkSession, formats: Sequence[RecordFormat], progress: str
    ) -> DataFrame:
        """Stream the records after the job's start position, which is saved on the first run."""
        position = StartPosition(spark, progress).saved()
        if position is None:
            position = (
                self._current_end(spark, formats)
                if StartMode(self.start) == StartMode.LATEST
                else {}
            )
            StartPosition(spark, progress).save(position)

        def subscribe(fmt: RecordFormat) -> DataFrame:
            records = with_source(self.topics[fmt].stream(spark), fmt)
            return (
                records.filter(col("seq") > position[fmt.source])
                if fmt.source in position
                else records
            )

        return union_all(map(subscribe, formats))

    def sequence(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch unchanged, since its records already have a `seq` that orders them across topics."""
        return records

    def _current_end(
        self, spark: SparkSession, formats: Sequence[RecordFormat]
    ) -> dict[str, int]:
        existing_df = union_all(
            with_source(self.topics[fmt].read(spark), fmt) for fmt in formats
        )
        return dict(existing_df.groupBy("source").agg(F.max("seq")).take(len(formats)))


@dataclass(frozen=True)
class BrokerInput:
    """Partitioned broker topics with no global ordering. `names` overrides the default topic names."""

    broker: Broker
    start: StartMode = StartMode.EARLIEST
    names: Mapping[RecordFormat, str] = field(default_factory=dict)

    def topic_names(self, formats: Sequence[RecordFormat]) -> list[str]:
        """Return the topic names for the given formats."""
        return list(self._sources(formats))

    def stream(
        self, spark: SparkSession, formats: Sequence[RecordFormat], progress: str
    ) -> DataFrame:
        """Stream all topics through a single subscription. The connector saves the start position itself."""
        if StartPosition(spark, progress).saved():
            raise ValueError(
                "After a backfill a job must read topic folders: a broker's records have no seq."
            )
        sources = self._sources(formats)
        return with_source_column(
            self.broker.subscribe(spark, list(sources), StartMode(self.start).value),
            sources,
        )

    def sequence(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Replace a batch's offsets with a `seq` that merges its partitions by time and follows all earlier batches.

        The batch is read twice: ranks are computed from offsets and timestamps alone, then joined back to the records,
        so the payload is never materialized. A large batch's payload is shuffled once, which also rebalances it.
        """
        join_key = struct(*PARTITION_COLUMNS, "seq").alias("_place")
        metadata = IterationTable(
            records.drop("record_key", "record_value"), count=count("*")
        )
        if metadata.totals["count"] > SEQS_PER_BATCH:
            raise ValueError(
                f"A batch may have {SEQS_PER_BATCH} records at most. Set maxOffsetsPerTrigger."
            )
        ranks_df = with_replay_rank(metadata.rows).select(join_key, "replay_rank")
        is_large = metadata.totals["count"] > limits.ROWS_PER_SLICE.of(
            records.sparkSession
        )
        keyed_df = records.select(
            join_key, *records.drop(*PARTITION_COLUMNS, "seq").columns
        )
        ranked_df = keyed_df.join(
            ranks_df.hint("merge" if is_large else "broadcast"), "_place"
        ).select("_place.*", "*")
        return ranked_df.withColumn(
            "seq", col("replay_rank") + batch_id * SEQS_PER_BATCH
        ).select(*records.columns)

    def logs(self, spark: SparkSession) -> InputData:
        """Return a snapshot of the topics, merged by time, as batch job input."""
        sources = self._sources(ALL_FORMATS)
        records = materialize(
            with_source_column(self.broker.fetch(spark, list(sources)), sources)
        )
        return split_by_source(with_global_seq(records))

    def _sources(self, formats: Sequence[RecordFormat]) -> dict[str, str]:
        return {self.names.get(fmt, fmt.topic): fmt.source for fmt in formats}


StreamInput = FolderInput | BrokerInput
