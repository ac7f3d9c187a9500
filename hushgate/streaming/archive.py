"""Archival of raw records for later replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from hushgate.functions.times import utc_day
from hushgate.operators.ingest import split_by_source
from hushgate.operators.ordering import with_global_seq
from hushgate.sources.datasets import InputData
from hushgate.sources.schemas import LOG_SCHEMA
from hushgate.streaming.inputs import StreamInput
from hushgate.streaming.jobs import LiveJob
from hushgate.streaming.replay import replay


class TopicArchive(LiveJob):
    """Appends every record to `archive` exactly once, partitioned by source and UTC day.

    Blank and malformed records are included.
    """

    def writer(self, records: DataFrame, source: StreamInput) -> DataStreamWriter:
        dated_df = records.withColumn("sent_day", utc_day(col("sent_at")))
        return (
            dated_df.writeStream.format("parquet")
            .partitionBy("source", "sent_day")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        archive_df = self.spark.read.schema(
            f"{LOG_SCHEMA}, source string, sent_day date"
        ).parquet(self._path)
        return archive_df.select("source", *archive_df.drop("source").columns)

    def logs(self, from_broker: bool = False) -> InputData:
        """Return the archive as batch job input. With `from_broker`, partition offsets are merged into a global seq."""
        records = self.result().drop("sent_day")
        return split_by_source(with_global_seq(records) if from_broker else records)

    @property
    def _path(self) -> str:
        return self.output.table("archive")


def archive_topics(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs into a date-partitioned archive and return it."""
    return replay(TopicArchive(spark, output), data)
