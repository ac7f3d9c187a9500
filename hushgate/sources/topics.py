"""Topic sources and sinks, backed by a folder of files or a Kafka broker."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, make_valid_utf8, when

from hushgate.sources import files
from hushgate.sources.schemas import LOG_SCHEMA, RECORD_COLUMNS

# Wait for acks from all in-sync replicas and retry up to three times. Idempotence prevents reordering on retry.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
}

# Small row groups let several tasks read one file, so that a batch of a few files still uses all cores.
_ROW_GROUP_BYTES = 4 * 2**20


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a folder of files with the log schema. `seq` defines the record order."""

    path: str
    file_format: str = "parquet"

    def append(self, log_df: DataFrame) -> None:
        """Append log rows unchanged."""
        log_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).save(
            self.path, self.file_format, "append"
        )

    def publish(self, records: DataFrame, in_order: bool = False) -> None:
        """Append keyed records with the current time as `sent_at`. `in_order` also sorts the output by seq."""
        metadata_columns = {"topic_partition": lit(0), "sent_at": current_timestamp()}
        self.append(
            (records.orderBy("seq") if in_order else records)
            .select(*RECORD_COLUMNS)
            .withColumns(metadata_columns)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        files.make_folder(spark, self.path)
        return spark.read.format(self.file_format).schema(LOG_SCHEMA).load(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic's existing and future records as a streaming DataFrame."""
        files.make_folder(spark, self.path)
        return (
            spark.readStream.format(self.file_format).schema(LOG_SCHEMA).load(self.path)
        )


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster, accessed through the Spark data source named by `connector` and configured with `options`."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def subscribe(
        self, spark: SparkSession, topics: list[str], starting_offsets: str
    ) -> DataFrame:
        """Stream raw connector rows from the topics. `starting_offsets` only applies to queries with no checkpoint."""
        return (
            spark.readStream.format(self.connector)
            .options(**self._consumer_options(spark, topics, starting_offsets))
            .load()
        )

    def fetch(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        """Read the topics' current records as a batch DataFrame of raw connector rows."""
        return (
            spark.read.format(self.connector)
            .options(**self._consumer_options(spark, topics, "earliest"))
            .load()
        )

    def send(self, topic: str, df: DataFrame) -> None:
        """Write rows of `key` and `value` to the topic. A permanent send failure fails the job."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            **PRODUCER_OPTIONS,
            **self.options,
            "topic": topic,
        }
        df.write.format(self.connector).options(**options).mode("append").save()

    def _consumer_options(
        self, spark: SparkSession, topics: list[str], starting_offsets: str
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }


def parse_broker_rows(df: DataFrame) -> DataFrame:
    """Convert raw connector rows to the log schema plus `topic`. `seq` is the offset within the partition."""
    return df.select(
        "topic",
        col("offset").alias("seq"),
        make_valid_utf8(col("key").cast("string")).alias("record_key"),
        make_valid_utf8(col("value").cast("string")).alias("record_value"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("sent_at"),
    )


def with_source_column(df: DataFrame, source_by_topic: dict[str, str]) -> DataFrame:
    """Convert raw connector rows to the log schema plus a `source` column mapped from the topic name."""
    return (
        parse_broker_rows(df)
        .replace(source_by_topic, subset="topic")
        .withColumnRenamed("topic", "source")
    )


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic with at-least-once delivery: a retried task resends its records."""

    broker: Broker
    name: str

    def publish(self, records: DataFrame, in_order: bool = False) -> None:
        """Publish keyed records. Each task sends its partition in seq order, so a hot key can use many producers.

        Kafka preserves per-key order only if one producer sends all of the key's records. `in_order` ensures this by
        repartitioning by key, which limits each key to one task. Null-key records need no ordering and are salted.
        """
        null_key_salt = when(col("record_key").isNull(), col("seq"))
        sorted_records = (
            records.repartition("record_key", null_key_salt) if in_order else records
        ).sortWithinPartitions("seq")
        self.broker.send(
            self.name,
            sorted_records.select("record_key", "record_value").toDF("key", "value"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        return parse_broker_rows(self.broker.fetch(spark, [self.name])).drop("topic")


Topic = FolderTopic | BrokerTopic
