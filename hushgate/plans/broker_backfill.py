"""Batch moderation of raw broker records, stored as bytes with no ordering across partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hushgate.formats import ALL_FORMATS
from hushgate.operators.ingest import split_by_source
from hushgate.operators.ordering import with_global_seq
from hushgate.plans.moderation import write_filtered
from hushgate.sources.datasets import InputData, read_table
from hushgate.sources.topics import with_source_column

_CONNECTOR_COLUMN_NAMES = {
    "record_offset": "offset",
    "topic_partition": "partition",
    "record_key": "key",
    "record_value": "value",
    "sent_at": "timestamp",
}


def broker_records_to_logs(spark: SparkSession, data: InputData) -> InputData:
    """Convert the `broker_records` table into the three logs used by batch jobs, ignoring other topics.

    Invalid UTF-8 bytes are decoded as replacement characters. `seq` is assigned by merging partitions on producer
    timestamp while preserving the order within each partition.
    """
    source_by_topic = {
        record_format.topic: record_format.source for record_format in ALL_FORMATS
    }
    records = read_table(spark, data, "broker_records").filter(
        col("topic").isin(*source_by_topic)
    )
    return split_by_source(
        with_global_seq(
            with_source_column(
                records.withColumnsRenamed(_CONNECTOR_COLUMN_NAMES), source_by_topic
            )
        )
    )


def moderate_broker_records(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    unicode_case: bool = False,
) -> DataFrame:
    """Moderate a stored copy of a broker's topics in one batch, and return the filtered records."""
    return write_filtered(
        spark, broker_records_to_logs(spark, data), output, unicode_case
    )
