"""Data quality reports on the input topics: ordering, keys, late records and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    min_by,
    struct,
    when,
)

from hushgate.formats import ALL_FORMATS, MESSAGE, RecordFormat
from hushgate.functions.lines import is_malformed
from hushgate.functions.text import digest, is_blank
from hushgate.functions.times import HOUR_SECONDS, MICROS_PER_SECOND, micros_between
from hushgate.logs import ChatLogs
from hushgate.operators.blocking import PAIR_COLUMNS
from hushgate.operators.ingest import union_all, with_source
from hushgate.operators.ordering import (
    PARTITION_COLUMNS,
    with_partition_high_watermark,
    with_replay_rank,
)
from hushgate.sources.datasets import InputData

LATE_AFTER_SECONDS = HOUR_SECONDS


def order_records(spark: SparkSession, data: InputData) -> DataFrame:
    """Assign a global replay order to all records, using only partition order and producer timestamps."""
    records_df = (
        ChatLogs(spark, data).all_records().select(*PARTITION_COLUMNS, "seq", "sent_at")
    )
    return with_replay_rank(records_df).select(
        "source", "seq", "order_time", "replay_rank"
    )


def topic_health(spark: SparkSession, data: InputData) -> DataFrame:
    """Count total, blank, malformed, keyless and late records per topic partition, and find its most frequent key."""
    logs = ChatLogs(spark, data)
    value = col("record_value")

    def read_with_quality_flags(record_format: RecordFormat) -> DataFrame:
        flags = {
            "blank": is_blank(value),
            "malformed": is_malformed(value, record_format),
            "keyless": isnull("record_key"),
        }
        return with_source(
            logs.raw(record_format).withColumns(flags).drop("record_value"),
            record_format,
        )

    is_late = (
        micros_between(col("sent_at"), col("clock"))
        > LATE_AFTER_SECONDS * MICROS_PER_SECOND
    )
    records_df = with_partition_high_watermark(
        union_all(map(read_with_quality_flags, ALL_FORMATS))
    ).withColumn("late", is_late)
    flag_columns = ("blank", "malformed", "keyless", "late")
    per_key_df = records_df.groupBy(*PARTITION_COLUMNS, "record_key").agg(
        count("*").alias("records"),
        *(count_if(flag).alias(flag) for flag in flag_columns),
    )
    has_key = col("record_key").isNotNull()
    return per_key_df.groupBy(*PARTITION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("records", *flag_columns)),
        min_by(
            "record_key", when(has_key, struct(-col("records"), "record_key"))
        ).alias("top_key"),
        F.max(when(has_key, col("records")).otherwise(0)).alias("top_key_records"),
    )


def misrouted_records(spark: SparkSession, data: InputData) -> DataFrame:
    """Find records with a missing or incorrect partition key, whose order the broker may not have preserved."""
    logs = ChatLogs(spark, data)

    def find_misrouted(record_format: RecordFormat) -> DataFrame:
        key = col("record_key")
        expected_key = col(record_format.key_field)
        problem = when(key.isNull(), "missing").otherwise("wrong")
        misrouted_df = logs.parsed(record_format).filter(~key.eqNullSafe(expected_key))
        return with_source(
            misrouted_df.select(
                "seq", key, expected_key.alias("expected_key"), problem.alias("problem")
            ),
            record_format,
        )

    return union_all(map(find_misrouted, ALL_FORMATS))


def repeated_message_ids(spark: SparkSession, data: InputData) -> DataFrame:
    """Find duplicate message IDs, either resent (one variant) or reused (several), and count their deliveries."""
    logs = ChatLogs(spark, data)
    with_id_df = logs.parsed(MESSAGE).filter(col("message_id") != "")
    messages_df = with_id_df.select(
        "seq", "message_id", *PAIR_COLUMNS, digest(col("record_value")).alias("variant")
    )
    per_id_df = (
        logs.block_history()
        .mark(messages_df)
        .groupBy("message_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("variant").alias("variants"),
            count_if(~col("blocked")).alias("delivered"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return per_id_df.filter(col("copies") > 1)
