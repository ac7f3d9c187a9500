"""Serialize typed rows to keyed records: the inverse of ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from hushgate.formats import MESSAGE, SEPARATOR, RecordFormat, RuleFormat
from hushgate.functions.lines import join_fields


def _rejection_reason(record_format: RecordFormat) -> Column:
    """Return the reason a row would not round-trip through serialization, or null if it is valid."""
    *leading_fields, last_field = record_format.fields
    required_fields = [
        *leading_fields,
        record_format.flag if isinstance(record_format, RuleFormat) else last_field,
    ]
    return coalesce(
        *(when(col(name).isNull(), f"{name} is null") for name in required_fields),
        *(
            when(col(name).contains(SEPARATOR), f"{name} holds the separator")
            for name in leading_fields
        ),
    )


def get_valid_rows(df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return the rows that can be published: no null fields, and no separator except in the last field."""
    return df.filter(_rejection_reason(record_format).isNull())


def get_rejected_rows(df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return the rows that fail validation, with a `reason` column."""
    return df.withColumn("reason", _rejection_reason(record_format)).filter(
        col("reason").isNotNull()
    )


def to_records(df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Serialize valid rows to records keyed by the format's key field."""
    if isinstance(record_format, RuleFormat):
        df = df.withColumn(
            "action",
            when(col(record_format.flag), record_format.add_action).otherwise(
                record_format.remove_action
            ),
        )
    return df.select(
        "seq",
        col(record_format.key_field).alias("record_key"),
        join_fields(*record_format.fields).alias("record_value"),
    )


def to_filtered_records(messages: DataFrame) -> DataFrame:
    """Serialize delivered messages to records, preserving the original key even if it is null or incorrect."""
    return messages.select(
        "seq", "record_key", join_fields(*MESSAGE.fields).alias("record_value")
    )
