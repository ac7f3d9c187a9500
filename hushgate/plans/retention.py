"""Retention job that expires old messages from stored logs without changing the verdicts of retained messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from hushgate.formats import (
    MAX_SEQ,
    ALL_FORMATS,
    MESSAGE,
    RULE_FORMATS,
    RecordFormat,
    RuleFormat,
)
from hushgate.functions.times import utc_day
from hushgate.logs import ChatLogs
from hushgate.operators.ingest import parse_records, union_all
from hushgate.operators.rules import latest_events
from hushgate.sources import files
from hushgate.sources.datasets import (
    InputData,
    OutputFolder,
    read_table,
    get_table_filename,
)

FIRST_RETAINED_DATE = date(2025, 3, 24)


def needed_rule_records(
    log_df: DataFrame, rules: RuleFormat, cutoff_seq: int
) -> DataFrame:
    """Return the records after `cutoff_seq`, plus the latest event of each rule that is active as of that seq."""
    value_columns = log_df.drop("seq").columns
    active_df = latest_events(
        parse_records(log_df.filter(col("seq") <= cutoff_seq), rules),
        rules,
        *value_columns
    ).filter(rules.flag)
    return log_df.filter(col("seq") > cutoff_seq).unionByName(
        active_df.select(col("last_seq").alias("seq"), *value_columns)
    )


def expire_history(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    first_day: date = FIRST_RETAINED_DATE,
) -> DataFrame:
    """Retain only the messages sent on or after `first_day` (UTC) and the rule records they depend on.

    `output` is the store and has the layout of a regular data folder. Logs missing from it are read from `data`,
    which is never modified. Each log is overwritten in full, messages first, so an interrupted run leaves logs that
    produce the same verdicts, and a rerun completes it. Replaced logs move to `_superseded`, to be deleted by the
    storage system's own tooling. Retained and deleted record counts are written to the `expiry` report.
    """
    store = OutputFolder(spark, output)

    def read_log(record_format: RecordFormat) -> DataFrame:
        is_stored = files.exists(
            spark, store.table(get_table_filename(record_format.log))
        )
        return read_table(spark, store.path if is_stored else data, record_format.log)

    initial_counts = {
        record_format: read_log(record_format).count() for record_format in ALL_FORMATS
    }
    messages_df = store.write(
        get_table_filename(MESSAGE.log),
        read_log(MESSAGE).filter(utc_day(col("sent_at")) >= first_day),
    )
    (cutoff_seq,) = messages_df.agg(coalesce(F.min("seq"), lit(MAX_SEQ))).first()
    for rules in RULE_FORMATS:
        store.write(
            get_table_filename(rules.log),
            needed_rule_records(read_log(rules), rules, cutoff_seq),
        )

    def get_retention_counts(record_format: RecordFormat) -> DataFrame:
        retained_count = count("*")
        return (
            read_log(record_format)
            .agg(
                lit(record_format.source),
                retained_count,
                initial_counts[record_format] - retained_count,
            )
            .toDF("source", "kept", "deleted")
        )

    store.report("expiry", union_all(map(get_retention_counts, ALL_FORMATS)))
    return ChatLogs(spark, store.path).all_records()
