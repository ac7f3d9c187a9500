"""Ingestion jobs that parse the raw logs into typed tables and quarantine malformed records."""

from pyspark.sql import DataFrame, SparkSession

from hushgate.concurrency import run_concurrently
from hushgate.formats import ALL_FORMATS, BLOCK, MESSAGE, WORD, RecordFormat
from hushgate.logs import ChatLogs
from hushgate.operators.ingest import (
    parse_records,
    rejects,
    union_all,
    with_source,
    drop_blank_records,
)
from hushgate.sources.datasets import InputData, OutputFolder
from hushgate.sources.dumps import read_dump, write_dump
from hushgate.sources.schemas import RECORD_COLUMNS


def read_messages(spark: SparkSession, data: InputData) -> DataFrame:
    """Read the raw records of the message topic."""
    return ChatLogs(spark, data).raw(MESSAGE)


def read_block_events(spark: SparkSession, data: InputData) -> DataFrame:
    """Read the raw records of the block topic."""
    return ChatLogs(spark, data).raw(BLOCK)


def read_word_events(spark: SparkSession, data: InputData) -> DataFrame:
    """Read the raw records of the word topic."""
    return ChatLogs(spark, data).raw(WORD)


def drop_blank(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the non-blank records of all three logs, including malformed ones."""
    return drop_blank_records(ChatLogs(spark, data).all_records()).select(
        "source", *RECORD_COLUMNS
    )


def _ingest(
    spark: SparkSession,
    data: InputData,
    output: str | None,
    record_format: RecordFormat,
    *fields: str,
) -> DataFrame:
    raw_df = ChatLogs(spark, data).raw(record_format)
    folder = OutputFolder(spark, output)
    parsed_df = parse_records(raw_df, record_format).select(
        "seq", "record_key", "sent_at", *fields
    )
    table_df, _ = run_concurrently(
        spark,
        lambda: folder.write(f"{record_format.source}_table", parsed_df),
        lambda: folder.write(
            f"{record_format.source}_rejects", rejects(raw_df, record_format)
        ),
    )
    return table_df


def ingest_messages(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write parsed messages to `message_table` and malformed records to `message_rejects`."""
    return _ingest(spark, data, output, MESSAGE, *MESSAGE.fields)


def ingest_block_events(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write parsed block events to `block_table` and malformed records to `block_rejects`."""
    return _ingest(spark, data, output, BLOCK, "blocker", "blocked_user", "blocked")


def ingest_word_events(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write parsed word events with their list entries to `word_table` and malformed records to `word_rejects`."""
    return _ingest(spark, data, output, WORD, "word", "entry", "active")


def normalize_words(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the word events that can change the word list, with each word normalized to its lowercase entry."""
    return (
        ChatLogs(spark, data)
        .parsed(WORD)
        .dropna(subset="entry")
        .select("seq", "entry", "active")
    )


def malformed_records(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Quarantine records with too few fields from all three logs in the `rejects` table."""
    return OutputFolder(spark, output).write("rejects", ChatLogs(spark, data).rejects())


def read_topic_files(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Dump each log as JSON Lines under `dumps`, then load the dumps with `load_topic_files`."""
    logs = ChatLogs(spark, data)
    folder = OutputFolder(spark, output)
    dumps_path = folder.table("dumps")
    for record_format in ALL_FORMATS:
        write_dump(logs.raw(record_format), f"{dumps_path}/{record_format.source}")
    return load_topic_files(spark, dumps_path, folder.path)


def load_topic_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load the non-blank records from the dumps in the `message`, `block` and `word` subfolders of `data`.

    Lines that cannot be parsed as records are written to the `invalid_lines` table.
    """
    dumps = {
        record_format: read_dump(spark, f"{data}/{record_format.source}")
        for record_format in ALL_FORMATS
    }
    invalid_df = union_all(
        with_source(dump.invalid_lines, record_format)
        for record_format, dump in dumps.items()
    )
    OutputFolder(spark, output).write("invalid_lines", invalid_df)
    return drop_blank_records(
        union_all(
            with_source(dump.records, record_format)
            for record_format, dump in dumps.items()
        )
    )
