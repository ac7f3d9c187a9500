"""Topic dumps: JSON Lines with the seq, key and value of each record, or plain text with only the values."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
)

from hushgate.operators.running import with_row_number
from hushgate.sources import files
from hushgate.sources.schemas import RECORD_COLUMNS, RECORD_SCHEMA


class Dump(NamedTuple):
    """A parsed dump: the valid `records`, and the `file` and `line` of each invalid line."""

    records: DataFrame
    invalid_lines: DataFrame


def write_dump(log_df: DataFrame, path: str) -> None:
    """Write a log to a folder as JSON Lines, replacing any previous dump."""
    with files.replacement(log_df.sparkSession, path) as staging_path:
        log_df.select(*RECORD_COLUMNS).write.json(staging_path, ignoreNullFields=False)


def read_dump(spark: SparkSession, path: str) -> Dump:
    """Read a dump. A line is valid if it is a JSON object that matches the schema and has a non-null seq."""
    parsed = from_json(
        "value",
        f"{RECORD_SCHEMA}, unreadable string",
        {"columnNameOfCorruptRecord": "unreadable"},
    )
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("value").alias("line"),
        inline(array(parsed)),
    )
    is_valid = col("unreadable").isNull() & col("seq").isNotNull()
    return Dump(
        lines.filter(is_valid).select(*RECORD_COLUMNS),
        lines.filter(~is_valid).select("file", "line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one value per line as null-key records, assigning seq by file path and line order.

    These seq values are not comparable across topics, so the records only suit jobs that use the final rule lists.
    """
    lines = spark.read.text(path).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    numbered = with_row_number(lines, "seq", "file_path", "file_block_start", "place")
    return numbered.select(
        "seq",
        lit(None).cast("string").alias("record_key"),
        col("value").alias("record_value"),
    )
