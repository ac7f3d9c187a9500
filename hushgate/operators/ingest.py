"""Parse raw records into typed rows and rejects. All functions support both batch and streaming DataFrames."""

from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from hushgate.formats import ALL_FORMATS, SEPARATOR, WORD, RecordFormat, RuleFormat
from hushgate.functions.lines import (
    field_count,
    is_malformed,
    is_well_formed,
    split_fields,
)
from hushgate.functions.text import is_blank, lower_case


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_source(df: DataFrame, record: RecordFormat) -> DataFrame:
    """Prepend a `source` column holding the record format's source name."""
    return df.select(lit(record.source).alias("source"), "*")


def split_by_source(records: DataFrame) -> dict[str, DataFrame]:
    """Split records into one DataFrame per source, keyed by log table name."""
    return {
        record.log: records.filter(col("source") == record.source).drop("source")
        for record in ALL_FORMATS
    }


def drop_blank_records(records: DataFrame) -> DataFrame:
    """Drop records whose value is null, empty or only whitespace."""
    return records.filter(~is_blank(col("record_value")))


def with_entry(words: DataFrame) -> DataFrame:
    """Add the word list `entry`: the lowercased, untrimmed `word`, or null if the word is blank."""
    return words.withColumn(
        "entry", when(~is_blank(col("word")), lower_case(col("word")))
    )


def has_action(action: str) -> Column:
    """Return a predicate for rule events whose action fully matches `action`, ignoring case."""
    return col("action").rlike(rf"(?iu)\A{action}\z")


def parse_records(records: DataFrame, record: RecordFormat) -> DataFrame:
    """Filter to well-formed records and parse each field into a column.

    Rule events also get their flag column. Any action other than the add action, even a misspelt one, removes the rule.
    """
    well_formed, fields = _build_parse_columns(record)
    parsed = records.filter(well_formed).withColumns(fields)
    if isinstance(record, RuleFormat):
        parsed = parsed.withColumn(record.flag, has_action(record.add_action))
    return with_entry(parsed) if record == WORD else parsed


@cache
def _build_parse_columns(record: RecordFormat) -> tuple[Column, dict[str, Column]]:
    """Build the validity predicate and field expressions for a record format.

    Cached because a streaming job parses many times per micro-batch and every Column operation is a JVM call.
    """
    line = col("record_value")
    return is_well_formed(line, record), split_fields(line, record)


def rejects(records: DataFrame, record: RecordFormat) -> DataFrame:
    """Return the non-blank records that have too few fields, with a rejection reason."""
    line = col("record_value")
    reason_prefix = f"expected {len(record.fields)} fields ({SEPARATOR.join(record.fields)}), found "
    malformed = records.filter(is_malformed(line, record)).select(
        "seq",
        "record_key",
        "record_value",
        field_count(line).alias("fields_found"),
        concat(lit(reason_prefix), field_count(line).cast("string")).alias("reason"),
    )
    return with_source(malformed, record)
