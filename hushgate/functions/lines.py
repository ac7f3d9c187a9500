"""Parsing and serialization of pipe-delimited records.

Fields are extracted by byte search rather than `split`, so jobs that only need user names never decode the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    octet_length,
    replace,
    substr,
    substring_index,
)

from hushgate.formats import SEPARATOR, RecordFormat
from hushgate.functions.text import is_blank


def _leading_fields(line: Column, record_format: RecordFormat) -> Column:
    return substring_index(line, SEPARATOR, len(record_format.fields) - 1)


def is_well_formed(line: Column, record_format: RecordFormat) -> Column:
    """Return true if the line has every field of its format, or null if the line is null."""
    return _leading_fields(line, record_format) != line


def is_malformed(line: Column, record_format: RecordFormat) -> Column:
    """Return true if the line is not blank and has too few fields. Never returns null."""
    return ~is_well_formed(line, record_format) & ~is_blank(line)


def field_count(line: Column) -> Column:
    """Count the fields in a line, as the number of separators plus one."""
    return octet_length(line) - octet_length(replace(line, lit(SEPARATOR))) + 1


def split_fields(line: Column, record_format: RecordFormat) -> dict[str, Column]:
    """Split a well-formed line into columns keyed by field name. Extra separators remain in the last field."""
    *leading_names, last_name = record_format.fields
    fields = {
        name: substring_index(substring_index(line, SEPARATOR, position), SEPARATOR, -1)
        for position, name in enumerate(leading_names, start=1)
    }
    return {
        **fields,
        last_name: substr(line, length(_leading_fields(line, record_format)) + 2),
    }


def join_fields(*fields: Column | str) -> Column:
    """Join fields into a pipe-delimited line. Fields must not be null."""
    return concat_ws(SEPARATOR, *fields)
