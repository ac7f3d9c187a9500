"""Parsing and serialization of record lines. The malformed lines are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hushgate.formats import BLOCK, MESSAGE, MESSAGE_COLUMNS, WORD
from hushgate.operators.ingest import parse_records, rejects, drop_blank_records
from hushgate.operators.outbox import get_valid_rows, get_rejected_rows, to_records
from hushgate.sources.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA
from tests.support.comparing import to_tuples
from tests.support.tables import make_df

BLANK_VALUES = [None, "", " ", "\t\n", "\N{EM SPACE}"]
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def records(spark, lines):
    return make_df(
        spark, RECORD_SCHEMA, [(seq, None, line) for seq, line in enumerate(lines)]
    )


@pytest.mark.parametrize(
    ("record", "columns", "parsed"),
    [
        (
            MESSAGE,
            MESSAGE.fields,
            {
                "m|é|😀|x|y\nz": ("m", "é", "😀", "x|y\nz"),
                "m|a|b|": ("m", "a", "b", ""),
                "|||": ("", "", "", ""),
            },
        ),
        (
            BLOCK,
            ("blocked",),
            {"b|a|block": (True,)}
            | dict.fromkeys(
                ["b|a|BLOCK ", "b|a|BLOCK\n", "b|a|BLOCK|x", "||"], (False,)
            ),
        ),
        (
            WORD,
            ("entry", "active"),
            {
                "SPAM |add": ("spam ", True),
                "a|b|ADD": ("a", False),
                " |ADD": (None, True),
                "ΟΔΟΣ|ADD": ("οδος", True),
            },
        ),
    ],
)
def test_fields_are_parsed_without_trimming(spark, record, columns, parsed):
    assert to_tuples(
        parse_records(
            records(spark, [*parsed, *BLANK_VALUES, "broken"]), record
        ).select(*columns)
    ) == list(parsed.values())


def test_skips_blank_records_and_rejects_records_with_missing_fields(spark):
    raw_df = records(spark, [*BLANK_VALUES, NO_BREAK_SPACE, "m|a|b", "m|a|b|c"])
    assert to_tuples(
        rejects(raw_df, MESSAGE).select("record_value", "fields_found")
    ) == [(NO_BREAK_SPACE, 1), ("m|a|b", 3)]
    assert drop_blank_records(raw_df).count() == 3


FIELD = st.one_of(
    st.text("a é😀\n", max_size=3), st.sampled_from(["a", "b", "", "|", None])
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(FIELD, FIELD, FIELD, FIELD), min_size=30))
def test_rows_round_trip_or_are_rejected(spark, fields):
    rows = [(seq, *row) for seq, row in enumerate(fields)]
    valid_rows = [
        row for row in rows if None not in row and "|" not in "".join(row[1:4])
    ]
    outbox_df = make_df(spark, MESSAGE_SCHEMA, rows)
    assert (
        to_tuples(
            parse_records(
                to_records(get_valid_rows(outbox_df, MESSAGE), MESSAGE), MESSAGE
            ).select(*MESSAGE_COLUMNS)
        )
        == valid_rows
    )
    assert to_tuples(get_rejected_rows(outbox_df, MESSAGE).drop("reason")) == [
        row for row in rows if row not in valid_rows
    ]
