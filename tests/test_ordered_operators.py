"""Running aggregates, row numbers and as-of joins, checked against brute force. One hot key holds half of the rows."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hushgate.formats import MAX_SEQ, MIN_SEQ
from hushgate.operators.running import with_row_number, with_running_aggregates
from hushgate.operators.timeline import Timeline
from tests.support.comparing import to_tuples
from tests.support.sessions import create_session_with_settings
from tests.support.tables import make_df

SCHEMA = "key string, seq bigint, amount bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    seqs = [MIN_SEQ, MAX_SEQ, MAX_SEQ - 1, *rng.sample(range(-500, 500), 300)]
    return [
        (rng.choice(["hot", f"key{rng.randrange(60)}"]), seq, rng.randrange(100))
        for seq in seqs
    ]


def test_running_aggregates_cover_exactly_the_preceding_rows(either_spark, rows):
    df = make_df(either_spark, SCHEMA, rows)
    amount_col = col("amount")
    totals_df = with_running_aggregates(
        df, ["key"], ["seq"], total=(F.sum, amount_col), top=(F.max, amount_col)
    )
    expected = []
    for row in rows:
        preceding = [
            amount for key, seq, amount in rows if key == row[0] and seq < row[1]
        ]
        expected.append(
            (*row, sum(preceding) if preceding else None, max(preceding, default=None))
        )
    assert sorted(to_tuples(totals_df)) == sorted(expected)


def test_rows_are_numbered_across_partitions(spark, rows):
    session = create_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = with_row_number(
        make_df(session, SCHEMA, rows), "number", "key", "seq"
    )
    assert sorted(to_tuples(numbered_df)) == [
        (*row, number) for number, row in enumerate(sorted(rows), start=1)
    ]


def test_as_of_join_matches_latest_event_at_or_before_row(either_spark, rows):
    probes = [(key, seq) for key, seq, _ in rows]
    probes += [
        (key, seq) for key in ("hot", "key1", "new") for seq in range(-501, 501, 7)
    ]
    events_df = make_df(either_spark, SCHEMA, rows + rows[:40])
    joined_df = Timeline(events_df, ["key"]).join(
        make_df(either_spark, "key string, seq bigint", probes * 2)
    )

    def get_latest_amount(key, as_of_seq):
        return max(
            (
                (seq, amount)
                for event_key, seq, amount in rows
                if event_key == key and seq <= as_of_seq
            ),
            default=(0, None),
        )[1]

    assert sorted(to_tuples(joined_df)) == sorted(
        (key, seq, get_latest_amount(key, seq)) for key, seq in probes * 2
    )
