"""Physical plan properties that only matter at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, when, xxhash64

from hushgate import limits
from hushgate.formats import BLOCK
from hushgate.logs import ChatLogs
from hushgate.operators.blocking import (
    PAIR_COLUMNS,
    BlockHistory,
    drop_blocked_messages,
)
from hushgate.operators.censoring import with_masked_text
from hushgate.operators.joins import prefilter_by_keys
from hushgate.operators.rules import get_active_rules
from hushgate.operators.running import top_n_per_key, with_running_aggregates
from hushgate.operators.verdicts import is_flagged, judge, judge_by_lists
from hushgate.sources.schemas import LOG_SCHEMA
from hushgate.streaming.batches import open_batch
from hushgate.streaming.dashboards import ConversationSessions
from hushgate.streaming.reactions import BlockReactions
from hushgate.streaming.stages import LiveBlockFilter
from tests.support.comparing import to_tuples
from tests.support.metrics import count_scanned_rows, count_shuffled_rows
from tests.support.sessions import LARGE_SCALE_SETTINGS, create_session_with_settings
from tests.support.tables import BASE_TIME, make_df

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_ROW_GROUP_SETTINGS = {limits.ROW_GROUP_BYTES.setting: "16384"}
SMALL_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


def capture_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS])
def test_verdict_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, awkward_data, capsys, settings
):
    plan = capture_query_plan(
        ChatLogs(create_session_with_settings(spark, settings), awkward_data).judged(),
        capsys,
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_masking_expression_is_evaluated_at_most_once(spark, sample_data, capsys):
    verdicts_df = ChatLogs(spark, sample_data("sf0.001")).judged()
    assert (
        capture_query_plan(
            verdicts_df.filter(is_flagged()).filter(length("text_after") > 3), capsys
        ).count("aggregate(")
        == 1
    )
    assert "aggregate(" not in capture_query_plan(
        verdicts_df.select("seq", "sender"), capsys
    )


def test_counting_verdicts_does_not_shuffle_text(spark, sample_data, capsys):
    verdicts_df = ChatLogs(
        create_session_with_settings(spark, NO_BROADCAST_SETTINGS),
        sample_data("sf0.001"),
    ).judged()
    plan = capture_query_plan(
        verdicts_df.groupBy("verdict").count(), capsys, "formatted"
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert any("_changed" in columns for columns in shuffle_inputs)
    assert not any(
        re.search("text|masked|record_value", columns) for columns in shuffle_inputs
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_data, capsys):
    plan = capture_query_plan(
        ChatLogs(spark, sample_data("sf0.001"), up_to_seq=7).block_list(),
        capsys,
        "formatted",
    )
    assert "ReadSchema: struct<seq:bigint,record_value:string>" in plan
    assert "LessThanOrEqual(seq,7)" in plan


@pytest.mark.parametrize("as_of", [False, True])
def test_hot_pair_triggers_skew_join(spark, capsys, as_of):
    session = create_session_with_settings(
        spark, NO_BROADCAST_SETTINGS | SMALL_SKEW_THRESHOLD_SETTINGS
    )
    user_col = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    messages_df = (
        session.range(90_000)
        .select(xxhash64("id"), user_col, lit("ann"))
        .toDF("seq", "receiver", "sender")
    )
    events_df = (
        session.range(100)
        .select("id", user_col, lit("ann"), col("id") > 3)
        .toDF("seq", *BLOCK.keys, "blocked")
    )
    block_list_df = get_active_rules(events_df, BLOCK)
    allowed_df = (
        BlockHistory(events_df).passing(messages_df)
        if as_of
        else drop_blocked_messages(messages_df, block_list_df)
    )
    allowed_df.collect()
    assert "skew=true" in capture_query_plan(allowed_df, capsys)


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3, "place"
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", capture_query_plan(top_df, capsys)
    )


@pytest.mark.parametrize("as_of", [False, True])
def test_messages_without_matching_block_events_bypass_shuffle(spark, as_of):
    session = create_session_with_settings(
        spark, NO_BROADCAST_SETTINGS | {limits.BYPASS_FROM_PAIRS.setting: "10"}
    )
    messages_df = (
        session.range(10_000)
        .selectExpr("id", "string(id)", "'ann'", "'hi'")
        .toDF("seq", *PAIR_COLUMNS, "text")
    )
    events_df = (
        session.range(100)
        .selectExpr("id", "string(id)", "'ann'", "true")
        .toDF("seq", *BLOCK.keys, "blocked")
    )
    words_df = make_df(
        session, "seq bigint, entry string, active boolean", [(0, "hi", True)]
    )
    verdicts_df = (judge if as_of else judge_by_lists)(messages_df, events_df, words_df)
    assert count_shuffled_rows(verdicts_df) < 1000
    assert dict(to_tuples(verdicts_df.groupBy("verdict").count())) == {
        "blocked": 100,
        "censored": 9900,
    }


def test_long_entry_keeps_other_entries_inlined_and_does_not_shuffle_text(
    spark, capsys
):
    long_entry = "long " * 200 + "end"
    words_df = make_df(spark, "entry string", [("ordinary",), (long_entry,)])
    masked_df = with_masked_text(
        make_df(spark, "text string", [(f"ordinary {long_entry}!",)]), words_df
    ).select("masked")
    plan = capture_query_plan(masked_df, capsys, "formatted")
    assert (
        "ordinary" in plan
        and "long long" not in plan
        and "hashpartitioning" not in plan
    )
    assert to_tuples(masked_df) == [(f"******** {'*' * len(long_entry)}!",)]


def test_running_aggregates_split_only_hot_keys(spark, capsys):
    df = create_session_with_settings(
        spark, {limits.ROWS_PER_SLICE.setting: "100"}
    ).range(10_000)
    uniform_df, skewed_df = (
        df.withColumn("key", key) for key in (col("id") % 200, greatest("id", lit(500)))
    )
    uniform_df, skewed_df = (
        with_running_aggregates(keyed_df, ["key"], ["id"], before=(F.sum, lit(1)))
        for keyed_df in (uniform_df, skewed_df)
    )
    assert capture_query_plan(uniform_df, capsys).count("Exchange") == 1
    assert 10_000 < count_shuffled_rows(skewed_df) < 10_100


def test_prefilter_applies_to_large_batch_with_few_distinct_keys(spark):
    session = create_session_with_settings(spark, {limits.BROADCAST_KEYS.setting: "10"})
    assert (
        prefilter_by_keys(
            session.range(100), session.range(1000).selectExpr("id % 3 AS id"), 1000
        ).count()
        == 3
    )


def make_single_record_batch(job, source, line, sent_at=BASE_TIME):
    records_df = make_df(
        job.spark,
        f"source string, {LOG_SCHEMA}",
        [(source, 10**6, None, line, 0, sent_at)],
    )
    return open_batch(records_df, 1, job.formats)


def test_small_batch_prunes_block_list_scan(spark):
    job = LiveBlockFilter(create_session_with_settings(spark, SMALL_ROW_GROUP_SETTINGS))
    block_list_df = (
        job.spark.range(100_000)
        .selectExpr("string(id)", "'ann'", "id")
        .toDF(*BLOCK.keys, "last_seq")
    )
    job.rules.start_from(BLOCK, block_list_df)
    with make_single_record_batch(job, "message", "m|ann|77|hi") as batch:
        assert (
            0 < count_scanned_rows(job.rules.blocks_through(batch), "block_list") < 3000
        )
        assert to_tuples(job.rules.blocks_through(batch)) == [("77", "ann", 77, True)]


def test_small_batch_prunes_sessions_scan(spark):
    job = ConversationSessions(
        create_session_with_settings(spark, SMALL_ROW_GROUP_SETTINGS)
    )
    sessions_df = job.spark.range(100_000).selectExpr(
        "string(id)", "'ann'", "now()", "now()", "id", "0L", "0L"
    )
    sessions_df = sessions_df.toDF(*job.result().columns)
    job.sessions.upsert(0, sessions_df)
    matched_df = job.sessions.read_for(
        sessions_df.filter("messages = 77").select("user_a", "user_b"), 1
    )
    assert 0 < count_scanned_rows(matched_df, "sessions") < 3000 and to_tuples(
        matched_df.select("messages")
    ) == [(77,)]


def test_block_reactions_scan_only_hours_relevant_to_batch(spark):
    job = BlockReactions(create_session_with_settings(spark, SMALL_ROW_GROUP_SETTINGS))
    timestamp_expr = f"timestamp_seconds({int(BASE_TIME.timestamp())} + 60 * id)"
    messages_df = job.spark.range(100_000).selectExpr(
        "id", "'bo'", "'ann'", timestamp_expr, "'hi'"
    )
    job.messages.append(
        0, messages_df.toDF("message_seq", *BLOCK.keys, "message_at", "text")
    )
    with make_single_record_batch(
        job, "block", "bo|ann|BLOCK", BASE_TIME + timedelta(days=9)
    ) as batch:
        assert 0 < count_scanned_rows(job.new_reactions(batch), "messages") < 3000
        assert job.new_reactions(batch).count() == 61
