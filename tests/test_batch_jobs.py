"""Tests for batch job side outputs and rerun behaviour. The malformed lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from hushgate.formats import BLOCK
from hushgate.plans.audit import message_audit
from hushgate.plans.handover import backfill
from hushgate.plans.incremental import IncrementalModeration, moderate_next_range
from hushgate.plans.ingestion import ingest_messages, load_topic_files
from hushgate.plans.moderation import write_filtered
from hushgate.plans.publishing import publish_block_events
from hushgate.plans.rule_tables import (
    block_list,
    block_list_merge,
    compact_rule_logs,
    word_list,
)
from hushgate.sources.datasets import read_table
from hushgate.streaming.rule_store import RuleStore
from tests.support.comparing import query_rows, to_multiset, to_tuples
from tests.support.sessions import create_session_with_settings
from tests.support.tables import write_logs, write_tables
from tests.support.walkthrough import EXPECTED_FILTERED, RECORDS


def test_rerun_overwrites_output_and_rejects(spark, tmp_path):
    output = f"{tmp_path}/output"
    old_records = [(1, "message", None, "m|a|b|old"), (2, "word", None, "old")]
    write_filtered(spark, write_logs(tmp_path / "old", old_records), output)
    filtered_df = write_filtered(
        spark,
        write_logs(tmp_path / "new", [*RECORDS, (13, "block", None, "b|a")]),
        output,
    )
    assert sorted(to_tuples(filtered_df)) == EXPECTED_FILTERED
    assert to_tuples(
        spark.read.parquet(f"{output}/rejects").select("source", "seq")
    ) == [("block", 13)]
    (superseded_path,) = Path(output, "_superseded").glob("filtered-*")
    assert to_tuples(pq.read_table(superseded_path)) == [(1, None, "m|a|b|old")]


def test_ingestion_parses_or_rejects_every_non_blank_record(
    spark, awkward_data, tmp_path
):
    parsed_df = ingest_messages(spark, awkward_data, str(tmp_path))
    processed_df = parsed_df.select("seq").union(
        spark.read.parquet(f"{tmp_path}/message_rejects").select("seq")
    )
    non_blank_rows = query_rows(
        "SELECT seq FROM records WHERE source = 'message' AND NOT is_blank",
        awkward_data,
    )
    assert sorted(to_tuples(processed_df)) == sorted(non_blank_rows)


def test_audit_writes_verdict_totals(spark, tmp_path):
    message_audit(spark, write_logs(tmp_path / "data", RECORDS), str(tmp_path))
    totals = spark.read.parquet(f"{tmp_path}/verdict_totals").first().asDict()
    assert totals == {"messages": 6, "blocked": 2, "censored": 1, "clean": 3}


def test_malformed_dump_lines_are_reported(spark, tmp_path):
    invalid = [
        '{"seq": 2, "record_value": "cut off',
        '{"record_value": "no seq"}',
        '{"seq": "three"}',
        "plain text",
    ]
    for source in ("message", "block", "word"):
        lines = [
            '{"seq": 1, "record_key": "", "record_value": "a|b"}',
            *(invalid if source == "block" else []),
        ]
        Path(tmp_path, source).mkdir()
        Path(tmp_path, source, "dump.json").write_text("\n".join(lines))
    records_df = load_topic_files(spark, str(tmp_path), f"{tmp_path}/output")
    assert sorted(to_tuples(records_df)) == [
        (source, 1, "", "a|b") for source in ("block", "message", "word")
    ]
    reported_df = spark.read.parquet(f"{tmp_path}/output/invalid_lines").select(
        "source", "line"
    )
    assert to_tuples(reported_df) == [("block", line) for line in invalid]


def test_publishing_preserves_order_and_publishes_or_rejects_every_row(
    spark, awkward_data, tmp_path
):
    session = create_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    publish_block_events(session, awkward_data, str(tmp_path))
    part_files = sorted(Path(tmp_path, "topics", BLOCK.topic).glob("*.parquet"))
    published_seqs = [
        seq
        for part_file in part_files
        for seq in pq.read_table(part_file)["seq"].to_pylist()
    ]
    rejected_rows = to_tuples(
        spark.read.parquet(f"{tmp_path}/block_rejected").select("seq", "reason")
    )
    assert len(part_files) > 1 and published_seqs == sorted(published_seqs)
    assert all(reason for _, reason in rejected_rows)
    outbox_seqs = [
        row[0] for row in to_tuples(read_table(spark, awkward_data, BLOCK.outbox))
    ]
    assert sorted(published_seqs + [seq for seq, _ in rejected_rows]) == sorted(
        outbox_seqs
    )


def test_log_compaction_is_idempotent_and_preserves_rule_lists(
    spark, awkward_data, tmp_path
):
    compacted_rows = to_multiset(compact_rule_logs(spark, awkward_data, str(tmp_path)))
    compacted_dir = f"{tmp_path}/compacted"
    assert to_multiset(compact_rule_logs(spark, compacted_dir)) == compacted_rows
    for build_list in (block_list, word_list):
        assert to_multiset(build_list(spark, compacted_dir)) == to_multiset(
            build_list(spark, awkward_data)
        )


def test_block_list_merge_is_idempotent_and_atomic(spark, tmp_path):
    log_dir = write_logs(
        tmp_path / "log",
        [(1, "block", None, "a|b|BLOCK"), (2, "block", None, "a|c|BLOCK")],
    )
    outbox = [(1, "a", "b", False), (2, "a", "d", True), (3, None, "e", True)]
    changes_dir = write_tables(tmp_path / "changes", block_outbox=outbox)
    data = {
        BLOCK.log: read_table(spark, log_dir, BLOCK.log),
        BLOCK.outbox: read_table(spark, changes_dir, BLOCK.outbox),
    }
    output = f"{tmp_path}/output"
    first_run, second_run = (
        sorted(to_tuples(block_list_merge(spark, data, output))) for _ in range(2)
    )
    assert first_run == [
        ("a", "b", "deleted"),
        ("a", "c", "kept"),
        ("a", "d", "inserted"),
    ]
    assert second_run == [("a", "c", "kept"), ("a", "d", "kept")]
    assert to_tuples(
        spark.read.parquet(f"{output}/rejected_changes").select("seq", "reason")
    ) == [(3, "blocker is null")]

    failing_seq_col = when(col("blocker").isNull(), col("seq")).otherwise(
        raise_error("interrupted")
    )
    data[BLOCK.outbox] = data[BLOCK.outbox].withColumn("seq", failing_seq_col)
    with pytest.raises(PySparkException, match="interrupted"):
        block_list_merge(spark, data, output)
    stored_df = RuleStore(spark, f"{output}/lists").table(BLOCK).read()
    assert sorted(to_tuples(stored_df.select(*BLOCK.keys))) == [("a", "c"), ("a", "d")]


def test_repeated_and_interrupted_incremental_runs_write_no_duplicates(
    spark, tmp_path, monkeypatch
):
    data = write_logs(tmp_path / "data", RECORDS)
    output = f"{tmp_path}/output"
    for _ in range(2):
        assert moderate_next_range(spark, data, output, up_to_seq=7).count() == 1

    def crash(*_):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(RuleStore, "apply", crash)
        IncrementalModeration(spark, output).run(data, 10)
    delivered = sorted(to_tuples(moderate_next_range(spark, data, output)))
    assert delivered == [(seq, *line.split("|")) for seq, _, line in EXPECTED_FILTERED]


def test_backfill_rerun_requires_same_cutoff(spark, tmp_path):
    data = write_logs(tmp_path / "data", RECORDS)
    output = f"{tmp_path}/output"
    for _ in range(2):
        assert (
            sorted(to_tuples(backfill(spark, data, output, cut=8)))
            == EXPECTED_FILTERED[:2]
        )
    with pytest.raises(ValueError, match="starts after"):
        backfill(spark, data, output, cut=10)
