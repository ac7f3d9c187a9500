"""Start, stop, failure and recovery of streaming jobs. All chat text and malformed records are synthetic."""

import random
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hushgate.formats import ALL_FORMATS, BLOCK, MESSAGE, RULE_FORMATS
from hushgate.plans.handover import backfill
from hushgate.plans.incremental import IncrementalModeration
from hushgate.plans.moderation import write_filtered
from hushgate.sources.schemas import LOG_SCHEMA
from hushgate.sources.tables import BatchTable
from hushgate.streaming.accounting import AccountedModeration, LiveRuleAudit
from hushgate.streaming.archive import TopicArchive
from hushgate.streaming.dashboards import ConversationSessions, VerdictWindows
from hushgate.streaming.inputs import FolderInput, StartMode
from hushgate.streaming.live import LiveModeration, MalformedRecordError
from hushgate.streaming.offenders import RepeatOffenders
from hushgate.streaming.reactions import BlockReactions
from hushgate.streaming.resends import DeliverOnce
from hushgate.streaming.rule_store import RuleStore
from hushgate.streaming.signals import SenderBursts
from tests.support.comparing import to_multiset, to_tuples
from tests.support.metrics import measure_bytes_written
from tests.support.tables import BASE_TIME, make_arrow_table, make_df, write_logs
from tests.support.walkthrough import EXPECTED_FILTERED, RECORDS

MINUTE, DAY = 60, 86_400


class Chat:
    """Test harness with file-based input topics and a job output directory."""

    def __init__(self, spark, base_dir, **options):
        self.spark = spark
        self.input = FolderInput.under(f"{base_dir}/topics", **options)
        self.output = f"{base_dir}/output"

    def send(self, *records):
        """Append (seq, source, key, value) records to their topics.

        An optional fifth item gives the send time in seconds after BASE_TIME. It defaults to seq.
        """
        for record_format in ALL_FORMATS:
            rows = [
                (
                    seq,
                    key,
                    value,
                    0,
                    BASE_TIME + timedelta(seconds=second[0] if second else seq),
                )
                for seq, source, key, value, *second in records
                if source == record_format.source
            ]
            if rows:
                self.input.topics[record_format].append(
                    make_df(self.spark, LOG_SCHEMA, rows).coalesce(1)
                )

    def run(self, job_class, *records, **options):
        """Send the records, process all available input with a new job instance, and return the job."""
        self.send(*records)
        job = job_class(self.spark, self.output, **options)
        job.catch_up(self.input)
        return job

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash between its writes and its commit."""
        for commit_file in Path(self.output, "progress/query/commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()


@pytest.fixture
def chat(spark, tmp_path):
    return Chat(spark, tmp_path)


def make_message(seq, text="hi", sender="ann", receiver="bo", second=None):
    return (
        seq,
        "message",
        receiver,
        f"m{seq}|{sender}|{receiver}|{text}",
        seq if second is None else second,
    )


def crash(*_):
    raise OSError("crashed")


def collect_result_seqs(job):
    return sorted(row["seq"] for row in job.result().collect())


def test_rules_persist_across_restart_and_apply_to_late_messages(chat):
    chat.run(
        LiveModeration,
        (10, "block", None, "bo|ann|BLOCK"),
        (11, "word", None, "spam|ADD"),
    )
    for processed_file in Path(chat.output).parent.glob("topics/*/*.parquet"):
        processed_file.write_text(
            "made unreadable by the test, as finished input must not be read again"
        )
    job = chat.run(
        LiveModeration,
        make_message(12, second=-DAY),
        make_message(13, "spam", sender="cy", second=-DAY),
    )
    assert to_tuples(job.result()) == [(13, "bo", "m13|cy|bo|****")]


def test_early_arriving_rules_do_not_apply_to_messages_with_lower_seq(chat, tmp_path):
    rules = [
        (2, "block", None, "bo|ann|BLOCK"),
        (4, "block", None, "bo|ann|UNBLOCK"),
        (6, "word", None, "spam|ADD"),
        (8, "word", None, "spam|REMOVE"),
    ]
    messages = [make_message(seq, "spam")[:4] for seq in (1, 3, 5, 7, 9)]
    for batch_records in (rules, messages[:2], messages[2:]):
        job = chat.run(LiveModeration, *batch_records)
    assert {seq: line[-4:] for seq, _, line in to_tuples(job.result())} == {
        1: "spam",
        5: "spam",
        7: "****",
        9: "spam",
    }
    assert to_multiset(job.result()) == to_multiset(
        write_filtered(chat.spark, write_logs(tmp_path / "data", rules + messages))
    )


def test_no_messages_are_lost_with_concurrent_producer(chat):
    stop_event, sent_seqs = threading.Event(), []

    class StopsAfterFourBatches(LiveModeration):
        def handle(self, batch):
            super().handle(batch)
            if batch.id == 3:
                stop_event.set()

    def write_record(record_format, seq, line):
        temp_file = Path(chat.input.topics[record_format].path, f"_{seq}")
        temp_file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(LOG_SCHEMA, [(seq, None, line, 0, BASE_TIME)]), temp_file
        )
        temp_file.rename(temp_file.with_name(f"{seq}.parquet"))

    def produce():
        while not stop_event.wait(0.1) and len(sent_seqs) < 200:
            sent_seqs.append(seq := 2 * len(sent_seqs))
            write_record(MESSAGE, seq, f"m|user{seq}|bo|hi")
            write_record(BLOCK, seq + 1, f"bo|user{seq}|BLOCK")
        stop_event.set()

    job = StopsAfterFourBatches(chat.spark, chat.output)
    with ThreadPoolExecutor() as pool:
        producer = pool.submit(produce)
        job.run_until(chat.input, stop_event, "0 seconds")
    producer.result()
    job.catch_up(chat.input)
    assert collect_result_seqs(job) == sent_seqs


@pytest.mark.parametrize("unwritten", ["filtered", "rule_audit"])
def test_restart_recovers_from_crash_between_table_writes(chat, monkeypatch, unwritten):
    def write_or_crash(table, *args, original_write=BatchTable.write, **kwargs):
        return (
            crash()
            if table.path.endswith(unwritten)
            else original_write(table, *args, **kwargs)
        )

    rules = [
        (2, "block", None, "bo|ann|BLOCK"),
        (3, "word", None, "Hi|ADD"),
        (6, "word", None, " |drop"),
    ]
    invalid_records = [(7, "block", None, "broken"), (8, "word", None, "")]
    chat.send(
        make_message(1),
        make_message(4),
        make_message(5, sender="cy"),
        *rules,
        *invalid_records,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(BatchTable, "write", write_or_crash)
        chat.run(AccountedModeration)
    assert sorted(
        to_tuples(chat.run(AccountedModeration).accounts()), key=lambda row: row[1]
    ) == [
        ("message", 1, "clean", "m1|ann|bo|hi", "bo", "m1|ann|bo|hi"),
        ("block", 2, "added", "bo|ann", None, None),
        ("word", 3, "added", "hi", None, None),
        ("message", 4, "blocked", "m4|ann|bo|hi", None, None),
        ("message", 5, "censored", "m5|cy|bo|hi", "bo", "m5|cy|bo|**"),
        ("word", 6, "removed", " ", None, None),
        ("block", 7, "rejected", "broken", None, None),
    ]


@pytest.mark.parametrize(
    "kind",
    [LiveModeration, DeliverOnce, VerdictWindows, RepeatOffenders, LiveRuleAudit],
)
def test_batch_replay_is_idempotent(chat, kind):
    def snapshot_tables(job):
        rule_dfs = (job.rules.table(rule_format).read() for rule_format in RULE_FORMATS)
        return [to_multiset(df) for df in (job.result(), job.rejects.read(), *rule_dfs)]

    chat.run(kind, *RECORDS[:8])
    chat.send(
        make_message(9, sender="alice", receiver="bob"),
        (10, "word", None, "broken"),
        *RECORDS[10:],
    )
    before_replay = snapshot_tables(chat.run(kind))
    chat.forget_commit(1)
    assert all(before_replay) and snapshot_tables(chat.run(kind)) == before_replay
    assert Path(chat.output, "progress/query/commits/1").exists()


def test_deduplication_stores_only_delivered_text(either_spark, tmp_path):
    chat = Chat(either_spark, tmp_path)
    rng = random.Random(1)
    lines = [f"m{i}|ann|bo|{rng.randbytes(5000).hex()}" for i in range(200)] + [
        "|ann|bo|no id"
    ]
    chat.send(
        *((seq, "message", None, line) for seq, line in enumerate(lines + lines[-3:]))
    )
    assert measure_bytes_written(
        either_spark, lambda: chat.run(DeliverOnce)
    ) < 1.5 * sum(map(len, lines))
    job = chat.run(
        DeliverOnce,
        (300, "message", None, lines[0]),
        (301, "message", None, "m0|ann|bo|new"),
    )
    assert collect_result_seqs(job) == [*range(201), 203, 301]


def test_crash_after_rule_update_does_not_apply_rules_retroactively(chat, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(LiveModeration, "emit", crash)
        chat.run(
            LiveModeration,
            make_message(1),
            (2, "block", None, "bo|ann|BLOCK"),
            make_message(3),
        )
    assert collect_result_seqs(chat.run(LiveModeration)) == [1]


def test_latest_start_position_is_resolved_only_on_first_run(spark, tmp_path):
    chat = Chat(spark, tmp_path, start=StartMode.LATEST, file_format="json")
    chat.send(
        (1, "block", None, "bo|ann|BLOCK"),
        make_message(2, sender="cy"),
        (3, "message", None, "broken"),
    )
    chat.run(LiveModeration)
    job = chat.run(LiveModeration, make_message(4), (5, "word", None, "broken"))
    assert collect_result_seqs(job) == [4]
    assert to_tuples(job.rejects.read().select("seq")) == [(5,)]


def test_strict_mode_fails_on_malformed_record_until_disabled(chat):
    chat.send(
        make_message(1),
        (2, "block", None, "bo|ann"),
        make_message(2),
        make_message(3),
        (4, "word", None, "broken"),
    )
    for _ in range(2):
        with pytest.raises(MalformedRecordError) as exc_info:
            chat.run(LiveModeration, strict=True)
        assert (exc_info.value.source, exc_info.value.seq, exc_info.value.line) == (
            "block",
            2,
            "bo|ann",
        )
        assert collect_result_seqs(LiveModeration(chat.spark, chat.output)) == [1]
    assert collect_result_seqs(chat.run(LiveModeration)) == [1, 2, 3]


def test_running_job_applies_new_rules_and_stops_gracefully(chat):
    stop_event = threading.Event()

    class ScriptedModeration(LiveModeration):
        def handle(self, batch):
            if batch.id == 0:
                chat.send((2, "word", None, "spam|ADD"), make_message(3, "spam"))
            else:
                stop_event.set()
            super().handle(batch)

    chat.send(make_message(1, "spam"))
    job = ScriptedModeration(chat.spark, chat.output)
    job.run_until(chat.input, stop_event)
    assert [row[2] for row in sorted(to_tuples(job.result()))] == [
        "m1|ann|bo|spam",
        "m3|ann|bo|****",
    ]
    assert (
        Path(chat.output, "progress/query/commits/1").exists()
        and not chat.spark.streams.active
    )


def test_output_is_reserved_for_one_job_input_and_checkpoint(spark, chat, tmp_path):
    chat.run(LiveModeration)
    for start_conflicting_job in (
        lambda: chat.run(LiveModeration, progress=f"{tmp_path}/elsewhere"),
        lambda: chat.run(VerdictWindows),
        lambda: LiveModeration(spark, chat.output).catch_up(
            FolderInput.under(f"{tmp_path}/other_topics")
        ),
        lambda: IncrementalModeration(spark, chat.output),
    ):
        with pytest.raises(ValueError, match="reserved"):
            start_conflicting_job()


def test_live_job_requires_completed_backfill_and_skips_backfilled_records(
    spark, chat, tmp_path, monkeypatch
):
    data_dir = write_logs(tmp_path / "data", RECORDS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr(RuleStore, "start_from", crash)
        backfill(spark, data_dir, chat.output, cut=7)
    with pytest.raises(ValueError, match="has not finished"):
        chat.run(LiveModeration, *RECORDS)
    backfill(spark, data_dir, chat.output, cut=7)
    assert sorted(to_tuples(chat.run(LiveModeration).result())) == EXPECTED_FILTERED


def test_archive_is_valid_input_for_batch_moderation(chat):
    chat.run(TopicArchive, *RECORDS[:6])
    chat.forget_commit(0)
    archive = chat.run(TopicArchive, *RECORDS[6:])
    assert Path(
        chat.output, f"archive/source=message/sent_day={BASE_TIME.date()}"
    ).is_dir()
    assert (
        sorted(to_tuples(write_filtered(chat.spark, archive.logs())))
        == EXPECTED_FILTERED
    )


def test_late_message_merges_two_sessions(chat):
    assert (
        chat.run(
            ConversationSessions,
            make_message(1, second=0),
            make_message(2, second=60 * MINUTE),
        )
        .result()
        .count()
        == 2
    )
    job = chat.run(
        ConversationSessions,
        make_message(3, sender="bo", receiver="ann", second=30 * MINUTE),
    )
    assert to_tuples(job.result()) == [
        ("ann", "bo", BASE_TIME, BASE_TIME + timedelta(hours=1), 3, 0, 0)
    ]


def test_sender_bursts_drop_messages_beyond_max_lateness(chat):
    burst_messages = [make_message(seq, receiver=f"user{seq}") for seq in range(10)]
    chat.run(
        SenderBursts,
        *burst_messages,
        make_message(10, second=3 * DAY),
        max_lateness="1 day",
    )
    job = chat.run(SenderBursts, make_message(11, second=5), max_lateness="1 day")
    assert to_tuples(job.result().select("messages", "receivers")) == [
        (10, 10),
        (10, 10),
    ]


def test_block_reactions_join_late_records_exactly_once(chat):
    blocks = [
        (2, "block", None, "bo|ann|BLOCK", 3600),
        (4, "block", None, "bo|cy|BLOCK", 3 * DAY),
    ]
    chat.run(BlockReactions, make_message(1), make_message(3, second=3 * DAY), *blocks)
    late_records = [
        make_message(5, second=0),
        make_message(6, second=-1),
        (8, "block", None, "bo|ann|BLOCK", 1),
    ]
    chat.run(
        BlockReactions, *late_records, make_message(7, sender="cy", second=3 * DAY)
    )
    chat.forget_commit(1)
    reactions_df = chat.run(BlockReactions).result().select("block_seq", "message_seq")
    assert sorted(to_tuples(reactions_df)) == [
        (2, 1),
        (2, 5),
        (4, 7),
        (8, 1),
        (8, 5),
        (8, 6),
    ]
    assert not Path(chat.output, "progress/query/state").exists()
