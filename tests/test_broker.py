"""Tests for broker reads and writes, using a fake data source in place of Spark's Kafka connector.

The server names and records are synthetic. No network connection is made.
"""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from hushgate.formats import ALL_FORMATS, BLOCK, FILTERED_TOPIC, MESSAGE, WORD
from hushgate.operators.ordering import with_global_seq
from hushgate.plans.broker_backfill import moderate_broker_records
from hushgate.plans.moderation import write_filtered
from hushgate.plans.publishing import publish_block_events, publish_messages
from hushgate.sources.topics import Broker, BrokerTopic
from hushgate.streaming import inputs
from hushgate.streaming.archive import TopicArchive
from hushgate.streaming.inputs import BrokerInput, StartMode
from hushgate.streaming.live import LiveModeration
from hushgate.streaming.resends import DeliverOnce
from tests.support import sequential
from tests.support.comparing import to_multiset, run_sql, to_tuples
from tests.support.metrics import measure_bytes_written
from tests.support.sessions import create_session_with_settings
from tests.support.tables import BASE_TIME, write_tables

CONNECTOR = "stand_in"
BROKER = Broker("broker.invalid:9092", connector=CONNECTOR)


def connector(output_dir: Path, incoming_rows: list[tuple]):
    """Return a fake Kafka data source that streams `incoming_rows` and records writes in `output_dir`.

    The classes are defined locally so that they are pickled by value when sent to tasks.
    """

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(incoming_rows[start["read"] :]), {"read": len(incoming_rows)}

        def readBetweenOffsets(self, start, end):
            return iter(incoming_rows[start["read"] : end["read"]])

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            if "unreachable" in self.options["kafka.bootstrap.servers"]:
                raise ConnectionError("the broker is unreachable")
            lines = [
                json.dumps([self.options["topic"], row.key, row.value]) + "\n"
                for row in rows
            ]
            with open(output_dir / "sent", "a") as sent_file, open(
                output_dir / "tasks", "a"
            ) as tasks_file:
                sent_file.write("".join(lines))
                tasks_file.write(f"{len(lines)}\n")
            return WriterCommitMessage()

    class FakeBatchReader(DataSourceReader):
        def __init__(self, topics):
            self.topics = topics

        def read(self, partition):
            sent = enumerate(
                map(json.loads, (output_dir / "sent").read_text().splitlines())
            )
            rows = [
                (key.encode(), value.encode(), topic, 0, offset, None)
                for offset, (topic, key, value) in sent
            ]
            return (row for row in incoming_rows + rows if row[2] in self.topics)

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return CONNECTOR

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            (output_dir / "consumer").write_text(json.dumps(dict(self.options)))
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            (output_dir / "producer").write_text(json.dumps(dict(self.options)))
            return FakeWriter(dict(self.options))

        def reader(self, schema):
            return FakeBatchReader(self.options["subscribe"].split(","))

    (output_dir / "sent").touch()
    return FakeKafkaDataSource


def create_broker_session(spark, output_dir, incoming_rows=()):
    session = create_session_with_settings(spark, {})
    session.dataSource.register(connector(output_dir, list(incoming_rows)))
    return session


def make_broker_record(topic, partition, offset, elapsed_seconds, value):
    return (
        b"bo",
        value,
        topic,
        partition,
        offset,
        BASE_TIME + timedelta(seconds=elapsed_seconds),
    )


INCOMING_RECORDS = [
    make_broker_record(BLOCK.topic, 1, 70, 10, b"bo|ann|BLOCK"),
    make_broker_record(BLOCK.topic, 1, 71, 30, b"bo|ann|BLOCK"),
    # The timestamp is out of order due to producer clock skew, but the offset still orders the unblock last.
    make_broker_record(BLOCK.topic, 1, 72, 5, b"bo|ann|UNBLOCK"),
    make_broker_record(WORD.topic, 2, 900, 30, b"spam|ADD"),
    make_broker_record("chat", 0, 0, 9, b"m1|ann|bo|spam before the block"),
    make_broker_record("chat", 0, 1, 20, b"m2|ann|bo|spam during the block"),
    make_broker_record("chat", 2, 0, 30, b"m3|ann|bo|spam after it \xff"),
    make_broker_record("chat", 2, 1, 31, None),
]
EXPECTED_DELIVERED = [
    ("bo", "m1|ann|bo|spam before the block"),
    ("bo", "m3|ann|bo|**** after it \N{REPLACEMENT CHARACTER}"),
]


def keys_and_values(records_df):
    return [row[1:] for row in sorted(to_tuples(records_df))]


def test_batch_jobs_read_topics_directly_or_from_archive(spark, tmp_path):
    session = create_broker_session(spark, tmp_path, INCOMING_RECORDS)
    broker_input = BrokerInput(BROKER, names={MESSAGE: "chat"})
    archive = TopicArchive(session)
    archive.catch_up(broker_input)
    for logs in (broker_input.logs(session), archive.logs(from_broker=True)):
        assert keys_and_values(write_filtered(session, logs)) == EXPECTED_DELIVERED


def test_broker_record_moderation_matches_sequential_reference(spark, sample_data):
    def decode(raw_bytes):
        return None if raw_bytes is None else raw_bytes.decode(errors="replace")

    merged = run_sql(
        """SELECT topic, record_key, record_value FROM broker_records
           ORDER BY max(sent_at) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset),
                    topic = 'messages', topic = 'banned_words', topic_partition, record_offset""",
        sample_data("sf0.01"),
    )
    source_by_topic = {
        record_format.topic: record_format.source for record_format in ALL_FORMATS
    }
    records = [
        (source_by_topic[topic], *map(decode, record))
        for topic, *record in to_tuples(merged)
        if topic in source_by_topic
    ]
    assert to_multiset(
        moderate_broker_records(spark, sample_data("sf0.01")).drop("seq")
    ) == sequential.moderate(records)


def test_job_requiring_global_seq_rejects_broker_input(spark):
    with pytest.raises(ValueError, match="shared seq"):
        DeliverOnce(spark).catch_up(BrokerInput(BROKER))


def test_topics_without_global_order_are_merged_by_timestamp(spark, tmp_path):
    job = LiveModeration(
        create_broker_session(spark, tmp_path, INCOMING_RECORDS),
        topic=BrokerTopic(BROKER, FILTERED_TOPIC),
    )
    job.catch_up(BrokerInput(BROKER, StartMode.LATEST, {MESSAGE: "chat"}))
    assert sorted(keys_and_values(job.result())) == EXPECTED_DELIVERED
    consumer_opts = json.loads((tmp_path / "consumer").read_text())
    assert (consumer_opts["subscribe"], consumer_opts["startingoffsets"]) == (
        "chat,blocked_users,banned_words",
        "latest",
    )


def test_sends_are_durable_and_preserve_per_key_order(spark, tmp_path):
    rows = [
        (seq, f"user{seq % 3}", f"target{seq}", True) for seq in reversed(range(60))
    ]
    topic_df = publish_block_events(
        create_broker_session(spark, tmp_path),
        write_tables(tmp_path, block_outbox=rows),
        broker=BROKER,
    )
    sent_values = [
        value for _, key, value in sorted(to_tuples(topic_df)) if key == "user1"
    ]
    assert sent_values == [f"user1|target{seq}|BLOCK" for seq in range(1, 60, 3)]
    producer_opts = json.loads((tmp_path / "producer").read_text())
    assert (
        producer_opts["topic"],
        producer_opts["kafka.acks"],
        producer_opts["kafka.retries"],
    ) == ("blocked_users", "all", "3")


def test_messages_for_one_receiver_are_published_by_multiple_tasks(spark, tmp_path):
    session = create_broker_session(spark, tmp_path)
    column_exprs = (
        "id AS seq",
        "string(id) AS message_id",
        "'ann' AS sender",
        "'bo' AS receiver",
        "'hi' AS text",
    )
    outbox = {
        "message_outbox": session.range(40, numPartitions=4).selectExpr(*column_exprs)
    }
    topic_df = publish_messages(session, outbox, broker=BROKER)
    assert sorted(keys_and_values(topic_df)) == sorted(
        ("bo", f"{seq}|ann|bo|hi") for seq in range(40)
    )
    assert (tmp_path / "tasks").read_text().split() == ["10"] * 4


def test_batch_exceeding_seq_range_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(inputs, "SEQS_PER_BATCH", 2)
    with pytest.raises(ValueError, match="maxOffsetsPerTrigger"):
        BrokerInput(BROKER).sequence(spark.range(3), 0)


def test_send_failure_fails_job(spark, tmp_path):
    data = write_tables(tmp_path, block_outbox=[(1, "bo", "ann", True)])
    unreachable_broker = Broker("unreachable.invalid", connector=CONNECTOR)
    with pytest.raises(PySparkException, match="unreachable"):
        publish_block_events(
            create_broker_session(spark, tmp_path), data, broker=unreachable_broker
        )


def test_batch_sequencing_does_not_materialize_record_values(either_spark):
    records_df = either_spark.range(200).selectExpr(
        "if(id % 5 = 0, 'block', 'message') AS source",
        "id div 3 AS seq",
        "'bo' AS record_key",
        "array_join(transform(sequence(1, 300), place -> md5(concat(id, ' ', place))), '') AS record_value",
        "nullif(int(id % 3), 2) AS topic_partition",
        "timestamp_seconds(id + id * 37 % 20) AS sent_at",
    )
    ordered = []
    bytes_written = measure_bytes_written(
        either_spark,
        lambda: ordered.extend(to_tuples(BrokerInput(BROKER).sequence(records_df, 0))),
    )
    assert sorted(ordered) == sorted(to_tuples(with_global_seq(records_df)))
    assert bytes_written < 0.1 * sum(len(row[3]) for row in ordered)
