"""End-to-end tests that run a short sample chat through each moderation mode and check the exact output."""

import pytest

from hushgate.formats import ALL_FORMATS
from hushgate.plans.moderation import moderate, write_filtered
from hushgate.plans.publishing import publish_and_moderate
from hushgate.sources.dumps import read_lines
from hushgate.streaming.inputs import FolderInput
from hushgate.streaming.live import moderate_stream
from tests.support.comparing import to_multiset, to_tuples
from tests.support.tables import write_logs, write_tables
from tests.support.walkthrough import EXPECTED_FILTERED, RECORDS


@pytest.mark.parametrize("job", [write_filtered, moderate_stream])
def test_applies_point_in_time_rules_to_each_message(spark, tmp_path, job):
    assert (
        sorted(to_tuples(job(spark, write_logs(tmp_path, RECORDS))))
        == EXPECTED_FILTERED
    )


def test_moderate_applies_final_rule_state_to_all_messages(spark, tmp_path):
    assert [
        row[-1]
        for row in sorted(to_tuples(moderate(spark, write_logs(tmp_path, RECORDS))))
    ] == [
        "hello bob",
        "this is **** text",
        "badword should be hidden",
        "normal message for alice",
        "hello after unblock",
        "badword is visible again",
    ]


def test_moderate_output_matches_for_text_dumps_and_logs(spark, tmp_path):
    for record_format in ALL_FORMATS:
        (tmp_path / record_format.topic).write_text(
            "\n".join(row[-1] for row in RECORDS if row[1] == record_format.source)
        )
    dumps = {
        record_format.log: read_lines(spark, f"{tmp_path}/{record_format.topic}")
        for record_format in ALL_FORMATS
    }
    assert to_multiset(moderate(spark, dumps).drop("seq")) == to_multiset(
        moderate(spark, write_logs(tmp_path, RECORDS)).drop("seq")
    )


def test_outbox_rows_are_published_as_expected_topic_records(spark, tmp_path):
    initial_records = RECORDS[:8]
    data = write_tables(
        tmp_path / "data",
        word_outbox=[(1, "spam", True), (2, "badword", True)],
        block_outbox=[(3, "bob", "alice", True), (4, "alice", "david", False)],
        message_outbox=[
            (seq, *line.split("|"))
            for seq, source, _, line in initial_records
            if source == "message"
        ],
    )
    assert (
        sorted(to_tuples(publish_and_moderate(spark, data, str(tmp_path))))
        == EXPECTED_FILTERED[:2]
    )
    published_records = [
        (seq, record_format.source, key, line)
        for record_format, topic in FolderInput.under(
            f"{tmp_path}/topics"
        ).topics.items()
        for seq, key, line, *_ in to_tuples(topic.read(spark))
    ]
    assert sorted(published_records) == initial_records
