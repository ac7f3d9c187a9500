"""Tests for the command-line interface."""

import pytest

from hushgate.catalog import JOBS, LIVE_JOBS
from hushgate.cli import build_parser, main
from hushgate.formats import ALL_FORMATS
from hushgate.logs import ChatLogs
from hushgate.sources.schemas import RECORD_COLUMNS
from hushgate.streaming.inputs import FolderInput
from tests.support.comparing import to_tuples
from tests.support.tables import write_logs
from tests.support.walkthrough import EXPECTED_FILTERED, RECORDS


def test_every_job_has_help(capsys):
    parser = build_parser()
    for command in [
        *([name] for name in JOBS),
        *(["live", name] for name in LIVE_JOBS),
        [],
        ["live"],
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_batch_job_accepts_separate_log_paths(spark, tmp_path):
    data = write_logs(tmp_path / "data", RECORDS)
    log_args = [
        f"--{record_format.source}-log={data}/{record_format.log}.parquet"
        for record_format in ALL_FORMATS
    ]
    main(["moderate_history", *log_args, f"--output={tmp_path}/output"])
    assert (
        sorted(to_tuples(spark.read.parquet(f"{tmp_path}/output/filtered")))
        == EXPECTED_FILTERED
    )


def test_save_option_writes_report(spark, tmp_path):
    main(
        [
            "rules_as_of",
            f"--data={write_logs(tmp_path, RECORDS)}",
            "--cut=1",
            f"--save={tmp_path}/rules",
        ]
    )
    assert to_tuples(spark.read.parquet(f"{tmp_path}/rules")) == [("word", "spam", 1)]


def test_live_job_publishes_to_topic(spark, tmp_path):
    logs = ChatLogs(spark, write_logs(tmp_path / "data", RECORDS))
    for record_format, topic in FolderInput.under(f"{tmp_path}/topics").topics.items():
        topic.append(logs.raw(record_format))
    main(
        [
            "live",
            "moderate",
            f"--topics={tmp_path}/topics",
            f"--output={tmp_path}/output",
            "--publish-to",
            "--once",
        ]
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/topics/filtered_messages")
    assert sorted(to_tuples(filtered_df.select(*RECORD_COLUMNS))) == EXPECTED_FILTERED
