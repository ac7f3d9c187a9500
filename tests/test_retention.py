"""Retention and expiry of old records. The chat data is synthetic."""

from datetime import timedelta

import pytest

from hushgate.logs import ChatLogs
from hushgate.plans import retention
from hushgate.plans.retention import FIRST_RETAINED_DATE, expire_history
from tests.support.comparing import to_multiset, to_tuples
from tests.support.tables import BASE_TIME, write_logs

SECOND_DAY = BASE_TIME.date() + timedelta(days=1)

# Each record is sent `seq` seconds after BASE_TIME. The second day starts at 7200.
RECORDS = [
    (1, "block", None, "bo|ann|BLOCK"),
    (2, "block", None, "bo|ann|BLOCK"),
    (3, "word", None, "spam|ADD"),
    (4, "word", None, "SPAM|REMOVE"),
    (5, "word", None, " |ADD"),
    (7199, "message", None, "m1|cy|bo|too old"),
    (7200, "message", None, "broken"),
    (7200, "word", None, "junk|ADD"),
    (7200, "block", None, "broken"),
    (7201, "block", None, ""),
]
EXPECTED_RETAINED = {("block", 2), ("message", 7200), ("word", 7200), ("block", 7201)}


def test_interrupted_expiry_leaves_logs_readable_and_completes_on_rerun(
    spark, tmp_path, monkeypatch
):
    data_dir = write_logs(tmp_path, RECORDS)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="crashed"):
        patch.setattr(
            retention,
            "needed_rule_records",
            lambda log_df, *_: log_df.filter("raise_error('crashed') IS NULL"),
        )
        expire_history(spark, data_dir, data_dir, SECOND_DAY)
    assert ChatLogs(spark, data_dir).all_records().count() == len(RECORDS) - 1

    for deleted_counts in ([2, 0, 3], [0, 0, 0]):
        assert (
            set(
                to_tuples(
                    expire_history(spark, data_dir, data_dir, SECOND_DAY).select(
                        "source", "seq"
                    )
                )
            )
            == EXPECTED_RETAINED
        )
        report = sorted(to_tuples(spark.read.parquet(f"{data_dir}/expiry")))
        assert report == list(
            zip(["block", "message", "word"], [2, 1, 1], deleted_counts)
        )


def test_expiry_preserves_verdicts_of_retained_messages(spark, sample_data, tmp_path):
    expire_history(spark, sample_data("sf0.001"), str(tmp_path), FIRST_RETAINED_DATE)
    full_logs = ChatLogs(spark, sample_data("sf0.001"))
    retained_logs = ChatLogs(spark, str(tmp_path))
    retained_verdicts = to_multiset(retained_logs.judged())
    assert retained_verdicts and retained_verdicts < to_multiset(full_logs.judged())
    assert to_multiset(retained_logs.block_list()) == to_multiset(
        full_logs.block_list()
    ) and to_multiset(retained_logs.word_list()) == to_multiset(full_logs.word_list())
