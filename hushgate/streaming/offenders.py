"""Streaming alerts for senders with several consecutive blocked or censored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from hushgate.concurrency import run_concurrently
from hushgate.operators.running import top_n_per_key, with_running_aggregates
from hushgate.operators.verdicts import is_flagged
from hushgate.sources.datasets import InputData
from hushgate.sources.tables import BatchTable, KeyedTable, hash_bucket
from hushgate.sources.workspace import materialize
from hushgate.streaming.batches import Batch
from hushgate.streaming.jobs import RuleTrackingJob
from hushgate.streaming.replay import replay

ALERT_STREAK_LENGTH = 3


class RepeatOffenders(RuleTrackingJob):
    """Appends to `alerts` once per streak, on a sender's third consecutive blocked or censored message.

    Only a clean message ends a streak. Between batches, an open streak is stored as the seqs of its first three
    messages.
    """

    @property
    def alerts(self) -> BatchTable:
        """The output table of alerts."""
        return BatchTable(
            self.spark,
            self.output.table("alerts"),
            "sender string, first_seq bigint, alert_seq bigint",
        )

    @property
    def open_runs(self) -> KeyedTable:
        """The state table of open streaks, for senders whose latest message was blocked or censored."""
        schema = "sender string, seqs array<bigint>"
        return KeyedTable(
            self.spark,
            f"{self.progress}/open_runs",
            schema,
            ("sender",),
            slot=hash_bucket("sender"),
        )

    def emit(self, batch: Batch) -> None:
        verdicts_df = self.judge(batch).select(
            "sender", "seq", is_flagged().alias("flagged"), lit(True).alias("is_new")
        )
        new_df = materialize(verdicts_df)
        stored_df = self.open_runs.read_for(
            new_df.select("sender"), batch.message_count, batch.id
        ).select(
            "sender",
            explode("seqs").alias("seq"),
            lit(True).alias("flagged"),
            lit(False).alias("is_new"),
        )
        streaks_df = materialize(_summarize_streaks(new_df.unionByName(stored_df)))
        triggered_df = streaks_df.filter(
            col("is_new") & (size("seqs") == ALERT_STREAK_LENGTH)
        )
        alerts_df = triggered_df.withColumns(
            {"first_seq": array_min("seqs"), "alert_seq": array_max("seqs")}
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.write(batch.id, alerts_df),
            lambda: self.open_runs.apply(
                batch.id, _get_open_streak_changes(streaks_df, new_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _summarize_streaks(verdicts_df: DataFrame) -> DataFrame:
    """Return each streak, keyed by sender and preceding clean message, with its first `seqs` and whether any is new."""
    clean_seq = when(~col("flagged"), col("seq"))
    flagged_df = with_running_aggregates(
        verdicts_df, ["sender"], ["seq"], last_clean=(F.max, clean_seq)
    ).filter("flagged")
    grouped = top_n_per_key(
        flagged_df, ["sender", "last_clean"], ["seq"], ALERT_STREAK_LENGTH, "place"
    ).groupBy("sender", "last_clean")
    return grouped.agg(
        sort_array(collect_list("seq")).alias("seqs"), bool_or("is_new").alias("is_new")
    )


def _get_open_streak_changes(
    streaks_df: DataFrame, new_verdicts_df: DataFrame
) -> DataFrame:
    """Return each sender's latest streak if it changed.

    A clean message starts an empty streak, which deletes the stored one.
    """
    empty_streaks_df = new_verdicts_df.filter(~col("flagged")).select(
        "sender",
        col("seq").alias("last_clean"),
        array().cast("array<bigint>").alias("seqs"),
        "is_new",
    )
    latest_streak = F.max(struct("last_clean", "seqs", "is_new")).alias("run")
    latest_df = (
        streaks_df.unionByName(empty_streaks_df).groupBy("sender").agg(latest_streak)
    )
    return latest_df.filter("run.is_new").select(
        "sender", "run.seqs", (size("run.seqs") == 0).alias("deleted")
    )


def stream_repeat_offenders(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs through repeat offender detection and return the alerts."""
    return replay(RepeatOffenders(spark, output), data)
