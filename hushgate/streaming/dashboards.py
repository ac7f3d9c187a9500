"""Streaming aggregates of moderated traffic, by hour and by conversation session."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from hushgate.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    utc_hour,
)
from hushgate.operators.verdicts import BLOCKED, CENSORED, verdict_counts
from hushgate.sources.datasets import InputData
from hushgate.sources.tables import KeyedTable, hash_bucket
from hushgate.sources.workspace import materialize
from hushgate.streaming.batches import Batch
from hushgate.streaming.jobs import RuleTrackingJob
from hushgate.streaming.replay import replay

SESSION_GAP_SECONDS = 30 * 60

_USER_PAIR_COLUMNS = ("user_a", "user_b")


class VerdictWindows(RuleTrackingJob):
    """Maintains `hourly_verdicts`: message counts by UTC hour and verdict.

    Windows use event time, so a late message is counted in the hour it was sent.
    """

    @property
    def counts(self) -> KeyedTable:
        """The output table of hourly counts."""
        schema = "window_start timestamp, verdict string, messages bigint"
        return KeyedTable(
            self.spark,
            self.output.table("hourly_verdicts"),
            schema,
            ("window_start", "verdict"),
        )

    def emit(self, batch: Batch) -> None:
        batch_counts_df = (
            self.judge(batch)
            .groupBy(utc_hour(col("sent_at")).alias("window_start"), "verdict")
            .count()
        )
        joined_df = batch_counts_df.join(
            self.counts.read(batch.id), list(self.counts.keys), "left"
        )
        self.counts.upsert(
            batch.id,
            joined_df.withColumn(
                "messages", col("count") + coalesce("messages", lit(0))
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class ConversationSessions(RuleTrackingJob):
    """Maintains `sessions`: messages between two users in either direction, split at gaps of over 30 minutes.

    A late message may extend a stored session or merge two, in which case they are replaced. Messages are
    pre-aggregated per half hour before merging, so even the most active pair has only 48 rows per day to sort.
    """

    @property
    def sessions(self) -> KeyedTable:
        """The output table of sessions."""
        schema = (
            "user_a string, user_b string, started_at timestamp, ended_at timestamp, "
            "messages bigint, blocked bigint, censored bigint"
        )
        path = self.output.table("sessions")
        return KeyedTable(
            self.spark,
            path,
            schema,
            (*_USER_PAIR_COLUMNS, "started_at"),
            slot=hash_bucket(*_USER_PAIR_COLUMNS),
        )

    def emit(self, batch: Batch) -> None:
        new_df = materialize(_aggregate_half_hour_segments(self.judge(batch)))
        stored_df = self.sessions.read_for(
            new_df.select(*_USER_PAIR_COLUMNS), batch.message_count, batch.id
        )
        segments_df = new_df.withColumn("is_new", lit(True)).unionByName(
            stored_df.withColumn("is_new", lit(False))
        )
        self.sessions.apply(batch.id, _get_session_changes(segments_df))

    def result(self) -> DataFrame:
        return self.sessions.read()


def _aggregate_half_hour_segments(verdicts_df: DataFrame) -> DataFrame:
    """Aggregate each user pair's messages into half-hour segments, which are too short to contain a session gap."""
    grouped = verdicts_df.groupBy(
        least("sender", "receiver").alias("user_a"),
        greatest("sender", "receiver").alias("user_b"),
        period_index(col("sent_at"), SESSION_GAP_SECONDS).alias("period"),
    )
    time_bounds = (
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
    )
    return grouped.agg(*time_bounds, *verdict_counts(BLOCKED, CENSORED)).drop("period")


def _get_session_changes(segments_df: DataFrame) -> DataFrame:
    """Return an upsert for each session with new messages, and a delete for each stored session merged into it.

    A session is keyed by its first segment. Stored rows sort first on ties, so no key is both upserted and deleted.
    """
    preceding_window = (
        Window.partitionBy(*_USER_PAIR_COLUMNS)
        .orderBy("started_at", "is_new")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(
        F.max("ended_at").over(preceding_window), col("started_at")
    )
    marked_df = segments_df.withColumn(
        "opens",
        coalesce(gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND, lit(True)),
    )
    running_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sessionized_df = marked_df.withColumn(
        "session", count_if("opens").over(running_window)
    )

    session_window = Window.partitionBy(*_USER_PAIR_COLUMNS, "session")
    totals_df = sessionized_df.withColumns(
        {
            **{
                name: F.sum(name).over(session_window)
                for name in ("messages", BLOCKED, CENSORED)
            },
            "ended_at": F.max("ended_at").over(session_window),
            "has_news": bool_or("is_new").over(session_window),
            "deleted": ~col("opens"),
        }
    )
    return totals_df.filter(
        when(col("opens"), col("has_news")).otherwise(~col("is_new"))
    )


def stream_verdict_windows(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs through the streaming job and return hourly counts per verdict."""
    return replay(VerdictWindows(spark, output), data)


def stream_conversation_sessions(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs through streaming sessionization and return each session with its moderation counts."""
    return replay(ConversationSessions(spark, output), data)
