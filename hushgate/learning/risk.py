"""Prediction of the probability that a first message leads to a block."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, ln, log1p, struct, when

from hushgate.formats import BLOCK
from hushgate.learning.scoring import (
    report_model_metrics,
    train_classifier,
    with_probability,
)
from hushgate.logs import ChatLogs
from hushgate.operators.blocking import PAIR_COLUMNS, as_message_pairs
from hushgate.operators.ingest import union_all
from hushgate.operators.running import with_running_aggregates
from hushgate.operators.verdicts import BLOCKED, CENSORED, CLEAN, VERDICTS, has_verdict
from hushgate.sources.datasets import InputData, OutputFolder
from hushgate.sources.workspace import materialize

# Per-user history counters: messages sent by verdict, plus first contacts and blocks, both made and received.
_ACTIVITY_COUNTERS = (
    *VERDICTS,
    "contacts_made",
    "contacts_received",
    "blocks_made",
    "blocks_received",
)


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions derived from the first contact and from the sender's and receiver's history."""
    sender_history = col("sender_past")
    receiver_history = col("receiver_past")
    sent_count = (
        sender_history[BLOCKED] + sender_history[CENSORED] + sender_history[CLEAN]
    )

    def smoothed_log_rate(event_count: Column, total_count: Column) -> Column:
        """Return the log of the observed rate, smoothed towards a prior of 0.1."""
        return ln((event_count + 0.5) / (total_count + 5))

    return {
        "is_censored": has_verdict(CENSORED).cast("double"),
        "log_length": log1p("length"),
        "sender_activity": log1p(sent_count),
        "sender_reach": log1p(sender_history["contacts_made"]),
        "sender_popularity": log1p(sender_history["contacts_received"]),
        "sender_censored_rate": smoothed_log_rate(
            sender_history[CENSORED], sent_count - sender_history[BLOCKED]
        ),
        "sender_dropped_rate": smoothed_log_rate(sender_history[BLOCKED], sent_count),
        "sender_blocked_rate": smoothed_log_rate(
            sender_history["blocks_received"], sender_history["contacts_made"]
        ),
        "receiver_popularity": log1p(receiver_history["contacts_received"]),
        "receiver_blocking_rate": smoothed_log_rate(
            receiver_history["blocks_made"], receiver_history["contacts_received"]
        ),
    }


def build_first_contact_features(
    verdicts_df: DataFrame, block_events_df: DataFrame
) -> DataFrame:
    """Build point-in-time features for each sender's first message to another user, if it was delivered."""
    messages_df = materialize(
        verdicts_df.select(
            "seq", *PAIR_COLUMNS, "verdict", length("text").alias("length")
        )
    )
    first_messages = messages_df.filter(col("sender") != col("receiver")).groupBy(
        *PAIR_COLUMNS
    )
    first_messages = first_messages.agg(
        F.min(struct("seq", "verdict", "length")).alias("first")
    ).select(*PAIR_COLUMNS, "first.*")
    contacts_df = materialize(first_messages.filter(~has_verdict(BLOCKED)))
    blocks_df = block_events_df.filter("blocked")

    def to_user_events(df: DataFrame, user_col: str, event_type: Column) -> DataFrame:
        return df.select(col(user_col).alias("user"), "seq", event_type.alias("deed"))

    timeline_df = union_all(
        [
            to_user_events(messages_df, "sender", col("verdict")),
            to_user_events(contacts_df, "sender", lit("contacts_made")),
            to_user_events(contacts_df, "receiver", lit("contacts_received")),
            to_user_events(blocks_df, "blocker", lit("blocks_made")),
            to_user_events(blocks_df, "blocked_user", lit("blocks_received")),
        ]
    )
    counters = {
        event_type: (F.sum, (col("deed") == event_type).cast("int"))
        for event_type in _ACTIVITY_COUNTERS
    }
    running_counts_df = with_running_aggregates(
        timeline_df, ["user"], ["seq", "deed"], **counters
    ).fillna(0)
    history_event_types = {
        "sender_past": "contacts_made",
        "receiver_past": "contacts_received",
    }
    history_df = (
        running_counts_df.filter(col("deed").isin(*history_event_types.values()))
        .groupBy("seq")
        .agg(
            *(
                F.max(
                    when(col("deed") == event_type, struct(*_ACTIVITY_COUNTERS))
                ).alias(name)
                for name, event_type in history_event_types.items()
            )
        )
    )
    return contacts_df.join(history_df, "seq").select(
        "seq",
        *PAIR_COLUMNS,
        *(expr.alias(name) for name, expr in _feature_columns().items())
    )


def _with_block_label(
    contacts_df: DataFrame, block_events_df: DataFrame, label_col: str
) -> DataFrame:
    last_blocks_df = (
        as_message_pairs(block_events_df.filter("blocked"))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("seq").alias("last_block"))
    )
    blocked_later = coalesce(col("last_block") > col("seq"), lit(False))
    return (
        contacts_df.join(last_blocks_df, list(PAIR_COLUMNS), "left")
        .withColumn(label_col, blocked_later)
        .drop("last_block")
    )


def _train_risk_model(training_df: DataFrame, model_path: str) -> None:
    feature_names = list(_feature_columns())
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    train_classifier(
        [assembler],
        materialize(training_df),
        [lit(0.0).alias(name) for name in feature_names],
        model_path,
    )


def block_risk(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    cut: int | None = None,
) -> DataFrame:
    """Train on records up to the cutoff to predict which first contacts get blocked, and score later contacts.

    Writes `model`, `risks` and `quality`.
    """
    logs = ChatLogs(spark, data)
    folder = OutputFolder(spark, output)
    block_events_df = logs.parsed(BLOCK)
    is_training = col("seq") <= logs.cut(cut)
    contacts_df = materialize(
        build_first_contact_features(logs.judged(), block_events_df)
    )
    _train_risk_model(
        _with_block_label(
            contacts_df.filter(is_training),
            block_events_df.filter(is_training),
            "label",
        ),
        folder.table("model"),
    )
    predictions_df = with_probability(
        contacts_df.filter(~is_training), folder.table("model"), "risk"
    )
    predictions_df = _with_block_label(predictions_df, block_events_df, "later_blocked")
    risks_df = folder.write(
        "risks",
        predictions_df.select("seq", "sender", "receiver", "later_blocked", "risk"),
    )
    report_model_metrics(folder, risks_df, "later_blocked", "risk")
    return risks_df
