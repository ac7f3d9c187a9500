"""Reports on the change history of the block list and the word list."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    percentile_approx,
)

from hushgate.formats import RULE_FORMATS, RuleFormat
from hushgate.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from hushgate.logs import ChatLogs
from hushgate.operators.ingest import has_action, union_all, with_source
from hushgate.operators.rules import (
    event_rule_key,
    get_open_rule_intervals,
    rule_key,
    spans,
    with_prior_state,
)
from hushgate.sources.datasets import InputData

LIFETIME_PERCENTILES = (10, 25, 50, 75, 90, 99)


def _union_rule_reports(
    logs: ChatLogs, build_report: Callable[[DataFrame, RuleFormat], DataFrame]
) -> DataFrame:
    return union_all(
        with_source(build_report(logs.parsed(rule_format), rule_format), rule_format)
        for rule_format in RULE_FORMATS
    )


def rules_as_of(
    spark: SparkSession, data: InputData, cut: int | None = None
) -> DataFrame:
    """Return a snapshot of both lists as of seq `cut`, with the seq at which each rule became active."""
    logs = ChatLogs(spark, data)
    return _union_rule_reports(
        replace(logs, up_to_seq=logs.cut(cut)),
        lambda events_df, rule_format: get_open_rule_intervals(
            events_df, rule_format
        ).select(rule_key(rule_format), "since_seq"),
    )


def rule_changes_daily(spark: SparkSession, data: InputData) -> DataFrame:
    """Count added rules, removed rules and no-op events per list and UTC day, with the running list size."""

    def count_daily_changes(events_df: DataFrame, rule_format: RuleFormat) -> DataFrame:
        was_listed = col("was_listed")
        is_listed = col(rule_format.flag) & col(rule_format.keys[0]).isNotNull()
        by_day = with_prior_state(events_df, rule_format).groupBy(
            utc_day(col("sent_at")).alias("sent_day")
        )
        return by_day.agg(
            count_if(is_listed & ~was_listed).alias("added"),
            count_if(was_listed & ~is_listed).alias("removed"),
            count_if(is_listed == was_listed).alias("ineffective"),
        )

    running_size = F.sum(col("added") - col("removed")).over(
        Window.partitionBy("source").orderBy("sent_day")
    )
    return _union_rule_reports(ChatLogs(spark, data), count_daily_changes).withColumn(
        "list_size", running_size
    )


def unknown_actions(spark: SparkSession, data: InputData) -> DataFrame:
    """Find rule events with a misspelled or unknown action, and flag those that silently removed a block or ban."""

    def find_unknown_actions(
        events_df: DataFrame, rule_format: RuleFormat
    ) -> DataFrame:
        unknown_df = with_prior_state(events_df, rule_format).filter(
            ~col(rule_format.flag) & ~has_action(rule_format.remove_action)
        )
        return unknown_df.select(
            "seq",
            event_rule_key(rule_format),
            col("action").alias("raw_action"),
            col("was_listed").alias("lifted"),
        )

    return _union_rule_reports(ChatLogs(spark, data), find_unknown_actions)


def approx_rule_lifetimes(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate lifetime percentiles, in seconds, for blocks and bans that have been removed."""

    def compute_lifetimes(events_df: DataFrame, rule_format: RuleFormat) -> DataFrame:
        seconds = floor(
            micros_between(col("from_sent_at"), col("to_sent_at")) / MICROS_PER_SECOND
        )
        closed_intervals_df = spans(events_df, rule_format, "sent_at").dropna(
            subset="to_seq"
        )
        return closed_intervals_df.select(greatest(seconds, lit(0)).alias("seconds"))

    per_source_df = (
        _union_rule_reports(ChatLogs(spark, data), compute_lifetimes)
        .groupBy("source")
        .agg(
            count("*").alias("spans"),
            percentile_approx(
                "seconds", [pct / 100 for pct in LIFETIME_PERCENTILES]
            ).alias("estimates"),
        )
    )
    by_percentile = explode(
        map_from_arrays(lit(list(LIFETIME_PERCENTILES)), "estimates")
    )
    percentiles_df = per_source_df.select(
        "source", "spans", by_percentile.alias("pct", "lifetime_seconds")
    )
    return percentiles_df.select("source", "pct", "spans", "lifetime_seconds")
