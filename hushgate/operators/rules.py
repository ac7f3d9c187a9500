"""Derive the current state and history of a rule list from its changelog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when

from hushgate.formats import WORD, RuleFormat
from hushgate.functions.lines import join_fields
from hushgate.functions.text import lower_case
from hushgate.operators.ingest import with_source
from hushgate.operators.running import with_running_aggregates


def rule_key(rule_format: RuleFormat) -> Column:
    """Return the string key of a rule: `blocker|blocked_user`, or the word list entry."""
    return join_fields(*rule_format.keys).alias("rule_key")


def event_rule_key(rule_format: RuleFormat) -> Column:
    """Return the `rule_key` of a parsed event. Blank words also get a key, although they never produce an entry."""
    return (
        lower_case(col("word")).alias("rule_key")
        if rule_format == WORD
        else rule_key(rule_format)
    )


def rule_updates(events: DataFrame, rule_format: RuleFormat) -> DataFrame:
    """Return one audit row per event: source, seq, timestamp, rule key and operation (`added` or `removed`)."""
    operation = (
        when(col(rule_format.flag), "added").otherwise("removed").alias("operation")
    )
    return with_source(
        events.select("seq", "sent_at", event_rule_key(rule_format), operation),
        rule_format,
    )


def latest_events(
    events: DataFrame, rule_format: RuleFormat, *extra_cols: str
) -> DataFrame:
    """Return the flag, `last_seq` and `extra_cols` of the latest event for each rule."""
    latest_values = (
        max_by(name, "seq").alias(name) for name in (rule_format.flag, *extra_cols)
    )
    return (
        events.dropna(subset=rule_format.keys)
        .groupBy(*rule_format.keys)
        .agg(F.max("seq").alias("last_seq"), *latest_values)
    )


def get_active_rules(events: DataFrame, rule_format: RuleFormat) -> DataFrame:
    """Return the rules whose latest event is an add, with that event's seq as `last_seq`."""
    return (
        latest_events(events, rule_format)
        .filter(rule_format.flag)
        .drop(rule_format.flag)
    )


def with_prior_state(events: DataFrame, rule_format: RuleFormat) -> DataFrame:
    """Add `was_listed`: whether the rule was active immediately before the event."""
    is_add = col(rule_format.flag)
    seq = col("seq")
    with_history = with_running_aggregates(
        events,
        rule_format.keys,
        ["seq"],
        _last_add=(F.max, when(is_add, seq)),
        _last_event=(F.max, seq),
    )
    was_active = col(rule_format.keys[0]).isNotNull() & (
        col("_last_add") == col("_last_event")
    )
    return with_history.withColumn("was_listed", coalesce(was_active, lit(False))).drop(
        "_last_add", "_last_event"
    )


def spans(events: DataFrame, rule_format: RuleFormat, *extra_cols: str) -> DataFrame:
    """Return each rule's validity intervals, from `from_seq` to `to_seq`, which is null for an open interval.

    The `extra_cols` of the opening and closing events are included with the prefixes `from_` and `to_`.
    """
    is_add = col(rule_format.flag)
    seq = col("seq")
    # Group events by the preceding removal: each group has any number of adds, then at most one closing removal.
    grouped = with_running_aggregates(
        events.dropna(subset=rule_format.keys),
        rule_format.keys,
        ["seq"],
        _last_removal=(F.max, when(~is_add, seq)),
    ).groupBy(*rule_format.keys, "_last_removal")
    interval_bounds = (
        min_by(name, when(condition, seq)).alias(f"{prefix}_{name}")
        for name in ("seq", *extra_cols)
        for prefix, condition in (("from", is_add), ("to", ~is_add))
    )
    return (
        grouped.agg(*interval_bounds)
        .filter(col("from_seq").isNotNull())
        .drop("_last_removal")
    )


def get_open_rule_intervals(events: DataFrame, rule_format: RuleFormat) -> DataFrame:
    """Return the active rules with `since_seq`, the start of their open interval. Repeated adds do not reset it."""
    open_intervals = spans(events, rule_format).filter(col("to_seq").isNull())
    return open_intervals.select(*rule_format.keys, col("from_seq").alias("since_seq"))
