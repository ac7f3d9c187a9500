"""Helpers for creating Spark sessions with isolated configuration."""

from pyspark.sql import SparkSession

from hushgate import limits
from hushgate.session import with_recommended_settings

LARGE_SCALE_SETTINGS = {
    limits.INLINE_WORD_ROWS.setting: "1",
    limits.EVENTS_PER_RULE.setting: "8",
    limits.EVENTS_PER_PAGE.setting: "8",
    limits.ROWS_PER_SLICE.setting: "10",
    limits.NEIGHBOURS_PER_LIST.setting: "2",
    limits.BROADCAST_KEYS.setting: "0",
    limits.BYPASS_FROM_PAIRS.setting: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with the recommended settings and the given overrides."""
    session = with_recommended_settings(spark.newSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
