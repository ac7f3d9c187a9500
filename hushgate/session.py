"""SparkSession creation and recommended configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Job results do not depend on these settings. Values set by the cluster or the caller take precedence.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Keep streaming state in RocksDB on executor disks rather than on the heap, unless the session overrides it.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("hushgate").config(map=dict(settings or {}))
    # Capturing the Python call site of every column expression dominates plan construction time.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    return with_recommended_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def with_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply any recommended settings that are not already set, and return the session."""
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


@contextmanager
def stream_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults, so that a streaming query copies them when it starts."""
    # Each partition has its own state store and is never coalesced, so Spark's default of 200 overloads one machine.
    partition_settings = (
        {SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    applied_keys = _apply_default_settings(
        spark, STATE_STORE_SETTINGS | partition_settings
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
