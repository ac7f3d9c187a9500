"""Join helpers for skewed keys and large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from hushgate import limits
from hushgate.sources.workspace import materialize


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on same-named keys so that adaptive query execution (AQE) can split skewed keys in `left`.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and `right` would not be
    reshuffled if it had just been grouped by the same keys. Adding a hash of the keys to the join forces that shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    right_hash = xxhash64(
        *(col(right_keys[key]).cast(left.schema[key].dataType) for key in keys)
    )
    join_conditions = [
        xxhash64(*keys) == right_hash,
        *(col(key) == col(right_keys[key]) for key in keys),
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast the DataFrame. Uses plan statistics and reads no data."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_key_count: int
) -> DataFrame:
    """Drop rows of a large DataFrame that have no match in `keys_df`, without shuffling it. False positives may remain.

    `max_key_count` is an upper bound on the row count of `keys_df`. If it exceeds the broadcast limit, the distinct
    keys are counted, and if they also exceed the limit, `df` is returned unfiltered.
    """
    broadcast_limit = limits.BROADCAST_KEYS.of(df.sparkSession)
    key_hash = xxhash64(*keys_df.columns)
    hashes = keys_df.select(key_hash.alias("_wanted"))
    if max_key_count > broadcast_limit:
        hashes = materialize(hashes.distinct())
        if hashes.count() > broadcast_limit:
            return df
    return df.join(broadcast(hashes), key_hash == col("_wanted"), "left_semi")
