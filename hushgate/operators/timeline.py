"""As-of joins for point-in-time lookups against a changelog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    struct,
    xxhash64,
)

from hushgate import limits
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.running import with_running_aggregates
from hushgate.sources.workspace import materialize


@dataclass(frozen=True)
class AsOf:
    """As-of join spec: a row matches events at or before its numeric `at` value that have the same `scope` values."""

    at: str = "seq"
    scope: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The columns required on both sides of the join."""
        return [self.at, *self.scope]


ON_ARRIVAL = AsOf()


class Timeline:
    """A changelog prepared for as-of joins. Events with the same key and time must be exact duplicates.

    Each event is valid until the next event for its key, so a lookup is an equi-join with a range condition, which
    Spark broadcasts or splits depending on size. The condition is evaluated against every event for the key, so long
    histories are split into pages. The page starts form a much smaller timeline that maps each row to its page.
    """

    def __init__(self, events: DataFrame, keys: Sequence[str], asof: AsOf = ON_ARRIVAL):
        self._keys = [*keys, *asof.scope]
        self._at = asof.at
        key_counts = events.groupBy(xxhash64(*self._keys).alias("_key_hash")).count()
        is_hot_key = col("count") > limits.EVENTS_PER_RULE.of(events.sparkSession)
        self.key_count, hot_key_count = key_counts.agg(
            count("*"), count_if(is_hot_key)
        ).first()
        payload = struct(*events.drop(*self._keys, self._at).columns)
        self._events = events.select(*self._keys, self._at, payload.alias("_event"))
        self._page_starts = None
        if hot_key_count:
            self._split_into_pages(
                materialize(key_counts.filter(is_hot_key).drop("count"))
            )

    def join(self, df: DataFrame) -> DataFrame:
        """Add the payload columns of the key's latest event at or before each row, or nulls if there is none."""
        probe_df = df
        join_keys = self._keys
        time_col = col(self._at)
        if self._page_starts:
            probe_df = self._page_starts.join(df).fillna({"_page": 0})
            join_keys = [*join_keys, "_page"]
        next_event_time = lead(time_col).over(
            Window.partitionBy(*join_keys).orderBy(time_col)
        )
        intervals = self._events.select(
            *join_keys, time_col.alias("_from"), next_event_time.alias("_to"), "_event"
        )
        in_range = (time_col >= col("_from")) & (
            col("_to").isNull() | (time_col < col("_to"))
        )
        return skew_aware_join(
            probe_df, intervals, join_keys, condition=in_range
        ).select(*df.columns, "_event.*")

    def _split_into_pages(self, hot_keys: DataFrame) -> None:
        is_hot_key = xxhash64(*self._keys) == col("_key_hash")
        regular_df, skewed_df = (
            self._events.join(hot_keys, is_hot_key, how)
            for how in ("left_anti", "left_semi")
        )
        numbered = with_running_aggregates(
            skewed_df.distinct(), self._keys, [self._at], _before=(F.sum, lit(1))
        )
        page = floor(
            coalesce("_before", lit(0))
            / limits.EVENTS_PER_PAGE.of(skewed_df.sparkSession)
        )
        paged = materialize(numbered.withColumn("_page", page).drop("_before"))
        page_starts = materialize(
            paged.groupBy(*self._keys, "_page").agg(F.min(self._at).alias(self._at))
        )
        self._events = paged.unionByName(regular_df.withColumn("_page", lit(0)))
        self._page_starts = Timeline(page_starts, self._keys, AsOf(self._at))
