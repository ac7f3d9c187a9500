"""Match messages against user blocks. A block is one-way: it stops messages from the blocked user to the blocker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from hushgate import limits
from hushgate.operators.bloom import build_bloom_filter, with_might_contain
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.timeline import ON_ARRIVAL, AsOf, Timeline
from hushgate.sources.workspace import materialize

PAIR_COLUMNS = ("receiver", "sender")


def as_message_pairs(blocks: DataFrame) -> DataFrame:
    """Rename `blocker` and `blocked_user` to the message join keys `receiver` and `sender`."""
    return blocks.withColumnsRenamed({"blocker": "receiver", "blocked_user": "sender"})


def drop_blocked_messages(messages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Drop messages whose receiver blocks the sender according to a static block list."""
    return skew_aware_join(
        messages, as_message_pairs(block_list), PAIR_COLUMNS, "left_anti"
    )


def with_blocked(messages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Add a `blocked` flag from a static block list, which must not contain duplicate pairs."""
    blocked_pairs = as_message_pairs(block_list).select(
        *PAIR_COLUMNS, lit(True).alias("blocked")
    )
    return skew_aware_join(messages, blocked_pairs, PAIR_COLUMNS).fillna(
        {"blocked": False}
    )


def split_by_possible_block(
    messages: DataFrame, blocks: DataFrame, pair_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split messages into those that may match one of the `pair_count` pairs in `blocks` and those that need no join.

    The split uses a broadcast Bloom filter and costs a second scan. Returns `(messages, None)` if there are few enough
    pairs for Spark to broadcast them anyway, or too many to broadcast the filter.
    """
    spark = messages.sparkSession
    if (
        not limits.BYPASS_FROM_PAIRS.of(spark)
        < pair_count
        <= limits.BROADCAST_FILTER_KEYS.of(spark)
    ):
        return messages, None
    bloom_filter = materialize(
        build_bloom_filter(as_message_pairs(blocks), PAIR_COLUMNS, pair_count)
    )
    flagged = with_might_contain(
        messages, broadcast(bloom_filter), PAIR_COLUMNS, "_concerned"
    )
    return flagged.filter("_concerned").drop("_concerned"), flagged.filter(
        "NOT _concerned"
    ).drop("_concerned")


class BlockHistory:
    """The block changelog, prepared for as-of joins that match each message to the blocks active when it arrived."""

    def __init__(self, events: DataFrame, asof: AsOf = ON_ARRIVAL):
        changelog = as_message_pairs(events).select(
            *PAIR_COLUMNS, *asof.columns, "blocked", col("seq").alias("rule_seq")
        )
        self._timeline = Timeline(changelog, PAIR_COLUMNS, asof)
        self.pair_count = self._timeline.key_count

    def mark(self, messages: DataFrame) -> DataFrame:
        """Add `blocked` from the pair's latest event at or before the message, and that event's seq as `rule_seq`."""
        return self._timeline.join(messages).fillna({"blocked": False})

    def passing(self, messages: DataFrame) -> DataFrame:
        """Return the messages whose sender was not blocked by the receiver when they arrived."""
        return self.mark(messages).filter(~col("blocked")).select(*messages.columns)
