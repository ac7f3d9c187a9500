"""Assign a global order to records from partitioned topics.

The input has the log columns plus `source`. Its `seq` only needs to order records within a topic partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, lit

from hushgate.formats import BLOCK, MESSAGE, WORD
from hushgate.operators.running import with_row_number, with_running_aggregates

PARTITION_COLUMNS = ("source", "topic_partition")


def source_precedence() -> Column:
    """Return the tie-breaker for equal timestamps: block events, then word events, then messages."""
    return array_position(
        lit([BLOCK.source, WORD.source, MESSAGE.source]), col("source")
    )


def with_partition_high_watermark(records: DataFrame) -> DataFrame:
    """Add `clock`: the maximum `sent_at` over the preceding records in the same topic partition."""
    return with_running_aggregates(
        records, PARTITION_COLUMNS, ["seq"], clock=(F.max, col("sent_at"))
    )


def with_replay_rank(records: DataFrame) -> DataFrame:
    """Add a 1-based `replay_rank` and the `order_time` it is sorted by.

    `order_time` never decreases within a partition, so producer clock skew cannot reorder that partition's records.
    """
    with_order_time = (
        with_partition_high_watermark(records)
        .withColumn("order_time", greatest("clock", "sent_at"))
        .drop("clock")
    )
    return with_row_number(
        with_order_time,
        "replay_rank",
        "order_time",
        source_precedence(),
        "topic_partition",
        "seq",
    )


def with_global_seq(records: DataFrame, after_seq: int = 0) -> DataFrame:
    """Replace `seq` with a sequence number that is global across topics and partitions, starting at `after_seq + 1`."""
    return (
        with_replay_rank(records)
        .withColumn("seq", col("replay_rank") + after_seq)
        .select(*records.columns)
    )
