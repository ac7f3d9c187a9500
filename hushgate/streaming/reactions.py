"""Streaming join of block events to the messages that may have triggered them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from hushgate.formats import BLOCK, MESSAGE
from hushgate.functions.times import HOUR_SECONDS, period_index
from hushgate.operators.blocking import PAIR_COLUMNS
from hushgate.operators.joins import skew_aware_join, prefilter_by_keys
from hushgate.sources.datasets import InputData
from hushgate.sources.tables import BatchTable, BucketedTable, collect_bucket_ids
from hushgate.streaming.batches import Batch
from hushgate.streaming.jobs import MicroBatchJob
from hushgate.streaming.replay import replay

_USER_PAIR_SCHEMA = "blocker string, blocked_user string"


class BlockReactions(MicroBatchJob):
    """Joins each block to the messages the blocked user sent the blocker in the prior hour and appends to `reactions`.

    Either side may arrive first and arbitrarily late. Both are stored in tables bucketed by event-time hour rather
    than in streaming state, and each batch reads only the buckets it needs.
    """

    formats = (MESSAGE, BLOCK)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
    ):
        super().__init__(spark, output, progress)
        message_schema = f"message_seq bigint, {_USER_PAIR_SCHEMA}, message_at timestamp, text string"
        block_schema = f"block_seq bigint, {_USER_PAIR_SCHEMA}, block_at timestamp"
        reaction_schema = (
            f"block_seq bigint, message_seq bigint, {_USER_PAIR_SCHEMA}, text string"
        )
        self.messages = BucketedTable(
            spark,
            f"{self.progress}/messages",
            message_schema,
            slot=_hour_bucket("message_at"),
        )
        self.blocks = BucketedTable(
            spark,
            f"{self.progress}/blocks",
            block_schema,
            slot=_hour_bucket("block_at"),
        )
        self.reactions = BatchTable(
            spark, self.output.table("reactions"), reaction_schema
        )

    def writes(self, batch: Batch) -> list[Callable[[], None]]:
        return [
            *super().writes(batch),
            partial(self.messages.append, batch.id, _select_messages(batch)),
            partial(self.blocks.append, batch.id, _blocks(batch)),
            lambda: self.reactions.write(batch.id, self.new_reactions(batch)),
        ]

    def new_reactions(self, batch: Batch) -> DataFrame:
        """Return the block-message matches that have at least one side in this batch."""
        messages = _select_messages(batch)
        blocks = _blocks(batch)
        stored_messages = self.messages.rows(
            batch.id, collect_bucket_ids(blocks, _explode_hour_buckets("block_at", -1))
        )
        stored_messages = prefilter_by_keys(
            stored_messages, blocks.select(*BLOCK.keys), batch.counts[BLOCK]
        ).drop("batch")
        stored_blocks = self.blocks.rows(
            batch.id,
            collect_bucket_ids(messages, _explode_hour_buckets("message_at", 1)),
        )
        return _join_messages_to_blocks(
            messages.unionByName(stored_messages), blocks
        ).union(_join_messages_to_blocks(messages, stored_blocks))

    def result(self) -> DataFrame:
        return self.reactions.read()


def _hour_bucket(timestamp_col: str) -> Column:
    return period_index(col(timestamp_col), HOUR_SECONDS)


def _explode_hour_buckets(timestamp_col: str, offset_hours: int) -> Column:
    """Explode into two rows: the timestamp's hour bucket and the bucket `offset_hours` from it."""
    return explode(
        array(_hour_bucket(timestamp_col), _hour_bucket(timestamp_col) + offset_hours)
    )


def _select_messages(batch: Batch) -> DataFrame:
    messages = batch.parsed(MESSAGE).select("seq", *PAIR_COLUMNS, "sent_at", "text")
    return messages.toDF("message_seq", *BLOCK.keys, "message_at", "text")


def _blocks(batch: Batch) -> DataFrame:
    blocks = batch.parsed(BLOCK).filter("blocked").select("seq", *BLOCK.keys, "sent_at")
    return blocks.toDF("block_seq", *BLOCK.keys, "block_at")


def _join_messages_to_blocks(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Range join on user pair and hour bucket, so each block is compared with only two hours of the pair's messages."""
    in_prior_hour = col("message_at").between(
        col("block_at") - expr("INTERVAL 1 HOUR"), col("block_at")
    )
    messages = messages.withColumn("hour", _hour_bucket("message_at"))
    blocks = blocks.withColumn("hour", _explode_hour_buckets("block_at", -1))
    joined = skew_aware_join(
        messages, blocks, [*BLOCK.keys, "hour"], "inner", in_prior_hour
    )
    return joined.select("block_seq", "message_seq", *BLOCK.keys, "text")


def stream_block_reactions(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the message and block logs, joining each block to the messages that may have triggered it."""
    return replay(BlockReactions(spark, output), data)
