"""Tables that persist the block list and the word list across micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hushgate.formats import MAX_SEQ, BLOCK, MESSAGE, WORD, RuleFormat
from hushgate.operators.blocking import PAIR_COLUMNS
from hushgate.operators.joins import is_broadcastable, prefilter_by_keys
from hushgate.sources.tables import INITIAL_BATCH, KeyedTable, hash_bucket
from hushgate.streaming.batches import Batch


@dataclass(frozen=True)
class RuleStore:
    """A directory containing the `block_list` and `word_list` tables. Rules never expire.

    Unlike keyed streaming state, tables can give every task the full word list, can be backfilled, and can be
    queried externally. Events keep their own seq and are retained until the message stream has advanced past it,
    so a rule that arrives ahead of earlier messages is not applied to them.
    """

    spark: SparkSession
    path: str

    def table(self, rule_format: RuleFormat) -> KeyedTable:
        """Return the table for a rule format: one row per rule, with the `last_seq` that added it."""
        schema = ", ".join(
            [*(f"{key} string" for key in rule_format.keys), "last_seq bigint"]
        )
        path = f"{self.path}/{rule_format.source}_list"
        return KeyedTable(
            self.spark,
            path,
            schema,
            rule_format.keys,
            "last_seq",
            slot=hash_bucket(*rule_format.keys),
        )

    def start_from(self, rule_format: RuleFormat, initial_rules: DataFrame) -> None:
        """Seed the table with the rules visible to the first batch, unless it has already been seeded."""
        self.table(rule_format).upsert(INITIAL_BATCH, initial_rules)

    def apply(
        self,
        rule_format: RuleFormat,
        batch_id: int,
        events: DataFrame,
        watermark_seq: int = MAX_SEQ,
    ) -> None:
        """Apply a batch's events as upserts and deletes. All messages below `watermark_seq` must have arrived."""
        is_deleted = (~col(rule_format.flag)).alias("deleted")
        changes = events.dropna(subset=rule_format.keys).select(
            *rule_format.keys, col("seq").alias("last_seq"), is_deleted
        )
        self.table(rule_format).apply(batch_id, changes, watermark_seq)

    def blocks_through(self, batch: Batch) -> DataFrame:
        """Return the stored block events that may affect the batch's messages, plus the batch's own block events."""
        stored_events = self._stored_events(BLOCK, batch.id, batch.pair_slots)
        if not is_broadcastable(stored_events):
            stored_events = prefilter_by_keys(
                stored_events,
                batch.parsed(MESSAGE).select(*PAIR_COLUMNS).toDF(*BLOCK.keys),
                batch.message_count,
            )
        return stored_events.unionByName(
            batch.parsed(BLOCK).select(*stored_events.columns)
        )

    def words_through(self, batch: Batch) -> DataFrame:
        """Return the stored word events plus the batch's own word events."""
        stored_events = self._stored_events(WORD, batch.id)
        return stored_events.unionByName(
            batch.parsed(WORD).select(*stored_events.columns)
        )

    def _stored_events(
        self,
        rule_format: RuleFormat,
        before_batch_id: int,
        bucket_ids: list[int] | None = None,
    ) -> DataFrame:
        changes = self.table(rule_format).changes.rows(before_batch_id, bucket_ids)
        return changes.select(
            *rule_format.keys,
            col("last_seq").alias("seq"),
            (~col("deleted")).alias(rule_format.flag),
        )
