"""Streaming moderation that deduplicates producer resends, so a receiver sees each message once."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from hushgate import limits
from hushgate.formats import MESSAGE
from hushgate.functions.text import digest
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.verdicts import get_delivered_messages
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import IterationTable
from hushgate.streaming.batches import Batch, parse_source
from hushgate.streaming.inputs import StreamInput
from hushgate.streaming.replay import replay
from hushgate.streaming.stages import MessageStage

_FIRST_OCCURRENCE = "first_sighting"


class DeliverOnce(MessageStage):
    """Drops messages whose raw record is identical to an earlier one. Messages without an id are never deduplicated.

    Streaming state holds the minimum seq per record digest. Unlike `dropDuplicates`, this always keeps the earliest
    occurrence in a batch, and partial aggregation collapses large numbers of duplicates before the shuffle.
    """

    needs_shared_seq = True

    def writer(self, records: DataFrame, source: StreamInput) -> DataStreamWriter:
        messages_with_id = parse_source(records, MESSAGE).filter(
            col("message_id") != ""
        )
        min_seqs = messages_with_id.groupBy(digest(col("record_value"))).agg(
            F.min("seq").alias("seq")
        )
        first_occurrences = min_seqs.select(
            lit(_FIRST_OCCURRENCE).alias("source"), "seq"
        )
        updates = records.unionByName(first_occurrences, allowMissingColumns=True)
        return updates.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Process a micro-batch without persisting it first: opening it evaluates it fully once, updating the state."""
        super().process(_rebind_to_session(self.spark, records), batch_id)

    def emit(self, batch: Batch) -> None:
        self.messages.write(
            batch.id, get_delivered_messages(self.judge(batch, self.originals(batch)))
        )

    def originals(self, batch: Batch) -> DataFrame:
        """Return the deduplicated messages. Duplicates are found by seq, so text is shuffled only if there are many."""
        first_occurrences = batch.records.filter(
            col("source") == _FIRST_OCCURRENCE
        ).select("seq")
        seqs_with_id = (
            batch.parsed(MESSAGE).filter(col("message_id") != "").select("seq")
        )
        duplicates = IterationTable(
            seqs_with_id.join(first_occurrences, "seq", "left_anti"), count=count("*")
        )
        can_broadcast = duplicates.totals["count"] <= limits.BROADCAST_KEYS.of(
            self.spark
        )
        duplicate_seqs = (
            broadcast(duplicates.rows) if can_broadcast else duplicates.rows
        )
        return skew_aware_join(
            batch.texts(), duplicate_seqs, ["seq"], "left_anti", col("message_id") != ""
        )


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to `spark`, because a stateful stream's session cannot use adaptive execution to handle skew."""
    view_name = f"hushgate_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def stream_deliver_once(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs through streaming moderation, deduplicating resent messages."""
    return replay(DeliverOnce(spark, output), data)
