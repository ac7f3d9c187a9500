"""Real-time detection of message bursts, using event-time windows and Spark's built-in streaming state."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from hushgate.formats import MESSAGE
from hushgate.functions.times import period_index
from hushgate.sources.datasets import InputData
from hushgate.sources.tables import KeyedTable
from hushgate.streaming.batches import parse_source
from hushgate.streaming.combining import preaggregate_within_partitions
from hushgate.streaming.inputs import StreamInput
from hushgate.streaming.jobs import LiveJob
from hushgate.streaming.replay import replay

BURST_WINDOW_SECONDS = 10 * 60
BURST_SLIDE_SECONDS = 5 * 60
BURST_MIN_RECEIVERS = 10


class SenderBursts(LiveJob):
    """Maintains `bursts`: senders who messaged ten or more distinct receivers within a ten-minute sliding window.

    The distinct count is exact without collecting a set per sender: each (sender, window, receiver) has its own
    state row, and only its first occurrence increments the count.

    By default records are counted however late they arrive, so state is retained indefinitely. Setting
    `max_lateness`, such as "7 days", adds a watermark that drops later records and evicts expired state.
    """

    formats = (MESSAGE,)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, output, progress)
        self.max_lateness = max_lateness

    @property
    def bursts(self) -> KeyedTable:
        """The job's output table."""
        schema = (
            "sender string, window_start timestamp, messages bigint, receivers bigint"
        )
        return KeyedTable(
            self.spark, self.output.table("bursts"), schema, ("sender", "window_start")
        )

    def writer(self, records: DataFrame, source: StreamInput) -> DataStreamWriter:
        slide_start = timestamp_seconds(
            period_index(col("sent_at"), BURST_SLIDE_SECONDS) * BURST_SLIDE_SECONDS
        )
        contacts = parse_source(records, MESSAGE).select(
            "sender", "receiver", slide_start.alias("step")
        )
        preaggregated = preaggregate_within_partitions(contacts, contacts.columns)
        distinct_contacts = self._in_windows(preaggregated).dropDuplicates(
            ["sender", "window", "receiver"]
        )
        messages = self._in_windows(contacts).withColumn("is_message", lit(True))
        unioned = messages.unionByName(
            distinct_contacts.withColumn("is_message", lit(False))
        )
        counts = unioned.groupBy("sender", "window").agg(
            count_if("is_message").alias("messages"),
            count_if(~col("is_message")).alias("receivers"),
        )
        bursts = counts.filter(col("receivers") >= BURST_MIN_RECEIVERS).withColumn(
            "window_start", col("window.start")
        )
        return self.on_updates(
            bursts, lambda updates, batch_id: self.bursts.upsert(batch_id, updates)
        )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _in_windows(self, contacts: DataFrame) -> DataFrame:
        window = F.window(
            "step", f"{BURST_WINDOW_SECONDS} seconds", f"{BURST_SLIDE_SECONDS} seconds"
        )
        if self.max_lateness:
            # Spark infers the timestamp as non-nullable in only some batches, then rejects its own state schema.
            non_null_time = coalesce("step", lit(datetime.fromtimestamp(0, UTC)))
            contacts = contacts.withColumn("step", non_null_time).withWatermark(
                "step", self.max_lateness
            )
        return contacts.select("sender", "receiver", window)


def stream_sender_bursts(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the message log through streaming burst detection."""
    return replay(SenderBursts(spark, output), data)
