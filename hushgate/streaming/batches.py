"""A micro-batch of records from multiple topics."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    size,
    spark_partition_id,
    when,
    zeroifnull,
)

from hushgate import limits
from hushgate.formats import MESSAGE, RecordFormat
from hushgate.functions.lines import is_malformed, is_well_formed, split_fields
from hushgate.operators.blocking import PAIR_COLUMNS
from hushgate.operators.ingest import parse_records, rejects, union_all
from hushgate.sources.tables import hash_bucket

# Below this many messages, masking in a single task is faster than shuffling to other cores.
_MIN_MESSAGES_TO_REPARTITION = 5000


def _is_from_source(record_format: RecordFormat) -> Column:
    return col("source") == record_format.source


def parse_source(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Filter a multi-source table or stream to one source and parse its messages or rule events."""
    return parse_records(records.filter(_is_from_source(record_format)), record_format)


@dataclass(frozen=True)
class Batch:
    """A micro-batch's records, with upper bounds on the well-formed count per source and on the malformed count."""

    id: int
    records: DataFrame
    counts: dict[RecordFormat, int]
    malformed: int
    most_messages_in_a_task: int
    # Minimum seq among the message topic's records, or None if there are none.
    first_message_seq: int | None
    # Hash buckets of the messages' user pairs in the stored block list, or None if there are too many.
    pair_slots: list[int] | None

    def parsed(self, record_format: RecordFormat) -> DataFrame:
        """Return the batch's parsed messages or rule events for the given format."""
        return parse_source(self.records, record_format)

    def texts(self) -> DataFrame:
        """Return the messages for text processing, repartitioned across all cores if the input is skewed."""
        parallelism = self.records.sparkSession.sparkContext.defaultParallelism
        is_skewed = self.most_messages_in_a_task > max(
            2 * self.message_count / parallelism, _MIN_MESSAGES_TO_REPARTITION
        )
        records = self.records.filter(_is_from_source(MESSAGE))
        return parse_records(
            records.repartition(parallelism) if is_skewed else records, MESSAGE
        )

    def rejects(self) -> DataFrame:
        """Return the batch's malformed records."""
        return union_all(
            rejects(self.records.filter(_is_from_source(fmt)), fmt)
            for fmt in self.counts
        )

    def before(self, seq: int) -> "Batch":
        """Return a copy of the batch filtered to records below the given seq."""
        return replace(self, records=self.records.filter(col("seq") < seq))

    @property
    def message_count(self) -> int:
        """An upper bound on the number of messages."""
        return self.counts.get(MESSAGE, 0)


@contextmanager
def open_batch(
    records: DataFrame, batch_id: int, formats: Sequence[RecordFormat]
) -> Iterator[Batch]:
    """Read a batch from its sources once, compute its statistics, and keep it cached until the context exits."""
    partition_aggs, batch_aggs = _measures(
        tuple(formats), limits.SLOTS_PER_SCAN.of(records.sparkSession)
    )
    cached_df = records.persist()
    try:
        stats = (
            cached_df.groupBy(spark_partition_id())
            .agg(*partition_aggs)
            .coalesce(1)
            .agg(*batch_aggs)
            .first()
        )
        yield Batch(
            batch_id, cached_df, dict(zip(formats, stats)), *stats[len(formats) :]
        )
    finally:
        cached_df.unpersist()


@cache
def _measures(
    formats: tuple[RecordFormat], most_slots: int
) -> tuple[list[Column], list[Column]]:
    """Build the per-partition aggregates and the final aggregates that yield a `Batch`'s counts and other statistics."""
    line = col("record_value")
    is_message = _is_from_source(MESSAGE)
    conditions = {
        fmt.source: _is_from_source(fmt) & is_well_formed(line, fmt) for fmt in formats
    }
    conditions["malformed"] = coalesce(
        *(when(_is_from_source(fmt), is_malformed(line, fmt)) for fmt in formats)
    )
    bucket = when(
        is_message, hash_bucket(*map(split_fields(line, MESSAGE).get, PAIR_COLUMNS))
    )
    partition_aggs = [
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        count_if(is_message).alias("load"),
        F.min(when(is_message, col("seq"))).alias("seq"),
        F.slice(collect_set(bucket), 1, most_slots + 1).alias("slots"),
    ]
    buckets = array_distinct(flatten(collect_list("slots")))
    counts = map(zeroifnull, [*map(F.sum, conditions), F.max("load")])
    return partition_aggs, [
        *counts,
        F.min("seq"),
        when(size(buckets) <= most_slots, buckets),
    ]
