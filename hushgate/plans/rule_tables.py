"""Jobs that persist the block list and word list as snapshots, compacted logs, history tables and a Bloom filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from hushgate.formats import BLOCK, MESSAGE, RULE_FORMATS, WORD, RuleFormat
from hushgate.logs import ChatLogs
from hushgate.operators.blocking import PAIR_COLUMNS
from hushgate.operators.bloom import build_bloom_filter, with_might_contain
from hushgate.operators.ingest import union_all, with_source
from hushgate.operators.outbox import get_valid_rows, get_rejected_rows
from hushgate.operators.rules import latest_events, spans
from hushgate.operators.timeline import Timeline
from hushgate.sources.datasets import (
    InputData,
    OutputFolder,
    read_table,
    get_table_filename,
)
from hushgate.sources.schemas import RECORD_COLUMNS
from hushgate.sources.workspace import materialize
from hushgate.streaming.rule_store import RuleStore


def block_list(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write the currently blocked pairs to the `block_list` table."""
    return OutputFolder(spark, output).write(
        "block_list", ChatLogs(spark, data).block_list()
    )


def word_list(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write the currently banned entries to the `word_list` table."""
    return OutputFolder(spark, output).write(
        "word_list", ChatLogs(spark, data).word_list()
    )


def block_list_merge(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Merge the block outbox into the stored block list, and label each pair as inserted, deleted or kept.

    The first run bootstraps the list from the block log. The merge is idempotent, and an interrupted merge leaves
    the list unchanged. Rows that cannot be published are written to the `rejected_changes` table.
    """
    folder = OutputFolder(spark, output)
    store = RuleStore(spark, folder.table("lists"))
    changes_df = read_table(spark, data, BLOCK.outbox)
    store.start_from(BLOCK, ChatLogs(spark, data).block_list())
    folder.write("rejected_changes", get_rejected_rows(changes_df, BLOCK))
    batch_id = store.table(BLOCK).changes.next_batch_id()
    store.apply(BLOCK, batch_id, get_valid_rows(changes_df, BLOCK))

    before_df = (
        store.table(BLOCK).read(batch_id).withColumnRenamed("last_seq", "before")
    )
    after_df = (
        store.table(BLOCK).read(batch_id + 1).withColumnRenamed("last_seq", "after")
    )
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("after").isNull(), "deleted")
        .otherwise("kept")
    )
    return before_df.join(after_df, list(BLOCK.keys), "full").select(
        *BLOCK.keys, outcome.alias("outcome")
    )


def compact_rule_logs(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write the latest record of each rule to the `compacted` data folder, which reproduces the same lists."""
    logs = ChatLogs(spark, data)
    folder = OutputFolder(spark, output)

    def compact_log(rule_format: RuleFormat) -> DataFrame:
        value_columns = [
            name for name in logs.raw(rule_format).columns if name != "seq"
        ]
        latest_df = latest_events(
            logs.parsed(rule_format), rule_format, *value_columns
        ).select(col("last_seq").alias("seq"), *value_columns)
        return with_source(
            folder.write(
                f"compacted/{get_table_filename(rule_format.log)}", latest_df
            ).select(*RECORD_COLUMNS),
            rule_format,
        )

    return union_all(map(compact_log, RULE_FORMATS))


def _count_hits_per_interval(
    logs: ChatLogs, rule_format: RuleFormat, hits_df: DataFrame, count_column: str
) -> DataFrame:
    """Return each rule's validity intervals with a count of the `hits_df` rows matched to them by rule key and seq."""
    intervals_df = materialize(spans(logs.parsed(rule_format), rule_format))
    joined_df = Timeline(
        intervals_df.withColumn("seq", col("from_seq")), rule_format.keys
    ).join(hits_df)
    matched_df = joined_df.filter(
        col("from_seq").isNotNull()
        & (col("to_seq").isNull() | (col("seq") < col("to_seq")))
    )
    counts_df = intervals_df.join(
        matched_df.groupBy("from_seq").count(), "from_seq", "left"
    )
    return counts_df.select(
        *intervals_df.columns, coalesce("count", lit(0)).alias(count_column)
    )


def block_spans(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write `block_history`: one row per interval in which a pair was blocked, with its dropped message count."""
    logs = ChatLogs(spark, data)
    messages_df = (
        logs.parsed(MESSAGE).select("seq", *PAIR_COLUMNS).toDF("seq", *BLOCK.keys)
    )
    return OutputFolder(spark, output).write(
        "block_history", _count_hits_per_interval(logs, BLOCK, messages_df, "dropped")
    )


def word_spans(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write `word_history`: one row per interval in which an entry was banned, with its masked message count."""
    logs = ChatLogs(spark, data)
    hits_df = materialize(logs.mask_hits().select("seq", "entry"))
    return OutputFolder(spark, output).write(
        "word_history", _count_hits_per_interval(logs, WORD, hits_df, "masked_messages")
    )


def approx_block_prefilter(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write the block list to `block_filter` as a Bloom filter, and probe it with every pair that has messages.

    The filter uses two bytes per blocked pair. It has no false negatives and a low false positive rate.
    """
    logs = ChatLogs(spark, data)
    blocks_df = materialize(logs.block_list().select(*BLOCK.keys))
    bloom_filter_df = OutputFolder(spark, output).write(
        "block_filter", build_bloom_filter(blocks_df, BLOCK.keys, blocks_df.count())
    )
    return with_might_contain(
        logs.parsed(MESSAGE).select(*PAIR_COLUMNS).distinct(),
        bloom_filter_df,
        PAIR_COLUMNS,
        "maybe_blocked",
    )
