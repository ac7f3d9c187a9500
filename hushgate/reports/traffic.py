"""Daily reports on message volume and affected users by moderation verdict."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    when,
    xxhash64,
)

from hushgate.functions.times import utc_day
from hushgate.logs import ChatLogs
from hushgate.operators.verdicts import VERDICTS, is_flagged, verdict_counts
from hushgate.sources.datasets import InputData

TOTAL_ROW_LABEL = "all"

# 2**15 registers give a standard error of 0.6%.
SKETCH_SIZE_BITS = 15


def daily_verdicts(spark: SparkSession, data: InputData) -> DataFrame:
    """Count messages per verdict and distinct senders of flagged messages for each UTC day, plus a total row."""
    day = utc_day(col("sent_at")).alias("day")
    flagged_sender = when(is_flagged(), col("sender")).alias("flagged_sender")
    per_sender_df = (
        ChatLogs(spark, data)
        .judged()
        .groupBy(day, flagged_sender)
        .agg(*verdict_counts(*VERDICTS))
    )
    day_and_total = explode(array(col("day").cast("string"), lit(TOTAL_ROW_LABEL)))
    # Ensure the total row is present even when there are no messages.
    empty_total_df = spark.range(1).select(lit(TOTAL_ROW_LABEL).alias("report_day"))
    counts_df = per_sender_df.withColumn("report_day", day_and_total).unionByName(
        empty_total_df, allowMissingColumns=True
    )
    return counts_df.groupBy("report_day").agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("messages", *VERDICTS)
        ),
        count_distinct("flagged_sender").alias("flagged_senders"),
    )


def approx_affected_users(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate distinct senders and receivers per day and verdict, and distinct senders over a rolling 7-day window.

    Each day's HyperLogLog sketch is built once and merged across the window.
    """
    # Hash user names first because the sketch ignores empty strings.
    sketches = (
        hll_sketch_agg(xxhash64(role), SKETCH_SIZE_BITS).alias(role)
        for role in ("sender", "receiver")
    )
    by_day = (
        ChatLogs(spark, data)
        .judged()
        .groupBy(utc_day(col("sent_at")).alias("sent_day"), "verdict")
    )
    window_7d = (
        Window.partitionBy("verdict").orderBy(unix_date("sent_day")).rangeBetween(-6, 0)
    )
    return by_day.agg(count("*").alias("messages"), *sketches).select(
        "sent_day",
        "verdict",
        "messages",
        hll_sketch_estimate("sender").alias("senders"),
        hll_sketch_estimate("receiver").alias("receivers"),
        hll_sketch_estimate(hll_union_agg("sender").over(window_7d)).alias(
            "senders_7d"
        ),
    )
