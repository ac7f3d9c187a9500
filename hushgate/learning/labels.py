"""Message labels derived from moderator reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from hushgate.sources.datasets import InputData, read_table


def read_labels(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the majority-vote `label` for each message `seq`. Reviews are deduplicated, and ties are dropped."""
    votes_df = (
        read_table(spark, data, "message_reviews").dropna(subset="abusive").distinct()
    )
    vote_margin = count_if("abusive") - count_if(~col("abusive"))
    margins_df = votes_df.groupBy(col("message_seq").alias("seq")).agg(
        vote_margin.alias("lead")
    )
    return margins_df.filter(col("lead") != 0).select(
        "seq", (col("lead") > 0).alias("label")
    )
