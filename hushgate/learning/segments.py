"""Unsupervised segmentation of senders."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, lit, ln

from hushgate.learning.scoring import MAX_ITERATIONS, log_convergence
from hushgate.logs import ChatLogs
from hushgate.operators.verdicts import BLOCKED, CENSORED, has_verdict
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import materialize

NUM_SEGMENTS = 5


def build_sender_profiles(verdicts_df: DataFrame) -> DataFrame:
    """Compute each sender's log message count, log distinct receiver count, and blocked and censored rates."""
    return verdicts_df.groupBy("sender").agg(
        ln(count("*")).alias("log_messages"),
        ln(count_distinct("receiver")).alias("log_receivers"),
        *(
            avg(has_verdict(verdict).cast("double")).alias(f"{verdict}_share")
            for verdict in (BLOCKED, CENSORED)
        ),
    )


def sender_segments(spark: SparkSession, data: InputData) -> DataFrame:
    """Cluster senders into five segments using k-means on their standardized profile features."""
    profiles_df = materialize(build_sender_profiles(ChatLogs(spark, data).judged()))
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(0))
    vectors_df = VectorAssembler(
        inputCols=profiles_df.drop("sender").columns, outputCol="profile"
    ).transform(profiles_df)
    scaled_df = (
        StandardScaler(inputCol="profile", outputCol="features", withMean=True)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    # The default solver fails when there are fewer distinct profiles than segments.
    kmeans = KMeans(
        k=NUM_SEGMENTS,
        predictionCol="segment",
        solver="row",
        maxIter=MAX_ITERATIONS,
        tol=0.005,
        seed=1,
    )
    model = kmeans.fit(scaled_df)
    log_convergence("The clustering", model.summary.numIter)
    return model.transform(scaled_df).select(*profiles_df.columns, "segment")
