"""Abusive text classification and banned word suggestions, based on moderator labels."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, count_if, explode, ln

from hushgate.formats import MESSAGE
from hushgate.functions.text import tokens
from hushgate.learning.labels import read_labels
from hushgate.learning.scoring import (
    report_model_metrics,
    train_classifier,
    with_probability,
)
from hushgate.logs import ChatLogs
from hushgate.sources.datasets import InputData, OutputFolder
from hushgate.sources.workspace import materialize

# Dimension of the hashed token feature vector, independent of the training set size.
NUM_FEATURES = 2**16


def _with_tokens(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn("tokens", array_distinct(tokens(col("text"))))


def train_abuse_model(
    labelled_df: DataFrame, model_path: str, num_features: int = NUM_FEATURES
) -> None:
    """Train and save a logistic regression model that predicts the boolean `label` from the tokens of `text`."""
    training_df = materialize(_with_tokens(labelled_df).select("tokens", "label"))
    feature_stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="present",
            numFeatures=num_features,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
    ]
    train_classifier(
        feature_stages,
        training_df,
        [array().cast("array<string>").alias("tokens")],
        model_path,
    )


def with_abuse_score(messages_df: DataFrame, model_path: str) -> DataFrame:
    """Add a `score` column with the saved model's abuse probability for `text`. Supports streaming DataFrames."""
    return with_probability(_with_tokens(messages_df), model_path, "score").drop(
        "tokens"
    )


def abuse_classifier(
    spark: SparkSession,
    data: InputData,
    output: str | None = None,
    cut: int | None = None,
) -> DataFrame:
    """Train on labelled messages up to the cutoff and score all later messages. Writes `model`, `scores`, `quality`."""
    logs = ChatLogs(spark, data)
    folder = OutputFolder(spark, output)
    labels_df = read_labels(spark, data)
    is_training = col("seq") <= logs.cut(cut)
    train_abuse_model(
        logs.parsed(MESSAGE).filter(is_training).join(labels_df, "seq"),
        folder.table("model"),
    )
    predictions_df = with_abuse_score(
        logs.texts().filter(~is_training).select("seq", "text"), folder.table("model")
    )
    scores_df = folder.write(
        "scores",
        predictions_df.join(labels_df, "seq", "left").select("seq", "label", "score"),
    )
    report_model_metrics(folder, scores_df, "label", "score")
    return scores_df


def suggest_banned_words(
    spark: SparkSession, data: InputData, count: int = 100
) -> DataFrame:
    """Return the words most predictive of abuse that are not yet banned, weighted by smoothed log-likelihood ratio."""
    logs = ChatLogs(spark, data)
    labelled_df = logs.parsed(MESSAGE).join(read_labels(spark, data), "seq")
    labelled_df = materialize(_with_tokens(labelled_df).select("tokens", "label"))
    label_counts = (
        count_if("label").alias("abusive_messages"),
        count_if(~col("label")).alias("fine_messages"),
    )
    total_abusive, total_benign = labelled_df.agg(*label_counts).first()
    token_counts_df = (
        labelled_df.select(explode("tokens").alias("token"), "label")
        .groupBy("token")
        .agg(*label_counts)
    )

    candidates_df = token_counts_df.join(
        logs.word_list(), col("token") == col("entry"), "left_anti"
    )
    odds = (col("abusive_messages") + 1) / (col("fine_messages") + 1)
    top_tokens_df = (
        candidates_df.filter(col("abusive_messages") >= 2)
        .orderBy(odds.desc(), "token")
        .limit(count)
    )
    abusive_likelihood = (col("abusive_messages") + 1) / (total_abusive + 2)
    benign_likelihood = (col("fine_messages") + 1) / (total_benign + 2)
    return top_tokens_df.withColumn(
        "weight", ln(abusive_likelihood / benign_likelihood)
    )
