"""Train, save and apply a binary classifier that predicts the probability of a boolean `label`."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from hushgate.sources import files
from hushgate.sources.datasets import OutputFolder

logger = logging.getLogger(__name__)

# The L2 penalty is divided by the number of examples, so regularization weakens as the training set grows.
L2_PENALTY = 0.5
MAX_ITERATIONS = 100
TOLERANCE = 1e-4


def log_convergence(model_name: str, iterations: int) -> None:
    """Log whether training converged or reached the iteration limit."""
    if iterations < MAX_ITERATIONS:
        logger.info("%s converged after %d iterations.", model_name, iterations)
    else:
        logger.warning(
            "%s had not converged after %d iterations.", model_name, iterations
        )


def train_classifier(
    encoders: Sequence[Transformer],
    examples_df: DataFrame,
    neutral_cols: Sequence[Column],
    path: str,
) -> None:
    """Fit a logistic regression on the `features` produced by the encoders, and save the whole pipeline.

    One synthetic example per label, built from `neutral_cols`, acts as a prior, so training succeeds even when the
    real examples are empty or all have the same label. The examples are read twice, so materialize them first if
    they are expensive to compute.
    """
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        *neutral_cols, (col("id") == 1).alias("label")
    )
    train_df = examples_df.select(*prior_df.columns).unionByName(prior_df)
    regression = LogisticRegression(
        regParam=L2_PENALTY / train_df.count(),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = Pipeline(stages=[*encoders, regression]).fit(
        train_df.withColumn("label", col("label").cast("double"))
    )
    log_convergence("The logistic regression", model.stages[-1].summary.totalIterations)
    with files.replacement(train_df.sparkSession, path) as staging_path:
        model.save(staging_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add a column with the saved model's predicted probability of the positive class."""
    scored_df = PipelineModel.load(model_path).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def report_model_metrics(
    folder: OutputFolder, scored_df: DataFrame, label_col: str, score_col: str
) -> None:
    """Write held-out label counts and ROC AUC to the `quality` report. AUC is null unless both classes are present."""
    labelled_df = scored_df.dropna(subset=label_col).select(
        col(label_col).cast("double").alias("label"), score_col
    )
    positives, negatives = labelled_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled_df)
        if positives and negatives
        else None
    )
    metrics_df = folder.spark.range(1).select(
        lit(positives).cast("bigint").alias("positives"),
        lit(negatives).cast("bigint").alias("negatives"),
        lit(auc).cast("double").alias("roc_auc"),
    )
    folder.report("quality", metrics_df)
