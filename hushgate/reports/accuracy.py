"""Accuracy of the moderation rules, measured against moderator review labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, try_divide

from hushgate.formats import MESSAGE, WORD
from hushgate.learning.labels import read_labels
from hushgate.logs import ChatLogs
from hushgate.operators.censoring import with_masked_text, with_replacement_counts
from hushgate.operators.ingest import union_all
from hushgate.operators.joins import prefilter_by_keys
from hushgate.operators.timeline import ON_ARRIVAL
from hushgate.operators.verdicts import (
    BLOCKED,
    CENSORED,
    assign_verdicts,
    has_verdict,
    is_flagged,
)
from hushgate.sources.datasets import InputData
from hushgate.sources.workspace import IterationTable


def rule_accuracy(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute true and false positives, precision and recall on labeled messages for blocks, masking and each entry.

    An entry matches the delivered messages in which it made at least one replacement. Ratios with a zero denominator
    are null.
    """
    logs = ChatLogs(spark, data)
    labels = IterationTable(read_labels(spark, data), count=count("*"))
    prefiltered_df = prefilter_by_keys(
        logs.parsed(MESSAGE), labels.rows.select("seq"), labels.totals["count"]
    )
    labeled_df = prefiltered_df.join(labels.rows, "seq")
    masked_df = with_masked_text(
        with_replacement_counts(labeled_df, logs.parsed(WORD), ON_ARRIVAL),
        logs.parsed(WORD),
        ON_ARRIVAL,
    )
    matched_entries = F.filter("turns", lambda step: step.replacements > 0).entry.alias(
        "entries"
    )
    verdicts_df = assign_verdicts(masked_df, logs.block_history().mark).select(
        "label", "verdict", matched_entries
    )
    verdicts = IterationTable(verdicts_df, abusive=count_if("label"))

    label_counts = count_if("label").alias("abusive_messages"), count_if(
        ~col("label")
    ).alias("fine_messages")
    scope_conditions = {
        "block": has_verdict(BLOCKED),
        "word": has_verdict(CENSORED),
        "all": is_flagged(),
    }
    scope_dfs = [
        verdicts.rows.filter(condition).agg(
            lit(scope).alias("scope"), lit("").alias("entry"), *label_counts
        )
        for scope, condition in scope_conditions.items()
    ]
    hits_df = verdicts.rows.filter(~has_verdict(BLOCKED)).select(
        explode("entries").alias("entry"), "label"
    )
    ever_banned_df = logs.parsed(WORD).filter("active").select("entry").dropna()
    by_entry = hits_df.unionByName(ever_banned_df, allowMissingColumns=True).groupBy(
        lit("entry").alias("scope"), "entry"
    )
    true_positives = col("abusive_messages")
    return union_all([*scope_dfs, by_entry.agg(*label_counts)]).withColumns(
        {
            "precision": try_divide(
                true_positives, true_positives + col("fine_messages")
            ),
            "recall": try_divide(true_positives, lit(verdicts.totals["abusive"])),
        }
    )
