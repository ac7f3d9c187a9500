"""Audit tables that record every moderation verdict and rule update."""

from pyspark.sql import DataFrame, SparkSession

from hushgate.formats import RULE_FORMATS
from hushgate.logs import ChatLogs
from hushgate.operators.ingest import union_all
from hushgate.operators.rules import rule_updates
from hushgate.operators.verdicts import VERDICTS, verdict_counts
from hushgate.sources.datasets import InputData, OutputFolder


def message_audit(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write each message's verdict, original text and moderated text to `message_audit`, and report `verdict_totals`."""
    output_folder = OutputFolder(spark, output)
    moderated = ChatLogs(spark, data).judged().withColumnRenamed("text", "text_before")
    columns = (
        "seq",
        "message_id",
        "sender",
        "receiver",
        "verdict",
        "text_before",
        "text_after",
    )
    audit_df = output_folder.write("message_audit", moderated.select(*columns))
    output_folder.report("verdict_totals", audit_df.agg(*verdict_counts(*VERDICTS)))
    return audit_df


def rule_audit(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Write every block and word event to `rule_audit`, including no-op events."""
    logs = ChatLogs(spark, data)
    updates = union_all(
        rule_updates(logs.parsed(rule_format), rule_format)
        for rule_format in RULE_FORMATS
    )
    return OutputFolder(spark, output).write("rule_audit", updates)
