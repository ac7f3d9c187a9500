"""Streaming jobs that persist an audit trail of how each record was processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hushgate.formats import MESSAGE, RULE_FORMATS
from hushgate.functions.lines import join_fields
from hushgate.operators.ingest import union_all, with_source
from hushgate.operators.rules import rule_updates
from hushgate.operators.verdicts import BLOCKED, has_verdict
from hushgate.sources.datasets import InputData
from hushgate.sources.tables import BatchTable
from hushgate.streaming.batches import Batch
from hushgate.streaming.jobs import RuleTrackingJob
from hushgate.streaming.live import LiveModeration
from hushgate.streaming.replay import replay
from hushgate.streaming.stages import LiveRuleTables


class RuleAuditingJob(RuleTrackingJob):
    """A streaming job that appends every applied rule event to `rule_audit`, including no-ops."""

    @property
    def rule_audit(self) -> BatchTable:
        """The audit table of updates to both rule lists."""
        schema = "source string, seq bigint, sent_at timestamp, rule_key string, operation string"
        return BatchTable(self.spark, self.output.table("rule_audit"), schema)

    def writes(self, batch: Batch) -> list[Callable[[], None]]:
        updates = [
            rule_updates(batch.parsed(rule_format), rule_format)
            for rule_format in RULE_FORMATS
            if batch.counts.get(rule_format)
        ]
        return super().writes(batch) + (
            [partial(self.rule_audit.write, batch.id, union_all(updates))]
            if updates
            else []
        )


class LiveRuleAudit(RuleAuditingJob, LiveRuleTables):
    """Maintains both rule lists and records each update in `rule_audit`."""

    def result(self) -> DataFrame:
        return self.rule_audit.read()


class AccountedModeration(RuleAuditingJob, LiveModeration):
    """Streaming moderation that tracks every record in `filtered`, `verdicts`, `rule_audit` and `rejects`.

    Each batch is evaluated once and written to `verdicts`, and deliveries are read back from that table. This keeps
    the two consistent even if the job crashes between the writes.
    """

    @property
    def verdicts(self) -> BatchTable:
        """The verdict for each message, with its line before and after moderation. `line_after` is null if blocked."""
        schema = "seq bigint, record_key string, verdict string, line_before string, line_after string"
        return BatchTable(self.spark, self.output.table("verdicts"), schema)

    def deliveries(self, batch: Batch) -> DataFrame:
        line_after = when(
            ~has_verdict(BLOCKED), join_fields(*MESSAGE.fields[:-1], "text_after")
        )
        verdicts_df = self.judge(batch).withColumns(
            {"line_before": col("record_value"), "line_after": line_after}
        )
        self.verdicts.write(batch.id, verdicts_df, replace=self.was_cut_short(batch))
        unblocked_df = self.verdicts.read([batch.id]).filter(~has_verdict(BLOCKED))
        return unblocked_df.select(
            "seq", "record_key", col("line_after").alias("record_value")
        )

    def accounts(self) -> DataFrame:
        """Reconcile the four tables, returning each non-blank record with its `outcome` and its delivery, if any.

        Messages published to a topic instead of `filtered` do not appear as delivered.
        """
        deliveries_df = self.filtered.read().toDF(
            "seq", "delivered_key", "delivered_value"
        )
        messages_df = with_source(
            self.verdicts.read().select("seq", "verdict", "line_before"), MESSAGE
        )
        updates_df = self.rule_audit.read().select(
            "source", "seq", "operation", "rule_key"
        )
        rejects_df = self.rejects.read().select(
            "source", "seq", lit("rejected"), "record_value"
        )
        columns = ("source", "seq", "outcome", "detail")
        joined_df = messages_df.toDF(*columns).join(deliveries_df, "seq", "left")
        return (
            updates_df.union(rejects_df)
            .toDF(*columns)
            .unionByName(joined_df, allowMissingColumns=True)
        )


def moderate_accounted(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay the logs through audited streaming moderation and return the outcome of each record."""
    job = AccountedModeration(spark, output)
    replay(job, data)
    return job.accounts()


def stream_rule_audit(
    spark: SparkSession, data: InputData, output: str | None = None
) -> DataFrame:
    """Replay both rule logs into the stored rule lists and return the audit trail of updates."""
    return replay(LiveRuleAudit(spark, output), data)
