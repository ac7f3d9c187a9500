"""All jobs by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hushgate.learning import abuse, recommendations, risk, segments, word_meanings
from hushgate.plans import (
    audit,
    broker_backfill,
    handover,
    incremental,
    ingestion,
    moderation,
    publishing,
    retention,
    rule_tables,
)
from hushgate.reports import (
    accuracy,
    campaigns,
    network,
    rule_history,
    topics,
    traffic,
    users,
    what_if,
    words,
)
from hushgate.streaming import (
    accounting,
    archive,
    dashboards,
    live,
    offenders,
    reactions,
    resends,
    signals,
    stages,
)
from hushgate.streaming.jobs import LiveJob

# Jobs on stored tables. Each takes a session and the input data, and returns a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        ingestion.read_messages,
        ingestion.read_block_events,
        ingestion.read_word_events,
        ingestion.drop_blank,
        ingestion.ingest_messages,
        ingestion.ingest_block_events,
        ingestion.ingest_word_events,
        ingestion.normalize_words,
        ingestion.malformed_records,
        ingestion.read_topic_files,
        ingestion.load_topic_files,
        publishing.publish_messages,
        publishing.publish_block_events,
        publishing.publish_word_events,
        publishing.publish_and_moderate,
        moderation.write_filtered,
        broker_backfill.moderate_broker_records,
        moderation.moderate_history,
        moderation.moderate,
        moderation.filter_blocked,
        moderation.mark_blocked_asof,
        moderation.drop_suppressed,
        moderation.censor,
        moderation.censor_unicode_case,
        moderation.censor_asof,
        moderation.mask_until_stable,
        rule_tables.block_list,
        rule_tables.word_list,
        rule_tables.block_list_merge,
        rule_tables.compact_rule_logs,
        rule_tables.block_spans,
        rule_tables.word_spans,
        rule_tables.approx_block_prefilter,
        audit.message_audit,
        audit.rule_audit,
        retention.expire_history,
        incremental.moderate_next_range,
        incremental.moderate_incremental,
        handover.backfill,
        handover.backfill_then_stream,
        live.moderate_stream,
        live.moderate_strict,
        live.stream_resume,
        live.stream_from_latest,
        stages.stream_filter_blocked,
        stages.stream_censor,
        stages.stream_message_audit,
        stages.stream_rule_tables,
        resends.stream_deliver_once,
        archive.archive_topics,
        dashboards.stream_verdict_windows,
        dashboards.stream_conversation_sessions,
        offenders.stream_repeat_offenders,
        signals.stream_sender_bursts,
        reactions.stream_block_reactions,
        accounting.moderate_accounted,
        accounting.stream_rule_audit,
        traffic.daily_verdicts,
        traffic.approx_affected_users,
        what_if.rejudge_changes,
        what_if.late_verdict_changes,
        what_if.partition_state_misses,
        what_if.proposed_words_impact,
        users.sender_scorecard,
        users.receiver_exposure,
        users.top_blocked_users,
        users.mutual_blocks,
        users.block_evidence,
        rule_history.rules_as_of,
        rule_history.rule_changes_daily,
        rule_history.unknown_actions,
        rule_history.approx_rule_lifetimes,
        words.mask_hits,
        words.word_effectiveness,
        accuracy.rule_accuracy,
        words.disguised_words,
        words.near_miss_words,
        words.approx_frequent_tokens,
        topics.order_records,
        topics.topic_health,
        topics.misrouted_records,
        topics.repeated_message_ids,
        campaigns.mass_mailings,
        campaigns.block_evasion_suspects,
        campaigns.account_clusters,
        campaigns.approx_similar_blocked_users,
        network.conflict_groups,
        network.user_reputation,
        network.censored_exchange_cores,
        abuse.abuse_classifier,
        abuse.suggest_banned_words,
        risk.block_risk,
        segments.sender_segments,
        recommendations.recommend_blocks,
        word_meanings.related_words,
    )
}

LIVE_JOBS: dict[str, type[LiveJob]] = {
    "moderate": live.LiveModeration,
    "moderate_accounted": accounting.AccountedModeration,
    "deliver_once": resends.DeliverOnce,
    "filter_blocked": stages.LiveBlockFilter,
    "censor": stages.LiveCensor,
    "audit": stages.LiveAudit,
    "rule_tables": stages.LiveRuleTables,
    "rule_audit": accounting.LiveRuleAudit,
    "archive": archive.TopicArchive,
    "verdict_windows": dashboards.VerdictWindows,
    "conversation_sessions": dashboards.ConversationSessions,
    "repeat_offenders": offenders.RepeatOffenders,
    "sender_bursts": signals.SenderBursts,
    "block_reactions": reactions.BlockReactions,
}
