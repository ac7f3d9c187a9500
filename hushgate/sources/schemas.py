"""Explicit table schemas. Schemas are never inferred from files."""

from hushgate.formats import ALL_FORMATS, BLOCK, MESSAGE, WORD

# `seq` is the arrival order. It is comparable across the three logs and unique within each.
RECORD_COLUMNS = ("seq", "record_key", "record_value")
RECORD_SCHEMA = "seq bigint, record_key string, record_value string"
LOG_SCHEMA = f"{RECORD_SCHEMA}, topic_partition int, sent_at timestamp"
MESSAGE_SCHEMA = (
    "seq bigint, message_id string, sender string, receiver string, text string"
)
REJECT_SCHEMA = f"source string, {RECORD_SCHEMA}, fields_found int, reason string"

TABLE_SCHEMAS = {
    **{record_format.log: LOG_SCHEMA for record_format in ALL_FORMATS},
    MESSAGE.outbox: MESSAGE_SCHEMA,
    BLOCK.outbox: "seq bigint, blocker string, blocked_user string, blocked boolean",
    WORD.outbox: "seq bigint, word string, active boolean",
    "message_reviews": "message_seq bigint, reviewer string, reviewed_at timestamp, abusive boolean",
    "broker_records": (
        "record_offset bigint, topic string, topic_partition int, record_key binary, record_value binary, "
        "sent_at timestamp"
    ),
}
