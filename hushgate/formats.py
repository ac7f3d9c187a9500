"""Formats of the three record types. Each record is one pipe-delimited line with no quoting or escaping."""

from dataclasses import dataclass

SEPARATOR = "|"


@dataclass(frozen=True)
class RecordFormat:
    """Record layout for a topic. Producers use `key_field` as the record key."""

    source: str
    topic: str
    fields: tuple[str, ...]
    key_field: str

    @property
    def log(self) -> str:
        """Name of the table that stores the topic's raw records."""
        return f"{self.source}_log"

    @property
    def outbox(self) -> str:
        """Name of the outbox table of typed rows pending publication to the topic."""
        return f"{self.source}_outbox"


@dataclass(frozen=True)
class RuleFormat(RecordFormat):
    """Record layout for a changelog whose events add or remove rules.

    In a parsed event, the `keys` columns identify the rule and the boolean `flag` column is true for additions.
    """

    keys: tuple[str, ...]
    flag: str
    add_action: str
    remove_action: str


# Topic names, field order and action values are part of the contract between producers and consumers.
MESSAGE = RecordFormat(
    source="message",
    topic="messages",
    fields=("message_id", "sender", "receiver", "text"),
    key_field="receiver",
)
BLOCK = RuleFormat(
    source="block",
    topic="blocked_users",
    fields=("blocker", "blocked_user", "action"),
    key_field="blocker",
    keys=("blocker", "blocked_user"),
    flag="blocked",
    add_action="BLOCK",
    remove_action="UNBLOCK",
)
WORD = RuleFormat(
    source="word",
    topic="banned_words",
    fields=("word", "action"),
    key_field="word",
    keys=("entry",),
    flag="active",
    add_action="ADD",
    remove_action="REMOVE",
)
FILTERED_TOPIC = "filtered_messages"

ALL_FORMATS = (MESSAGE, BLOCK, WORD)
RULE_FORMATS = (BLOCK, WORD)

MESSAGE_COLUMNS = ("seq", *MESSAGE.fields)

# Sentinel sequence numbers that sort before and after every record.
MIN_SEQ = -(2**63)
MAX_SEQ = 2**63 - 1
