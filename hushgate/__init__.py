"""Chat moderation on Spark: drop messages from blocked senders and mask banned words, in batch or streaming mode."""

__version__ = "0.1.0"
