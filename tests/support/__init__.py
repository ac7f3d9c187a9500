"""Test data builders, a sequential reference implementation of moderation, and result comparison helpers."""
