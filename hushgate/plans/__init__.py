"""Batch jobs that read stored tables, combine operators and write their results."""
