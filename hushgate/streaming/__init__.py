"""Structured Streaming jobs, and replays that run them over stored logs."""
