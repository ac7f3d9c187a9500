"""Data sources and sinks: stored tables, topics, dump files and the shared scratch folder."""
