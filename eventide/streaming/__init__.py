"""Structured Streaming forms: restartable word counts, ingest, stateful alerts."""
