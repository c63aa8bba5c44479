"""Structured Streaming jobs: incremental ingestion, a live lake inventory, revision detection
on arriving metric rows, and deduplication of metric rows as they land."""
