"""Structured Streaming jobs: publishing pages, ingesting records, sentiment snapshots."""
