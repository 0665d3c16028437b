"""Structured Streaming jobs: landing ingest, dedup, daily counts and upserts."""
