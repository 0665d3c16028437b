"""Readers, writers, Parquet stages and run-stamped snapshots."""
