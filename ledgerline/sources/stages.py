"""Parquet stages with completion markers, so a stopped run can resume.

A stage is complete only when its marker exists.  The marker is written after
the full write has committed; rewriting a stage (``overwrite``) removes the
folder first, so a half-written stage never carries a marker.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.fs import exists, read_text, write_text
from ledgerline.sources.sinks import sink_parquet

MARKER = "_STAGE_COMPLETE"


def marker_path(path: str) -> str:
    return f"{path.rstrip('/')}/{MARKER}"


def stage_complete(spark: SparkSession, path: str, since: str | None = None) -> bool:
    """Whether the stage was written in full and, if ``since`` is given, not before that time."""
    if since is None:
        return exists(spark, marker_path(path))
    info = stage_info(spark, path)
    return info is not None and info["completed_at"] >= since


def stage_info(spark: SparkSession, path: str) -> dict | None:
    text = read_text(spark, marker_path(path))
    return json.loads(text) if text else None


def write_stage(df: DataFrame, path: str, *, sources=None, step: str = "") -> str:
    """Replace the stage at ``path`` and mark it complete after the write."""
    spark = df.sparkSession
    sink_parquet(df, path, sources=sources)
    info = {"step": step, "completed_at": datetime.now(timezone.utc).isoformat()}
    write_text(spark, marker_path(path), json.dumps(info))
    return path
