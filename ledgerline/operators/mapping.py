"""Apply one column function to listed columns, replacing them in place."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from ledgerline.functions.columns import col_ref

log = logging.getLogger(__name__)

ColumnFn = Callable[[Column], Column]


@dataclass
class MappedColumns:
    """Result of :func:`map_present_columns`: the new frame and what was skipped."""

    frame: DataFrame
    applied: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


def map_columns(df: DataFrame, fn: ColumnFn, columns: Sequence[str]) -> DataFrame:
    """Replace each listed column by ``fn(column)``, keeping names and positions.

    A column listed twice is transformed twice (the expressions are composed),
    and the whole step is one projection.
    """
    exprs: dict[str, Column] = {}
    for name in columns:
        exprs[name] = fn(exprs.get(name, col_ref(name)))
    return df.withColumns(exprs) if exprs else df


def map_present_columns(df: DataFrame, fn: ColumnFn, columns: Sequence[str]) -> MappedColumns:
    """Like :func:`map_columns`, but skip (and record) listed columns that are absent.

    Names match the frame's columns exactly and case-sensitively, so ``DOB`` does
    not select ``dob`` even though Spark's resolver would.
    """
    existing = set(df.columns)
    present = [c for c in columns if c in existing]
    skipped = [c for c in columns if c not in existing]
    for name in skipped:
        log.info("column %s not found; skipped", name)
    return MappedColumns(map_columns(df, fn, present), present, skipped)
