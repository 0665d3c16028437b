"""Default cleaning rules: required keys, duplicate rows and the 0/1 flag.

``clean_default`` is the composition the default pipeline runs: filter, then
dedup, then encode.  The order changes the result: rows that differ only in
the raw flag column both survive dedup and may become equal after encoding.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ledgerline.functions.columns import col_ref, is_blank, not_blank

REQUIRED_KEYS = ("acct_num", "ssn")
FLAG_COLUMN = "gender"
FLAG_POSITIVE = "F"


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def filter_required(df: DataFrame, keys: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Keep rows where every key column is non-null and not blank after trimming spaces.

    Kept values are not trimmed; a tab is not blank.  The ``IsNotNull`` part
    reaches the Parquet scan as a pushed filter.  Idempotent.
    """
    return df.where(_all([not_blank(k) for k in keys]))


def blank_key_reason(keys: Sequence[str] = ("ssn", "acct_num")) -> Column:
    """Which required keys are blank: a key's name when only it is, ``both`` when two are.

    Null when no key is blank.  Written for the two default keys; with more keys
    the reason is the first blank key, or ``both`` when several are blank.
    """
    blanks = [is_blank(k) for k in keys]
    n_blank = reduce(lambda a, b: a + b, [b.cast("int") for b in blanks])
    expr = F.when(n_blank >= 2, F.lit("both"))
    for key, blank in zip(keys, blanks):
        expr = expr.when(blank, F.lit(key))
    return expr


def quarantine_blank_keys(df: DataFrame, keys: Sequence[str] = ("ssn", "acct_num"),
                          reason_col: str = "reason") -> DataFrame:
    """Rows that :func:`filter_required` drops, each with the reason it was dropped.

    The two outputs partition the input: every row lands in exactly one.
    """
    reason = blank_key_reason(keys)
    return df.where(reason.isNotNull()).withColumn(reason_col, reason)


def _map_free_keys(df: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Replace map columns by sorted entry arrays so that rows can be grouped.

    Returns the widened frame, the grouping columns and the helper columns to drop.
    """
    keys, helpers = [], []
    for i, field in enumerate(df.schema.fields):
        if isinstance(field.dataType, MapType):
            helper = f"__map_key_{i}"
            df = df.withColumn(helper, F.array_sort(F.map_entries(col_ref(field.name))))
            keys.append(helper)
            helpers.append(helper)
        else:
            keys.append(field.name)
    return df, keys, helpers


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each set of rows equal in every column.

    Nulls equal nulls, NaN equals NaN and 0.0 equals -0.0 (Spark normalises
    floating keys); arrays and structs compare element by element.  Map columns
    compare by their sorted entries, so equal maps with a different entry order
    are duplicates.  Planned as a partial hash aggregate before the shuffle and a
    final one after it, so repeated rows are combined map-side.
    """
    has_map = any(isinstance(f.dataType, MapType) for f in df.schema.fields)
    if not has_map:
        return df.dropDuplicates()
    wide, keys, helpers = _map_free_keys(df)
    return wide.dropDuplicates(keys).drop(*helpers)


def encode_flag(df: DataFrame, column: str = FLAG_COLUMN,
                positive: str = FLAG_POSITIVE) -> DataFrame:
    """Replace ``column`` by int 1 where it equals ``positive`` exactly, else 0 (null too).

    The value is compared as a string, so a numeric column does not fail under
    ANSI mode.  Not idempotent: a second pass maps everything to 0.
    """
    c = col_ref(column).cast("string")
    flag = F.when(c == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return df.withColumns({column: flag})


def clean_default(df: DataFrame, keys: Sequence[str] = REQUIRED_KEYS,
                  flag_column: str = FLAG_COLUMN, positive: str = FLAG_POSITIVE) -> DataFrame:
    """Filter blank keys, then drop duplicate rows, then encode the flag column."""
    return (df.transform(filter_required, keys)
              .transform(dedup_rows)
              .transform(encode_flag, flag_column, positive))
