"""Data-quality reports over landed transaction lines.

All reports are aggregations planned as partial (map-side) aggregates followed
by a shuffle on the group key, so a hot file, account or value is combined
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    DATE_SENTINEL,
    amount_decimal,
    col_ref,
    date_reason,
    is_blank,
    is_calendar_date,
    not_blank,
    row_digest,
    sanitize_date,
    tenant_of,
    trimmed_spaces,
)
from ledgerline.operators.cleaning import blank_key_reason, clean_default

# The twelve fields of a landed transaction CSV line, in header order.
TXN_FIELDS = ("trans_id", "ssn", "acct_num", "gender", "trans_date", "dob", "amt",
              "currency", "merchant", "category", "channel", "memo")


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def reject_counts_per_file(df: DataFrame, file_col: str = "src_file",
                           fields: Sequence[str] = TXN_FIELDS) -> DataFrame:
    """Per landing file: lines, blank-key lines, duplicate lines and date sentinels.

    Two aggregation levels: first by file and line -- which both finds the distinct
    lines of a file and collapses repeats map-side -- then by file.  A line is known
    by its SHA-256 digest, so a task's hash table holds no texts but file names.
    Every per-line measure depends only on the fields, so it is counted once per
    distinct line and weighted by its number of copies.
    """
    flags = {"_blank_key": is_blank("ssn") | is_blank("acct_num"),
             "_bad_trans": sanitize_date("trans_date") == F.lit(DATE_SENTINEL),
             "_bad_dob": sanitize_date("dob") == F.lit(DATE_SENTINEL)}
    lines = df.select(file_col, row_digest(fields).alias("_line"), *[c.alias(name) for name, c in flags.items()])
    keyed = lines.groupBy(file_col, "_line").agg(F.count(F.lit(1)).alias("_copies"),
                                                 *[F.bool_or(name).alias(name) for name in flags])
    copies = F.col("_copies")
    return keyed.groupBy(file_col).agg(
        F.sum(copies).cast("bigint").alias("lines"),
        F.sum(F.when(F.col("_blank_key"), copies).otherwise(0)).cast("bigint").alias("blank_key_lines"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("dup_lines"),
        F.sum(F.when(F.col("_bad_trans"), copies).otherwise(0)).cast("bigint").alias("bad_trans_date"),
        F.sum(F.when(F.col("_bad_dob"), copies).otherwise(0)).cast("bigint").alias("bad_dob"),
    )


def duplicate_line_groups(df: DataFrame, fields: Sequence[str] = TXN_FIELDS,
                          count_col: str = "copies") -> DataFrame:
    """Each distinct row (over ``fields``, nulls equal) that occurs two or more times."""
    return (df.groupBy(*fields).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) >= 2))


def encode_order_collisions(df: DataFrame, fields: Sequence[str] = TXN_FIELDS) -> DataFrame:
    """Cleaned rows that became identical only because the flag was encoded after dedup."""
    cleaned = clean_default(df.select(*fields))
    return duplicate_line_groups(cleaned, fields, count_col="n_rows")


def invalid_date_reasons(df: DataFrame, columns: Sequence[str] = ("trans_date", "dob")) -> DataFrame:
    """Count values of each date column by why they pass or fail the date rule.

    Both columns are unpivoted in one scan and counted in one aggregate.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), date_reason(c).alias("reason"))
                      for c in columns])
    return (df.select(F.inline(pairs))
              .groupBy("column_name", "reason")
              .agg(F.count(F.lit(1)).alias("n")))


def column_null_profile(df: DataFrame, fields: Sequence[str] = TXN_FIELDS) -> DataFrame:
    """Per field: rows, nulls, blank non-nulls and exact distinct non-null values.

    Unpivots to (field, value), counts each distinct pair (repeats collapse
    map-side), then folds the pairs per field.  One scan; no per-column
    distinct aggregates.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               col_ref(c).cast("string").alias("value")) for c in fields])
    per_value = (df.select(F.inline(pairs))
                   .groupBy("column_name", "value")
                   .agg(F.count(F.lit(1)).alias("_n")))
    value = F.col("value")
    n = F.col("_n")
    return per_value.groupBy("column_name").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(value.isNotNull() & (F.trim(value) == ""), n).otherwise(0))
         .cast("bigint").alias("n_blank"),
        F.count(value).cast("bigint").alias("n_distinct"),
    )


def amount_normalize(df: DataFrame, amount_col: str = "amt",
                     keep: Sequence[str] = ("trans_id", "src_file")) -> DataFrame:
    """Amount strings as exact ``decimal(18,2)``; ``amt_ok`` flags plain amounts that fit."""
    amount = amount_decimal(amount_col, 18, 2)
    return df.select(*keep, col_ref(amount_col).alias(amount_col),
                     amount.alias("amount"), amount.isNotNull().alias("amt_ok"))


def late_lines(df: DataFrame, max_lag_days: int = 7, date_col: str = "trans_date",
               landed_col: str = "landed_at") -> DataFrame:
    """Lines whose date lies more than ``max_lag_days`` before their file landed.

    Only real calendar dates written YYYY-MM-DD count; the lag is in whole days
    between the UTC landing date and that date.
    """
    day = is_calendar_date(date_col)
    lag = F.datediff(F.to_date(col_ref(landed_col)), day)
    return (df.select("trans_id", "src_file", date_col, landed_col, lag.cast("int").alias("lag_days"))
              .where(F.col("lag_days") > F.lit(max_lag_days)))


def hot_account_report(df: DataFrame, top: int = 10, acct_col: str = "acct_num") -> DataFrame:
    """The ``top`` accounts holding the most lines, with their share of all lines.

    The key is the account trimmed of spaces; blank accounts are left out of the
    ranking but counted in the total.  Counts are combined map-side, the top-k is
    taken per partition before the final merge, and the total is a scalar
    subquery, so a single hot account never lands in one task unaggregated.
    """
    key = F.when(not_blank(acct_col), trimmed_spaces(acct_col))
    counts = df.select(key.alias("acct_key")).groupBy("acct_key").agg(
        F.count(F.lit(1)).alias("lines"))
    total = df.select(F.count(F.lit(1))).scalar()
    leaders = (counts.where(F.col("acct_key").isNotNull())
                     .orderBy(F.col("lines").desc(), F.col("acct_key").asc())
                     .limit(top))
    order = Window.orderBy(F.col("lines").desc(), F.col("acct_key").asc())
    return leaders.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "acct_key",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("lines") / total).cast("double").alias("share"),
    )


def quarantine_summary(df: DataFrame, file_col: str = "src_file",
                       landed_col: str = "landed_at") -> DataFrame:
    """Quarantined lines per tenant, UTC landing day and reason, with their share of the day.

    Lines are counted once per tenant, day and reason, accepted ones under no
    reason; the day's total is a window over those few counts.  Lines without a
    tenant are a group of their own.
    """
    lines = df.select(tenant_of(file_col).alias("tenant"),
                      F.to_date(col_ref(landed_col)).alias("day"),
                      blank_key_reason().alias("reason"))
    counts = lines.groupBy("tenant", "day", "reason").agg(F.count(F.lit(1)).alias("quarantined"))
    day_lines = F.sum("quarantined").over(Window.partitionBy("tenant", "day"))
    return (counts.withColumn("_day_lines", day_lines).where(F.col("reason").isNotNull())
                  .select("tenant", "day", "reason", "quarantined",
                              (F.col("quarantined") / F.col("_day_lines")).alias("share")))


def card_schema_drift(df: DataFrame, file_col: str = "src_file",
                      version_col: str = "schema_ver",
                      added_cols: Sequence[str] = ("channel", "wallet")) -> DataFrame:
    """Per landing file: schema versions seen, rows, and rows where each later-added
    column is filled, so files whose contents do not match their version stand out."""
    aggs = [F.min(version_col).alias("min_version"), F.max(version_col).alias("max_version"),
            F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(col_ref(c)).alias(f"{c}_filled") for c in added_cols]
    return df.groupBy(file_col).agg(*aggs)


def card_entry_conflicts(df: DataFrame, key: str = "entry_id") -> DataFrame:
    """Entries delivered more than once whose copies are not all identical.

    Distinct rows are found first (map-side combined), then counted per key, so
    a key with many identical copies costs one row after the first aggregate.
    """
    distinct_rows = df.dropDuplicates()
    return (distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
                         .where(F.col("variants") > 1))
