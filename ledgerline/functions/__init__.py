"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay JVM-side and
inside whole-stage code generation.
"""

from ledgerline.functions.columns import (
    DATE_SENTINEL,
    amount_decimal,
    col_ref,
    date_reason,
    is_blank,
    is_calendar_date,
    not_blank,
    plain_amount,
    sanitize_date,
    stamp_time,
    strict_stamp_name,
    tenant_of,
    trimmed_spaces,
)

__all__ = [
    "DATE_SENTINEL",
    "amount_decimal",
    "col_ref",
    "date_reason",
    "is_blank",
    "is_calendar_date",
    "not_blank",
    "plain_amount",
    "sanitize_date",
    "stamp_time",
    "strict_stamp_name",
    "tenant_of",
    "trimmed_spaces",
]
