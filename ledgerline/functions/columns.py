"""Native column expressions for the cleaning rules.

Every function takes and returns a ``Column`` (or a column name), so Catalyst
can fold them into one projection and keep them in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement value for a date string that fails the date rule.
DATE_SENTINEL = "0000-00-00"

# Date rule: four ASCII digits, "-", month 00-12, "-", day 01-31, optionally one
# trailing "\n" and nothing else.  \A and \z anchor the whole string (Java's $ would
# also accept a trailing "\r").
DATE_PATTERN = r"\A[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?\z"

# The same outline without the month and day ranges, to explain why a value fails.
DATE_SHAPE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\n?\z"

# A calendar date written exactly as YYYY-MM-DD, nothing before or after.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A plain amount: optional "-", ASCII digits, optionally "." and one or two digits.
PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"

# A run-stamp folder name: MMDDYY_HHMMSS in ASCII digits.
STAMP_PATTERN = r"\A[0-9]{6}_[0-9]{6}\z"

# Landing paths look like s3a://raw-<tenant>/landing/...
TENANT_PATTERN = r"\As3a://raw-([^/]*)/"


def col_ref(name: str) -> Column:
    """A column by its exact name, safe for names holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def _as_col(c: Column | str) -> Column:
    return col_ref(c) if isinstance(c, str) else c


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 digest (32 bytes) of a row's columns as strings; null differs from empty.

    Each value is preceded by its length, so no two different rows read the same.
    """
    values = [col_ref(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                                     for v in values]), 256))


def trimmed_spaces(c: Column | str) -> Column:
    """The value with leading and trailing U+0020 spaces removed (tabs kept)."""
    return F.trim(_as_col(c).cast("string"))


def is_blank(c: Column | str) -> Column:
    """True for null or a value that is empty after trimming spaces; never null."""
    c = _as_col(c).cast("string")
    return c.isNull() | (F.trim(c) == F.lit(""))


def not_blank(c: Column | str) -> Column:
    """Negation of :func:`is_blank`; never null."""
    c = _as_col(c).cast("string")
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def sanitize_date(c: Column | str) -> Column:
    """Keep a valid ``YYYY-MM-DD`` string, else give ``0000-00-00``.

    Month 00 and day 31 of any month pass (only the ranges are checked); null,
    other layouts, a trailing ``\\r``, spaces and non-ASCII digits give the
    sentinel.  Non-string input is cast to string first.  Idempotent.
    """
    c = _as_col(c).cast("string")
    return F.when(c.rlike(DATE_PATTERN), c).otherwise(F.lit(DATE_SENTINEL))


def date_reason(c: Column | str) -> Column:
    """Why a value passes or fails the date rule.

    ``null``, ``empty``, ``ok``, ``month`` (outline holds, month > 12), ``day``
    (outline holds, month fine, day 00 or > 31) or ``shape``.
    """
    c = _as_col(c).cast("string")
    month = F.substring(c, 6, 2).try_cast("int")
    day = F.substring(c, 9, 2).try_cast("int")
    return (F.when(c.isNull(), F.lit("null"))
            .when(c == F.lit(""), F.lit("empty"))
            .when(c.rlike(DATE_PATTERN), F.lit("ok"))
            .when(~c.rlike(DATE_SHAPE_PATTERN), F.lit("shape"))
            .when(month > 12, F.lit("month"))
            .otherwise(F.lit("day")))


def is_calendar_date(c: Column | str) -> Column:
    """The value as a date when it is a real calendar date written YYYY-MM-DD, else null."""
    c = _as_col(c).cast("string")
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def plain_amount(c: Column | str) -> Column:
    """True when the text is a plain amount (see ``PLAIN_AMOUNT_PATTERN``); never null."""
    c = _as_col(c).cast("string")
    return F.coalesce(c.rlike(PLAIN_AMOUNT_PATTERN), F.lit(False))


def amount_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A plain amount as an exact decimal; null when not plain or when it does not fit."""
    c = _as_col(c).cast("string")
    return F.when(plain_amount(c), c.try_cast(f"decimal({precision},{scale})"))


def strict_stamp_name(c: Column | str) -> Column:
    """True when the name is exactly MMDDYY_HHMMSS in ASCII digits; never null."""
    return F.coalesce(_as_col(c).rlike(STAMP_PATTERN), F.lit(False))


def stamp_time(c: Column | str) -> Column:
    """The UTC date-time a run-stamp folder name encodes (year 2000+YY), else null.

    Names that are not exactly 13 characters of the form MMDDYY_HHMMSS, or that
    do not form a real date-time (month 13, Feb 30, hour 24), give null.
    """
    c = _as_col(c)

    def part(start: int) -> Column:
        return F.substring(c, start, 2).try_cast("int")

    # Built from the digits, so no session time zone is involved.  Second 60
    # would roll over into the next minute, so it is refused first.
    parsed = F.try_make_timestamp_ntz(part(5) + F.lit(2000), part(1), part(3), part(8),
                                      part(10), part(12).cast("decimal(8,6)"))
    return F.when(strict_stamp_name(c) & (part(12) < 60), parsed)


def tenant_of(src_file: Column | str) -> Column:
    """Tenant slug of a landing path: the text between ``s3a://raw-`` and the next ``/``."""
    c = _as_col(src_file)
    return F.when(c.rlike(TENANT_PATTERN), F.regexp_extract(c, TENANT_PATTERN, 1))
