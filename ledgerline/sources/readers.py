"""Readers for landed CSV, landed Parquet and Parquet stages.

CSV is read as strings (no type inference, so leading zeros survive), with the
standard quoting rules: doubled quotes inside quoted fields and quoted newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows with more or fewer fields than the header stop the read; Spark's other modes pad, cut or drop them.
STRICT = "FAILFAST"

# A NUL never appears in text fields; using it as the null marker on read lets an
# unquoted empty field mean null while a quoted empty field ("") stays "".
EXACT_NULL_MARKER = "\u0000"

SUPPORTED_FORMATS = ("csv", "parquet")


class UnsupportedFormatError(ValueError):
    """A format name other than csv or parquet (any case)."""


def normalize_format(fmt) -> str:
    """Lower-case a format name and check it; surrounding spaces are not trimmed."""
    name = fmt.lower() if isinstance(fmt, str) else None
    if name not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(
            f"unsupported data format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    return name


def csv_read_options(multi_line: bool = True, mode: str = STRICT,
                     exact_nulls: bool = False) -> dict[str, str]:
    """Options for reading headered CSV as landed.

    ``multi_line`` parses quoted newlines; it makes each file one split, so turn
    it off for a few very large single-line files.  ``enforceSchema=False`` makes
    files whose headers are ordered differently fail instead of misaligning.
    ``mode`` is Spark's parse mode.  Whole rows are parsed whatever columns are
    asked for, or a row's missing and surplus fields would go unnoticed.
    ``exact_nulls`` reads back files written by :func:`ledgerline.sources.sinks.sink_csv`,
    keeping null and empty string apart.
    """
    opts = {
        "header": "true",
        "inferSchema": "false",
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "enforceSchema": "false",
        "mode": mode,
        "columnPruning": "false",
        "recursiveFileLookup": "true",
    }
    if exact_nulls:
        opts["nullValue"] = EXACT_NULL_MARKER
    return opts


def scan_csv(spark: SparkSession, path: str, *, multi_line: bool = True,
             mode: str = STRICT, exact_nulls: bool = False) -> DataFrame:
    """All headered CSV files under ``path`` at any depth, as one string table.

    Header lines are not rows; empty fields read as null (or, with
    ``exact_nulls``, only unquoted empty fields do).  A row whose fields do not
    match the header fails the read, unless ``mode`` says otherwise.
    """
    return spark.read.options(**csv_read_options(multi_line, mode, exact_nulls)).csv(path)


def scan_parquet(spark: SparkSession, path: str, *, recursive: bool = True,
                 merge_schema: bool = True) -> DataFrame:
    """All Parquet files under ``path``, schemas merged by column name.

    With ``recursive`` (the default) every file at any depth is read and
    ``key=value`` folder names are not turned into columns; pass
    ``recursive=False`` to use partition discovery (and partition pruning) instead.
    Columns missing from some files are null in their rows.
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def scan_stage(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet stage written by an earlier step, as it is."""
    return spark.read.parquet(path)


def read_by_format(spark: SparkSession, fmt: str, path: str, mode: str = STRICT) -> DataFrame:
    """Pick the reader from a format name in any case; other names raise ``ValueError``."""
    name = normalize_format(fmt)
    if name == "csv":
        return scan_csv(spark, path, mode=mode)
    return scan_parquet(spark, path)
