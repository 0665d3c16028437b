"""Writers: Parquet and CSV sinks, format dispatch and run-stamped snapshots.

Every sink replaces its destination (``mode("overwrite")``), so a rerun never
adds rows, and refuses a destination that overlaps a source of the same run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from ledgerline.sources.fs import check_no_overlap
from ledgerline.sources.readers import EXACT_NULL_MARKER, normalize_format, scan_csv, scan_stage

# Snapshot folder names: run time in UTC as MMDDYY_HHMMSS.
STAMP_FORMAT = "%m%d%y_%H%M%S"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class UnwritableColumnError(TypeError):
    """A column whose type the chosen format cannot hold."""


def _csv_unwritable(dt: DataType) -> bool:
    return isinstance(dt, (ArrayType, MapType, StructType, BinaryType, NullType, VariantType))


def check_csv_writable(df: DataFrame) -> None:
    """Refuse nested, binary, variant and null-typed columns before writing CSV."""
    bad = [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields
           if _csv_unwritable(f.dataType)]
    if bad:
        raise UnwritableColumnError("CSV cannot hold columns: " + ", ".join(bad))


def _sources_of(df: DataFrame, sources) -> list[str]:
    if sources is not None:
        return [sources] if isinstance(sources, str) else list(sources)
    return []


def sink_parquet(df: DataFrame, path: str, *, sources=None,
                 partition_by: list[str] | None = None) -> str:
    """Replace ``path`` with the table as Parquet (unpartitioned unless asked)."""
    check_no_overlap(_sources_of(df, sources), path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def cluster_for_partitioned_write(df: DataFrame, by: list[str]) -> DataFrame:
    """Range-partition on the partition columns plus a row hash before ``partitionBy``.

    Without it every task writes a file for every partition value it holds
    (tasks x values files).  Range partitioning samples the data, so a value
    holding a third of the rows is split over many tasks while small values
    share one, and each task writes files for only one or two values.
    """
    return df.repartitionByRange(*[F.col(c) for c in by], F.xxhash64(*[F.col(c) for c in df.columns]))


def sink_csv(df: DataFrame, path: str, *, sources=None) -> str:
    """Replace ``path`` with headered CSV part files.

    Quotes are doubled, surrounding spaces kept, a null is an unquoted empty
    field and an empty string is ``""``, so :func:`read_csv_exact` reads back
    the same strings.  In a table of one column a null is a NUL character, as
    readers skip blank lines.
    """
    check_csv_writable(df)
    check_no_overlap(_sources_of(df, sources), path)
    nulls = {"nullValue": EXACT_NULL_MARKER} if len(df.columns) == 1 else {}
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS, **nulls).csv(path)
    return path


def read_csv_exact(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a :func:`sink_csv` folder with null and empty string kept apart.

    Pass ``schema`` (string columns) when the folder may hold no rows.
    """
    if schema is None:
        return scan_csv(spark, path, exact_nulls=True)
    from ledgerline.sources.readers import csv_read_options
    opts = csv_read_options(exact_nulls=True)
    opts.pop("inferSchema")
    opts["enforceSchema"] = "true"
    return spark.read.schema(schema).options(**opts).csv(path)


def write_by_format(df: DataFrame, fmt: str, path: str, *, sources=None) -> str:
    """Write as csv or parquet, named in any case; other names raise before writing."""
    name = normalize_format(fmt)
    if name == "csv":
        return sink_csv(df, path, sources=sources)
    return sink_parquet(df, path, sources=sources)


def read_back(spark: SparkSession, fmt: str, path: str, schema=None) -> DataFrame:
    """Read a folder written by :func:`write_by_format` in the same format.

    Pass ``schema`` when the folder may hold no rows (nothing to infer from).
    """
    name = normalize_format(fmt)
    if name == "csv":
        return read_csv_exact(spark, path, schema)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return scan_stage(spark, path)


def run_stamp(run_time: datetime) -> str:
    """Folder name for a run: the time in UTC as MMDDYY_HHMMSS.

    A naive datetime is taken to be UTC already.
    """
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc)
    return run_time.strftime(STAMP_FORMAT)


def snapshot_path(root: str, run_time: datetime) -> str:
    return f"{root.rstrip('/')}/{run_stamp(run_time)}"


def publish_snapshot(df: DataFrame, root: str, run_time: datetime, *, sources=None,
                     fmt: str = "parquet") -> str:
    """Write under ``<root>/<MMDDYY_HHMMSS>``: other runs' folders stay, the same
    run time replaces its own folder.  Returns the folder written."""
    path = snapshot_path(root, run_time)
    return write_by_format(df, fmt, path, sources=sources)


def publish_stage(spark: SparkSession, stage_path: str, destination: str) -> str:
    """Copy a Parquet stage to its final location as Parquet."""
    return sink_parquet(scan_stage(spark, stage_path), destination, sources=[stage_path])
