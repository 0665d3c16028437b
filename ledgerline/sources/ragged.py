"""Land CSV whose records do not all match their header, without cutting, padding or losing any."""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerline.functions.columns import col_ref
from ledgerline.sources.fs import check_no_overlap
from ledgerline.sources.readers import csv_read_options, scan_csv
from ledgerline.sources.sinks import sink_parquet
from ledgerline.sources.stages import write_stage


@F.pandas_udf(ArrayType(StringType()))
def _fields_of(records: pd.Series) -> pd.Series:
    """All fields of a CSV record's text, empty ones as null."""
    csv.field_size_limit(2**31 - 1)
    split = lambda record: [field or None for field in next(csv.reader(io.StringIO(record, newline="")))]
    return records.map(split, na_action="ignore")


def _file_path() -> Column:
    """The path of a row's file as text; Spark gives it as a URL, in which a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def land_csv_with_quarantine(spark: SparkSession, input_path: str, stage_path: str, quarantine_path: str) -> str:
    """Land all headered CSV files under ``input_path`` as a Parquet stage; ragged records go to a quarantine.

    A record is ragged if it has more or fewer fields than the header, which must be the same in all files.  The
    quarantine is a Parquet table with one row per such record: ``src_file``, ``n_fields`` and ``fields``,
    all its fields in order as text, empty ones null.  Commas and newlines inside quotes belong to
    their field; blank lines are no records.  Both outputs are replaced.  Returns the stage's path.

    :func:`ledgerline.sources.readers.scan_csv` instead fails on the first ragged record.
    """
    check_no_overlap([input_path, stage_path], quarantine_path)
    header = scan_csv(spark, input_path).schema
    record = "_record"
    while record in header.names:
        record = f"_{record}"
    options = csv_read_options(mode="PERMISSIVE") | {"columnNameOfCorruptRecord": record}
    rows = (spark.read.schema(StructType([*header.fields, StructField(record, StringType())])).options(**options).csv(input_path)
                 .withColumn(f"{record}_file", _file_path())
                 .persist(StorageLevel.DISK_ONLY))  # Both outputs come from one parse.
    try:
        good = rows.where(col_ref(record).isNull()).select(*[col_ref(name) for name in header.names])
        ragged = (rows.where(col_ref(record).isNotNull())
                      .select(col_ref(f"{record}_file").alias("src_file"), _fields_of(col_ref(record)).alias("fields")))
        sink_parquet(ragged.select("src_file", F.size("fields").alias("n_fields"), "fields"), quarantine_path, sources=[input_path])
        return write_stage(good, stage_path, sources=[input_path], step="extract")
    finally:
        rows.unpersist()
