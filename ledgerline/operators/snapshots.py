"""Housekeeping over listings of publish roots (one row per folder seen).

A snapshot folder is named by its run stamp MMDDYY_HHMMSS in UTC.  Those names
do not sort across years, so every "latest" here is by the time the stamp
encodes.  Listings may repeat a folder; repeats count once where it matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import col_ref, stamp_time, strict_stamp_name, tenant_of
from ledgerline.operators.asof import as_of


def stamp_folders(listing: DataFrame, distinct: bool = True) -> DataFrame:
    """(root, dir_name, stamp_time) of the real stamp folders in a listing.

    ``distinct=False`` keeps repeated entries, for callers that only take maxima
    (repeats cannot change a max), which saves a shuffle.
    """
    folders = (listing.select("root", "dir_name", stamp_time("dir_name").alias("stamp_time"))
                      .where(F.col("stamp_time").isNotNull()))
    return folders.dropDuplicates(["root", "dir_name"]) if distinct else folders


def latest_snapshot_per_root(listing: DataFrame) -> DataFrame:
    """Each root's stamp folder with the greatest stamp time."""
    return (stamp_folders(listing, distinct=False).groupBy("root").agg(
        F.max_by("dir_name", "stamp_time").alias("dir_name"),
        F.max("stamp_time").alias("stamp_time")))


def snapshot_retention(listing: DataFrame, keep: int = 3) -> DataFrame:
    """Stamp folders to delete so that each root keeps only its newest ``keep``.

    Rather than ranking all of a root's folders in one window partition, the
    ``keep``-th newest stamp time per root is found by ``keep`` rounds of a
    per-root max below the previous one (each a partial aggregate), and older
    folders are selected with one equi-join on root.
    """
    if keep < 0:
        raise ValueError("keep must be >= 0")
    folders = stamp_folders(listing, distinct=False)
    if keep == 0:
        return stamp_folders(listing)
    threshold = folders.groupBy("root").agg(F.max("stamp_time").alias("_cut"))
    for _ in range(keep - 1):
        below = folders.join(threshold, "root").where(F.col("stamp_time") < F.col("_cut"))
        threshold = below.groupBy("root").agg(F.max("stamp_time").alias("_cut"))
    return (folders.join(threshold, "root")
                   .where(F.col("stamp_time") < F.col("_cut"))
                   .select("root", "dir_name", "stamp_time")
                   .dropDuplicates(["root", "dir_name"]))


def snapshot_stamp_collisions(listing: DataFrame) -> DataFrame:
    """Stamp-named folders listed at least twice with different modification times."""
    return (listing.where(strict_stamp_name("dir_name"))
                   .groupBy("root", "dir_name")
                   .agg(F.count(F.lit(1)).alias("entries"),
                        F.min("modified_at").alias("first_modified"),
                        F.max("modified_at").alias("last_modified"))
                   .where(F.col("first_modified") < F.col("last_modified")))


def stamp_sort_anomalies(listing: DataFrame) -> DataFrame:
    """Roots whose name-order latest stamp folder is not the time-order latest."""
    return (stamp_folders(listing, distinct=False).groupBy("root")
            .agg(F.max("dir_name").alias("by_name"),
                 F.max_by("dir_name", "stamp_time").alias("by_time"))
            .where(F.col("by_name") != F.col("by_time")))


def snapshot_junk_report(listing: DataFrame) -> DataFrame:
    """Per root, entries that are not stamp folders (repeats counted) and their bytes."""
    junk = listing.where(stamp_time("dir_name").isNull())
    return junk.groupBy("root").agg(F.count(F.lit(1)).alias("junk_entries"),
                                    F.sum("n_bytes").cast("bigint").alias("junk_bytes"))


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that do not occur equally often in both snapshots, with ``n_old`` and ``n_new``.

    Snapshots need no key and may repeat rows; nulls equal nulls.  Raises ``ValueError`` when their columns
    or types differ.  Both are counted in one aggregation, not joined.
    """
    columns = [(f.name, f.dataType) for f in old.schema.fields]
    if columns != [(f.name, f.dataType) for f in new.schema.fields]:
        raise ValueError(f"the snapshots' columns differ: {old.schema.simpleString()} and {new.schema.simpleString()}")
    both = (old.select("*", F.lit(1).alias("n_old"), F.lit(0).alias("n_new"))
               .union(new.select("*", F.lit(0).alias("n_old"), F.lit(1).alias("n_new"))))
    return (both.groupBy(*[col_ref(name) for name, _ in columns])
                .agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new")).where("n_old <> n_new"))


def landing_files(lines: DataFrame) -> DataFrame:
    """Every landing file with the latest landing time of its lines, and their number."""
    return lines.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"))


def publish_delay_per_file(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Every landing file with the first snapshot its tenant published at or after its landing, and the hours between.

    Files without such a snapshot hold data not yet published; their snapshot and delay are null.
    """
    files = landing_files(lines).select("src_file", tenant_of("src_file").alias("tenant"), "landed_at")
    root = F.concat(F.lit("s3a://out-"), F.col("tenant"), F.lit("/published/txn"))
    found = as_of(files, stamp_folders(listing), key=(root, F.col("root")), time=(F.col("landed_at"), F.col("stamp_time")),
                  value=F.struct("stamp_time", "dir_name"), name="snapshot", later=True)
    delay = F.timestamp_diff("MICROSECOND", F.col("landed_at"), F.col("snapshot.stamp_time")) / F.lit(3.6e9)
    return found.select("src_file", "tenant", "landed_at", "snapshot.dir_name", "snapshot.stamp_time", delay.alias("delay_hours"))
