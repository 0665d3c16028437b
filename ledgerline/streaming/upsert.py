"""Keyed upserts into a Parquet table from ``foreachBatch``, replay-safe.

Rows live in hash buckets of their key.  Each micro-batch ``n`` writes version
``n`` and commits it with a ``_COMMITTED`` marker::

    <root>/version=<n>/full/upsert_bucket=<b>/     new full copy of bucket b
    <root>/version=<n>/inserts/upsert_bucket=<b>/  rows with keys new to bucket b
    <root>/version=<n>/_COMMITTED

A bucket's current rows are its newest committed full copy plus the inserts
committed after it.  For the buckets a batch touches, only the key columns are
read to tell updates from inserts: buckets that only gain new keys get an
``inserts`` file (no rewrite); buckets where a key already exists are rewritten
as a new full copy.  A replayed batch starts from the versions below ``n`` and
overwrites its own version, so restarts never apply an insert twice.  Columns
new in a batch are added (older rows read as null; schemas merge on read).
A compaction of everything up to batch ``n`` is version ``n + 0.5``, so it takes
no batch's number.  :func:`obsolete_versions` lists versions no current bucket
reads any more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.fs import exists, write_text

COMMITTED = "_COMMITTED"
# Partition column of the target's files (not stored in the data files).
BUCKET = "upsert_bucket"
DEFAULT_BUCKETS = 64
FULL = "full"
INSERTS = "inserts"

Resolver = Callable[[DataFrame], DataFrame]


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _version_path(root: str, version: float) -> str:
    return f"{root.rstrip('/')}/version={int(version):012d}{'.5' if version % 1 else ''}"


def _version_number(name: str) -> float:
    return float(name) if "." in name else int(name)


def committed_versions(spark: SparkSession, root: str) -> list[float]:
    """Committed version numbers of a target, ascending."""
    if not exists(spark, root):
        return []
    jvm, fs, path = _fs(spark, root)
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMITTED)):
            out.append(_version_number(name.split("=", 1)[1]))
    return sorted(out)


def _buckets_in(spark: SparkSession, path: str) -> list[int]:
    if not exists(spark, path):
        return []
    _, fs, hpath = _fs(spark, path)
    return [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(hpath)
            if s.getPath().getName().startswith(f"{BUCKET}=")]


def bucket_paths(spark: SparkSession, root: str, before: int | None = None) -> dict[int, list[str]]:
    """For each bucket, the folders holding its current rows (as of before ``before``)."""
    full: dict[int, float] = {}
    inserts: dict[int, list[float]] = {}
    for version in committed_versions(spark, root):
        if before is not None and version >= before:
            continue
        base = _version_path(root, version)
        for b in _buckets_in(spark, f"{base}/{FULL}"):
            full[b] = version
        for b in _buckets_in(spark, f"{base}/{INSERTS}"):
            inserts.setdefault(b, []).append(version)
    paths: dict[int, list[str]] = {}
    for b in set(full) | set(inserts):
        f = full.get(b)
        if f is not None:
            paths.setdefault(b, []).append(f"{_version_path(root, f)}/{FULL}/{BUCKET}={b}")
        for v in inserts.get(b, []):
            if f is None or v > f:
                paths.setdefault(b, []).append(f"{_version_path(root, v)}/{INSERTS}/{BUCKET}={b}")
    return paths


def _read(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    if not paths:
        return None
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def read_target(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The current table (or as of just before version ``before``), or None if empty."""
    paths = bucket_paths(spark, root, before)
    return _read(spark, [p for b in sorted(paths) for p in paths[b]])


def obsolete_versions(spark: SparkSession, root: str) -> list[float]:
    """Committed versions whose files no bucket reads any more."""
    live = {_version_number(p.split("version=")[1].split("/")[0])
            for ps in bucket_paths(spark, root).values() for p in ps}
    return [v for v in committed_versions(spark, root) if v not in live]


def _write_buckets(df: DataFrame, path: str) -> None:
    df.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def _matching(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join in which null keys equal null keys."""
    other = right.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)])
    same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(other[f"_key_{i}"]) for i, k in enumerate(keys)])
    return left.join(other, same, how)


def upsert_batch(batch: DataFrame, batch_id: int, root: str, keys: Sequence[str],
                 resolve: Resolver | None = None, buckets: int = DEFAULT_BUCKETS) -> str:
    """Merge one micro-batch into the target and commit it as version ``batch_id``.

    ``resolve`` reduces rows sharing a key (current and new together) to the one
    to keep; by default the batch row replaces the current row.  A replayed batch
    that a compaction holds already is left alone; an older batch number then
    means that the stream lost its checkpoint, and raises ``ValueError``.
    """
    spark = batch.sparkSession
    compacted = int(max((v for v in committed_versions(spark, root) if v % 1), default=-1))
    if batch_id == compacted:
        return _version_path(root, batch_id)
    if batch_id < compacted:
        raise ValueError(f"batch {batch_id} comes after a compaction up to batch {compacted}")
    keys = list(keys)
    updates = batch.withColumn(BUCKET, bucket_of(keys, buckets))
    updates = updates.dropDuplicates(keys) if resolve is None else (
        resolve(updates.drop(BUCKET)).withColumn(BUCKET, bucket_of(keys, buckets)))
    # Bucket numbers (at most ``buckets`` of them) decide which files to read.
    touched = sorted(r[0] for r in updates.select(BUCKET).distinct().collect())
    paths = bucket_paths(spark, root, before=batch_id)
    current = _read(spark, [p for b in touched for p in paths.get(b, [])])

    path = _version_path(root, batch_id)
    if current is None:
        full, inserts = updates.limit(0), updates
    else:
        current = current.withColumn(BUCKET, bucket_of(keys, buckets))
        present = current.select(*keys).distinct()
        existing = _matching(updates, present, keys, "left_semi")
        changed = sorted(r[0] for r in existing.select(BUCKET).distinct().collect())
        in_changed = F.col(BUCKET).isin(*changed) if changed else F.lit(False)
        inserts = updates.where(~in_changed)
        batch_part = updates.where(in_changed)
        # Full rows are read only from the buckets being rewritten.
        rewrite = _read(spark, [p for b in changed for p in paths.get(b, [])])
        rewrite = (rewrite.withColumn(BUCKET, bucket_of(keys, buckets)) if rewrite is not None
                   else current.limit(0))
        if resolve is None:
            full = (_matching(rewrite, batch_part.select(*keys), keys, "left_anti")
                           .unionByName(batch_part, allowMissingColumns=True))
        else:
            both = rewrite.unionByName(batch_part, allowMissingColumns=True)
            full = resolve(both.drop(BUCKET)).withColumn(BUCKET, bucket_of(keys, buckets))
    _write_buckets(full, f"{path}/{FULL}")
    _write_buckets(inserts, f"{path}/{INSERTS}")
    write_text(spark, f"{path}/{COMMITTED}", str(batch_id))
    return path


def compact(spark: SparkSession, root: str) -> str | None:
    """Fold each bucket's insert files into one new full copy, as a new version.

    Buckets read from more than one folder are rewritten; the others are left.
    Run it between batches.  Nothing is deleted; :func:`obsolete_versions` lists
    what no reader needs any more.
    Returns the version folder written, or None when nothing needed folding.
    """
    paths = bucket_paths(spark, root)
    spread = sorted(b for b, ps in paths.items() if len(ps) > 1)
    if not spread:
        return None
    rows = _read(spark, [p for b in spread for p in paths[b]])
    columns = rows.columns
    path = _version_path(root, int(committed_versions(spark, root)[-1]) + 0.5)
    # The bucket is the folder a row came from; recover it from the file path.
    bucket = F.regexp_extract(F.col("_metadata.file_path"), rf"{BUCKET}=([0-9]+)", 1).cast("int")
    _write_buckets(rows.select(*columns, bucket.alias(BUCKET)), f"{path}/{FULL}")
    write_text(spark, f"{path}/{COMMITTED}", "compacted")
    return path


def keep_highest(keys: Sequence[str], order_col: str) -> Resolver:
    """Resolver keeping, per key, the row with the greatest ``order_col``."""
    def resolve(df: DataFrame) -> DataFrame:
        best = F.max_by(F.struct(*df.columns), F.col(order_col))
        return df.groupBy(*keys).agg(best.alias("_row")).select("_row.*")
    return resolve
