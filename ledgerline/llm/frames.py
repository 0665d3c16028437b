"""DataFrame and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ship_library, stored

# Ids that a semi-join may broadcast; a table with more is shuffled instead.
BROADCAST_IDS = 2_000_000

# Bytes of a batch handed to a task's Python at most (a longer single row comes alone).
BATCH_BYTES = 4 << 20


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and bound the batches of texts that tasks receive by size.

    By default only their rows are bounded, and ten thousand long texts take hundreds of megabytes.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small(df: DataFrame, rows: int, most: int = BROADCAST_IDS) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` are within ``most``; else as it is."""
    return F.broadcast(df) if rows <= most else df


def restricted_to(df: DataFrame, ids: DataFrame, key: str, most: int = BROADCAST_IDS) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``ids`` (a stored table of distinct keys)."""
    return df.join(small(ids, ids.count(), most), key, "left_semi")


def join_counted(rows: DataFrame, counts: DataFrame, keys: list[str], n: str = "n") -> DataFrame:
    """``rows`` joined with ``counts``, a stored table of distinct ``keys`` and how many of the rows have them.

    A key with more than a 100,000th of all rows is one of 100,000 at most.  Those keys are broadcast,
    so no task receives all rows of a frequent one; the rest is joined by a shuffle.
    """
    total = counts.agg(F.sum(n)).first()[0] or 0
    is_frequent = F.col(n) > max(1000, total // 100_000)
    frequent, others = F.broadcast(counts.where(is_frequent)), counts.where(~is_frequent)
    return rows.join(frequent, keys).unionByName(rows.join(frequent, keys, "left_anti").join(others, keys))


def release_memory() -> None:
    """Give memory that a task no longer needs back to the system; its process stays for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches cut to ``rows`` rows, so what a task makes of them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    release_memory()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from rows sorted by ``keys`` (bigints), with each group's start.

    The starts end with the number of rows.  Only the last, unfinished group is held back.
    """
    held: list[pa.Table] = []

    def starts_of(table: pa.Table) -> np.ndarray:
        changed = np.zeros(max(0, table.num_rows - 1), bool)
        for key in keys:
            values = table.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(changed) + 1])

    for batch in batches:
        if not batch.num_rows:
            continue
        fresh = pa.Table.from_batches([batch])
        starts = starts_of(fresh)
        same = held and all(held[-1].column(k)[-1].as_py() == fresh.column(k)[0].as_py() for k in keys)
        if len(starts) == 1 and (same or not held):
            held.append(fresh)
            continue
        done = pa.concat_tables([*held, fresh.slice(0, starts[-1])])
        held = [fresh.slice(starts[-1])]
        if done.num_rows:
            yield done, np.append(starts_of(done), done.num_rows)
    if held:
        done = pa.concat_tables(held)
        yield done, np.append(starts_of(done), done.num_rows)
    release_memory()


def text_runs(column: pa.Array, most: int = 1 << 18) -> Iterator[tuple[int, list[str | None]]]:
    """Texts in runs of about ``most`` characters, each with the index of its first text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(column):
        text = text.as_py()
        if held and size + len(text or "") > most:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield first, held


def packed(docs: DataFrame, id_col: str, text_col: str, without: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` as (id, text, doc), so that no column of theirs can clash with an operator's own.

    ``doc`` holds all columns but those in ``without``, which the operator replaces.
    """
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in without]).alias("doc"))


def unpacked(df: DataFrame, *more: Column | str, text_col: str | None = None, text: Column | str = "text") -> DataFrame:
    """The columns in ``doc``, with ``text`` as the new ``text_col`` if that is given, and ``more``."""
    kept = [F.col("doc").getField(c) for c in df.schema["doc"].dataType.names]
    new = F.col(text) if isinstance(text, str) else text
    names = df.schema["doc"].dataType.names
    return df.select(*[(new if c == text_col else value).alias(c) for c, value in zip(names, kept)], *more)


def number_rows(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with ``_row``: 0, or where rows share an id or have none, different numbers.

    Such rows are numbered in the order of a digest of all their columns, so the same rows come
    first however the table is read.
    """
    # As a field of a struct, a null equals a null.
    key = F.struct(F.col(id_col).alias("id")).alias("_key")
    shared = stored(docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key), "shared-ids")
    n = shared.count()
    if not n:
        return docs.withColumn("_row", F.lit(0).cast("bigint"))
    keyed = docs.select("*", key)
    digest = F.sha2(F.to_json(F.struct(*[docs[c] for c in docs.columns])), 256)
    rows = stored(restricted_to(keyed.withColumn("_digest", digest), shared, "_key").sort("_key", "_digest").drop("_digest", "_key")
                  .withColumn("_row", F.monotonically_increasing_id()), "rows")
    # These ids leave gaps between partitions (from bit 33 on); close them to fit the numbers in half a bigint.
    part, place = F.shiftright("_row", 33).cast("int"), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r["part"]: r["n"] for r in rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    starts = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes)))]).tolist()
    rows = rows.withColumn("_row", F.get(F.array(*[F.lit(x).cast("bigint") for x in starts]), part) + place)
    alone = keyed.join(small(shared, n), "_key", "left_anti").drop("_key").withColumn("_row", F.lit(0).cast("bigint"))
    return alone.unionByName(rows)


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """True for the rows of one fold, dealt by the CRC-32 of the id as text."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds == fold


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
