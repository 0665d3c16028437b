"""Streaming queries over landing folders.

Every query takes the folder it watches and a checkpoint folder; run it with
``trigger(availableNow=True)`` for incremental batch runs or a processing-time
trigger for a continuous service.  The file source records processed files in
the checkpoint, so after a stop no file is read twice or skipped.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.functions.columns import not_blank, tenant_of
from ledgerline.operators.cleaning import (
    REQUIRED_KEYS,
    encode_flag,
    filter_required,
    quarantine_blank_keys,
)
from ledgerline.plans import spec_table
from ledgerline.sources.readers import STRICT, csv_read_options
from ledgerline.streaming.upsert import keep_highest, upsert_batch


def _start(df: DataFrame, checkpoint: str, *, fmt: str | None = None, path: str | None = None,
           mode: str = "append", foreach_batch=None, available_now: bool = True,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format(fmt).start(path)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started in here keep their state in RocksDB on the executors' disks.

    Spark's default store holds all state in the executors' heaps, which a digest or id of
    every line outgrows.  A store that the session names is kept, and a restarted stream
    goes on with the one that its checkpoint names.
    """
    if spark.conf.get(STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def landing_csv_stream(spark: SparkSession, landing: str, schema: StructType,
                       max_files_per_trigger: int | None = None, csv_mode: str = STRICT) -> DataFrame:
    """New headered CSV files under ``landing`` (any depth), as string columns."""
    opts = csv_read_options(mode=csv_mode)
    opts.pop("inferSchema")
    reader = spark.readStream.schema(schema).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing)


ROW_DIGEST = "_row_digest"
EVENT_TIME = "_event_time"


def start_landing_ingest(spark: SparkSession, landing: str, schema: StructType, cleaned: str,
                         quarantine: str, checkpoint: str, *, available_now: bool = True,
                         dedup_lateness: str | None = None, max_files_per_trigger: int | None = None,
                         csv_mode: str = STRICT) -> list[StreamingQuery]:
    """Default-clean new landing files into ``cleaned``; blank-key lines go to ``quarantine``.

    Dedup spans all files and batches: the state store (checkpointed) keeps a
    SHA-256 digest of every distinct line seen, so a line equal to an earlier
    one is never appended again.  The digest (32 bytes) is of the line's JSON
    encoding, which names every non-null field and so tells null from empty
    and is unambiguous for string fields; state holds it instead of the line, on disk
    (see :func:`state_on_disk`).  Both sinks are exactly-once Parquet.

    ``dedup_lateness`` (for example ``"7 days"``) bounds that state instead: a
    line is then dropped only when an equal line landed (by file modification
    time) within that span, and digests older than the watermark are released.
    Use it when copies are known to land close together.
    ``max_files_per_trigger`` keeps a first backlog from becoming one batch.
    """
    stream = landing_csv_stream(spark, landing, schema, max_files_per_trigger, csv_mode)
    kept = filter_required(stream, REQUIRED_KEYS)
    fields = list(kept.columns)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in fields])), 256))
    keyed = kept.withColumn(ROW_DIGEST, digest)
    if dedup_lateness is None:
        deduped = keyed.dropDuplicates([ROW_DIGEST])
    else:
        deduped = (keyed.withColumn(EVENT_TIME, F.col("_metadata.file_modification_time"))
                        .withWatermark(EVENT_TIME, dedup_lateness)
                        .dropDuplicatesWithinWatermark([ROW_DIGEST]))
    clean = encode_flag(deduped.select(*fields))
    root = checkpoint.rstrip("/")
    with state_on_disk(spark):
        q1 = _start(clean, f"{root}/cleaned", fmt="parquet", path=cleaned,
                    available_now=available_now)
    q2 = _start(quarantine_blank_keys(stream), f"{root}/quarantine", fmt="parquet",
                path=quarantine, available_now=available_now)
    return [q1, q2]



def utc_instant(c: Column) -> Column:
    """A zone-less UTC wall-clock time as a TIMESTAMP instant, whatever the session zone.

    Built from the date and clock fields (whole seconds), not by a cast, which
    would read the wall clock in the session zone.
    """
    seconds = (F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600
               + F.minute(c) * 60 + F.second(c))
    return F.timestamp_seconds(seconds)


def utc_day(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def with_event_time(stream: DataFrame, column: str) -> DataFrame:
    """Add the watermark column: ``column`` as a TIMESTAMP instant.

    Landing times are stored without a zone (UTC wall clock); watermarks and
    windows need a TIMESTAMP, which :func:`utc_instant` gives.
    """
    dtype = dict(stream.dtypes)[column]
    value = utc_instant(F.col(column)) if dtype == "timestamp_ntz" else F.col(column)
    return stream.withColumn(EVENT_TIME, value)


def start_dedup_by_id(stream: DataFrame, id_col: str, event_time: str, lateness: str,
                      output: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Emit each id once; copies arriving within ``lateness`` of the first are dropped.

    State is kept per id only until the watermark passes, so it stays bounded.
    """
    deduped = (with_event_time(stream, event_time).withWatermark(EVENT_TIME, lateness)
                     .dropDuplicatesWithinWatermark([id_col]).drop(EVENT_TIME))
    with state_on_disk(stream.sparkSession):
        return _start(deduped, checkpoint, fmt="parquet", path=output, available_now=available_now)


def daily_counts(stream: DataFrame, event_time: str = "landed_at", lateness: str = "1 day",
                 file_col: str = "src_file") -> DataFrame:
    """Lines and accepted lines per tenant and UTC day, windowed on event time.

    Day windows are aligned to UTC midnight (epoch days).
    """
    accepted = not_blank("ssn") & not_blank("acct_num")
    return (with_event_time(stream, event_time).withWatermark(EVENT_TIME, lateness)
                  .groupBy(tenant_of(file_col).alias("tenant"),
                           F.window(EVENT_TIME, "1 day").alias("w"))
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum(F.when(accepted, 1).otherwise(0)).cast("bigint").alias("accepted")))


def start_daily_counts(stream: DataFrame, closed_days: str, totals: str, checkpoint: str, *,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Two sinks over the same windows: days appended to ``closed_days`` when their window
    closes (watermark past the day), and running totals upserted into ``totals``."""
    counts = daily_counts(stream)
    shaped = counts.select("tenant", utc_day(F.col("w.start")).alias("day"), "lines", "accepted")
    root = checkpoint.rstrip("/")
    closed = _start(shaped, f"{root}/closed", fmt="parquet", path=closed_days,
                    available_now=available_now)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, totals, ["tenant", "day"])

    running = _start(shaped, f"{root}/totals", mode="update", foreach_batch=merge,
                     available_now=available_now)
    return [closed, running]


def start_keyed_upsert(stream: DataFrame, keys, target: str, checkpoint: str, *,
                       available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch into ``target`` by ``keys`` (see ``streaming.upsert``)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, target, keys)
    return _start(stream, checkpoint, foreach_batch=merge, available_now=available_now)


def start_spec_uploads(stream: DataFrame, modules: DataFrame, target: str, rejects: str,
                       checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep each tenant's newest valid spec; record invalid uploads with their first error."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        checked = spec_table.validated_specs(batch, modules)
        (checked.where(~F.col("valid"))
                .select("spec_id", "tenant", "version", "uploaded_at", "first_error")
                .write.mode("overwrite").parquet(f"{rejects.rstrip('/')}/batch={batch_id}"))
        valid = checked.where("valid").select("tenant", "spec_id", "version", "uploaded_at")
        upsert_batch(valid, batch_id, target, ["tenant"], keep_highest(["tenant"], "version"))
    return _start(stream, checkpoint, foreach_batch=merge, available_now=available_now)
