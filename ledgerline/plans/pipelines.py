"""End-to-end pipelines built from the sources, operators and spec transforms.

Three steps, each runnable alone from its input stage (see ``ledgerline.cli``):

* extract   -- land raw input (CSV tree, or the spec's format) as a Parquet stage
* transform -- default cleaning, or the spec's steps when a spec is given
* load      -- publish a stage (as Parquet, or in the spec's target format)

``run_default`` chains them with stages and completion markers, so a stopped
run resumes from its last complete stage under the same run stamp.
``run_spec`` runs one tenant spec as a single lazy plan (or staged, on request).
``run_tenants_staged`` processes every tenant at once with per-tenant stage
prefixes (``tenant=<slug>`` partitions) written with dynamic partition
overwrite, so a run for some tenants never touches the others' files.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.columns import sanitize_date, tenant_of
from ledgerline.operators.cleaning import clean_default, filter_required, quarantine_blank_keys
from ledgerline.plans.spec import JobSpec, SpecError
from ledgerline.plans.transform import transform_by_spec
from ledgerline.plans.udfs import bind_step
from ledgerline.sources.fs import check_no_overlap, read_text, write_text
from ledgerline.sources.ragged import land_csv_with_quarantine
from ledgerline.sources.readers import STRICT, normalize_format, read_by_format, scan_csv, scan_stage
from ledgerline.sources.sinks import (
    cluster_for_partitioned_write,
    run_stamp,
    sink_parquet,
    snapshot_path,
    write_by_format,
)
from ledgerline.sources.stages import stage_complete, write_stage

PathMap = Callable[[str], str]

RUN_RECORD = "_RUN.json"


def _identity(path: str) -> str:
    return path


# --- single steps -------------------------------------------------------------

def extract_step(spark: SparkSession, input_path: str, output_path: str,
                 spec: JobSpec | None = None, csv_mode: str = STRICT, quarantine_path: str | None = None) -> str:
    """Land ``input_path`` as a Parquet stage: a CSV tree, or the spec's source format.

    CSV records that do not match their header fail the step, or go to ``quarantine_path`` if it is given.
    """
    if quarantine_path and (spec is None or normalize_format(spec.source_type) == "csv"):
        return land_csv_with_quarantine(spark, input_path, output_path, quarantine_path)
    if spec is not None:
        df = read_by_format(spark, spec.source_type, input_path, csv_mode)
    else:
        df = scan_csv(spark, input_path, mode=csv_mode)
    return write_stage(df, output_path, sources=[input_path], step="extract")


def transform_step(spark: SparkSession, input_path: str, output_path: str,
                   spec: JobSpec | None = None) -> str:
    """Clean a stage with the default rules, or apply the spec's steps when one is given."""
    df = scan_stage(spark, input_path)
    out = transform_by_spec(spark, df, spec).frame if spec is not None else clean_default(df)
    return write_stage(out, output_path, sources=[input_path], step="transform")


def load_step(spark: SparkSession, input_path: str, output_path: str,
              spec: JobSpec | None = None) -> str:
    """Publish a stage: as Parquet, or in the spec's target format."""
    df = scan_stage(spark, input_path)
    if spec is not None:
        return write_by_format(df, spec.target_type, output_path, sources=[input_path])
    return sink_parquet(df, output_path, sources=[input_path])


# --- the default pipeline -----------------------------------------------------

@dataclass
class DefaultRun:
    published: str
    stamp: str
    skipped_steps: list[str]


def begin_run(spark: SparkSession, stage_root: str, run_time: datetime | None = None) -> datetime:
    """Record the run's time in the stage root (now, unless given) and return it."""
    record_path = f"{stage_root.rstrip('/')}/{RUN_RECORD}"
    if run_time is None:
        run_time = datetime.now(timezone.utc)
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    write_text(spark, record_path, json.dumps({
        "run_time": run_time.isoformat(), "started_at": datetime.now(timezone.utc).isoformat()}))
    return run_time


def _run_time(spark: SparkSession, stage_root: str, run_time: datetime | None,
              resume: bool) -> datetime:
    """The run's time: kept in the stage root, so a resumed run reuses its stamp."""
    if resume:
        text = read_text(spark, f"{stage_root.rstrip('/')}/{RUN_RECORD}")
        if text:
            return datetime.fromisoformat(json.loads(text)["run_time"])
    return begin_run(spark, stage_root, run_time)


def run_default(spark: SparkSession, landing_root: str, publish_root: str, *,
                stage_root: str, run_time: datetime | None = None,
                resume: bool = False, csv_mode: str = STRICT) -> DefaultRun:
    """Raw CSV tree -> extracted stage -> cleaned stage -> ``<publish_root>/<stamp>``.

    Stages are replaced on every fresh run.  With ``resume``, steps whose stage
    is complete are skipped, a partial stage is rewritten, and the stamp of the
    stopped run is reused.  Destinations overlapping the landing root are refused.
    """
    check_no_overlap([landing_root], publish_root)
    check_no_overlap([landing_root, publish_root], stage_root)
    when = _run_time(spark, stage_root, run_time, resume)
    extracted = f"{stage_root.rstrip('/')}/extracted"
    transformed = f"{stage_root.rstrip('/')}/transformed"
    skipped = []
    # Stages of an earlier run on the same root are not this run's.
    since = json.loads(read_text(spark, f"{stage_root.rstrip('/')}/{RUN_RECORD}")).get("started_at", "")
    if resume and stage_complete(spark, extracted, since):
        skipped.append("extract")
    else:
        extract_step(spark, landing_root, extracted, csv_mode=csv_mode)
    if resume and stage_complete(spark, transformed, since):
        skipped.append("transform")
    else:
        transform_step(spark, extracted, transformed)
    published = snapshot_path(publish_root, when)
    load_step(spark, transformed, published)
    return DefaultRun(published, run_stamp(when), skipped)


def split_blank_keys(df: DataFrame, clean_path: str, quarantine_path: str, *,
                     sources=()) -> tuple[str, str]:
    """Write lines with non-blank keys as the clean stage and the others, with their
    reason, as the quarantine table.  Every line lands in exactly one of the two."""
    sources = list(sources)
    write_stage(filter_required(df), clean_path, sources=sources, step="accept")
    write_stage(quarantine_blank_keys(df), quarantine_path, sources=sources + [clean_path],
                step="quarantine")
    return clean_path, quarantine_path


def clean_and_publish(spark: SparkSession, landing_root: str, publish_root: str,
                      run_time: datetime, csv_mode: str = STRICT) -> str:
    """The default pipeline as one lazy plan and one write (no stages)."""
    check_no_overlap([landing_root], publish_root)
    path = snapshot_path(publish_root, run_time)
    return sink_parquet(clean_default(scan_csv(spark, landing_root, mode=csv_mode)), path,
                        sources=[landing_root])


# --- spec pipelines -------------------------------------------------------------

def check_spec_runnable(spark: SparkSession, spec: JobSpec, path_map: PathMap = _identity) -> None:
    """Validate formats, paths and every step binding before any read or write."""
    for fmt, code in ((spec.source_type, "source_format"), (spec.target_type, "target_format")):
        try:
            normalize_format(fmt)
        except ValueError as exc:
            raise SpecError(code, str(exc)) from exc
    if not spec.source_location or not spec.destination_location:
        raise SpecError("path", "source and destination locations are required")
    try:
        check_no_overlap([path_map(spec.source_location)], path_map(spec.destination_location))
    except ValueError as exc:
        raise SpecError("path_overlap", str(exc)) from exc
    for step in spec.steps:
        bind_step(spark, step)


def spec_frame(spark: SparkSession, spec: JobSpec, source: DataFrame) -> DataFrame:
    """The spec's transform over an already-read source frame."""
    return transform_by_spec(spark, source, spec).frame


def run_spec(spark: SparkSession, spec: JobSpec, *, path_map: PathMap = _identity,
             stage_root: str | None = None, source: DataFrame | None = None) -> str:
    """Run one spec: read its source, apply its steps, publish to its destination.

    Everything is checked first (``check_spec_runnable``).  Without
    ``stage_root`` the job is one lazy plan with one write; with it, extract,
    transform and load write stages under that (per-tenant) prefix.  ``source``
    replaces the reader, e.g. for lines already selected from a table.
    ``path_map`` rewrites the spec's locations (mount points, test roots).
    Returns the destination written.
    """
    check_spec_runnable(spark, spec, path_map)
    src = path_map(spec.source_location)
    dst = path_map(spec.destination_location)
    if stage_root is None:
        df = source if source is not None else read_by_format(spark, spec.source_type, src)
        return write_by_format(spec_frame(spark, spec, df), spec.target_type, dst, sources=[src])
    extracted = f"{stage_root.rstrip('/')}/extracted"
    transformed = f"{stage_root.rstrip('/')}/transformed"
    if source is not None:
        write_stage(source, extracted, sources=[src, dst], step="extract")
    else:
        extract_step(spark, src, extracted, spec)
    transform_step(spark, extracted, transformed, spec)
    return load_step(spark, transformed, dst, spec)


# --- every tenant at once ---------------------------------------------------------

TENANT_COL = "tenant"


def _write_tenant_partitions(df: DataFrame, path: str, sources, cluster: bool = False) -> str:
    check_no_overlap(sources, path)
    if cluster:
        df = cluster_for_partitioned_write(df, [TENANT_COL])
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(TENANT_COL).parquet(path))
    return path


def extract_tenants(lines: DataFrame, stage_root: str, file_col: str = "src_file",
                    sources=()) -> str:
    """Stage raw lines under ``<stage_root>/extracted/tenant=<slug>/``."""
    staged = lines.withColumn(TENANT_COL, tenant_of(file_col)).drop(file_col)
    if "landed_at" in staged.columns:
        staged = staged.drop("landed_at")
    return _write_tenant_partitions(staged, f"{stage_root.rstrip('/')}/extracted", list(sources),
                                    cluster=True)


def _tenant_stage(spark: SparkSession, path: str) -> DataFrame:
    """A stage partitioned by tenant, with tenant names as text (``007`` stays ``007``)."""
    found = scan_stage(spark, path).schema
    schema = StructType([StructField(f.name, StringType()) if f.name == TENANT_COL else f for f in found])
    return spark.read.schema(schema).parquet(path)


def _tenant_filter(df: DataFrame, tenants) -> DataFrame:
    if tenants is None:
        return df
    named = F.col(TENANT_COL).isin([t for t in tenants if t is not None])
    return df.where(named | F.col(TENANT_COL).isNull() if None in tenants else named)


def transform_tenants_dates(spark: SparkSession, stage_root: str, tenants=None,
                            columns=("trans_date", "dob")) -> str:
    """Sanitize date columns of the extracted stage into ``<stage_root>/transformed``.

    Only the listed tenants' partitions are read (partition pruning) and replaced.
    """
    root = stage_root.rstrip("/")
    df = _tenant_filter(_tenant_stage(spark, f"{root}/extracted"), tenants)
    df = df.withColumns({c: sanitize_date(c) for c in columns})
    return _write_tenant_partitions(df, f"{root}/transformed", [f"{root}/extracted"])


def publish_tenants(spark: SparkSession, stage_root: str, publish_root: str, tenants=None) -> str:
    """Publish each tenant's transformed partition under ``<publish_root>/tenant=<slug>``."""
    root = stage_root.rstrip("/")
    df = _tenant_filter(_tenant_stage(spark, f"{root}/transformed"), tenants)
    return _write_tenant_partitions(df, publish_root, [f"{root}/transformed"])


def run_tenants_staged(spark: SparkSession, lines: DataFrame, stage_root: str,
                       publish_root: str, tenants=None) -> str:
    """Extract, date-clean and publish every tenant in ``lines`` (or the listed ones) in three jobs.

    Tenants of earlier runs that have no lines now keep what they published.
    """
    if tenants is not None:
        lines = lines.where(tenant_of("src_file").isin(*tenants))
    # One name per tenant.
    tenants = [r[0] for r in lines.select(tenant_of("src_file")).distinct().collect()]
    extract_tenants(lines, stage_root)
    transform_tenants_dates(spark, stage_root, tenants)
    return publish_tenants(spark, stage_root, publish_root, tenants)
