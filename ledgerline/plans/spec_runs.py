"""Run tenants' uploaded specs with their own functions, and report faults spec by spec.

* :func:`spec_run_errors` tries any number of specs in one pass over the source rows, without
  publishing anything.
* :func:`run_tenant_specs` tries each tenant's newest valid spec that way first, publishes those
  without a fault and records a status for every one.
* :func:`stale_spec_files` finds the landed files that a newer spec should process again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, LongType, MapType, NullType, StructField, StructType

from ledgerline.functions.columns import col_ref
from ledgerline.operators.asof import as_of
from ledgerline.operators.paths import match_prefixes
from ledgerline.operators.snapshots import landing_files
from ledgerline.plans import spec_table
from ledgerline.plans.batch import PUBLISH_THREADS, STATUS, PathMap, attempt, lines_for_locations, overlapping, write_partitioned
from ledgerline.plans.guarded import GuardedSpec, GuardedStep, Values, run_steps, to_arrow
from ledgerline.plans.udfs import BUILTIN_CALLS
from ledgerline.session import ship_library, stored
from ledgerline.sources.sinks import read_back, write_by_format

# Source text of functions, in characters, that one pass over the rows carries along at most.
MOST_SOURCE = 32_000_000

PROFILE = ("tenant string, spec_id bigint, column_name string, n_rows bigint, n_null bigint, n_distinct bigint")


def runnable_specs(validated: DataFrame, sources: DataFrame) -> DataFrame:
    """From :func:`spec_table.validated_specs`: the valid specs, each step with its module's source text."""
    valid = validated.where("valid").select(
        "spec_id", "tenant", F.lower("spec.source_type").alias("format"), F.col("spec.source_location").alias("location"),
        F.col("spec.target_type").alias("target"), F.col("spec.destination_location").alias("destination"),
        F.col("spec.steps").alias("steps"))
    step = F.col("step")
    path = F.concat(step["udf_file"], F.lit("/"), step["udf_name"], F.lit(".py"))
    texts = sources.select(F.col("file_path").alias("_path"), "source")
    with_source = (valid.select("spec_id", F.posexplode("steps").alias("number", "step")).select("spec_id", "number", "step", path.alias("_path"))
                        .join(texts, "_path", "left").groupBy("spec_id")
                        .agg(F.array_sort(F.collect_list(F.struct("number", "source"))).alias("sources")))
    return stored(valid.join(with_source, "spec_id", "left"), "runnable-specs")


def _guarded_specs(specs: DataFrame) -> Iterator[list[GuardedSpec]]:
    """Specs as tasks run them, in lists whose functions' texts are of bounded size."""
    texts, kinds, held = {}, {}, []
    for row in specs.select("spec_id", "location", "steps", "sources").toLocalIterator():
        steps = []
        for step, found in zip(row["steps"] or [], row["sources"] or []):
            declared = step["spark_type"]
            if declared not in kinds:
                kind = DataType.fromDDL(f"value array<{declared}>").fields[0].dataType.elementType
                kinds[declared] = StructType([StructField("value", kind)]).json()
            # A function without its text fails as one of an empty module does.
            source = texts.setdefault(found["source"] or "", found["source"] or "")
            if step["udf_file"] is None:
                source = BUILTIN_CALLS.get(step["udf_name"], "")
            steps.append(GuardedStep(step["udf_name"], source, kinds[declared], tuple(step["features"])))
        held.append(GuardedSpec(row["spec_id"], row["location"], tuple(steps)))
        if sum(map(len, texts)) > MOST_SOURCE:
            yield held
            texts, held = {}, []
    if held:
        yield held


def _by_folder(specs: Iterable[GuardedSpec]) -> dict[str, list[GuardedSpec]]:
    folders = {}
    for spec in specs:
        if spec.location is not None:
            folders.setdefault(spec.location[: spec.location.rfind("/") + 1], []).append(spec)
    return folders


def _specs_of(path: str, folders: dict[str, list[GuardedSpec]]) -> list[GuardedSpec]:
    """The specs whose location ``path`` starts with."""
    ends = [0, *(i + 1 for i, c in enumerate(path) if c == "/")]
    return [s for end in ends for s in folders.get(path[:end], ()) if path.startswith(s.location)]


def _try_specs(specs: list[GuardedSpec], fields: tuple[str, ...]):
    """Task: per spec the rows it read here, and how many were bad in the first step that had any.

    The file of a row is the last column.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders, read, bad = _by_folder(specs), {}, {}
        for batch in batches:
            files = Values.of(batch.column(batch.num_columns - 1))
            groups = {}  # files that the same specs read
            for code, path in enumerate(files.distinct):
                found = _specs_of(path, folders)
                if found:
                    groups.setdefault(tuple(s.spec_id for s in found), (found, []))[1].append(code)
            for found, codes in groups.values():
                rows = batch.filter(pa.array(np.isin(files.codes, codes)))
                columns = _Columns(rows, fields)
                for spec in found:
                    read[spec.spec_id] = read.get(spec.spec_id, 0) + rows.num_rows
                    number, n = run_steps(spec.steps, columns.copy(), rows.num_rows)
                    if number:
                        bad[spec.spec_id, number] = bad.get((spec.spec_id, number), 0) + n
        found = [(s, n, None, 0) for s, n in read.items()] + [(s, 0, number, n) for (s, number), n in bad.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in range(4)],
                                         ["spec_id", "rows", "step", "bad"])
    return run


class _Columns(dict):
    """Columns of some rows by name, converted when a step first asks for them and then shared."""

    def __init__(self, rows: pa.RecordBatch, fields: tuple[str, ...], known: dict | None = None):
        super().__init__()
        self._rows, self._fields, self._known = rows, fields, {} if known is None else known

    def copy(self) -> _Columns:
        return _Columns(self._rows, self._fields, self._known)

    def __contains__(self, name) -> bool:
        return name in self._fields

    def __missing__(self, name: str) -> Values:
        if name not in self._known:
            self._known[name] = Values.of(self._rows.column(name))
        return self._known[name]


def _tried(specs: DataFrame, feeds: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """(spec_id, source_rows, failed_step, bad_rows) of every spec that read any row."""
    found = []
    for name, (rows, fields) in feeds.items():
        columns = rows.select(*[col_ref(f) for f in fields], F.col("src_file").alias("_file"))
        for some in _guarded_specs(specs.where(F.col("format") == name)):
            found.append(columns.mapInArrow(_try_specs(some, fields), "spec_id long, rows long, step long, bad long"))
    if not found:
        return specs.select("spec_id", F.lit(0).alias("source_rows"), F.lit(0).alias("failed_step"), F.lit(0).alias("bad_rows")).where("false")
    by_step = reduce(DataFrame.union, found).groupBy("spec_id", "step").agg(F.sum("rows").alias("rows"), F.sum("bad").alias("bad"))
    first = F.min(F.when(F.col("step").isNotNull(), F.struct("step", "bad")))
    return by_step.groupBy("spec_id").agg(F.sum("rows").alias("source_rows"), first.alias("f")).select(
        "spec_id", "source_rows", F.col("f.step").cast("int").alias("failed_step"), F.col("f.bad").alias("bad_rows"))


def spec_run_errors(specs: DataFrame, modules: DataFrame, sources: DataFrame,
                    feeds: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Try every valid spec on its source rows and publish nothing.

    ``feeds`` gives for each source format the rows, with their file in ``src_file``, and the columns that steps may
    name.  A row is bad in a step if the function raises or returns what the declared type cannot
    hold.  Per spec: ``source_rows``, and the number, function and bad rows of the first step that has any
    (null, null and 0 without).
    """
    ship_library(specs.sparkSession)
    runnable = runnable_specs(spec_table.validated_specs(specs, modules), sources)
    result = runnable.join(_tried(runnable, feeds), "spec_id", "left")
    return result.select("spec_id", F.coalesce("source_rows", F.lit(0)).alias("source_rows"), "failed_step",
                         F.get(F.col("steps.udf_name"), F.col("failed_step") - 1).alias("udf_name"),
                         F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"))


def _result_schema(schema: StructType, spec: GuardedSpec) -> StructType:
    """The source's columns with the types that the steps declare."""
    kinds = {f.name: f.dataType for f in schema.fields}
    for step in spec.steps:
        kinds.update({name: step.kind for name in step.features if name in kinds})
    return StructType([StructField(name, kind) for name, kind in kinds.items()])


def _apply(spec: GuardedSpec, result: StructType):
    """Task: rows with the spec's steps applied.  Bad rows end the run: the spec was tried on the same rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _Columns(batch, tuple(result.names))
            step, bad = run_steps(spec.steps, columns, batch.num_rows)
            if step:
                raise ValueError(f"step {step} of spec {spec.spec_id} has {bad} bad rows that it did not have before")
            made = []
            for field in result.fields:
                if field.name in columns.keys() and columns[field.name].kind is not None:
                    values = columns[field.name]
                    distinct = pa.array(to_arrow(values.distinct, field.dataType), to_arrow_type(field.dataType))
                    made.append(distinct.take(pa.array(values.codes)))
                else:
                    made.append(batch.column(field.name))
            yield pa.RecordBatch.from_arrays(made, result.names)
    return run


def _profile(published: DataFrame, tenant: str, spec_id: int) -> DataFrame:
    """One row per column: rows, nulls and distinct other values."""
    columns, counts = published.schema.fields, [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(columns):
        value = col_ref(field.name)
        comparable = F.array_sort(F.map_entries(value)) if isinstance(field.dataType, MapType) else value
        nothing = isinstance(field.dataType, NullType)
        counts += [(F.lit(0) if nothing else F.count(value)).alias(f"n{i}"),
                   (F.lit(0) if nothing else F.count_distinct(comparable)).alias(f"d{i}")]
    per_column = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col("rows").alias("n_rows"),
                                    (F.col("rows") - F.col(f"n{i}")).alias("n_null"), F.col(f"d{i}").cast("long").alias("n_distinct"))
                           for i, f in enumerate(columns)])
    return published.agg(*counts).select(F.lit(tenant).alias("tenant"), F.lit(spec_id).cast("long").alias("spec_id"),
                                         F.inline(per_column))


def run_tenant_specs(specs: DataFrame, modules: DataFrame, sources: DataFrame, feeds: dict[str, tuple[DataFrame, tuple[str, ...]]],
                     stage_root: str, path_map: PathMap) -> DataFrame:
    """Run every tenant's newest valid spec, publish each result and profile what was published.

    A result replaces its spec's destination, in its format, and has the source's columns.  A spec publishes
    nothing if a step has bad rows (see :func:`spec_run_errors`), if its format cannot hold a
    column, or if its destination overlaps another tenant's.  ``<stage_root>/statuses`` has a row for every spec:
    published, bad_rows, unwritable, overlap or failed, with a detail.  Returns one row per
    published table and column: its rows, nulls and distinct other values.
    """
    spark = specs.sparkSession
    ship_library(spark)
    root = stage_root.rstrip("/")
    validated = spec_table.validated_specs(specs, modules)
    newest = spec_table.latest_valid(validated).select("spec_id")
    chosen = runnable_specs(validated.join(newest, "spec_id"), sources)
    # One small row per tenant; rows, functions' texts and results stay out of the driver.
    runs = {r["spec_id"]: r for r in chosen.select("spec_id", "tenant", "format", "target", "destination").join(
        _tried(chosen, feeds), "spec_id", "left").collect()}
    destinations = {i: path_map(r["destination"]) for i, r in runs.items()}
    shared = overlapping(destinations)
    statuses = {}
    for i, r in runs.items():
        if r["failed_step"]:
            statuses[i] = "bad_rows", f"step {r['failed_step']}: {r['bad_rows']} rows"
        elif i in shared:
            statuses[i] = "overlap", destinations[i]

    ready = chosen.where(~F.col("spec_id").isin(list(statuses)))
    for name, (rows, fields) in feeds.items():
        wanted = ready.where(F.col("format") == name).select("spec_id", "location")
        # The file may be a field too; its copy serves to find the specs.
        found = lines_for_locations(rows.select(*[col_ref(f) for f in fields], F.col("src_file").alias("_file")), wanted, file_col="_file")
        write_partitioned(found.select("spec_id", *[col_ref(f) for f in fields]), f"{root}/{name}", ["spec_id"])

    def publish(spec: GuardedSpec) -> None:
        run, destination = runs[spec.spec_id], destinations[spec.spec_id]
        rows, fields = feeds[run["format"]]
        source = rows.select(*[col_ref(f) for f in fields]).schema
        staged = spark.read.schema(StructType([StructField("spec_id", LongType()), *source.fields])).parquet(f"{root}/{run['format']}")
        schema = _result_schema(source, spec)
        part = staged.where(F.col("spec_id") == spec.spec_id).select(*[col_ref(f) for f in fields])
        write_by_format(part.mapInArrow(_apply(spec, schema), schema), run["target"], destination, sources=[root])
        published = read_back(spark, run["target"], destination, schema)
        _profile(published, run["tenant"], spec.spec_id).write.parquet(f"{root}/profiles/{spec.spec_id}")

    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        for some in _guarded_specs(ready):
            statuses.update(zip([s.spec_id for s in some], pool.map(partial(attempt, publish), some)))
    recorded = [(runs[i]["tenant"], i, *status) for i, status in statuses.items()]
    spark.createDataFrame(recorded, STATUS).write.mode("overwrite").parquet(f"{root}/statuses")
    # The empty profile makes the folder readable when nothing was published.
    spark.createDataFrame([], PROFILE).write.parquet(f"{root}/profiles/none")
    return spark.read.schema(PROFILE).option("recursiveFileLookup", "true").parquet(f"{root}/profiles")


def stale_spec_files(specs: DataFrame, modules: DataFrame, lines: DataFrame) -> DataFrame:
    """Every landing file with the spec in force when it landed, the newest one, and whether they differ.

    The spec in force is the one with the highest version among the valid CSV specs uploaded by then whose
    location the file's path starts with; of equal versions, that with the highest id.
    """
    validated = spec_table.validated_specs(specs, modules).where("valid").where(F.lower("spec.source_type") == "csv")
    version = F.struct("version", "spec_id")
    uploads = validated.select(F.col("spec.source_location").alias("location"), "uploaded_at", version.alias("version"))
    # What is in force at a location after each upload: its highest version so far.
    so_far = Window.partitionBy("location").orderBy("uploaded_at").rangeBetween(Window.unboundedPreceding, 0)
    in_force = stored(uploads.withColumn("best", F.max("version").over(so_far)), "in-force")
    newest = in_force.groupBy("location").agg(F.max("version").alias("newest"))
    files = stored(landing_files(lines), "files")
    covered = match_prefixes(files.select("src_file", "landed_at"), "src_file", newest, "location")
    then = as_of(covered, in_force, key=(F.col("location"), F.col("location")), time=(F.col("landed_at"), F.col("uploaded_at")),
                 value=F.col("best"), name="then")
    per_file = then.groupBy("src_file").agg(F.max("then").alias("then"), F.max("newest").alias("newest"))
    return (files.join(per_file, "src_file", "left")
                 .select("src_file", "landed_at", "lines", F.col("then.spec_id").alias("spec_then"), F.col("newest.spec_id").alias("spec_now"))
                 .withColumn("stale", ~F.col("spec_then").eqNullSafe(F.col("spec_now"))))
