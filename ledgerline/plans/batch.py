"""Spec runs over many tenants at once.

* :func:`ingest_by_spec` lands every upload's source as its own Parquet stage.
* :func:`batch_spec_runs_builtin` runs each tenant's newest valid CSV spec that
  uses only built-in functions, all in one plan, then publishes per spec.

Source lines are matched to spec locations at the file level (distinct files
joined with locations through :func:`ledgerline.operators.paths.match_prefixes`),
and lines are then joined to their specs by file path, an equi-join.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.paths import match_prefixes
from ledgerline.operators.quality import TXN_FIELDS
from ledgerline.plans import spec_table
from ledgerline.plans.udfs import BUILTIN_FUNCTIONS
from ledgerline.sources.fs import as_dir
from ledgerline.sources.sinks import UnwritableColumnError, cluster_for_partitioned_write, write_by_format

PathMap = Callable[[str], str]

# Concurrent publish jobs in a batch run.
PUBLISH_THREADS = 8

# Specs with the same source that share one copy of a line in the shuffle.  The task that writes their stages
# makes the copies, and sorts them by spec, so this bounds its memory.
SPECS_PER_COPY = 4

# What a batch run records for every spec.
STATUS = "tenant string, spec_id bigint, status string, detail string"

log = logging.getLogger(__name__)


def attempt(publish: Callable, spec) -> tuple[str, str | None]:
    """Publish one spec's result.  Whatever goes wrong is its status and detail, so the other specs go on."""
    try:
        publish(spec)
    except UnwritableColumnError as error:
        return "unwritable", str(error)
    except Exception as error:
        log.exception("a spec's publish failed")
        return "failed", str(error)[:1000]
    return "published", None


def lines_for_locations(lines: DataFrame, locations: DataFrame, location_col: str = "location",
                        file_col: str = "src_file") -> DataFrame:
    """Each line once per location its file path starts with, with that location's columns."""
    files = lines.select(file_col).distinct()
    pairs = match_prefixes(files, file_col, locations, location_col)
    return lines.join(pairs, file_col)


def overlapping(folders: dict) -> set:
    """Keys of the folders that are equal to, inside or above another one."""
    found, outer = set(), None
    # In this order all folders inside one follow it directly.
    for path, key in sorted((as_dir(path), key) for key, path in folders.items()):
        if outer and path.startswith(outer[0]):
            found |= {outer[1], key}
        else:
            outer = path, key
    return found


def write_partitioned(df: DataFrame, path: str, by: list[str], clustered: bool = False) -> None:
    """Write ``df`` in partitions, replacing those that it has rows for; ``clustered`` rows are not shuffled again."""
    if not clustered:
        df = cluster_for_partitioned_write(df, by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


def lines_per_spec(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each line once per spec in ``wanted`` (spec_id, tenant, location) that reads its file, clustered by spec.

    Uploads of a tenant mostly read the same files.  A line is shuffled once per ``SPECS_PER_COPY`` of
    its specs and copied for each of them afterwards.  Only the specs of each file are broadcast.
    """
    found = match_prefixes(lines.select("src_file").distinct(), "src_file", wanted, "location")
    readers = found.groupBy("src_file").agg(F.sort_array(F.collect_list(F.struct("spec_id", "tenant"))).alias("_all"))
    firsts = F.sequence(F.lit(1), F.size("_all"), F.lit(SPECS_PER_COPY))
    shared = readers.select("src_file", F.explode(
        F.transform(firsts, lambda i: F.slice("_all", i, SPECS_PER_COPY))).alias("_specs"))
    clustered = cluster_for_partitioned_write(lines.join(F.broadcast(shared), "src_file"), ["_specs"])
    return clustered.select("*", F.inline("_specs")).drop("_specs")


def ingest_by_spec(specs: DataFrame, csv_lines: DataFrame, card_rows: DataFrame,
                   stage_root: str) -> DataFrame:
    """Land each upload's source as a Parquet stage under its tenant's prefix.

    status is invalid_yaml, bad_format (format other than csv or parquet after
    lower-casing) or landed; unsupported formats are rejected before any write.
    Every landed spec has its own stage, ``<stage_root>/<format>/tenant=<t>/spec_id=<id>/``, so it can
    be run again or dropped alone; a spec without source rows has no folder.  rows_landed counts
    the rows in the spec's stage.
    """
    parsed = spec_table.parsed_specs(specs)
    fmt = F.lower(F.col("spec.source_type"))
    status = (F.when(~F.col("spec.yaml_ok"), F.lit("invalid_yaml"))
               .when(F.coalesce(fmt.isin("csv", "parquet"), F.lit(False)), F.lit("landed"))
               .otherwise(F.lit("bad_format")))
    summary = parsed.select("spec_id", "tenant", status.alias("status"),
                            F.when(status == "landed", fmt).alias("format"),
                            F.col("spec.source_location").alias("location"))
    root = stage_root.rstrip("/")
    counts = []
    for name, rows in (("csv", csv_lines), ("parquet", card_rows)):
        wanted = summary.where(F.col("format") == name).select("spec_id", "tenant", "location")
        staged = lines_per_spec(rows, wanted)
        write_partitioned(staged, f"{root}/{name}", ["tenant", "spec_id"], clustered=True)
        written = specs.sparkSession.read.schema(staged.schema).parquet(f"{root}/{name}")
        counts.append(written.groupBy("spec_id").agg(F.count(F.lit(1)).alias("_n")))
    rows_landed = reduce(DataFrame.unionByName, counts)
    return (summary.join(rows_landed, "spec_id", "left")
                   .select("spec_id", "status", "format",
                           F.when(F.col("status") == "landed", F.coalesce(F.col("_n"), F.lit(0)))
                            .cast("bigint").alias("rows_landed")))


def _apply_builtin(name: Column, value: Column) -> Column:
    expr = None
    for fn_name, fn in BUILTIN_FUNCTIONS.items():
        expr = (F.when(name == fn_name, fn(value)) if expr is None
                else expr.when(name == fn_name, fn(value)))
    return expr.otherwise(value)


def builtin_csv_specs(specs: DataFrame, modules: DataFrame) -> DataFrame:
    """Each tenant's newest valid spec, kept when it reads CSV and every step is built in."""
    validated = spec_table.validated_specs(specs, modules)
    latest = spec_table.latest_valid(validated).select("spec_id")
    validated = validated.join(latest, "spec_id")
    steps = spec_table.binding_status(spec_table.spec_steps(validated), modules)
    not_builtin = steps.groupBy("spec_id").agg(
        F.bool_or(F.col("status") != "builtin").alias("_other"))
    return (validated.join(not_builtin, "spec_id", "left")
                     .where(~F.coalesce(F.col("_other"), F.lit(False))
                            & (F.lower(F.col("spec.source_type")) == "csv")))


def _field_plans(chosen: DataFrame, fields) -> DataFrame:
    """Per spec, a map from field to the built-in function names applied to it, in order."""
    feats = (chosen.select("spec_id", F.posexplode("spec.steps").alias("_s", "step"))
                   .select("spec_id", "_s", F.col("step.udf_name").alias("fn"),
                           F.posexplode("step.features").alias("_p", "feature"))
                   .where(F.col("feature").isin(*fields)))
    per_field = feats.groupBy("spec_id", "feature").agg(
        F.array_sort(F.collect_list(F.struct("_s", "_p", "fn"))).alias("_calls"))
    return per_field.groupBy("spec_id").agg(F.map_from_entries(F.collect_list(
        F.struct("feature", F.transform("_calls", lambda c: c["fn"])))).alias("plan"))


def batch_spec_runs_builtin(spark: SparkSession, specs: DataFrame, modules: DataFrame,
                            lines: DataFrame, stage_root: str, path_map: PathMap,
                            fields=TXN_FIELDS) -> DataFrame:
    """Run the chosen specs in one plan and publish each to its destination.

    Every spec is validated first (invalid ones are never run).  The batch is staged
    once, partitioned by spec_id, and each spec publishes its own partition in its
    target format.  ``<stage_root>/statuses`` has a row for every spec: published, overlap
    (its destination and another tenant's lie in each other, so neither publishes) or failed.
    Returns the rows of those published.
    """
    chosen = builtin_csv_specs(specs, modules).checkpoint(eager=True)
    plans = _field_plans(chosen, fields)
    targets = chosen.select("spec_id", "tenant", F.col("spec.source_location").alias("location"),
                            F.col("spec.target_type").alias("target"),
                            F.col("spec.destination_location").alias("destination"))
    matched = lines_for_locations(lines, targets.select("spec_id", "tenant", "location"))
    with_plan = matched.join(plans, "spec_id", "left")
    steps = {}
    for f in fields:
        calls = F.coalesce(F.col("plan")[f], F.array().cast("array<string>"))
        steps[f] = F.aggregate(calls, F.col(f).cast("string"), lambda acc, n: _apply_builtin(n, acc))
    result = with_plan.select("spec_id", "tenant", *[steps[f].alias(f) for f in fields])
    stage = f"{stage_root.rstrip('/')}/batch"
    write_partitioned(result, stage, ["spec_id"])

    # One small row per tenant comes to the driver to launch its publish.
    runs = {r["spec_id"]: r for r in targets.drop("location").collect()}
    destinations = {i: path_map(r["destination"]) for i, r in runs.items()}
    statuses = {i: ("overlap", destinations[i]) for i in overlapping(destinations)}
    ready = [i for i in runs if i not in statuses]

    def publish(spec_id: int) -> None:
        part = (spark.read.schema(result.schema).parquet(stage)
                     .where(F.col("spec_id") == spec_id).select(*fields))
        write_by_format(part, runs[spec_id]["target"], destinations[spec_id], sources=[stage])

    # Tenants' publishes are independent jobs; run them concurrently.
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        statuses.update(zip(ready, pool.map(partial(attempt, publish), ready)))
    recorded = spark.createDataFrame([(runs[i]["tenant"], i, *s) for i, s in statuses.items()], STATUS)
    recorded.write.mode("overwrite").parquet(f"{stage_root.rstrip('/')}/statuses")
    published = recorded.where("status = 'published'").select("spec_id")
    return spark.read.schema(result.schema).parquet(stage).join(published, "spec_id").select(result.columns)


def spec_preflight(specs: DataFrame, modules: DataFrame, csv_lines: DataFrame,
                   card_rows: DataFrame) -> DataFrame:
    """Before running: each tenant's newest valid spec with what it would touch.

    source_rows counts the lines (csv) or rows (parquet) under its source
    location, from per-file counts matched to locations (no line is joined);
    n_steps and the number of listed features present in or absent from the
    source's columns come from the parsed spec.
    """
    validated = spec_table.validated_specs(specs, modules)
    latest = spec_table.latest_valid(validated).select("spec_id")
    chosen = (validated.join(latest, "spec_id")
                       .select("spec_id", "tenant", "version",
                               F.lower(F.col("spec.source_type")).alias("source_format"),
                               F.lower(F.col("spec.target_type")).alias("target_format"),
                               F.col("spec.source_location").alias("location"),
                               F.size("spec.steps").cast("int").alias("n_steps"), "spec"))
    counts = []
    for fmt, rows in (("csv", csv_lines), ("parquet", card_rows)):
        files = rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("_n"))
        wanted = chosen.where(F.col("source_format") == fmt).select("spec_id", "location")
        counts.append(match_prefixes(files, "src_file", wanted, "location")
                      .groupBy("spec_id").agg(F.sum("_n").alias("_rows")))
    rows_per_spec = reduce(DataFrame.unionByName, counts)
    columns = (F.when(F.col("source_format") == "csv",
                      F.array(*[F.lit(c) for c in spec_table.SOURCE_COLUMNS["csv"]]))
                .otherwise(F.array(*[F.lit(c) for c in spec_table.SOURCE_COLUMNS["parquet"]])))
    features = F.flatten(F.transform("spec.steps", lambda s: s["features"]))
    present = F.size(F.filter(features, lambda f: F.array_contains(columns, f)))
    return (chosen.join(rows_per_spec, "spec_id", "left")
                  .select("tenant", "spec_id", "version", "source_format", "target_format",
                          F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
                          "n_steps", present.cast("int").alias("features_present"),
                          (F.size(features) - present).cast("int").alias("features_absent")))
