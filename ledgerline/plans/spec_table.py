"""Spec checks over the table of uploaded specs, as Spark jobs.

Uploaded specs are data: each YAML document is parsed inside tasks by an
Arrow-batched pandas UDF (:func:`parsed_specs`), which yields a typed struct.
Everything after that -- exploding steps, binding them against the index of
shipped packages, validating and picking the newest valid version per tenant --
is DataFrame work (joins and aggregates), so it scales with the number of
uploads like any other table.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.session import checkpoint_root, ship_library
from ledgerline.plans.spec import SPEC_RECORD_DDL, parse_spec_text
from ledgerline.plans.types import resolved_return_types
from ledgerline.plans.udfs import BUILTIN_FUNCTIONS, RUNNABLE_STATUSES
from ledgerline.operators.quality import TXN_FIELDS

SUPPORTED = ("csv", "parquet")

# Columns a spec's features may name, per source format: the twelve fields of a
# landed CSV line, and the columns of the typed card feed.
CARD_COLUMNS = ("entry_id", "acct_num", "ssn", "gender", "posted_at", "trans_date", "dob",
                "amount", "tags", "geo", "channel", "wallet", "schema_ver", "src_file")
SOURCE_TABLE = {"csv": "txn_landing", "parquet": "card_txn"}
SOURCE_COLUMNS = {"csv": TXN_FIELDS, "parquet": CARD_COLUMNS}


@F.pandas_udf(StringType())
def _parse_yaml_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: json.dumps(parse_spec_text(t)))


def parsed_specs(specs: DataFrame, text_col: str = "yaml_text") -> DataFrame:
    """Add ``spec``: the parsed document as a struct (``SPEC_RECORD_DDL``).

    The result is checkpointed to the shared checkpoint folder, so the Python
    parse runs once per job however many branches (steps, bindings, checks)
    read it, and the lineage is cut.
    """
    spark = specs.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    parsed = specs.withColumn("spec", F.from_json(_parse_yaml_batch(F.col(text_col)),
                                                  SPEC_RECORD_DDL))
    types = resolved_return_types(F.col("spec.steps.declared"))
    typed = F.transform("spec.steps", lambda step, i: step.withField("spark_type", F.get(F.col("_types"), i)))
    parsed = (parsed.withColumn("_types", types)
                    .withColumn("spec", F.col("spec").withField("steps", typed)).drop("_types"))
    return parsed.checkpoint(eager=True)


def parse_specs(specs: DataFrame) -> DataFrame:
    """One row per upload with its typed fields; ``yaml_ok`` false for invalid documents."""
    p = parsed_specs(specs)
    ok = F.col("spec.yaml_ok")
    return p.select(
        "spec_id", "tenant", "version",
        ok.alias("yaml_ok"),
        F.col("spec.source_location").alias("source_location"),
        F.col("spec.source_type").alias("source_type"),
        F.col("spec.destination_location").alias("destination_location"),
        F.col("spec.target_type").alias("target_type"),
        F.when(ok, F.col("spec.owners")).alias("owners"),
        F.when(ok, F.size(F.col("spec.steps"))).cast("int").alias("n_steps"),
    )


def spec_steps(parsed: DataFrame) -> DataFrame:
    """One row per step of each parsing spec, numbered from 1."""
    return (parsed.where(F.col("spec.yaml_ok"))
                  .select("spec_id", "tenant", F.posexplode("spec.steps").alias("_pos", "step"))
                  .select("spec_id", "tenant", (F.col("_pos") + 1).cast("int").alias("step_no"),
                          F.col("step.udf_name").alias("udf_name"),
                          F.col("step.udf_file").alias("udf_file"),
                          F.col("step.declared").alias("declared"),
                          F.col("step.spark_type").alias("spark_type"),
                          F.col("step.features").alias("features")))


def return_type_resolution(specs: DataFrame) -> DataFrame:
    """Each step's declared return type, the Spark type it resolves to, and validity."""
    steps = spec_steps(parsed_specs(specs))
    return steps.select("spec_id", "step_no", "declared", "spark_type",
                        F.col("spark_type").isNotNull().alias("valid"))


def binding_status(steps: DataFrame, modules: DataFrame) -> DataFrame:
    """Add ``status``: how each step binds against the index of shipped package files.

    builtin / no_package when no package is named; package_missing when the
    package has no ``__init__`` file; module_missing; not_callable when the
    module defines no callable of that name; else ok.  Exact, case-sensitive.
    """
    inits = (modules.where(F.col("module") == "__init__")
                    .select(F.col("package").alias("_init_pkg")).distinct())
    mods = modules.select(F.col("package").alias("_pkg"), F.col("module").alias("_mod"),
                          F.col("callables").alias("_callables"))
    joined = (steps.join(inits, steps["udf_file"] == inits["_init_pkg"], "left")
                   .join(mods, (steps["udf_file"] == mods["_pkg"])
                         & (steps["udf_name"] == mods["_mod"]), "left"))
    builtin_names = F.array(*[F.lit(n) for n in sorted(BUILTIN_FUNCTIONS)])
    status = (F.when(F.col("udf_file").isNull(),
                     F.when(F.coalesce(F.array_contains(builtin_names, F.col("udf_name")),
                                       F.lit(False)), F.lit("builtin"))
                      .otherwise(F.lit("no_package")))
               .when(F.col("_init_pkg").isNull(), F.lit("package_missing"))
               .when(F.col("_mod").isNull(), F.lit("module_missing"))
               .when(~F.coalesce(F.array_contains("_callables", F.col("udf_name")), F.lit(False)),
                     F.lit("not_callable"))
               .otherwise(F.lit("ok")))
    return joined.withColumn("status", status).drop("_init_pkg", "_pkg", "_mod", "_callables")


def resolve_udf_bindings(specs: DataFrame, modules: DataFrame) -> DataFrame:
    """Every step of every parsing spec with its binding status."""
    steps = binding_status(spec_steps(parsed_specs(specs)), modules)
    return steps.select("spec_id", "step_no", "udf_name", "udf_file", "status")


def _as_dir(c: Column) -> Column:
    return F.when(c.endswith("/"), c).otherwise(F.concat(c, F.lit("/")))


def validated_specs(specs: DataFrame, modules: DataFrame, *, parsed: DataFrame | None = None
                    ) -> DataFrame:
    """Every upload with ``valid``, ``first_error``, its version and parsed ``spec``.

    Checks, in order: invalid_yaml, source_format, target_format, path_overlap,
    step_binding, return_type.  Nothing is read or written for a spec here.
    Pass ``parsed`` (from :func:`parsed_specs`) to reuse an earlier parse.
    """
    parsed = parsed if parsed is not None else parsed_specs(specs)
    steps = binding_status(spec_steps(parsed), modules)
    per_spec = steps.groupBy("spec_id").agg(
        F.bool_or(~F.col("status").isin(*RUNNABLE_STATUSES)).alias("_bad_binding"))
    src = _as_dir(F.col("spec.source_location"))
    dst = _as_dir(F.col("spec.destination_location"))
    overlap = F.coalesce((src == dst) | src.startswith(dst) | dst.startswith(src), F.lit(False))
    bad_type = F.coalesce(F.exists("spec.steps", lambda s: s["spark_type"].isNull()), F.lit(False))
    first_error = (
        F.when(~F.col("spec.yaml_ok"), F.lit("invalid_yaml"))
         .when(~F.coalesce(F.lower(F.col("spec.source_type")).isin(*SUPPORTED), F.lit(False)),
               F.lit("source_format"))
         .when(~F.coalesce(F.lower(F.col("spec.target_type")).isin(*SUPPORTED), F.lit(False)),
               F.lit("target_format"))
         .when(overlap, F.lit("path_overlap"))
         .when(F.coalesce(F.col("_bad_binding"), F.lit(False)), F.lit("step_binding"))
         .when(bad_type, F.lit("return_type")))
    out = parsed.join(per_spec, "spec_id", "left")
    return out.select("spec_id", "tenant", first_error.isNull().alias("valid"),
                      first_error.alias("first_error"), "version", "uploaded_at", "spec")


def validate_specs(specs: DataFrame, modules: DataFrame) -> DataFrame:
    """Whether each upload can run, and the first failing check when it cannot."""
    return validated_specs(specs, modules).select("spec_id", "tenant", "valid", "first_error")


def latest_valid(validated: DataFrame) -> DataFrame:
    """From :func:`validated_specs`: each tenant's valid upload with the highest version."""
    best = F.max_by(F.struct("spec_id", "version", "uploaded_at"), F.col("version"))
    return (validated.where("valid").groupBy("tenant").agg(best.alias("_b"))
                     .select("tenant", "_b.spec_id", "_b.version", "_b.uploaded_at"))


def latest_valid_spec_per_tenant(specs: DataFrame, modules: DataFrame) -> DataFrame:
    """Each tenant's valid upload with the highest version."""
    return latest_valid(validated_specs(specs, modules))


def spec_feature_resolution(specs: DataFrame) -> DataFrame:
    """Each listed feature of each step, and whether the spec's source has that column."""
    parsed = parsed_specs(specs)
    fmt = F.lower(F.col("spec.source_type"))
    steps = (parsed.where(F.col("spec.yaml_ok") & fmt.isin(*SUPPORTED))
                   .select("spec_id", fmt.alias("_fmt"),
                           F.posexplode("spec.steps").alias("_spos", "step"))
                   .select("spec_id", "_fmt", (F.col("_spos") + 1).cast("int").alias("step_no"),
                           F.posexplode("step.features").alias("_fpos", "feature")))
    columns = (F.when(F.col("_fmt") == "csv", F.array(*[F.lit(c) for c in SOURCE_COLUMNS["csv"]]))
                .otherwise(F.array(*[F.lit(c) for c in SOURCE_COLUMNS["parquet"]])))
    table = (F.when(F.col("_fmt") == "csv", F.lit(SOURCE_TABLE["csv"]))
              .otherwise(F.lit(SOURCE_TABLE["parquet"])))
    return steps.select("spec_id", "step_no", (F.col("_fpos") + 1).cast("int").alias("pos"),
                        "feature", table.alias("source_table"),
                        F.array_contains(columns, F.col("feature")).alias("present"))
