"""Job entry points over a folder of tables.

Each job takes a session and the folder holding the input tables as
``<name>.parquet`` and returns a lazy DataFrame.  Jobs that write files put
them in a new folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import sanitize_date, tenant_of
from ledgerline.operators import approx, cleaning, graph, ledger, mapping, quality, snapshots
from ledgerline.operators.quality import TXN_FIELDS
from ledgerline.plans import batch, pipelines, spec_runs, spec_table
from ledgerline.plans.spec import JobSpec
from ledgerline.session import work_dir
from ledgerline.sources import readers, sinks
from ledgerline.sources.fs import rebase_uri

# The sample spec: a tenant's CSV landing, dates sanitized, published as Parquet.
SAMPLE_SPEC = Path(__file__).parent / "plans" / "templates" / "sample_date_spec.yaml"

# Feature list of the column-mapping job: two real columns and three that only
# differ in case or do not exist, which must be skipped.
MAPPED_CARD_FEATURES = ("trans_date", "Trans_Date", "dob", "DOB", "no_such_col")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines as their twelve CSV fields (file and landing time dropped)."""
    return table(spark, tables_dir, "txn_landing").select(*TXN_FIELDS)


# --- cleaning --------------------------------------------------------------

def filter_required_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines whose ssn and acct_num are both non-blank, unchanged: the accepted input of
    every default run.
    """
    return cleaning.filter_required(table(spark, tables_dir, "txn_landing"))


def quarantine_blank_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted lines as the clean stage and the rest as quarantine; read quarantine back."""
    root = work_dir(spark, "quarantine")
    source = f"{tables_dir.rstrip('/')}/txn_landing.parquet"
    _, quarantine = pipelines.split_blank_keys(table(spark, tables_dir, "txn_landing"),
                                               f"{root}/clean", f"{root}/quarantine",
                                               sources=[source])
    return readers.scan_stage(spark, quarantine)


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct landed line over its twelve CSV fields: removes files' repeated
    lines.
    """
    return cleaning.dedup_rows(txn_lines(spark, tables_dir))


def encode_gender_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with gender replaced by 1 for exactly F, else 0, as the default output
    encodes it.
    """
    return cleaning.encode_flag(table(spark, tables_dir, "txn_landing"))


def sanitize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with trans_date and dob passed through the date rule, so invalid dates read
    as 0000-00-00.
    """
    df = table(spark, tables_dir, "txn_landing")
    return df.withColumns({"trans_date": sanitize_date("trans_date"),
                           "dob": sanitize_date("dob")})


def map_present_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date rule applied to the card feed's listed columns that exist (exact names); others
    are skipped.
    """
    df = table(spark, tables_dir, "card_txn")
    return mapping.map_present_columns(df, sanitize_date, MAPPED_CARD_FEATURES).frame


def clean_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default cleaning of the landed lines: blank keys dropped, duplicates dropped, gender
    encoded.
    """
    return cleaning.clean_default(txn_lines(spark, tables_dir))


def card_dedup_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card feed with redelivered entries (exact copies) kept once."""
    return cleaning.dedup_rows(table(spark, tables_dir, "card_txn"))


def card_clean_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default cleaning applied to the typed card feed."""
    return cleaning.clean_default(table(spark, tables_dir, "card_txn"))


# --- data-quality reports --------------------------------------------------

def reject_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, blank-key lines, duplicate lines and bad dates, for data-
    quality review.
    """
    return quality.reject_counts_per_file(table(spark, tables_dir, "txn_landing"))


def duplicate_line_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line that occurs more than once, with its number of copies."""
    return quality.duplicate_line_groups(txn_lines(spark, tables_dir))


def encode_order_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows that became equal only because gender is encoded after dedup."""
    return quality.encode_order_collisions(txn_lines(spark, tables_dir))


def invalid_date_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of date values by why they pass or fail the date rule, per date column."""
    return quality.invalid_date_reasons(table(spark, tables_dir, "txn_landing"))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV field: nulls, blanks and distinct values, to spot dirty or drifting columns."""
    return quality.column_null_profile(table(spark, tables_dir, "txn_landing"))


def amount_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount strings as exact two-place decimals, with a flag for values that are not plain
    amounts.
    """
    return quality.amount_normalize(table(spark, tables_dir, "txn_landing"))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated more than a week before their file landed."""
    return quality.late_lines(table(spark, tables_dir, "txn_landing"))


def hot_account_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts holding the most lines and their share, to size skew before joins or
    dedup.
    """
    return quality.hot_account_report(table(spark, tables_dir, "txn_landing"))


def card_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card file: versions seen and how often later-added columns are filled."""
    return quality.card_schema_drift(table(spark, tables_dir, "card_txn"))


def card_entry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card entries delivered more than once whose copies differ."""
    return quality.card_entry_conflicts(table(spark, tables_dir, "card_txn"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per tenant, landing day and reason, with their share of the day."""
    return quality.quarantine_summary(table(spark, tables_dir, "txn_landing"))


# --- snapshot housekeeping -------------------------------------------------

def latest_snapshot_per_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each publish root's newest snapshot folder by the time its stamp encodes."""
    return snapshots.latest_snapshot_per_root(table(spark, tables_dir, "snapshot_dirs"))


def snapshot_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot folders beyond each root's newest three, i.e. the ones to delete."""
    return snapshots.snapshot_retention(table(spark, tables_dir, "snapshot_dirs"))


def snapshot_stamp_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp folders written more than once, where a later run may have replaced an earlier one."""
    return snapshots.snapshot_stamp_collisions(table(spark, tables_dir, "snapshot_dirs"))


def stamp_sort_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roots whose newest snapshot by name is not the newest by time."""
    return snapshots.stamp_sort_anomalies(table(spark, tables_dir, "snapshot_dirs"))


def snapshot_junk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root, folders that are not snapshots (temporary, marker) and their bytes."""
    return snapshots.snapshot_junk_report(table(spark, tables_dir, "snapshot_dirs"))


# --- approximate statistics ------------------------------------------------

def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per tenant and landing month (HyperLogLog++)."""
    return approx.approx_distinct_accounts(table(spark, tables_dir, "txn_landing"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of plain amounts per category."""
    return approx.approx_amount_quantiles(table(spark, tables_dir, "txn_landing"))


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants holding at least one percent of all lines, with their counts."""
    return approx.approx_top_merchants(table(spark, tables_dir, "txn_landing"))


# --- uploaded specs --------------------------------------------------------

def parse_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded spec parsed into typed fields, flagging invalid YAML."""
    return spec_table.parse_specs(table(spark, tables_dir, "job_specs"))


def return_type_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spec step's declared return type and the Spark type it resolves to."""
    return spec_table.return_type_resolution(table(spark, tables_dir, "job_specs"))


def resolve_udf_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spec step bound to a shipped package function, or why it cannot be."""
    return spec_table.resolve_udf_bindings(table(spark, tables_dir, "job_specs"),
                                           table(spark, tables_dir, "udf_modules"))


def validate_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each uploaded spec can run, with the first failing check."""
    return spec_table.validate_specs(table(spark, tables_dir, "job_specs"),
                                     table(spark, tables_dir, "udf_modules"))


def latest_valid_spec_per_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's newest spec version that passes validation."""
    return spec_table.latest_valid_spec_per_tenant(table(spark, tables_dir, "job_specs"),
                                                   table(spark, tables_dir, "udf_modules"))


def spec_feature_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each step feature of each spec and whether its source has that column."""
    return spec_table.spec_feature_resolution(table(spark, tables_dir, "job_specs"))


# --- sinks, publishing and spec runs (write under the shared work folder) ----

# Run time used by the publishing jobs; the stamp folder is 043025_120001.
PUBLISH_RUN_TIME = datetime(2025, 4, 30, 12, 0, 1)


def sink_parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the version-1 card rows, then all card rows, to one destination."""
    source = f"{tables_dir.rstrip('/')}/card_txn.parquet"
    card = table(spark, tables_dir, "card_txn")
    dest = work_dir(spark, "card-sink")
    sinks.sink_parquet(card.where(F.col("schema_ver") == 1), dest, sources=[source])
    sinks.sink_parquet(card, dest, sources=[source])
    return readers.scan_stage(spark, dest)


def publish_snapshot(spark: SparkSession, tables_dir: str,
                     run_time: datetime = PUBLISH_RUN_TIME) -> DataFrame:
    """Publish the landed lines under ``<root>/<MMDDYY_HHMMSS>`` and read the folder back."""
    root = work_dir(spark, "publish")
    path = sinks.publish_snapshot(txn_lines(spark, tables_dir), root, run_time)
    return readers.scan_stage(spark, path)


def publish_by_spec(spark: SparkSession, tables_dir: str, target_format: str = "CSV") -> DataFrame:
    """Write the landed lines in a spec's target format and read them back unchanged."""
    dest = work_dir(spark, "publish-by-spec")
    sinks.write_by_format(txn_lines(spark, tables_dir), target_format, dest)
    return sinks.read_back(spark, target_format, dest)


def _first_tenant(lines: DataFrame) -> str | None:
    row = lines.select(F.min(tenant_of("src_file")).alias("t")).first()
    return row["t"] if row else None


def spec_etl_date_sample(spark: SparkSession, tables_dir: str,
                         tenant: str | None = None) -> DataFrame:
    """Run the sample date-cleaning spec for one tenant (default: the first by name)."""
    landing = table(spark, tables_dir, "txn_landing")
    tenant = tenant or _first_tenant(landing)
    text = (SAMPLE_SPEC.read_text().replace("{tenant}", tenant or ""))
    spec = JobSpec.from_text(text)
    source = landing.where(F.col("src_file").startswith(spec.source_location)).select(*TXN_FIELDS)
    root = work_dir(spark, "spec-sample")
    dest = pipelines.run_spec(spark, spec, path_map=rebase_uri(root), source=source)
    return sinks.read_back(spark, spec.target_type, dest)


def tenant_staged_date_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, date-clean and publish every tenant under its own prefix; read all back."""
    root = work_dir(spark, "tenants")
    published = pipelines.run_tenants_staged(spark, table(spark, tables_dir, "txn_landing"),
                                             f"{root}/stages", f"{root}/published")
    return readers.scan_stage(spark, published).select(*TXN_FIELDS, "tenant")


def ingest_by_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's source landed as a Parquet stage under its tenant, or why it was rejected."""
    return batch.ingest_by_spec(table(spark, tables_dir, "job_specs"),
                                txn_lines_with_file(spark, tables_dir),
                                table(spark, tables_dir, "card_txn"),
                                work_dir(spark, "ingest"))


def txn_lines_with_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve CSV fields plus the landing file path."""
    return table(spark, tables_dir, "txn_landing").select(*TXN_FIELDS, "src_file")


def batch_spec_runs_builtin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tenant's newest valid CSV spec of built-in steps run in one batch and published."""
    root = work_dir(spark, "batch-specs")
    return batch.batch_spec_runs_builtin(
        spark, table(spark, tables_dir, "job_specs"), table(spark, tables_dir, "udf_modules"),
        txn_lines_with_file(spark, tables_dir), f"{root}/stages", rebase_uri(f"{root}/out"))


def holder_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked into holders through shared tax ids, with the tax ids per holder."""
    return graph.holder_components(table(spark, tables_dir, "txn_landing"))


def spec_preflight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's newest valid spec with the rows, steps and features it would touch."""
    return batch.spec_preflight(table(spark, tables_dir, "job_specs"),
                                table(spark, tables_dir, "udf_modules"),
                                txn_lines_with_file(spark, tables_dir),
                                table(spark, tables_dir, "card_txn"))


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """Per source format the rows that specs read, and the columns that their steps may name."""
    return {"csv": (txn_lines_with_file(spark, tables_dir), TXN_FIELDS),
            "parquet": (table(spark, tables_dir, "card_txn"), spec_table.CARD_COLUMNS)}


def spec_run_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid spec tried with its own functions: the first step with bad rows, if any."""
    return spec_runs.spec_run_errors(table(spark, tables_dir, "job_specs"), table(spark, tables_dir, "udf_modules"),
                                     table(spark, tables_dir, "udf_sources"), _feeds(spark, tables_dir))


def tenant_spec_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tenant's newest valid spec run with the tenant's functions; a profile of each published column."""
    root = work_dir(spark, "tenant-specs")
    return spec_runs.run_tenant_specs(table(spark, tables_dir, "job_specs"), table(spark, tables_dir, "udf_modules"),
                                      table(spark, tables_dir, "udf_sources"), _feeds(spark, tables_dir),
                                      f"{root}/stages", rebase_uri(f"{root}/out"))


def stale_spec_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file with the spec in force at its landing and the newest one."""
    return spec_runs.stale_spec_files(table(spark, tables_dir, "job_specs"), table(spark, tables_dir, "udf_modules"),
                                      table(spark, tables_dir, "txn_landing"))


def publish_delay_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file with the first snapshot published after it and the hours in between."""
    return snapshots.publish_delay_per_file(table(spark, tables_dir, "txn_landing"), table(spark, tables_dir, "snapshot_dirs"))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement of every account and currency."""
    return ledger.account_statements(clean_default(spark, tables_dir))


def unified_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both cleaned feeds as one typed ledger, written as one Parquet table."""
    path = work_dir(spark, "ledger")
    sinks.sink_parquet(ledger.unified_ledger(clean_default(spark, tables_dir), card_clean_default(spark, tables_dir)), path)
    return readers.scan_stage(spark, path)
