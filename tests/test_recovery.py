"""Runs that follow other runs: stages, tenants and keys must not leak or get lost."""

from datetime import datetime

from ledgerline.operators.quality import quarantine_summary
from ledgerline.plans import pipelines
from ledgerline.plans.spec import parse_spec_text
from ledgerline.streaming import upsert

HEADER = "trans_id,ssn,acct_num,gender\n"


def _land(folder, name, line):
    import os
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w") as out:
        out.write(HEADER + line)


def test_resume_ignores_stages_of_an_earlier_run(spark, scratch):
    stages, published = f"{scratch}/stages", f"{scratch}/published"
    _land(f"{scratch}/one", "a", "TX1,900-00-0001,1,F\n")
    _land(f"{scratch}/two", "a", "TX2,900-00-0002,2,M\n")
    pipelines.run_default(spark, f"{scratch}/one", published, stage_root=stages, run_time=datetime(2025, 1, 1))
    # The second run stops after its first stage.
    pipelines.begin_run(spark, stages, datetime(2025, 1, 2))
    pipelines.extract_step(spark, f"{scratch}/two", f"{stages}/extracted")
    run = pipelines.run_default(spark, f"{scratch}/two", published, stage_root=stages, resume=True)
    assert run.skipped_steps == ["extract"]
    assert [r["trans_id"] for r in spark.read.parquet(run.published).collect()] == ["TX2"]


def test_numeric_tenants_keep_their_names(spark, scratch):
    rows = [(f"TX{t}", "2024-01-01", "2024-13-01", f"s3a://raw-{t}/landing/txn/2024/01/01/b.csv") for t in ("007", "012")]
    lines = spark.createDataFrame(rows, "trans_id string, trans_date string, dob string, src_file string")
    pipelines.run_tenants_staged(spark, lines, f"{scratch}/stages", f"{scratch}/out")
    for tenant in ("007", "012"):
        assert [r["trans_id"] for r in spark.read.parquet(f"{scratch}/out/tenant={tenant}").collect()] == [f"TX{tenant}"]


def test_null_keys_are_replaced_not_repeated(spark, scratch):
    for batch_id, n in enumerate((1, 2, 3)):
        batch = spark.createDataFrame([(None, n), ("a", n)], "k string, n int")
        upsert.upsert_batch(batch, batch_id, scratch, ["k"], buckets=2)
    assert {tuple(r) for r in upsert.read_target(spark, scratch).select("k", "n").collect()} == {(None, 3), ("a", 3)}


def test_impossible_dates_are_text_in_specs():
    spec = parse_spec_text("dataSource:\n  sourceLocation: s3a://a/b\n  since: 2024-02-31\n")
    assert spec["yaml_ok"] and spec["source_location"] == "s3a://a/b"


def test_quarantined_lines_without_a_tenant_are_counted(spark):
    rows = [(None, "1", "elsewhere/x.csv"), ("900-00-0001", "1", "elsewhere/x.csv")]
    lines = spark.createDataFrame(rows, "ssn string, acct_num string, src_file string").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' as landed_at")
    assert [(r["tenant"], r["quarantined"], r["share"]) for r in quarantine_summary(lines).collect()] == [(None, 1, 0.5)]
