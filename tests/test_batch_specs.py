"""Spec landing and built-in batch runs against a direct Python computation."""

import re
from collections import Counter

import pandas as pd
import pytest

from ledgerline import jobs
from tests.support import data_dir, norm, rows_of_spark
from tests.test_spec_jobs import _first_error, _load, _modules, _specs, _status, _steps

FIELDS = ["trans_id", "ssn", "acct_num", "gender", "trans_date", "dob", "amt", "currency",
          "merchant", "category", "channel", "memo"]
DATE = re.compile(r"[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?")


def _sanitize(v):
    return v if isinstance(v, str) and DATE.fullmatch(v) else "0000-00-00"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_by_spec(spark, scale):
    txn = pd.read_parquet(f"{data_dir(scale)}/txn_landing.parquet", columns=["src_file"])
    card = pd.read_parquet(f"{data_dir(scale)}/card_txn.parquet", columns=["src_file"])
    want = Counter()
    for r in _specs(scale).itertuples():
        doc = _load(r.yaml_text)
        if doc is None:
            want[(r.spec_id, "invalid_yaml", None, None)] += 1
            continue
        ds = doc.get("dataSource") or {}
        fmt = ds.get("sourceDataType")
        fmt = fmt.lower() if isinstance(fmt, str) else None
        if fmt not in ("csv", "parquet"):
            want[(r.spec_id, "bad_format", None, None)] += 1
            continue
        loc = ds.get("sourceLocation") or None
        files = txn if fmt == "csv" else card
        n = int(files.src_file.str.startswith(loc).sum()) if isinstance(loc, str) else 0
        want[(r.spec_id, "landed", fmt, n)] += 1
    assert rows_of_spark(jobs.ingest_by_spec(spark, data_dir(scale))) == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_batch_spec_runs_builtin(spark, scale):
    specs, modules = _specs(scale), _modules(scale)
    txn = pd.read_parquet(f"{data_dir(scale)}/txn_landing.parquet")
    latest = {}
    for r in specs.itertuples():
        doc = _load(r.yaml_text)
        if _first_error(doc, modules) is None and (
                r.tenant not in latest or r.version > latest[r.tenant][0].version):
            latest[r.tenant] = (r, doc)
    want = Counter()
    for tenant, (r, doc) in latest.items():
        steps = _steps(doc)
        if doc["dataSource"]["sourceDataType"].lower() != "csv":
            continue
        if any(_status(st, modules) != "builtin" for st in steps):
            continue
        loc = doc["dataSource"]["sourceLocation"]
        for line in txn[txn.src_file.str.startswith(loc)][FIELDS].itertuples(index=False):
            values = dict(zip(FIELDS, line))
            for st in steps:
                for f in st.get("features") or []:
                    if f in values:
                        values[f] = _sanitize(values[f])
            want[tuple(norm(v) for v in (r.spec_id, tenant, *[values[f] for f in FIELDS]))] += 1
    got = rows_of_spark(jobs.batch_spec_runs_builtin(spark, data_dir(scale)))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spec_preflight(spark, scale):
    specs, modules = _specs(scale), _modules(scale)
    txn = pd.read_parquet(f"{data_dir(scale)}/txn_landing.parquet", columns=["src_file"])
    card = pd.read_parquet(f"{data_dir(scale)}/card_txn.parquet")
    latest = {}
    for r in specs.itertuples():
        doc = _load(r.yaml_text)
        if _first_error(doc, modules) is None and (
                r.tenant not in latest or r.version > latest[r.tenant][0].version):
            latest[r.tenant] = (r, doc)
    want = Counter()
    for tenant, (r, doc) in latest.items():
        ds = doc["dataSource"]
        fmt, target = ds["sourceDataType"].lower(), ds["targetDataType"].lower()
        files = txn if fmt == "csv" else card
        loc = ds.get("sourceLocation")
        n = int(files.src_file.str.startswith(loc).sum()) if isinstance(loc, str) else 0
        cols = FIELDS if fmt == "csv" else list(card.columns)
        feats = [f for st in _steps(doc) for f in (st.get("features") or [])]
        present = sum(1 for f in feats if f in cols)
        want[(tenant, r.spec_id, r.version, fmt, target, n, len(_steps(doc)), present,
              len(feats) - present)] += 1
    assert rows_of_spark(jobs.spec_preflight(spark, data_dir(scale))) == want


def test_ingest_writes_one_stage_per_spec(spark, scratch):
    from ledgerline.plans import batch
    specs = spark.read.parquet(f"{data_dir('sf0.01')}/job_specs.parquet")
    txn = spark.read.parquet(f"{data_dir('sf0.01')}/txn_landing.parquet").select(*FIELDS, "src_file")
    card = spark.read.parquet(f"{data_dir('sf0.01')}/card_txn.parquet")
    out = batch.ingest_by_spec(specs, txn, card, f"{scratch}/stages").join(specs.select("spec_id", "tenant"), "spec_id")
    landed = [r for r in out.where("status = 'landed'").collect() if r["rows_landed"]]
    assert len({r["tenant"] for r in landed}) < len(landed)
    for r in landed[:12]:
        stage = spark.read.parquet(f"{scratch}/stages/{r['format']}/tenant={r['tenant']}/spec_id={r['spec_id']}")
        assert stage.count() == r["rows_landed"]
        assert set(stage.columns) == set(txn.columns if r["format"] == "csv" else card.columns)


def test_uploads_with_one_source_share_its_lines_in_the_shuffle(spark):
    from ledgerline.plans.batch import lines_per_spec
    lines = spark.range(100).selectExpr("id", "concat('s3a://raw-t/landing/', id % 5, '.csv') AS src_file")
    uploads = [(i, "t", "s3a://raw-t/landing/") for i in range(9)] + [(9, "t", "s3a://raw-t/landing/3"), (10, "u", None)]
    found = lines_per_spec(lines, spark.createDataFrame(uploads, "spec_id long, tenant string, location string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange rangepartitioning")
    assert plan.count("Exchange rangepartitioning") == 1 and "SortMergeJoin [src_file" not in plan
    got = Counter((r["id"], r["spec_id"], r["tenant"]) for r in found.collect())
    assert got == Counter((i, s, "t") for i in range(100) for s in range(10) if s < 9 or i % 5 == 3)
