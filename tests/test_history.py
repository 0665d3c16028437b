"""As-of joins, snapshot comparison and tokenized exports on small tables, and stale files against the specs."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.asof import as_of
from ledgerline.operators.ledger import pseudonymized_export, rounded_amount
from ledgerline.operators.snapshots import compare_snapshots
from tests.support import data_dir
from tests.test_spec_jobs import _first_error, _load, _modules, _specs


@pytest.mark.parametrize("later", [False, True])
def test_as_of_finds_the_nearest_row(spark, later):
    """Random times over a year with many ties, null keys and keys that only one side has."""
    rng = random.Random(7)
    time = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(0, 360, 5))
    left = [(i, rng.choice(["a", "b", "c", None]), time()) for i in range(300)]
    right = [(rng.choice(["a", "a", "b", "d", None]), time(), rng.randrange(50)) for _ in range(25)]
    ours = spark.createDataFrame(left, "id long, key string, at timestamp_ntz")
    theirs = spark.createDataFrame(right, "k string, t timestamp_ntz, v long")
    found = as_of(ours, theirs, key=(F.col("key"), F.col("k")), time=(F.col("at"), F.col("t")), value=F.col("v"), name="v", later=later)
    expected = set()
    for i, key, at in left:
        fits = [(t, v) for k, t, v in right if k == key and key is not None and (t >= at if later else t <= at)]
        nearest = (min if later else max)(fits, default=(None, None))
        expected.add((i, key, at, nearest[1]))
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stale_spec_files(spark, scale):
    specs, modules = _specs(scale), _modules(scale)
    covering = []
    for r in specs.itertuples():
        doc = _load(r.yaml_text)
        if _first_error(doc, modules) is None and doc["dataSource"]["sourceDataType"].lower() == "csv":
            covering.append((doc["dataSource"]["sourceLocation"], r.uploaded_at, (r.version, r.spec_id)))
    lines = pd.read_parquet(f"{data_dir(scale)}/txn_landing.parquet", columns=["src_file", "landed_at"])
    expected = set()
    for path, group in lines.groupby("src_file").landed_at:
        landed = group.max()
        then = max((v for loc, up, v in covering if path.startswith(loc) and up <= landed), default=(None, None))[1]
        now = max((v for loc, _, v in covering if path.startswith(loc)), default=(None, None))[1]
        expected.add((path, landed.to_pydatetime(), len(group), then, now, then != now))
    assert {tuple(r) for r in jobs.stale_spec_files(spark, data_dir(scale)).collect()} == expected
    assert {r[-1] for r in expected} == {True, False}


def test_compare_snapshots_counts_repeats(spark):
    schema = "a string, `b.c` int"
    old = spark.createDataFrame([("x", 1), ("x", 1), (None, None), ("X", 1), ("x ", 2)], schema)
    new = spark.createDataFrame([("x", 1), (None, None), ("X", 1), ("x", 2)], schema)
    assert compare_snapshots(old, old).count() == 0
    assert {tuple(r) for r in compare_snapshots(old, new).collect()} == {("x", 1, 2, 1), ("x ", 2, 1, 0), ("x", 2, 0, 1)}
    assert {tuple(r) for r in compare_snapshots(new, old).collect()} == {("x", 1, 1, 2), ("x ", 2, 0, 1), ("x", 2, 1, 0)}
    with pytest.raises(ValueError, match="columns differ"):
        compare_snapshots(old, new.withColumn("a", F.col("a").cast("binary")))


def test_amounts_round_their_shortest_form(spark):
    cases = {1.005: "1.01", -1.005: "-1.01", 0.125: "0.13", -0.0: "0.00", 1e15: "1000000000000000.00", 1e16: None,
             float("nan"): None, float("-inf"): None, 4.9999999999999996e-3: "0.00", 5e-324: "0.00", 9999999999999998.0: "9999999999999998.00"}
    rows = spark.createDataFrame([(v,) for v in cases], "v double").select(rounded_amount(F.col("v")).cast("string")).collect()
    assert [r[0] for r in rows] == list(cases.values())


def test_the_secret_stays_out_of_plans_and_files(spark, scratch):
    secret = "made-up-secret-for-this-test"
    lines = spark.createDataFrame([("900-00-0000", " 1 ", 1, "2024-01-01", "1990-02-30", "1", "USD", "c", "pos")],
                                  "ssn string, acct_num string, gender int, trans_date string, dob string, amt string, currency string, category string, channel string")
    export = pseudonymized_export(lines, secret)
    for mode in ("extended", "codegen", "formatted"):
        assert secret not in spark._jvm.PythonSQLUtils.explainString(export._jdf.queryExecution(), mode)
    export.write.json(f"{scratch}/export")
    row = spark.read.text(f"{scratch}/export").first()[0]
    assert secret not in row and "900-00" not in row and "birth_year" not in row
