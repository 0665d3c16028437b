"""Edge cases of the cleaning rules on small tables built here, plus plan shape checks."""

import math

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from ledgerline.functions.columns import DATE_SENTINEL, sanitize_date, stamp_time
from ledgerline.operators import cleaning, snapshots
from ledgerline.operators.mapping import map_columns, map_present_columns
from ledgerline.operators.paths import match_prefixes


def test_filter_required_keys(spark):
    rows = [("a", "1"), (None, "1"), ("", "1"), ("   ", "1"), ("a", None), ("a", ""), ("a", " "),
            (" a ", "007"), ("\t", "1")]
    df = spark.createDataFrame(rows, "ssn string, acct_num string")
    kept = sorted(tuple(r) for r in cleaning.filter_required(df).collect())
    assert kept == sorted([("a", "1"), (" a ", "007"), ("\t", "1")])
    twice = cleaning.filter_required(cleaning.filter_required(df))
    assert sorted(tuple(r) for r in twice.collect()) == kept


def test_quarantine_partitions_the_input(spark):
    rows = [("a", "1"), (None, "1"), ("a", " "), (None, None), ("\t", "x")]
    df = spark.createDataFrame(rows, "ssn string, acct_num string")
    q = {tuple(r) for r in cleaning.quarantine_blank_keys(df).collect()}
    assert q == {(None, "1", "ssn"), ("a", " ", "acct_num"), (None, None, "both")}
    assert cleaning.filter_required(df).count() + len(q) == df.count()


def test_dedup_equalities(spark):
    schema = StructType([StructField("k", StringType()), StructField("v", DoubleType())])
    rows = [("a", 1.0), ("a", 1.0), (None, None), (None, None), ("a", math.nan), ("a", math.nan),
            ("b", 0.0), ("b", -0.0), ("a ", 1.0)]
    out = cleaning.dedup_rows(spark.createDataFrame(rows, schema))
    assert out.count() == 5
    assert cleaning.dedup_rows(out).count() == 5


def test_dedup_map_columns_ignore_entry_order(spark):
    schema = StructType([StructField("k", StringType()),
                         StructField("m", MapType(StringType(), StringType()))])
    df = spark.createDataFrame([("a", {"x": "1", "y": "2"}), ("a", {"y": "2", "x": "1"}),
                                ("a", {"x": "1"})], schema)
    out = cleaning.dedup_rows(df)
    assert out.count() == 2
    assert out.columns == ["k", "m"]


def test_encode_flag(spark):
    df = spark.createDataFrame([("F",), ("M",), ("f",), ("F ",), ("X",), ("",), (None,)], "gender string")
    out = cleaning.encode_flag(df)
    assert dict(out.dtypes)["gender"] == "int"
    assert [r[0] for r in out.collect()] == [1, 0, 0, 0, 0, 0, 0]
    assert {r[0] for r in cleaning.encode_flag(out).collect()} == {0}
    numbers = spark.createDataFrame([(1,), (2,)], "gender int")
    assert [r[0] for r in cleaning.encode_flag(numbers).collect()] == [0, 0]


def test_dedup_runs_before_encoding(spark):
    rows = [("s", "1", "M"), ("s", "1", "X"), ("s", "1", None), ("s", "1", "M")]
    df = spark.createDataFrame(rows, "ssn string, acct_num string, gender string")
    out = cleaning.clean_default(df)
    assert sorted(tuple(r) for r in out.collect()) == [("s", "1", 0)] * 3


DATES = [
    ("2020-01-15", "2020-01-15"), (None, DATE_SENTINEL), ("", DATE_SENTINEL),
    ("01/15/2020", DATE_SENTINEL), ("2020-1-5", DATE_SENTINEL), (" 2020-01-15", DATE_SENTINEL),
    ("2020-01-15 10:00:00", DATE_SENTINEL), ("2020-13-01", DATE_SENTINEL),
    ("2020-01-00", DATE_SENTINEL), ("2020-01-32", DATE_SENTINEL), ("0000-00-00", DATE_SENTINEL),
    ("2020-02-31", "2020-02-31"), ("2020-00-10", "2020-00-10"), ("0000-00-01", "0000-00-01"),
    ("2020-01-15\n", "2020-01-15\n"), ("2020-01-15\r", DATE_SENTINEL),
    ("2020-01-15\r\n", DATE_SENTINEL), ("2020-01-15\n\n", DATE_SENTINEL),
    ("２０２０-０１-１５", DATE_SENTINEL),
]


def test_sanitize_date_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DATES)], "i int, v string")
    got = {r["i"]: r["d"] for r in df.select("i", sanitize_date("v").alias("d")).collect()}
    assert [got[i] for i in range(len(DATES))] == [want for _, want in DATES]


def test_sanitize_date_is_native_and_idempotent(spark):
    df = spark.createDataFrame([(v,) for v, _ in DATES], "v string")
    once = df.select(sanitize_date("v").alias("v"))
    assert once.collect() == once.select(sanitize_date("v").alias("v")).collect()
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_map_present_columns_is_case_sensitive(spark):
    df = spark.createDataFrame([("2020-01-01", "x", "1")], "dob string, `a.b` string, DOBX string")
    res = map_present_columns(df, F.upper, ["DOB", "a.b", "no_such", "dob"])
    assert res.skipped == ["DOB", "no_such"]
    assert res.frame.columns == ["dob", "a.b", "DOBX"]
    assert res.frame.collect()[0]["a.b"] == "X"


def test_map_columns_twice_applies_twice(spark):
    df = spark.createDataFrame([("a",)], "v string")
    out = map_columns(df, lambda c: F.concat(c, F.lit("!")), ["v", "v"])
    assert out.collect()[0]["v"] == "a!!"


def test_clean_default_plan_has_one_exchange_and_pushed_filters(spark, scratch):
    rows = [("s", "1", "F"), ("s", "1", "F"), (None, "2", "M")]
    spark.createDataFrame(rows, "ssn string, acct_num string, gender string") \
         .write.parquet(f"{scratch}/t")
    out = cleaning.clean_default(spark.read.parquet(f"{scratch}/t"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
    assert "IsNotNull(ssn)" in plan and "IsNotNull(acct_num)" in plan


def test_stamp_time_rules(spark):
    names = ["043025_120001", "123124_235959", "010225_000000", "023024_120000", "133124_000000",
             "123124_240000", "123124_235960", "123124_236000", "043025_120001_$folder$", "_temporary",
             "stage", "43025_120001"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["t"] for r in df.select("n", stamp_time("n").cast("string").alias("t")).collect()}
    assert got["043025_120001"] == "2025-04-30 12:00:01"
    assert got["010225_000000"] == "2025-01-02 00:00:00"
    for bad in names[3:]:
        assert got[bad] is None, bad
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        gap = spark.createDataFrame([("031024_023000",)], "n string")
        assert gap.select(stamp_time("n").cast("string")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_snapshot_retention_keeps_newest_k(spark):
    import datetime as dt
    root = "s3a://out-x/published/txn"
    names = ["010224_000000", "123123_000000", "060123_000000", "010225_000000", "070124_000000",
             "070124_000000", "_temporary"]
    df = spark.createDataFrame([(i, root, n, dt.datetime(2024, 1, 1), 1, 1) for i, n in enumerate(names)],
                               "dir_id long, root string, dir_name string, modified_at timestamp_ntz, "
                               "n_files int, n_bytes long")
    for k, expect in [(1, {"070124_000000", "010224_000000", "123123_000000", "060123_000000"}),
                      (3, {"123123_000000", "060123_000000"}), (5, set()), (0, set(names[:5]))]:
        got = {r["dir_name"] for r in snapshots.snapshot_retention(df, k).collect()}
        assert got == expect, k
    latest = snapshots.latest_snapshot_per_root(df).collect()[0]
    assert latest["dir_name"] == "010225_000000"


def test_prefix_match_is_exact(spark):
    files = spark.createDataFrame([("s3a://raw-a/landing/txn/2024/x.csv",),
                                   ("s3a://raw-ab/landing/txn/y.csv",), ("plain",)], "p string")
    locs = spark.createDataFrame([(1, "s3a://raw-a/"), (2, "s3a://raw-a"), (3, "s3a://raw-a/landing/txn/2024/x"),
                                  (4, ""), (5, "nowhere/")], "id int, loc string")
    got = {(r["p"], r["id"]) for r in match_prefixes(files, "p", locs, "loc").collect()}
    want = {(p, i) for p in ["s3a://raw-a/landing/txn/2024/x.csv", "s3a://raw-ab/landing/txn/y.csv", "plain"]
            for i, loc in [(1, "s3a://raw-a/"), (2, "s3a://raw-a"), (3, "s3a://raw-a/landing/txn/2024/x"),
                           (4, ""), (5, "nowhere/")] if p.startswith(loc)}
    assert got == want


def test_tenant_prefix_reaches_the_scan(spark, scratch):
    rows = [("TX1", "s3a://raw-a/landing/txn/x.csv"), ("TX2", "s3a://raw-b/landing/txn/y.csv")]
    spark.createDataFrame(rows, "trans_id string, src_file string").write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t").where(F.col("src_file").startswith("s3a://raw-a/landing/txn/"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(src_file,s3a://raw-a/landing/txn/)" in plan, plan
    assert [r[0] for r in df.collect()] == ["TX1"]


def test_reject_counts_group_lines_by_digest(spark):
    from ledgerline.operators.quality import TXN_FIELDS, reject_counts_per_file
    fixed = {f: "x" for f in TXN_FIELDS}
    # Lines that differ only in null and empty, or in where one field ends, and one repeated line.
    rows = [{**fixed, "memo": None}, {**fixed, "memo": ""}, {**fixed, "channel": "x1:x", "memo": ""},
            {**fixed, "channel": "", "memo": "x1:x"}, fixed, fixed, {**fixed, "ssn": " ", "dob": "2024-01-31"}]
    df = spark.createDataFrame([(*[r[f] for f in TXN_FIELDS], "a.csv") for r in rows],
                               ", ".join(f"{f} string" for f in (*TXN_FIELDS, "src_file")))
    out = reject_counts_per_file(df)
    assert [tuple(r) for r in out.collect()] == [("a.csv", 7, 1, 1, 7, 6)]
    shuffles = [x for x in out._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in x]
    assert shuffles and not any("memo" in x for x in shuffles)
