"""Readers, sinks, stages and snapshots on real files in a new scratch folder per test."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import pipelines
from ledgerline.sources import readers, sinks
from ledgerline.sources.fs import PathOverlapError
from ledgerline.sources.stages import stage_complete, write_stage


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_scan_csv_recursive_quoting_and_nulls(spark, scratch):
    _write(f"{scratch}/raw/a.csv", 'id,v\n007,"a ""q"", b"\n2,"line1\nline2"\n3,  spaced  \n')
    _write(f"{scratch}/raw/x/y/b.csv", 'id,v\n4,\n5,""\n')
    rows = {r["id"]: r["v"] for r in readers.scan_csv(spark, f"{scratch}/raw").collect()}
    assert rows == {"007": 'a "q", b', "2": "line1\nline2", "3": "  spaced  ", "4": None, "5": None}


def test_reordered_headers_fail(spark, scratch):
    _write(f"{scratch}/raw/a.csv", "id,v\n1,a\n")
    _write(f"{scratch}/raw/b.csv", "v,id\nb,2\n")
    with pytest.raises(Exception):
        readers.scan_csv(spark, f"{scratch}/raw").collect()


def test_csv_sink_round_trip_keeps_null_and_empty(spark, scratch):
    # Made-up text values that exercise quoting.
    rows = [("1", 'a "q", b'), ("2", "x\ny"), ("3", "cr\rlf\r\n"), ("4", ""), ("5", None),
            ("6", "  pad  "), ("7", "\\N"), ("8", "tab\tü漢")]
    df = spark.createDataFrame(rows, "id string, v string")
    dest = sinks.sink_csv(df, f"{scratch}/out")
    back = sorted(tuple(r) for r in sinks.read_csv_exact(spark, dest).collect())
    assert back == sorted(rows)


@pytest.mark.parametrize("row", ["1,a,surplus", "1"])
def test_rows_that_do_not_match_the_header_fail_the_read(spark, scratch, row):
    _write(f"{scratch}/raw/a.csv", f"id,v\n0,b\n{row}\n")
    strict = readers.scan_csv(spark, f"{scratch}/raw")
    for read in (strict.collect, strict.select("id").collect, strict.count):
        with pytest.raises(Exception):
            read()
    assert readers.scan_csv(spark, f"{scratch}/raw", mode="PERMISSIVE").count() == 2


def test_one_column_csv_keeps_its_null_rows(spark, scratch):
    df = spark.createDataFrame([("a",), (None,), ("",), (None,)], "v string")
    back = sinks.read_csv_exact(spark, sinks.sink_csv(df, f"{scratch}/out"))
    assert sorted(str(r["v"]) for r in back.collect()) == ["", "None", "None", "a"]


def test_csv_refuses_nested_types(spark, scratch):
    df = spark.createDataFrame([(1, [1])], "id int, xs array<int>")
    with pytest.raises(TypeError):
        sinks.sink_csv(df, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_parquet_merge_schema_nested(spark, scratch):
    spark.createDataFrame([(1,)], "id int").write.parquet(f"{scratch}/t/a")
    spark.createDataFrame([(2, "x")], "id int, extra string").write.parquet(f"{scratch}/t/b/c")
    got = sorted(tuple(r) for r in readers.scan_parquet(spark, f"{scratch}/t").collect())
    assert got == [(1, None), (2, "x")]


def test_overwrite_replaces_and_overlap_is_refused(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([(1,), (2,)], "id int").write.parquet(src)
    dest = f"{scratch}/dest"
    sinks.sink_parquet(spark.createDataFrame([(9,)], "id int"), dest, sources=[src])
    sinks.sink_parquet(readers.scan_stage(spark, src), dest, sources=[src])
    assert sorted(r[0] for r in readers.scan_stage(spark, dest).collect()) == [1, 2]
    for bad in (src, scratch, f"{src}/inner"):
        with pytest.raises(PathOverlapError):
            sinks.sink_parquet(readers.scan_stage(spark, src), bad, sources=[src])
    assert sorted(r[0] for r in readers.scan_stage(spark, src).collect()) == [1, 2]


def test_unknown_format_fails_before_writing(spark, scratch):
    with pytest.raises(ValueError):
        sinks.write_by_format(spark.createDataFrame([(1,)], "id int"), "json", f"{scratch}/o")
    assert not os.path.exists(f"{scratch}/o")
    for name in ("CSV", "Parquet", "parquet"):
        assert readers.normalize_format(name) in ("csv", "parquet")
    with pytest.raises(ValueError):
        readers.normalize_format(" csv")


def test_snapshot_stamps(spark, scratch):
    df = spark.createDataFrame([(1,)], "id int")
    t = datetime(2025, 4, 30, 12, 0, 0)
    a = sinks.publish_snapshot(df, f"{scratch}/pub", t)
    b = sinks.publish_snapshot(df, f"{scratch}/pub", t + timedelta(seconds=1))
    sinks.publish_snapshot(df, f"{scratch}/pub", t)
    assert a.endswith("043025_120000") and b.endswith("043025_120001")
    assert readers.scan_stage(spark, a).count() == 1
    local = datetime(2025, 4, 30, 14, 0, 1, tzinfo=timezone(timedelta(hours=2)))
    assert sinks.run_stamp(local) == "043025_120001"


def test_stage_marker_only_after_full_write(spark, scratch):
    df = spark.createDataFrame([(1,)], "id int")
    sinks.sink_parquet(df, f"{scratch}/stage")
    assert not stage_complete(spark, f"{scratch}/stage")
    write_stage(df, f"{scratch}/stage")
    assert stage_complete(spark, f"{scratch}/stage")


def test_staged_runs_with_different_prefixes_are_independent(spark, scratch):
    _write(f"{scratch}/raw/a.csv", "ssn,acct_num,gender\ns1,1,F\ns1,1,F\n,2,M\n")
    t = datetime(2025, 4, 30, 12, 0, 1)
    r1 = pipelines.run_default(spark, f"{scratch}/raw", f"{scratch}/pub1",
                               stage_root=f"{scratch}/stages/u1", run_time=t)
    before = sorted(os.listdir(f"{scratch}/stages/u1/transformed"))
    r2 = pipelines.run_default(spark, f"{scratch}/raw", f"{scratch}/pub2",
                               stage_root=f"{scratch}/stages/u2", run_time=t)
    assert sorted(os.listdir(f"{scratch}/stages/u1/transformed")) == before
    assert r1.stamp == r2.stamp == "043025_120001"
    assert [tuple(r) for r in readers.scan_stage(spark, r1.published).collect()] == [("s1", "1", 1)]


def test_tenant_runs_touch_only_their_partitions(spark, scratch):
    rows = [("1", "2024-01-01", "s3a://raw-a/landing/txn/x.csv"),
            ("2", "bad", "s3a://raw-b/landing/txn/y.csv")]
    lines = spark.createDataFrame(rows, "trans_id string, trans_date string, src_file string") \
                 .withColumn("dob", F.lit(None).cast("string"))
    stages, pub = f"{scratch}/stages", f"{scratch}/pub"
    pipelines.run_tenants_staged(spark, lines, stages, pub)
    b_files = sorted(os.listdir(f"{pub}/tenant=b"))
    pipelines.run_tenants_staged(spark, lines, stages, pub, tenants=["a"])
    assert sorted(os.listdir(f"{pub}/tenant=b")) == b_files
    # A tenant without lines in a later run is not published again.
    pipelines.run_tenants_staged(spark, lines.where("trans_id = '1'"), stages, pub)
    assert sorted(os.listdir(f"{pub}/tenant=b")) == b_files
    got = {r["trans_id"]: (r["trans_date"], r["tenant"]) for r in readers.scan_stage(spark, pub).collect()}
    assert got == {"1": ("2024-01-01", "a"), "2": ("0000-00-00", "b")}


def test_split_blank_keys_partitions_lines(spark, scratch):
    rows = [("a", "1"), (None, "1"), ("a", " "), ("\t", "2")]
    df = spark.createDataFrame(rows, "ssn string, acct_num string")
    clean, quarantine = pipelines.split_blank_keys(df, f"{scratch}/clean", f"{scratch}/q")
    assert stage_complete(spark, clean) and stage_complete(spark, quarantine)
    assert sorted(tuple(r) for r in readers.scan_stage(spark, clean).collect()) == [("\t", "2"), ("a", "1")]
    assert {tuple(r) for r in readers.scan_stage(spark, quarantine).collect()} == {
        ("a", " ", "acct_num"), (None, "1", "ssn")}
