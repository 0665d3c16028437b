"""Runs of tenants' own functions against a direct computation, row by row."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import types as T

from ledgerline import jobs
from ledgerline.plans import spec_runs
from ledgerline.plans.guarded import fits
from tests.support import data_dir
from tests.test_spec_jobs import _declared, _first_error, _load, _modules, _spark_ddl, _specs, _steps

TXN = ["trans_id", "ssn", "acct_num", "gender", "trans_date", "dob", "amt", "currency", "merchant", "category", "channel", "memo"]
DATE = re.compile(r"[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?")
KINDS = {"string": str, "double": float, "boolean": bool, "int": int, "bigint": int, "binary": bytes}


def _is_of(value, kind: str) -> bool:
    """Whether a result is of a declared type, for the types that the uploaded specs use."""
    if kind == "void":
        return False
    if kind == "array<string>":
        return isinstance(value, list) and all(v is None or type(v) is str for v in value)
    if kind == "date":
        return type(value) is dt.date
    if kind == "timestamp":
        return type(value) is dt.datetime
    if kind == "decimal(12,2)":
        return type(value) is Decimal and value.is_finite() and value == round(value, 2) and abs(value) < 10**10
    bits = {"int": 31, "bigint": 63}.get(kind)
    return type(value) is KINDS[kind] and (bits is None or -(2**bits) <= value < 2**bits)


def _resolve(step: dict) -> str:
    return _spark_ddl(_declared(step))


def _run(doc: dict, rows: list[dict], sources: dict[str, str]) -> tuple[int | None, str | None, int]:
    """Apply a spec's steps to ``rows`` in place: the first step with bad rows, its function and their number."""
    for number, step in enumerate(_steps(doc), 1):
        if step.get("udfFile"):
            module = {}
            exec(sources[f"{step['udfFile']}/{step['udfName']}.py"], module)
            function = module[step["udfName"]]
        else:
            function = lambda v: v if isinstance(v, str) and DATE.fullmatch(v) else "0000-00-00"
        bad, kind = set(), _resolve(step)
        for name in step.get("features") or []:
            for i, row in enumerate(rows):
                if name in row and name not in ("src_file", "landed_at") or name == "src_file" and "entry_id" in row:
                    try:
                        row[name] = function(row[name])
                        if row[name] is not None and not _is_of(row[name], kind):
                            bad.add(i)
                    except Exception:
                        bad.add(i)
        if bad:
            return number, step["udfName"], len(bad)
    return None, None, 0


def _feeds(spark, scale: str) -> dict[str, list[dict]]:
    """Both feeds' rows with the values that Spark hands to user functions."""
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").collect()]
    return {"csv": [{k: r[k] for k in [*TXN, "src_file"]} for r in read("txn_landing")], "parquet": read("card_txn")}


def _valid(scale: str) -> list[tuple]:
    modules = _modules(scale)
    docs = [(r, _load(r.yaml_text)) for r in _specs(scale).itertuples()]
    return [(r, doc) for r, doc in docs if _first_error(doc, modules) is None]


def _sources(scale: str) -> dict[str, str]:
    return pd.read_parquet(f"{data_dir(scale)}/udf_sources.parquet").set_index("file_path").source.to_dict()


def _rows_of(doc: dict, feeds: dict[str, list[dict]]) -> list[dict]:
    source = doc["dataSource"]
    return [dict(r) for r in feeds[source["sourceDataType"].lower()] if r["src_file"].startswith(source["sourceLocation"])]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_spec_run_errors(spark, scale):
    feeds, sources, expected = _feeds(spark, scale), _sources(scale), set()
    for r, doc in _valid(scale):
        rows = _rows_of(doc, feeds)
        expected.add((r.spec_id, len(rows), *_run(doc, rows, sources)))
    found = {tuple(r) for r in jobs.spec_run_errors(spark, data_dir(scale)).collect()}
    assert found == expected and any(r[2] for r in expected)


def _comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return tuple(map(_comparable, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tenant_spec_runs(spark, scale):
    feeds, sources, newest, expected = _feeds(spark, scale), _sources(scale), {}, set()
    for r, doc in _valid(scale):
        newest[r.tenant] = max(newest.get(r.tenant, (r, doc)), (r, doc), key=lambda x: x[0].version)
    for tenant, (r, doc) in newest.items():
        rows = _rows_of(doc, feeds)
        fmt = doc["dataSource"]["sourceDataType"].lower()
        columns = TXN if fmt == "csv" else list(feeds["parquet"][0])
        kinds = {"tags": "array<string>", "geo": "struct<>"} if fmt == "parquet" else {}
        kinds |= {f: _resolve(step) for step in _steps(doc) for f in step.get("features") or []}
        nested = any(kinds.get(c, "").startswith(("array", "struct", "binary", "void")) for c in columns)
        if _run(doc, rows, sources)[0] or (nested and doc["dataSource"]["targetDataType"].lower() == "csv"):
            continue
        for c in columns:
            values = [row[c] for row in rows if row[c] is not None]
            expected.add((tenant, r.spec_id, c, len(rows), len(rows) - len(values), len(set(map(_comparable, values)))))
    found = {tuple(r) for r in jobs.tenant_spec_runs(spark, data_dir(scale)).collect()}
    assert found == expected and expected


SPEC = """
dataSource: {{sourceLocation: "s3a://raw-{t}/landing/txn/", sourceDataType: csv,
              destinationLocation: "s3a://out-{out}/", targetDataType: {fmt}}}
transformSpecs:
  - {{udfName: f, udfFile: {t}_udf, returnType: "{returns}", features: [amt]}}
"""


def test_one_tenants_fault_stops_nobody_else(spark, scratch):
    """Made-up tenants: a good one, and others whose function, module, format or destination is at fault."""
    tenants = {"good": ("def f(v): return {'n': len(v)}", "map<string,int>", "parquet", "good"),
               "raises": ("def f(v): return 1 // 0", "int", "parquet", "raises"),
               "exits": ("import sys\nsys.exit()\ndef f(v): pass", "int", "parquet", "exits"),
               "nested": ("def f(v): return [v]", "array<string>", "csv", "nested"),
               "inside": ("def f(v): return v", "string", "csv", "inside"), "outside": ("def f(v): return v", "string", "csv", "inside/x"),
               "empty": ("def f(v): return v", "string", "CSV", "empty")}
    specs = spark.createDataFrame([(i, t, 1, dt.datetime(2024, 1, 1), SPEC.format(t=t, returns=r, fmt=fmt, out=out))
                                   for i, (t, (_, r, fmt, out)) in enumerate(tenants.items())],
                                  "spec_id long, tenant string, version int, uploaded_at timestamp_ntz, yaml_text string")
    modules = spark.createDataFrame([(f"{t}_udf", m, [m]) for t in tenants for m in ("__init__", "f")], "package string, module string, callables array<string>")
    sources = spark.createDataFrame([(f"{t}_udf/f.py", x[0]) for t, x in tenants.items()], "file_path string, source string")
    lines = spark.createDataFrame([(a, f"s3a://raw-{t}/landing/txn/a.csv") for t in tenants if t != "empty" for a in ("1", "22", "33")], "amt string, src_file string")
    feeds = {"csv": (lines, ("amt",)), "parquet": (lines, ("amt", "src_file"))}
    profile = spec_runs.run_tenant_specs(specs, modules, sources, feeds, f"{scratch}/stages", lambda uri: f"{scratch}/{uri[6:]}")
    assert {tuple(r) for r in profile.collect()} == {("good", 0, "amt", 3, 0, 2), ("empty", 6, "amt", 0, 0, 0)}
    statuses = {r["tenant"]: r["status"] for r in spark.read.parquet(f"{scratch}/stages/statuses").collect()}
    assert statuses == {"good": "published", "raises": "bad_rows", "exits": "bad_rows", "nested": "unwritable",
                        "inside": "overlap", "outside": "overlap", "empty": "published"}
    assert sorted(r["amt"]["n"] for r in spark.read.parquet(f"{scratch}/out-good").collect()) == [1, 2, 2]


@pytest.mark.parametrize("value,kind,ok", [
    (True, T.IntegerType(), False), (2**31, T.IntegerType(), False), (-(2**31), T.IntegerType(), True), (1, T.DoubleType(), False),
    (dt.datetime(2024, 1, 1), T.DateType(), False), (dt.date(2024, 1, 1), T.TimestampType(), False),
    (Decimal("NaN"), T.DecimalType(5, 2), False), (Decimal("999.99"), T.DecimalType(5, 2), True), (Decimal("1000"), T.DecimalType(5, 2), False),
    (Decimal("0.001"), T.DecimalType(5, 2), False), (Decimal("0E+9"), T.DecimalType(5, 2), True), (1e39, T.FloatType(), False),
    ("\ud800", T.StringType(), False), ("abcd", T.VarcharType(3), False), (b"x", T.BinaryType(), True), ("x", T.NullType(), False),
    ([1, None], T.ArrayType(T.LongType()), True), (["1"], T.ArrayType(T.LongType()), False), ({None: 1}, T.MapType(T.StringType(), T.LongType()), False),
    ((1, "a"), T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]), True),
    ({"a": 1, "b": 2}, T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]), False)])
def test_values_fit_their_declared_type(value, kind, ok):
    assert fits(value, kind) is ok
