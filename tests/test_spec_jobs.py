"""Spec jobs against a direct Python reading of the uploaded specs."""

from collections import Counter

import pandas as pd
import pytest
import yaml

from ledgerline import jobs
from ledgerline.plans.types import resolve_return_type, resolved_return_types
from tests.support import data_dir, norm, rows_of_spark

SCALES = ["sf0.01", "odd"]


def _specs(scale):
    return pd.read_parquet(f"{data_dir(scale)}/job_specs.parquet")


def _modules(scale):
    return pd.read_parquet(f"{data_dir(scale)}/udf_modules.parquet")


def _load(text):
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError:
        return None
    return doc if isinstance(doc, dict) else None


def _steps(doc):
    steps = doc.get("transformSpecs") or []
    return [s if isinstance(s, dict) else {} for s in steps]


def _declared(step):
    if "returnType" not in step:
        return None
    return "null" if step["returnType"] is None else str(step["returnType"])


def _spark_ddl(text):
    """Spark's own reading of a type string, the oracle for the resolver."""
    if text is None:
        return None
    fixed = {"string": "string", "int": "int", "boolean": "boolean", "float": "float",
             "double": "double", "date": "date", "timestamp": "timestamp", "binary": "binary",
             "decimal": "decimal(10,0)", "null": "void"}
    if text in fixed:
        return fixed[text]
    if text.strip().lower() in ("array", "map", "struct"):
        return None
    return _cast_type(text)


def _cast_type(text):
    """Spark SQL's reading of a type string: the type of CAST(NULL AS <text>)."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    if "`" in text or ";" in text or "--" in text:
        return None
    try:
        return spark.sql(f"SELECT CAST(NULL AS {text}) AS v").schema[0].dataType.simpleString()
    except Exception:
        return None


def _status(step, modules):
    name, pkg = step.get("udfName"), step.get("udfFile")
    if pkg is None:
        return "builtin" if name == "sanitize_date" else "no_package"
    rows = modules[modules.package == pkg]
    if not (rows.module == "__init__").any():
        return "package_missing"
    mod = rows[rows.module == name]
    if mod.empty:
        return "module_missing"
    return "ok" if name in list(mod.iloc[0].callables) else "not_callable"


def _first_error(doc, modules):
    if doc is None:
        return "invalid_yaml"
    ds = doc.get("dataSource") or {}
    for key, code in (("sourceDataType", "source_format"), ("targetDataType", "target_format")):
        v = ds.get(key)
        if not isinstance(v, str) or v.lower() not in ("csv", "parquet"):
            return code
    s, d = ds.get("sourceLocation"), ds.get("destinationLocation")
    if isinstance(s, str) and isinstance(d, str) and s and d:
        s = s if s.endswith("/") else s + "/"
        d = d if d.endswith("/") else d + "/"
        if s.startswith(d) or d.startswith(s):
            return "path_overlap"
    steps = _steps(doc)
    if any(_status(st, modules) not in ("ok", "builtin") for st in steps):
        return "step_binding"
    if any(_spark_ddl(_declared(st)) is None for st in steps):
        return "return_type"
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_validate_specs(spark, scale):
    specs, modules = _specs(scale), _modules(scale)
    want = Counter()
    for r in specs.itertuples():
        err = _first_error(_load(r.yaml_text), modules)
        want[(r.spec_id, r.tenant, err is None, err)] += 1
    assert rows_of_spark(jobs.validate_specs(spark, data_dir(scale))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_latest_valid_spec_per_tenant(spark, scale):
    specs, modules = _specs(scale), _modules(scale)
    best = {}
    for r in specs.itertuples():
        if _first_error(_load(r.yaml_text), modules) is None:
            if r.tenant not in best or r.version > best[r.tenant][1]:
                best[r.tenant] = (r.spec_id, r.version, r.uploaded_at.to_pydatetime())
    want = Counter(norm((t, *v)) for t, v in best.items())
    assert rows_of_spark(jobs.latest_valid_spec_per_tenant(spark, data_dir(scale))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_bindings_and_return_types(spark, scale):
    specs, modules = _specs(scale), _modules(scale)
    bindings, types = Counter(), Counter()
    for r in specs.itertuples():
        doc = _load(r.yaml_text)
        if doc is None:
            continue
        for i, st in enumerate(_steps(doc), start=1):
            bindings[(r.spec_id, i, st.get("udfName"), st.get("udfFile"), _status(st, modules))] += 1
            declared = _declared(st)
            spark_type = _spark_ddl(declared)
            types[(r.spec_id, i, declared, spark_type, spark_type is not None)] += 1
    assert rows_of_spark(jobs.resolve_udf_bindings(spark, data_dir(scale))) == bindings
    assert rows_of_spark(jobs.return_type_resolution(spark, data_dir(scale))) == types


@pytest.mark.parametrize("scale", SCALES)
def test_parse_specs_and_features(spark, scale):
    specs = _specs(scale)
    parsed, feats = Counter(), Counter()
    csv_cols = ["trans_id", "ssn", "acct_num", "gender", "trans_date", "dob", "amt", "currency",
                "merchant", "category", "channel", "memo"]
    card_cols = list(pd.read_parquet(f"{data_dir(scale)}/card_txn.parquet").columns)
    for r in specs.itertuples():
        doc = _load(r.yaml_text)
        if doc is None:
            parsed[(r.spec_id, r.tenant, r.version, False, None, None, None, None, None, None)] += 1
            continue
        ds = doc.get("dataSource") or {}
        val = [ds.get(k) or None for k in ("sourceLocation", "sourceDataType",
                                            "destinationLocation", "targetDataType")]
        owners = tuple(ds.get("owner") or [])
        steps = _steps(doc)
        parsed[(r.spec_id, r.tenant, r.version, True, *val, owners, len(steps))] += 1
        fmt = (ds.get("sourceDataType") or "").lower() if isinstance(ds.get("sourceDataType"), str) else ""
        if fmt in ("csv", "parquet"):
            cols = csv_cols if fmt == "csv" else card_cols
            table = "txn_landing" if fmt == "csv" else "card_txn"
            for i, st in enumerate(steps, start=1):
                for p, f in enumerate(st.get("features") or [], start=1):
                    feats[(r.spec_id, i, p, f, table, f in cols)] += 1
    assert rows_of_spark(jobs.parse_specs(spark, data_dir(scale))) == parsed
    assert rows_of_spark(jobs.spec_feature_resolution(spark, data_dir(scale))) == feats


# Declared types and what Spark calls them; None where it knows no such type.
TYPE_STRINGS = {
    "Int": "int", "long": "bigint", "decimal": "decimal(10,0)", "array<string>": "array<string>",
    "decimal(12,2)": "decimal(12,2)", "struct<a:int, B:string>": "struct<a:int,B:string>", "dec(5)": "decimal(5,0)",
    "timestamp_ntz": "timestamp_ntz", "void": "void", "null": "void", "varchar(10)": "varchar(10)", "interval": "interval",
    "string collate UTF8_LCASE": "string collate UTF8_LCASE", "interval day to second": "interval day to second",
    "struct<`a b`:int>": "struct<a b:int>", "array<map<string,array<decimal(5,2)>>>": "array<map<string,array<decimal(5,2)>>>",
    "array": None, "Map": None, "struct": None, "foo": None, "": None, "int not null": None, "int comment 'x'": None,
    "int, b int": None, "int>, b array<int": None, "int> --": None, "int /* x */": None, "decimal(40,2)": None,
    "array<>": None, "map<int>": None, "interval month to year": None}


def test_declared_types_resolve_as_in_spark(spark):
    """The same on the driver and in a table of declared types."""
    assert {t: resolve_return_type(t) for t in TYPE_STRINGS} == TYPE_STRINGS
    df = spark.createDataFrame([([*TYPE_STRINGS, None],), ([],), (None,)], "types array<string>")
    rows = [r[0] for r in df.select(resolved_return_types(df["types"])).collect()]
    assert rows == [[*TYPE_STRINGS.values(), None], [], None]
    assert resolve_return_type(None) is None
