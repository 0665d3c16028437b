"""Running specs: validation errors, binding and return types, batch runs."""

import os
import uuid
from decimal import Decimal

import pytest

from ledgerline.plans import pipelines
from ledgerline.plans.spec import JobSpec, SpecError
from ledgerline.plans.transform import transform_by_spec
from ledgerline.plans.udfs import ship_package
from ledgerline.sources import readers


def _package(root, body_by_module):
    """Write a made-up user package with a unique name and ship it."""
    name = f"pkg_{uuid.uuid4().hex[:10]}"
    folder = os.path.join(root, name)
    os.makedirs(folder)
    open(os.path.join(folder, "__init__.py"), "w").close()
    for module, body in body_by_module.items():
        with open(os.path.join(folder, f"{module}.py"), "w") as fh:
            fh.write(body)
    return name, folder


def _spec(steps, src="s3a://raw-t/landing/txn/", dst="s3a://out-t/published/txn/",
          source_type="csv", target_type="parquet"):
    return JobSpec.from_text(f"""
dataSource:
  sourceLocation: "{src}"
  sourceDataType: {source_type}
  destinationLocation: "{dst}"
  targetDataType: {target_type}
  owner: [owner@example.com]
transformSpecs:
{steps}
""")


def test_spec_run_end_to_end(spark, scratch):
    name, folder = _package(scratch, {"year_of": "def year_of(v):\n    return int(v[:4])\n"})
    ship_package(spark, folder)
    os.makedirs(f"{scratch}/raw-t/landing/txn/2024")
    with open(f"{scratch}/raw-t/landing/txn/2024/a.csv", "w") as fh:
        fh.write("trans_date,dob,a.b\n2024-01-05,1980-1-5,x\n2024-13-01,1990-06-15,y\n")
    spec = _spec(f"""
  - udfName: sanitize_date
    returnType: string
    features: [trans_date, dob, no_such_column, DOB]
  - udfName: year_of
    udfFile: {name}
    returnType: int
    features: [dob]
""")
    from ledgerline.sources.fs import rebase_uri
    dest = pipelines.run_spec(spark, spec, path_map=rebase_uri(scratch))
    out = readers.scan_stage(spark, dest)
    assert out.columns == ["trans_date", "dob", "a.b"]
    assert dict(out.dtypes)["dob"] == "int"
    assert sorted(tuple(r) for r in out.collect()) == [("0000-00-00", 1990, "y"), ("2024-01-05", 0, "x")]


def test_formats_and_paths_are_checked_first(spark, scratch):
    for kwargs, code in [({"source_type": "json"}, "source_format"),
                         ({"target_type": "json"}, "target_format"),
                         ({"dst": "s3a://raw-t/landing/txn/out/"}, "path_overlap")]:
        with pytest.raises(SpecError) as err:
            pipelines.run_spec(spark, _spec("  []", **kwargs))
        assert err.value.code == code


def test_binding_errors(spark, scratch):
    name, folder = _package(scratch, {"notfn": "notfn = 3\n", "other": "def x(v):\n    return v\n"})
    ship_package(spark, folder)
    df = spark.createDataFrame([("a",)], "v string")
    cases = [(f"  - udfName: nope\n    udfFile: missing_{uuid.uuid4().hex[:6]}\n    returnType: string\n    features: [v]",
              "package_missing"),
             (f"  - udfName: nope\n    udfFile: {name}\n    returnType: string\n    features: [v]", "module_missing"),
             (f"  - udfName: notfn\n    udfFile: {name}\n    returnType: string\n    features: [v]", "not_callable"),
             (f"  - udfName: other\n    udfFile: {name}\n    returnType: string\n    features: [v]", "not_callable"),
             (f"  - udfName: other\n    udfFile: {name}\n    returnType: array\n    features: [v]", "return_type"),
             (f"  - udfName: other\n    udfFile: {name}\n    returnType: Strung\n    features: [v]", "return_type"),
             ("  - udfName: unknown_builtin\n    returnType: string\n    features: [v]", "no_package")]
    for steps, reason in cases:
        with pytest.raises(SpecError, match=reason):
            transform_by_spec(spark, df, _spec(steps))


def test_builtin_steps_have_their_declared_type(spark):
    df = spark.createDataFrame([("2024-02-29", "2024-02-30")], "p string, q string")
    spec = _spec("  - {udfName: sanitize_date, returnType: date, features: [p, q]}\n")
    out = transform_by_spec(spark, df, spec).frame
    assert dict(out.dtypes) == {"p": "date", "q": "date"}
    assert [str(v) for v in out.first()] == ["2024-02-29", "None"]


def test_steps_sharing_a_name_keep_their_own_types(spark, scratch):
    a, fa = _package(scratch, {"f": "def f(v):\n    return 7\n"})
    b, fb = _package(scratch, {"f": "def f(v):\n    return '7'\n"})
    ship_package(spark, fa)
    ship_package(spark, fb)
    df = spark.createDataFrame([("x", "y")], "p string, q string")
    spec = _spec(f"""
  - udfName: f
    udfFile: {a}
    returnType: int
    features: [p]
  - udfName: f
    udfFile: {b}
    returnType: string
    features: [q, q]
""")
    out = transform_by_spec(spark, df, spec).frame
    assert dict(out.dtypes) == {"p": "int", "q": "string"}
    assert tuple(out.collect()[0]) == (7, "7")


def test_declared_types_follow_plain_udf_conversions(spark, scratch):
    name, folder = _package(scratch, {
        "as_str": "def as_str(v):\n    return '7'\n",
        "as_int": "def as_int(v):\n    return 7\n",
        "as_float": "def as_float(v):\n    return 7.9\n",
        "as_dec": "import decimal\ndef as_dec(v):\n    return decimal.Decimal('2.5')\n",
        "as_one": "def as_one(v):\n    return 1\n",
        "as_list": "def as_list(v):\n    return [v, v]\n",
    })
    ship_package(spark, folder)
    df = spark.createDataFrame([("x", "x", "x", "x", "x", "x", "x")], "a string, b string, c string, d string, e string, f string, g string")
    spec = _spec(f"""
  - {{udfName: as_str, udfFile: {name}, returnType: int, features: [a]}}
  - {{udfName: as_int, udfFile: {name}, returnType: double, features: [b]}}
  - {{udfName: as_float, udfFile: {name}, returnType: int, features: [c]}}
  - {{udfName: as_int, udfFile: {name}, returnType: string, features: [d]}}
  - {{udfName: as_dec, udfFile: {name}, returnType: decimal, features: [e]}}
  - {{udfName: as_one, udfFile: {name}, returnType: null, features: [f]}}
  - {{udfName: as_list, udfFile: {name}, returnType: array<string>, features: [g]}}
""")
    out = transform_by_spec(spark, df, spec).frame
    assert dict(out.dtypes) == {"a": "int", "b": "double", "c": "int", "d": "string",
                                "e": "decimal(10,0)", "f": "void", "g": "array<string>"}
    row = out.collect()[0]
    assert (row.a, row.b, row.c, row.d, row.f, row.g) == (None, None, None, "7", None, ["x", "x"])
    assert row.e == Decimal("3")


def test_empty_steps_is_plain_conversion(spark, scratch):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    spec = _spec("  []", target_type="CSV")
    assert transform_by_spec(spark, df, spec).frame.collect() == df.collect()


def test_shipping_a_package_twice_reuses_the_first(spark, scratch):
    name, folder = _package(scratch, {"f": "def f(v):\n    return 1\n"})
    first = ship_package(spark, folder)
    copy = os.path.join(scratch, "again", name)
    os.makedirs(copy)
    for f in os.listdir(folder):
        with open(os.path.join(folder, f)) as src, open(os.path.join(copy, f), "w") as dst:
            dst.write(src.read() + "\n# copied\n")
    assert ship_package(spark, copy) == first
