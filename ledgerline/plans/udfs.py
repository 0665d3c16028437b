"""Bind spec steps to column functions: built-ins or functions from shipped packages.

A step names a function (``udfName``) and optionally a package (``udfFile``).
With a package, the function is ``<package>.<udfName>.<udfName>`` and runs as a
Python UDF with the declared return type.  Without one, the name is looked up
among the built-in functions, which are native column expressions (no Python
in the plan).  Every step is bound on its own, so two steps sharing a name may
use different packages and types.
"""

from __future__ import annotations

import importlib
import os
import re
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerline.functions.columns import sanitize_date
from ledgerline.plans.guarded import date_rule
from ledgerline.plans.spec import SpecError, Step
from ledgerline.sources.fs import qualify

ColumnFn = Callable[[Column], Column]

# Built-in functions a step may name without a package; all are native Column
# functions and keep their own result type.
BUILTIN_FUNCTIONS: dict[str, ColumnFn] = {
    "sanitize_date": sanitize_date,
}

# The same functions as calls on single values, for runs that guard every call.
BUILTIN_CALLS: dict[str, Callable] = {"sanitize_date": date_rule}


def register_builtin(name: str, fn: ColumnFn, call: Callable | None = None) -> None:
    """Make a native ``Column -> Column`` function available to specs by name,
    without a package.  Checks over the upload table see the same names.
    ``call`` does the same to one value; guarded runs need it."""
    if not callable(fn):
        raise TypeError(f"{name} is not callable")
    BUILTIN_FUNCTIONS[name] = fn
    BUILTIN_CALLS.pop(name, None)
    if call is not None:
        BUILTIN_CALLS[name] = call


# Binding outcomes; only the first two can run.
RUNNABLE_STATUSES = ("ok", "builtin")


# Packages shipped per application: (application id, package name) -> archive.
_SHIPPED: dict[tuple[str, str], str] = {}


def ship_package(spark: SparkSession, package: str) -> str:
    """Make a package importable on the driver and on every executor.

    ``package`` is a ``.zip`` holding the package folder (any filesystem Spark
    can read), or a local package folder (a path or ``file:`` URI), which is
    zipped with its folder name before it is shipped.
    Python caches modules by name, so a package name is shipped once per
    application; shipping the same name again returns the first archive.
    """
    name = os.path.basename(package.rstrip("/"))
    name = name[:-4] if name.endswith(".zip") else name
    shipped_key = (spark.sparkContext.applicationId, name)
    if shipped_key in _SHIPPED:
        return _SHIPPED[shipped_key]
    if package.endswith(".zip"):
        spark.sparkContext.addPyFile(package)
        _SHIPPED[shipped_key] = package
        return package
    folder = qualify(package.rstrip("/"))
    out_dir = tempfile.mkdtemp(prefix="ledgerline-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, os.path.basename(folder)), "zip",
                                  root_dir=os.path.dirname(folder),
                                  base_dir=os.path.basename(folder))
    spark.sparkContext.addPyFile(archive)
    importlib.invalidate_caches()
    _SHIPPED[shipped_key] = archive
    return archive


def local_binding_status(step: Step) -> str:
    """How a step binds in this process: ok, builtin, no_package, package_missing,
    module_missing or not_callable."""
    if step.udf_file is None:
        return "builtin" if step.udf_name in BUILTIN_FUNCTIONS else "no_package"
    try:
        importlib.import_module(step.udf_file)
    except ModuleNotFoundError:
        return "package_missing"
    try:
        module = importlib.import_module(f"{step.udf_file}.{step.udf_name}")
    except ModuleNotFoundError:
        return "module_missing"
    return "ok" if callable(getattr(module, str(step.udf_name), None)) else "not_callable"


def _result_type(type_string: str) -> DataType:
    """The type of a function's results: text of limited length is held as plain text."""
    return DataType.fromDDL(re.sub(r"\b(var)?char\(\d+\)", "string", type_string))


def bind_step(spark: SparkSession, step: Step, *, use_arrow: bool = False) -> ColumnFn:
    """The column function a step applies, with results of its declared type.

    A built-in function's result that cannot be cast to the declared type is null.  Raises
    ``SpecError`` when the function cannot be bound or its return type is invalid.  ``use_arrow`` opts a
    step into Arrow-batched evaluation; the default keeps plain Python UDF conversions.
    """
    if step.spark_type is None:
        raise SpecError("return_type", f"invalid returnType {step.declared!r} for {step.udf_name}")
    status = local_binding_status(step)
    if status not in RUNNABLE_STATUSES:
        raise SpecError("step_binding", f"cannot bind {step.udf_name!r} of package {step.udf_file!r}: {status}")
    kind = _result_type(step.spark_type)
    if status == "builtin":
        fn = BUILTIN_FUNCTIONS[step.udf_name]
        return lambda column: fn(column).try_cast(kind)
    module = importlib.import_module(f"{step.udf_file}.{step.udf_name}")
    return F.udf(getattr(module, step.udf_name), kind, useArrow=use_arrow)
