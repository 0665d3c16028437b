"""Resolve a step's declared ``returnType`` with Spark's own parser of SQL types.

Any type string that Spark accepts is valid, in any case, and is returned in Spark's canonical form
(``Int`` -> ``int``, ``long`` -> ``bigint``, ``decimal`` -> ``decimal(10,0)``).  Bare ``array``, ``map``
and ``struct`` name no element types, so Spark rejects them.  The one name that only specs have is
``null``, the type of a function that returns nothing.

A declared type is parsed as an array's element: unlike a column, that can hold nothing but a type.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

NULL_TYPE = "null"

_PARSER = ("org.apache.spark.sql.api.python.PythonSQLUtils", "ddlToJson")


def _schema_text(declared: str) -> str | None:
    """The type as a schema to parse; None for text with SQL comments, which could hide what follows."""
    if "--" in declared or "/*" in declared:
        return None
    return f"value array<{'void' if declared == NULL_TYPE else declared}>"


def _only_type(schema: StructType) -> DataType | None:
    """The one type in a parsed schema, or None if the text went on with more columns."""
    return schema.fields[0].dataType.elementType if len(schema.fields) == 1 else None


def resolve_return_type(declared: str | None) -> str | None:
    """Spark's type string for a declared ``returnType`` (None when absent), or None when it is invalid."""
    text = _schema_text(declared) if declared is not None else None
    if text is None:
        return None
    try:
        kind = _only_type(DataType.fromDDL(text))
    except PySparkException:
        return None
    return kind.simpleString() if kind else None


@F.pandas_udf(ArrayType(StringType()))
def _schema_texts(declared: pd.Series) -> pd.Series:
    return declared.map(lambda types: None if types is None else [None if t is None else _schema_text(t) for t in types])


@F.pandas_udf(ArrayType(StringType()))
def _type_strings(parsed: pd.Series) -> pd.Series:
    def type_string(schema: str | None) -> str | None:
        kind = _only_type(StructType.fromJson(json.loads(schema))) if schema else None
        return kind.simpleString() if kind else None
    return parsed.map(lambda schemas: None if schemas is None else [type_string(s) for s in schemas])


def resolved_return_types(declared: Column) -> Column:
    """:func:`resolve_return_type` for every element of an array column."""
    parse = lambda text: F.try_reflect(*[F.lit(x) for x in _PARSER], text)
    return _type_strings(F.transform(_schema_texts(declared), parse))
