"""Helpers shared by the tests: expected-SQL loading and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

LIBRARY = Path(__file__).resolve().parent.parent / "ledgerline"

TABLES = ("txn_landing", "card_txn", "job_specs", "udf_modules", "snapshot_dirs", "orders",
          "documents")


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def expected_sql(name: str) -> str:
    """The expected-result SQL stored beside the code of query ``name``."""
    matches = list(LIBRARY.rglob(f"{name}.sql"))
    assert len(matches) == 1, f"expected one {name}.sql, found {matches}"
    return matches[0].read_text()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
