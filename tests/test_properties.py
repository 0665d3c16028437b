"""Properties: the native date rule against a direct Python reading of it, idempotence,
and staged runs equal to one-plan runs."""

import os
import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.columns import DATE_SENTINEL, sanitize_date
from ledgerline.operators import cleaning
from ledgerline.plans import pipelines
from ledgerline.plans.udfs import BUILTIN_FUNCTIONS, register_builtin
from ledgerline.sources import readers

ASCII_DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})\n?")


def python_rule(value):
    """The date rule read directly: ASCII digits, ranges only, one optional trailing newline."""
    if value is None:
        return DATE_SENTINEL
    m = ASCII_DATE.fullmatch(value)
    if not m:
        return DATE_SENTINEL
    month, day = int(m.group(2)), int(m.group(3))
    return value if month <= 12 and 1 <= day <= 31 else DATE_SENTINEL


pieces = st.sampled_from(["2024", "0000", "1999", "-", "01", "12", "13", "00", "31", "32", "29",
                          "\n", "\r", " ", "０", "1", "a", "/"])
values = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


@settings(max_examples=40, deadline=None)
@given(st.lists(values, min_size=1, max_size=30))
def test_sanitize_date_matches_python_rule(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "i int, v string")
    got = {r["i"]: r["d"] for r in df.select("i", sanitize_date("v").alias("d")).collect()}
    assert [got[i] for i in range(len(batch))] == [python_rule(v) for v in batch]
    again = df.select("i", sanitize_date(sanitize_date("v")).alias("d")).collect()
    assert {r["i"]: r["d"] for r in again} == got


def test_staged_equals_one_plan(spark, scratch):
    os.makedirs(f"{scratch}/raw/a")
    with open(f"{scratch}/raw/a/x.csv", "w") as fh:
        fh.write("trans_id,ssn,acct_num,gender\n1,s,1,F\n1,s,1,F\n2,,1,M\n3,s,2,X\n3,s,2,M\n")
    t = datetime(2025, 4, 30, 12, 0, 1)
    one = pipelines.clean_and_publish(spark, f"{scratch}/raw", f"{scratch}/p1", t)
    staged = pipelines.run_default(spark, f"{scratch}/raw", f"{scratch}/p2",
                                   stage_root=f"{scratch}/st", run_time=t)
    rows = lambda p: sorted(tuple(r) for r in readers.scan_stage(spark, p).collect())
    assert rows(one) == rows(staged.published)
    assert len(rows(one)) == 3


def test_filter_and_dedup_are_idempotent(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), (" ", "2")], "ssn string, acct_num string")
    once = cleaning.dedup_rows(cleaning.filter_required(df))
    twice = cleaning.dedup_rows(cleaning.filter_required(once))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_registered_builtin_is_usable(spark):
    register_builtin("upper_text", F.upper)
    try:
        from ledgerline.plans.spec import JobSpec
        from ledgerline.plans.transform import transform_by_spec
        spec = JobSpec.from_text("transformSpecs:\n  - {udfName: upper_text, returnType: string, features: [v]}\n")
        df = spark.createDataFrame([("ab",)], "v string")
        assert transform_by_spec(spark, df, spec).frame.first()[0] == "AB"
    finally:
        BUILTIN_FUNCTIONS.pop("upper_text")


cells = st.sampled_from([None, "", " ", "a", "a ", "A", "\t", "F"])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cells, cells, cells), max_size=25))
def test_dedup_and_filter_match_python(spark, rows):
    df = spark.createDataFrame(rows, "ssn string, acct_num string, gender string")
    got = sorted(cleaning.dedup_rows(df).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted(set(rows), key=repr)

    def blank(v):
        return v is None or v.strip(" ") == ""

    kept = [r for r in rows if not blank(r[0]) and not blank(r[1])]
    got = sorted((tuple(r) for r in cleaning.filter_required(df).collect()), key=repr)
    assert got == sorted(kept, key=repr)
