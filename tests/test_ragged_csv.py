"""CSV records that do not match their header: kept whole beside the landed ones."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans.pipelines import extract_step
from ledgerline.sources.ragged import land_csv_with_quarantine
from ledgerline.sources.readers import scan_stage

HEADER = "a,_record,c\n"


def _landing(scratch: str) -> str:
    os.makedirs(f"{scratch}/landing/x+y z%20")
    with open(f"{scratch}/landing/x+y z%20/1.csv", "w", encoding="utf-8", newline="") as f:
        f.write(HEADER + '1,2,3\n"a,b","line\nbreak","q""uote"\n1,2\n1,2,3,4\n1,2,3,4\n"x,\r\ny",é\n\n,,,\n""\n,,\n')
    with open(f"{scratch}/landing/2.csv", "w", encoding="utf-8") as f:
        f.write(HEADER + "7,8,9\n" + "7," + "long " * 40_000 + "\n")
    return f"{scratch}/landing"


def test_ragged_records_are_kept_whole(spark, scratch):
    landing = _landing(scratch)
    extract_step(spark, landing, f"{scratch}/stage", quarantine_path=f"{scratch}/quarantine")
    stage = scan_stage(spark, f"{scratch}/stage")
    assert stage.columns == ["a", "_record", "c"]
    assert sorted(map(str, map(tuple, stage.collect()))) == sorted(map(str, [
        ("1", "2", "3"), ("a,b", "line\nbreak", 'q"uote'), (None, None, None), ("7", "8", "9")]))
    found = scan_stage(spark, f"{scratch}/quarantine").collect()
    by_file = {"1.csv": [], "2.csv": []}
    for row in found:
        assert row["n_fields"] == len(row["fields"]) and os.path.exists(row["src_file"].removeprefix("file:"))
        by_file[os.path.basename(row["src_file"])].append(row["fields"])
    assert by_file["2.csv"] == [["7", "long " * 40_000]]
    assert sorted(map(str, by_file["1.csv"])) == sorted(map(str, [
        ["1", "2"], ["1", "2", "3", "4"], ["1", "2", "3", "4"], ["x,\r\ny", "é"], [None] * 4, [None]]))


def test_without_a_quarantine_the_step_fails(spark, scratch):
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        extract_step(spark, _landing(scratch), f"{scratch}/stage")


def test_outputs_must_not_overlap(spark, scratch):
    with pytest.raises(ValueError, match="overlaps"):
        land_csv_with_quarantine(spark, f"{scratch}/in", f"{scratch}/stage", f"{scratch}/stage/bad")
