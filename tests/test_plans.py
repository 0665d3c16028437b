"""Physical plans of the table jobs: pruned scans, pushed filters and shuffle counts."""

import re

from ledgerline import jobs
from tests.support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning|Exchange SinglePartition|Exchange rangepartitioning", plan))


def test_narrow_jobs_do_not_shuffle(spark):
    for name in ("sanitize_dates", "encode_gender_flag", "late_lines", "amount_normalize",
                 "map_present_columns", "filter_required_keys"):
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert _exchanges(plan) == 0, (name, plan)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_reports_read_only_their_columns(spark):
    plan = _plan(jobs.hot_account_report(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<acct_num:string>" in plan
    plan = _plan(jobs.late_lines(spark, data_dir("sf0.01")))
    assert re.search(r"ReadSchema: struct<trans_id:string,trans_date:string,src_file:string,"
                     r"landed_at:timestamp_ntz>", plan), plan
    plan = _plan(jobs.approx_amount_quantiles(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<amt:string,category:string>" in plan


def test_two_level_reports_shuffle_twice_and_combine_first(spark):
    for name in ("reject_counts_per_file", "column_null_profile"):
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert _exchanges(plan) == 2, (name, plan)
        assert plan.count("HashAggregate") == 4, (name, plan)


def test_snapshot_latest_is_one_aggregate(spark):
    plan = _plan(jobs.latest_snapshot_per_root(spark, data_dir("sf0.01")))
    assert "Window" not in plan
