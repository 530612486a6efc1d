"""Plan shapes that matter at scale: scans, windows, partial aggregation, no Python."""

from __future__ import annotations

import re

from tixlake.plans import quality, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sales_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet [^\n]*ticket_sales\.parquet", plan))


def test_orphan_report_scans_the_sales_once(spark, sf0001):
    assert _sales_scans(_plan(quality.orphan_key_report_at(spark, sf0001))) == 1


def test_first_purchase_is_an_aggregate_not_a_window(spark, sf0001):
    plan = _plan(reports.first_purchase_per_buyer_at(spark, sf0001))
    assert "Window" not in plan and "partial_min" in plan


def test_moving_average_uses_no_global_window(spark, sf0001):
    assert "Window" not in _plan(reports.moving_avg_daily_revenue_at(spark, sf0001))


def test_reports_pre_aggregate_sales_before_joining(spark, sf0001):
    for df in (reports.weekday_sales_profile_at(spark, sf0001),
               reports.sales_by_buyer_state_at(spark, sf0001),
               reports.holiday_sales_lift_at(spark, sf0001)):
        plan = _plan(df)
        assert "partial_count" in plan and _sales_scans(plan) == 1


def test_no_python_in_sql_expressible_jobs(spark, sf0001):
    for fn in (reports.buyer_lifetime_value_at, reports.cohort_retention_by_month_at,
               quality.clean_user_dimension_at, quality.duplicate_key_report_at):
        plan = _plan(fn(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan
