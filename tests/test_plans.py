"""Physical plans keep their intended shape: one shuffle for bronze, no Python in silver."""

from __future__ import annotations

from skilltide import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.bronze_of(spark, sf001))
    assert "Partial" in plan and "WindowGroupLimit" in plan
    assert plan.count("Exchange") == 1


def test_silver_stays_in_the_jvm_and_lowers_once(spark, sf001):
    plan = _plan(jobs.silver_of(spark, sf001))
    assert "EvalPython" not in plan
    assert plan.count("lower(") == 1


def test_weekly_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.counts_of(spark, sf001))
    assert "partial_count" in plan
    assert "EvalPython" not in plan


def test_gold_scan_pushes_the_null_id_filter(spark, sf001):
    plan = _plan(jobs.gold_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(id)]" in plan
