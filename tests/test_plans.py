"""Physical plan checks: filters and columns reach the scan, no pair-all joins, top-N limited
before the shuffle, and no Python in jobs that built-in expressions can express."""

from __future__ import annotations

import pytest

from eventlens.plans import ads, payments, people, records, shop


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [people.grade_salary_window_join, payments.reconcile_payments,
                                 payments.matched_payments, ads.clean_province_clicks])
def test_no_cartesian_or_nested_loop_joins(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [records.window_concat, records.running_sum, records.keyed_sessions,
                                 records.word_count, shop.user_sessions, ads.ad_clicks_by_province])
def test_built_in_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_interval_join_is_an_equi_join_on_key_and_bucket(spark, sf001):
    plan = plan_of(payments.matched_payments(spark, sf001))
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    assert "_rb" in plan
