"""Physical plans stay on the JVM and avoid row explosions."""

from __future__ import annotations

import re

import pytest

from patronflow import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_performance_table_plan(spark, small):
    plan = plan_of(jobs.creator_monthly_performance(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Expand" not in plan


def test_scans_prune_columns(spark, small):
    plan = plan_of(jobs.monthly_revenue_metrics(spark, small))
    assert "ReadSchema: struct<creator_id:string,transaction_type:string" in plan
    assert "failure_reason" not in plan
    assert "PushedFilters: [IsNotNull(transaction_type), EqualTo(transaction_type,pledge_payment)]" in plan


# Jobs whose work is writing or streaming; their plans are checked through their parts.
WRITING = {
    "creator_monthly_performance",
    "current_pledges",
    "pledge_status_history",
    "store_failures",
    "daily_build",
    "load_raw_tables",
    "write_month_partitioned",
    "write_zordered",
    "publish_views",
    "performance_table",
    "stored_performance_table",
    "revenue_concentration",
}


def _batch_jobs():
    import inspect

    return [
        (name, fn)
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and name not in WRITING
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    ]


@pytest.mark.parametrize("name,fn", _batch_jobs(), ids=[n for n, _ in _batch_jobs()])
def test_no_cartesian_nested_loop_or_python(spark, small, name, fn):
    plan = plan_of(fn(spark, small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node
