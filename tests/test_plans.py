"""Shapes of physical plans: pruned scans, broadcast joins, top-k, no Python in the hot path."""

from __future__ import annotations

from tokenscope.jobs import inputs
from tokenscope.plans import activity, topk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_counts_read_only_the_time_columns(spark, sf0001):
    plan = _plan(activity.events_per_day(inputs.events(spark, sf0001)))
    assert "ReadSchema: struct<ts:timestamp_ntz>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recent_events_is_a_top_k(spark, sf0001):
    plan = _plan(topk.recent_events(inputs.events(spark, sf0001)))
    assert "TakeOrderedAndProject" in plan


def test_limits_are_checked(spark, sf0001):
    import pytest

    events = inputs.events(spark, sf0001)
    for bad in (0, 5001):
        with pytest.raises(ValueError):
            topk.recent_events(events, bad)
    with pytest.raises(ValueError):
        topk.top_users_by_tokens(events, 1001)


def test_no_python_evaluation_in_any_analytical_plan(spark, sf0001):
    from tokenscope.jobs import analytics

    names = [n for n in dir(analytics) if not n.startswith("_") and callable(getattr(analytics, n))]
    checked = 0
    for name in names:
        job = getattr(analytics, name)
        if getattr(job, "__module__", "") != analytics.__name__:
            continue
        plan = _plan(job(spark, sf0001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)
        checked += 1
    assert checked >= 40
