"""Physical-plan properties: no Python evaluation, no self-join or window where one pass suffices,
and the high-water filter pushed into the Parquet scan."""

import pytest

from edumart.operators import funnel, incremental, staging
from edumart.plans import gold
from edumart.sources.bronze import Bronze

PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def bronze(spark, small):
    return Bronze(spark, small)


def test_ordered_funnel_is_one_hash_aggregation(bronze):
    plan = plan_of(gold.ordered_funnel(bronze.spark, bronze.folder))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan and "Window" not in plan and "Join" not in plan
    assert not any(p in plan for p in PYTHON)


def test_user_course_funnel_has_no_self_join(bronze):
    plan = plan_of(funnel.user_course_funnel(gold.funnel_events(bronze)))
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_mart_plan_stays_in_the_jvm(bronze):
    plan = plan_of(funnel.funnel_mart(gold.enriched_funnel(bronze)))
    assert not any(p in plan for p in PYTHON)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_high_water_mark_reaches_the_scan(bronze):
    views = staging.base_views(bronze.course_views)
    target = views.limit(10)
    kept = incremental.newer_than(views, target, "event_timestamp")
    pushed = [line for line in plan_of(kept).split("\n") if "PushedFilters" in line]
    assert any("GreaterThan(view_date" in line for line in pushed), pushed
