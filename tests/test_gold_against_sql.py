"""Gold jobs against independent DuckDB formulations, on clean and on dirty tables."""

import pytest

from edumart.plans import gold
from tests.compare import check_against_sql

CASES = [
    ("fct_user_course_funnel", gold.build_fct_user_course_funnel, gold.USER_COURSE_FUNNEL_SQL, False),
    ("agg_user_course_funnel", gold.build_agg_user_course_funnel, gold.ENRICHED_FUNNEL_SQL, False),
    ("agg_funnel_mart", gold.build_agg_funnel_mart, gold.FUNNEL_MART_SQL, True),
    ("funnel_mart_build", gold.funnel_mart_build, gold.FUNNEL_MART_SQL, True),
    ("ordered_funnel", gold.ordered_funnel, gold.ORDERED_FUNNEL_SQL, False),
    ("funnel_stages", gold.funnel_stages, gold.FUNNEL_STAGES_SQL, False),
    ("funnel_step_rates", gold.funnel_step_rates, gold.FUNNEL_STEP_RATES_SQL, False),
    ("funnel_by_segment", gold.funnel_by_segment, gold.FUNNEL_BY_SEGMENT_SQL, False),
    ("funnel_by_month", gold.funnel_by_month, gold.FUNNEL_BY_MONTH_SQL, False),
    ("funnel_by_campaign", gold.funnel_by_campaign, gold.FUNNEL_BY_CAMPAIGN_SQL, False),
    ("stage_first_times", gold.stage_first_times, gold.STAGE_FIRST_TIMES_SQL, False),
    ("surrogate_key", gold.surrogate_keys, gold.SURROGATE_KEY_SQL, False),
    ("fct_events", gold.build_fct_events, gold.FCT_EVENTS_SQL, False),
    ("event_flags", gold.event_flags, gold.EVENT_FLAGS_SQL, False),
    ("dim_date", gold.build_dim_date, gold.DIM_DATE_SQL, False),
    ("dim_users", gold.build_dim_users, gold.DIM_USERS_SQL, False),
    ("dim_courses", gold.build_dim_courses, gold.DIM_COURSES_SQL, False),
    ("dim_campaigns", gold.build_dim_campaigns, gold.DIM_CAMPAIGNS_SQL, False),
    ("event_star", gold.event_star, gold.EVENT_STAR_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_check_sql(spark, request, which, name, job, sql, ordered):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    check_against_sql(job(spark, folder), con, sql, ordered=ordered)


ADDED = [
    ("funnel_mart_by_users", gold.funnel_mart_by_users, gold.FUNNEL_MART_BY_USERS_SQL, True),
    ("ordered_funnel_by_campaign_key", gold.ordered_funnel_by_campaign_key, gold.ORDERED_FUNNEL_BY_CAMPAIGN_KEY_SQL,
     False),
    ("sliced_funnel", gold.sliced_funnel, gold.SLICED_FUNNEL_SQL, False),
    ("stage_share_drift", gold.stage_share_drift, gold.STAGE_SHARE_DRIFT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", ADDED, ids=[c[0] for c in ADDED])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_added_job_matches_check_sql(spark, request, which, name, job, sql, ordered):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    check_against_sql(job(spark, folder), con, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["odd"])
def test_sliced_funnel_sums_to_unsliced(spark, request, which):
    from pyspark.sql import functions as F

    from edumart.operators import funnel
    from edumart.sources.bronze import Bronze

    b = Bronze(spark, request.getfixturevalue(which))
    events = gold.funnel_events(b)
    whole = funnel.stage_counts(funnel.ordered_funnel(events, with_campaign=False)).first()
    sliced = funnel.sliced_funnel(events, by=("category", "marketing_source"), users=b.users, courses=b.courses)
    sums = sliced.agg(*[F.sum(c).alias(c) for c in ("pairs", "enrolled", "viewed", "completed", "feedback")]).first()
    assert tuple(sums) == tuple(whole)
    march = funnel.sliced_funnel(events, start="2024-03-01", end="2024-04-01").first()
    assert march.pairs > 0
    segment = funnel.sliced_funnel(events, by=("category", "is_premium"), users=b.users, courses=b.courses)
    expected = gold.funnel_by_segment(spark, request.getfixturevalue(which))
    assert sorted(map(tuple, segment.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
