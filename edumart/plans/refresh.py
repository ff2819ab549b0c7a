"""Whole-project jobs: the declared data-test suite, and the marketing dashboard refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.operators import events as ev
from edumart.operators import funnel, measures, staging, star
from edumart.operators import quality as q
from edumart.plans.gold import funnel_events
from edumart.plans.history import (courses_source, instructors_source, snapshot_run, users_source)
from edumart.session import new_run_dir
from edumart.sources.bronze import Bronze
from edumart.sources.lake import Lake

R = q.Rule


def _pk(table: str, column: str) -> list[q.Rule]:
    return [R(table, column, "not_null"), R(table, column, "unique")]


def _history_key(table: str, column: str) -> list[q.Rule]:
    """A history table has a row per version of a key, of which one at most is open."""
    return [R(table, column, "not_null"), R(table, column, "unique", only="dbt_valid_to IS NULL")]


def _nn(table: str, *columns: str) -> list[q.Rule]:
    return [R(table, c, "not_null") for c in columns]


def _boolean(table: str, column: str) -> q.Rule:
    return R(table, column, "accepted_values", (True, False))


def _feed_type(table: str) -> list[q.Rule]:
    return [R(table, "event_type", "not_null"),
            R(table, "event_type", "accepted_values", ("enrollment", "view", "completion", "feedback"))]


def declared_rules() -> list[q.Rule]:
    """The project's declared data tests, model by model (103 rules).

    Some rules name columns their model does not produce (the event type of
    the bases, the landing-page flag, the instructor key of the history); the
    suite reports those as errors and runs the rest.  Uniqueness on a history
    table is tested on its open versions, since a key legitimately has one
    row per version.
    """
    rules: list[q.Rule] = []
    rules += _pk("base_enrollments", "enrollment_id") + [
        R("base_enrollments", "user_id", "relationships", parent=("users", "user_id")),
        R("base_enrollments", "course_id", "relationships", parent=("courses", "course_id")),
        R("base_enrollments", "campaign_id", "relationships", parent=("campaigns", "campaign_id")),
        *_nn("base_enrollments", "event_timestamp"), *_feed_type("base_enrollments"),
        _boolean("base_enrollments", "enrollment_is_trial"),
    ]
    rules += _pk("base_completions", "completion_id") + [
        R("base_completions", "user_id", "relationships", parent=("users", "user_id")),
        R("base_completions", "course_id", "relationships", parent=("courses", "course_id")),
        *_nn("base_completions", "event_timestamp"), *_feed_type("base_completions"),
        *_nn("base_completions", "completion_score"), R("base_completions", "completion_score", "at_least", 0),
        R("base_completions", "completion_days", "at_least", 0),
    ]
    rules += _pk("base_feedbacks", "feedback_id") + [
        R("base_feedbacks", "user_id", "relationships", parent=("users", "user_id")),
        R("base_feedbacks", "course_id", "relationships", parent=("courses", "course_id")),
        *_nn("base_feedbacks", "event_timestamp"), _feed_type("base_feedbacks")[1],
        R("base_feedbacks", "feedback_helpful_votes", "at_least", 0),
    ]
    rules += _pk("base_views", "view_id") + [
        R("base_views", "user_id", "relationships", parent=("users", "user_id")),
        R("base_views", "course_id", "relationships", parent=("courses", "course_id")),
        *_nn("base_views", "event_timestamp"), *_feed_type("base_views"),
        R("base_views", "view_duration", "at_least", 0), _boolean("base_views", "from_landing_page"),
    ]
    rules += _pk("stg_users", "user_id") + _nn("stg_users", "email", "signup_date", "created_at", "updated_at") + [
        _boolean("stg_users", "is_premium")]
    rules += _pk("stg_instructors", "instructor_id") + _nn(
        "stg_instructors", "full_name", "rating", "years_of_experience", "verified", "created_at", "updated_at") + [
        _boolean("stg_instructors", "verified")]
    rules += _pk("stg_courses", "course_id") + _nn("stg_courses", "instructor_id") + [
        R("stg_courses", "instructor_id", "relationships", parent=("stg_instructors", "instructor_id"))]
    rules += _pk("stg_campaigns", "campaign_id")
    rules += _pk("stg_events", "event_sk") + _nn(
        "stg_events", "event_type", "event_id", "user_id", "course_id", "event_timestamp") + [
        R("stg_events", "event_type", "accepted_values", ("enrollment", "view", "completion", "feedback", "interaction")),
        R("stg_events", "user_id", "relationships", parent=("stg_users", "user_id")),
        R("stg_events", "course_id", "relationships", parent=("stg_courses", "course_id")),
    ]
    rules += _pk("stg_interactions", "interaction_id") + _nn(
        "stg_interactions", "user_id", "course_id", "interaction_timestamp") + [
        R("stg_interactions", "interaction_session_duration_seconds", "at_least", 0)]
    rules += _pk("dim_users", "user_sk") + _pk("dim_users", "user_id") + _nn("dim_users", "email", "signup_date")
    rules += _pk("dim_courses", "course_sk") + _pk("dim_courses", "course_id") + [
        R("dim_courses", "price", "at_least", 0)]
    rules += _pk("dim_campaigns", "campaign_sk") + _pk("dim_campaigns", "campaign_id") + [
        R("dim_campaigns", "end_date", "greater_than", "start_date")]
    rules += _pk("dim_date", "date_key")
    rules += _history_key("users_snapshot", "user_id") + _nn("users_snapshot", "email", "signup_date")
    rules += _history_key("courses_snapshot", "course_id") + [R("courses_snapshot", "price", "at_least", 0)]
    rules += _history_key("instructors_snapshot", "instructor_sk") + _history_key("instructors_snapshot", "instructor_id") + [
        R("instructors_snapshot", "rating", "at_least", 0)]
    return rules


def data_tests_run(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                   as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Build silver, gold and history tables from the bronze folder and run the declared suite on them.

    One report row per rule: table_name, column_name, check_name, failures and
    status (pass, fail, or error for a rule that names a missing column).
    """
    lake = Lake(spark, lake_root or new_run_dir(spark, "data-tests"))
    b = Bronze(spark, source_dir)
    silver = {
        "base_enrollments": staging.base_enrollments(b.enrollments),
        "base_views": staging.base_views(b.course_views),
        "base_completions": staging.base_completions(b.completions),
        "base_feedbacks": staging.base_feedbacks(b.feedbacks),
        "stg_interactions": staging.stg_interactions(b.user_interactions),
    }
    tables = lake.write_many(silver, "silver")
    tables.update({
        "stg_users": staging.stg_users(b.users),
        "stg_courses": staging.stg_courses(b.courses),
        "stg_instructors": staging.stg_instructors(b.instructors),
        "stg_campaigns": staging.stg_campaigns(b.campaigns),
        "users": b.users, "courses": b.courses, "campaigns": b.campaigns,
    })
    tables["stg_events"] = lake.write(ev.stg_events(tables["base_enrollments"], tables["base_views"],
                                                    tables["base_completions"], tables["base_feedbacks"]),
                                      "silver", "stg_events")
    tables.update(lake.write_many({
        "dim_users": star.dim_users(tables["stg_users"]),
        "dim_courses": star.dim_courses(tables["stg_courses"]),
        "dim_campaigns": star.dim_campaigns(tables["stg_campaigns"]),
        "dim_date": star.dim_date(tables["stg_events"]),
    }, "gold"))
    for name, src, key in [("users_snapshot", users_source(b.users), "user_id"),
                           ("courses_snapshot", courses_source(b.courses), "course_id"),
                           ("instructors_snapshot", instructors_source(b.instructors), "instructor_id")]:
        tables[name] = snapshot_run(lake, name, src, key, as_of)
    return q.run_checks(spark, tables, declared_rules())


def marketing_dashboard_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                                first_day: str = "2024-01-01", last_day: str = "2024-06-30",
                                as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Rebuild every measure table of the marketing dashboard; returns table_name and row_count per table.

    The per-pair funnel flags are computed once and written, and every funnel
    measure reads that table, so the event feeds are aggregated a single time.
    User growth, churn and premium growth read the user history after a
    snapshot run at ``as_of``.
    """
    lake = Lake(spark, lake_root or new_run_dir(spark, "dashboard"))
    b = Bronze(spark, source_dir)
    events = funnel_events(b)
    raw = ev.events_from_feeds(b.enrollments, b.course_views, b.completions, b.feedbacks, payload=True)
    flags = lake.write(funnel.ordered_funnel(raw), "gold", "ordered_funnel")
    history = snapshot_run(lake, "users_snapshot", users_source(b.users), "user_id", as_of)
    dated = events.withColumn("event_date", F.col("event_timestamp").cast("date"))
    outputs = {
        "funnel_stages": funnel.funnel_stages(flags),
        "funnel_step_rates": funnel.step_rates(flags),
        "funnel_by_segment": funnel.funnel_by_segment(flags, b.courses, b.users),
        "funnel_by_campaign": funnel.funnel_by_campaign(flags, b.campaigns),
        "funnel_by_month": funnel.funnel_by_month(events),
        "user_growth_daily": measures.user_growth(spark, history, first_day, last_day),
        "user_growth_by_source": measures.user_growth_by(history, first_day, last_day, "marketing_source"),
        "new_users_cumulative": measures.new_users_monthly(history),
        "premium_growth": measures.premium_growth(spark, history, first_day, last_day),
        "daily_active_users": measures.daily_active_users(dated),
        "cohort_retention": measures.cohort_retention(b.users, dated),
    }
    report = []
    for name, written in lake.write_many(outputs, "gold").items():
        report.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                                 "row_count"))
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out
