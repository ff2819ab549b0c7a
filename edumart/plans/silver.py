"""Silver builds: typed entity staging, the interactions table, the four event bases and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.operators import events as ev
from edumart.operators import staging
from edumart.session import new_run_dir
from edumart.sources.bronze import Bronze
from edumart.sources.lake import Lake


def _lake(spark: SparkSession, lake_root: str | None) -> Lake:
    return Lake(spark, lake_root or new_run_dir(spark, "silver"))


# Entity staging models are views: cheap to recompute and always current.

def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_users(Bronze(spark, source_dir).users)


def stg_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_courses(Bronze(spark, source_dir).courses)


def stg_instructors(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_instructors(Bronze(spark, source_dir).instructors)


def stg_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_campaigns(Bronze(spark, source_dir).campaigns)


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return ev.stg_events(
        staging.base_enrollments(b.enrollments),
        staging.base_views(b.course_views),
        staging.base_completions(b.completions),
        staging.base_feedbacks(b.feedbacks),
    )


# Bases and interactions are tables: a first build writes every source row.

def build_stg_interactions(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root)
    return lake.write(staging.stg_interactions(Bronze(spark, source_dir).user_interactions), "silver", "stg_interactions")


def build_base_enrollments(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root)
    return lake.write(staging.base_enrollments(Bronze(spark, source_dir).enrollments), "silver", "base_enrollments")


def build_base_views(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root)
    return lake.write(staging.base_views(Bronze(spark, source_dir).course_views), "silver", "base_views")


def build_base_completions(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root)
    return lake.write(staging.base_completions(Bronze(spark, source_dir).completions), "silver", "base_completions")


def build_base_feedbacks(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root)
    return lake.write(staging.base_feedbacks(Bronze(spark, source_dir).feedbacks), "silver", "base_feedbacks")


def silver_build(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """First build of the whole silver layer; returns the row count of each model.

    The five tables are written; entity staging and the event log are exposed
    as views.  Counts come from one aggregate per model, read back from what
    was written where a table exists.
    """
    lake = _lake(spark, lake_root)
    b = Bronze(spark, source_dir)
    tables = {
        "stg_interactions": staging.stg_interactions(b.user_interactions),
        "base_enrollments": staging.base_enrollments(b.enrollments),
        "base_views": staging.base_views(b.course_views),
        "base_completions": staging.base_completions(b.completions),
        "base_feedbacks": staging.base_feedbacks(b.feedbacks),
    }
    written = {name: lake.write(df, "silver", name) for name, df in tables.items()}
    views = {
        "stg_users": staging.stg_users(b.users),
        "stg_courses": staging.stg_courses(b.courses),
        "stg_instructors": staging.stg_instructors(b.instructors),
        "stg_campaigns": staging.stg_campaigns(b.campaigns),
        "stg_events": ev.stg_events(
            written["base_enrollments"], written["base_views"], written["base_completions"], written["base_feedbacks"]
        ),
    }
    for name, df in views.items():
        lake.publish_view(df, "silver", name)
    models = {**views, **written}
    order = ["stg_users", "stg_courses", "stg_instructors", "stg_campaigns", "stg_interactions",
             "base_enrollments", "base_views", "base_completions", "base_feedbacks", "stg_events"]
    counts = None
    for name in order:
        one = models[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Check SQL (DuckDB) for the tests: independent formulations of the jobs above.
STG_USERS_SQL = """
SELECT md5(CAST(user_id AS VARCHAR)) AS user_sk, user_id, lower(email) AS email, full_name, signup_date, gender,
  marketing_source, country, age, interests, is_premium, created_at, updated_at FROM users"""
STG_COURSES_SQL = """
SELECT md5(CAST(course_id AS VARCHAR)) AS course_sk, course_id, category, level, duration_hours, language,
  instructor_id, price, release_date, is_certified, updated_at FROM courses"""
STG_INSTRUCTORS_SQL = """
SELECT md5(CAST(CAST(instructor_id AS BIGINT) AS VARCHAR)) AS instructor_sk, CAST(instructor_id AS BIGINT) AS instructor_id,
  full_name, expertise, rating, years_of_experience, verified, country, created_at, updated_at FROM instructors"""
STG_CAMPAIGNS_SQL = """
SELECT md5(CAST(campaign_id AS VARCHAR)) AS campaign_sk, campaign_id, campaign_name, CAST(start_date AS DATE) AS start_date,
  CAST(end_date AS DATE) AS end_date, CAST(budget_usd AS DOUBLE) AS budget_usd, platform, target_audience, cta,
  impressions, clicks, signups, enrollments, created_at, updated_at FROM campaigns"""
STG_INTERACTIONS_SQL = """
SELECT interaction_id, user_id, course_id, "timestamp" AS interaction_timestamp, event_type AS interaction_type,
  device_type AS interaction_device_type, location AS interaction_location, referral_source AS interaction_referral_source,
  session_duration_seconds AS interaction_session_duration_seconds, session_id AS interaction_session_id,
  created_at AS interaction_created_at, updated_at AS interaction_updated_at, event_category AS interaction_event_category
FROM user_interactions"""
BASE_ENROLLMENTS_SQL = """
SELECT enrollment_id, user_id, course_id, enrollment_date AS event_timestamp, campaign_id, source AS enrollment_source,
  is_trial AS enrollment_is_trial, updated_at AS enrollment_updated_at FROM enrollments"""
BASE_VIEWS_SQL = """
SELECT view_id, user_id, course_id, view_date AS event_timestamp, duration_seconds AS view_duration,
  session_id AS view_session_id FROM course_views"""
BASE_COMPLETIONS_SQL = """
SELECT completion_id, user_id, course_id, completion_date AS event_timestamp, score AS completion_score,
  time_to_complete_days AS completion_days FROM completions"""
BASE_FEEDBACKS_SQL = """
SELECT feedback_id, user_id, course_id, submitted_at AS event_timestamp, rating AS feedback_rating,
  helpful_votes AS feedback_helpful_votes FROM feedbacks"""
SILVER_BUILD_SQL = """
SELECT 'stg_users' AS model, count(*) AS row_count FROM users
UNION ALL SELECT 'stg_courses', count(*) FROM courses
UNION ALL SELECT 'stg_instructors', count(*) FROM instructors
UNION ALL SELECT 'stg_campaigns', count(*) FROM campaigns
UNION ALL SELECT 'stg_interactions', count(*) FROM user_interactions
UNION ALL SELECT 'base_enrollments', count(*) FROM enrollments
UNION ALL SELECT 'base_views', count(*) FROM course_views
UNION ALL SELECT 'base_completions', count(*) FROM completions
UNION ALL SELECT 'base_feedbacks', count(*) FROM feedbacks
UNION ALL SELECT 'stg_events', (SELECT count(*) FROM enrollments) + (SELECT count(*) FROM course_views)
  + (SELECT count(*) FROM completions) + (SELECT count(*) FROM feedbacks)"""
