"""Report jobs: dashboard measures, course and campaign reports, delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.operators import audits, measures, reports
from edumart.plans.gold import funnel_events
from edumart.plans.history import single_run_user_history
from edumart.sources.bronze import EVENT_FEEDS, FEED_ID, FEED_TIME, Bronze

CLICK_FEEDS = (*EVENT_FEEDS, "user_interactions")


def _dated_events(b: Bronze) -> DataFrame:
    return funnel_events(b).withColumn("event_date", F.col("event_timestamp").cast("date"))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users with a learning event, per event date."""
    return measures.daily_active_users(_dated_events(Bronze(spark, source_dir)))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return measures.cohort_retention(b.users, _dated_events(b))


def new_users_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """New users per month of their history start, with the running total."""
    return measures.new_users_monthly(single_run_user_history(spark, source_dir))


def premium_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium users at the end of each day of the first half of 2024, and the daily change."""
    return measures.premium_growth(spark, single_run_user_history(spark, source_dir), "2024-01-01", "2024-06-30")


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return reports.campaign_performance(b.campaigns, b.enrollments)


def course_engagement_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.course_engagement_daily(Bronze(spark, source_dir).course_views)


def course_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return reports.course_rating_summary(b.feedbacks, b.courses)


def instructor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return reports.instructor_summary(b.instructors, b.courses, b.enrollments, b.completions, b.feedbacks)


def top_viewed_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return reports.top_viewed_courses(b.course_views, b.courses)


def interaction_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.interaction_sessions(Bronze(spark, source_dir).user_interactions)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    ui = Bronze(spark, source_dir).user_interactions
    return measures.approx_daily_active_users(ui.withColumn("event_date", F.to_date("timestamp")))


def approx_view_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return reports.view_duration_quantiles(b.course_views, b.courses)


def late_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and load batch: rows, null-time rows and rows a strict high-water mark would drop."""
    b = Bronze(spark, source_dir)
    out = None
    for feed in CLICK_FEEDS:
        one = audits.late_arrivals(b[feed], FEED_TIME[feed]).select(
            F.lit(feed).alias("table_name"), "loaded_at", "batch_rows", "null_time_rows", "late_rows")
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: exact repeats and ids delivered with conflicting versions."""
    b = Bronze(spark, source_dir)
    out = None
    for feed in CLICK_FEEDS:
        one = audits.repeated_deliveries(b[feed], FEED_ID[feed]).select(F.lit(feed).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) for the tests: independent formulations of the jobs above.
# ---------------------------------------------------------------------------

_EVENT_DAYS = """
ev AS (
  SELECT user_id, CAST(enrollment_date AS DATE) AS event_date FROM enrollments
  UNION ALL SELECT user_id, CAST(view_date AS DATE) FROM course_views
  UNION ALL SELECT user_id, CAST(completion_date AS DATE) FROM completions
  UNION ALL SELECT user_id, CAST(submitted_at AS DATE) FROM feedbacks)"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_EVENT_DAYS}
SELECT event_date, count(DISTINCT user_id) AS active_users FROM ev
WHERE event_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""

COHORT_RETENTION_SQL = f"""
WITH {_EVENT_DAYS},
u AS (SELECT DISTINCT user_id, signup_date, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
      FROM users WHERE signup_date IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1),
a AS (SELECT u.cohort_month, CAST(ev.event_date - u.signup_date AS INTEGER) AS days_since_signup,
        count(DISTINCT u.user_id) AS active_users
      FROM ev JOIN u ON ev.user_id = u.user_id
      WHERE ev.event_date IS NOT NULL AND ev.event_date >= u.signup_date GROUP BY 1, 2)
SELECT a.cohort_month, a.days_since_signup, sz.cohort_size, a.active_users,
  a.active_users / sz.cohort_size AS retention_rate
FROM a JOIN sz USING (cohort_month)"""

NEW_USERS_CUMULATIVE_SQL = """
WITH u AS (SELECT DISTINCT user_id, updated_at FROM users WHERE updated_at IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month, count(DISTINCT user_id) AS new_users FROM u GROUP BY 1)
SELECT month, new_users, CAST(sum(new_users) OVER (ORDER BY month) AS BIGINT) AS cumulative_users FROM m"""

PREMIUM_GROWTH_SQL = """
WITH u AS (SELECT DISTINCT user_id, updated_at, is_premium FROM users WHERE updated_at IS NOT NULL),
d AS (SELECT CAST(range AS DATE) AS date_key FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY)),
p AS (SELECT d.date_key,
        (SELECT count(*) FROM u WHERE u.is_premium AND u.updated_at < d.date_key + INTERVAL 1 DAY) AS premium_users
      FROM d)
SELECT date_key, premium_users,
  CASE WHEN lag(premium_users) OVER (ORDER BY date_key) = 0 THEN NULL
       ELSE 100.0 * (premium_users - lag(premium_users) OVER (ORDER BY date_key))
            / lag(premium_users) OVER (ORDER BY date_key) END AS pct_change
FROM p"""

CAMPAIGN_PERFORMANCE_SQL = """
WITH a AS (SELECT campaign_id, count(DISTINCT enrollment_id) AS ne, count(DISTINCT user_id) AS nu
           FROM enrollments WHERE campaign_id IS NOT NULL GROUP BY 1)
SELECT c.campaign_id, c.campaign_name, c.platform, c.budget_usd, coalesce(a.ne, 0) AS attributed_enrollments,
  coalesce(a.nu, 0) AS attributed_users, c.enrollments AS reported_enrollments,
  CASE WHEN coalesce(a.ne, 0) = 0 THEN NULL ELSE c.budget_usd / a.ne END AS cost_per_enrollment,
  CASE WHEN c.impressions = 0 THEN NULL ELSE c.clicks / c.impressions END AS click_through_rate
FROM campaigns c LEFT JOIN a USING (campaign_id)"""

COURSE_ENGAGEMENT_DAILY_SQL = """
SELECT course_id, CAST(view_date AS DATE) AS view_day, count(*) AS views, count(DISTINCT user_id) AS viewers,
  CAST(sum(duration_seconds) AS BIGINT) AS total_seconds
FROM course_views WHERE view_date IS NOT NULL AND course_id IS NOT NULL GROUP BY 1, 2"""

COURSE_RATING_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT feedback_id, course_id, rating, helpful_votes FROM feedbacks WHERE feedback_id IS NOT NULL),
a AS (SELECT course_id, count(*) AS reviews, avg(rating) AS avg_rating, CAST(sum(helpful_votes) AS BIGINT) AS hv
      FROM r GROUP BY 1)
SELECT c.course_id, c.category, coalesce(a.reviews, 0) AS reviews, a.avg_rating, a.hv AS helpful_votes
FROM courses c LEFT JOIN a USING (course_id)"""

INSTRUCTOR_SUMMARY_SQL = """
WITH own AS (SELECT DISTINCT course_id, instructor_id FROM courses WHERE instructor_id IS NOT NULL),
r AS (SELECT DISTINCT feedback_id, course_id, rating FROM feedbacks WHERE feedback_id IS NOT NULL)
SELECT i.instructor_id, i.full_name, i.verified,
  (SELECT count(*) FROM courses c WHERE c.instructor_id = i.instructor_id) AS courses,
  (SELECT count(DISTINCT e.enrollment_id) FROM enrollments e JOIN own o USING (course_id)
     WHERE o.instructor_id = i.instructor_id) AS enrollments,
  (SELECT count(DISTINCT x.completion_id) FROM completions x JOIN own o USING (course_id)
     WHERE o.instructor_id = i.instructor_id) AS completions,
  (SELECT avg(r.rating) FROM r JOIN own o USING (course_id) WHERE o.instructor_id = i.instructor_id) AS avg_rating
FROM instructors i"""

TOP_VIEWED_COURSES_SQL = """
WITH v AS (SELECT course_id, count(*) AS views FROM course_views WHERE course_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY views DESC, course_id) AS INTEGER) AS rank, course_id, views FROM v)
SELECT r.rank, r.course_id, r.views, c.category FROM r LEFT JOIN courses c USING (course_id) WHERE r.rank <= 20"""

INTERACTION_SESSIONS_SQL = """
SELECT session_id, min(user_id) AS user_id, min("timestamp") AS first_event, max("timestamp") AS last_event,
  count(*) AS events, count(DISTINCT event_type) AS distinct_types, min(device_type) AS device_type
FROM user_interactions WHERE session_id IS NOT NULL GROUP BY 1"""

_FEED_TIMES = {
    "enrollments": ("enrollment_id", "enrollment_date"),
    "course_views": ("view_id", "view_date"),
    "completions": ("completion_id", "completion_date"),
    "feedbacks": ("feedback_id", "submitted_at"),
    "user_interactions": ("interaction_id", '"timestamp"'),
}

LATE_ARRIVAL_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, b._loaded_at AS loaded_at, count(*) AS batch_rows,
  count(*) FILTER (WHERE b.{c} IS NULL) AS null_time_rows,
  count(*) FILTER (WHERE b.{c} <= (SELECT max(p.{c}) FROM {t} p WHERE p._loaded_at < b._loaded_at)) AS late_rows
FROM {t} b GROUP BY 2"""
    for t, (_, c) in _FEED_TIMES.items()
)

DUPLICATE_DELIVERY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
  (SELECT count(DISTINCT {i}) FROM {t}) AS distinct_ids,
  (SELECT count(*) FROM (SELECT {i} FROM (SELECT DISTINCT * FROM {t}) WHERE {i} IS NOT NULL
     GROUP BY 1 HAVING count(*) > 1)) AS conflicting_ids"""
    for t, (i, _) in _FEED_TIMES.items()
)
