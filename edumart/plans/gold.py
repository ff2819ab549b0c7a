"""Gold builds: star schema, user-course funnel and the marketing funnel mart."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.operators import events as ev
from edumart.operators import funnel, staging, star
from edumart.operators.events import EVENT_TYPES
from edumart.session import new_run_dir
from edumart.sources.bronze import EVENT_FEEDS, Bronze
from edumart.sources.lake import Lake


# The event fact is laid out by event date, each busy date spread over tasks by event key.
FACT_LAYOUT = {"partition_by": "event_date", "spread_by": "event_sk"}


def _lake(spark: SparkSession, lake_root: str | None, label: str) -> Lake:
    return Lake(spark, lake_root or new_run_dir(spark, label))


def funnel_events(b: Bronze) -> DataFrame:
    """Shared columns of the event log, straight from the four feeds."""
    return ev.events_from_feeds(b.enrollments, b.course_views, b.completions, b.feedbacks, payload=False)


def event_log(b: Bronze) -> DataFrame:
    """The full event log with ``event_sk`` and payloads."""
    return ev.stg_events(
        staging.base_enrollments(b.enrollments),
        staging.base_views(b.course_views),
        staging.base_completions(b.completions),
        staging.base_feedbacks(b.feedbacks),
    )


# --- dimensions ------------------------------------------------------------

def build_dim_users(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root, "gold")
    return lake.write(star.dim_users(staging.stg_users(Bronze(spark, source_dir).users)), "gold", "dim_users")


def build_dim_courses(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root, "gold")
    return lake.write(star.dim_courses(staging.stg_courses(Bronze(spark, source_dir).courses)), "gold", "dim_courses")


def build_dim_campaigns(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root, "gold")
    dims = star.dim_campaigns(staging.stg_campaigns(Bronze(spark, source_dir).campaigns))
    return lake.write(dims, "gold", "dim_campaigns")


def build_dim_date(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root, "gold")
    return lake.write(star.dim_date(funnel_events(Bronze(spark, source_dir))), "gold", "dim_date")


def build_fct_events(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root, "gold")
    return lake.write(ev.fct_events(event_log(Bronze(spark, source_dir))), "gold", "fct_events", **FACT_LAYOUT)


def event_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot stage flags of every event (a view; nothing is written)."""
    return ev.event_flags(event_log(Bronze(spark, source_dir)))


def event_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events related to their date, user, course and campaign dimensions (a view)."""
    b = Bronze(spark, source_dir)
    events = ev.events_from_feeds(b.enrollments, b.course_views, b.completions, b.feedbacks, payload=True)
    return star.event_star(
        events.select("event_type", "event_id", "user_id", "course_id", "event_timestamp", "campaign_id"),
        staging.stg_users(b.users),
        staging.stg_courses(b.courses),
        staging.stg_campaigns(b.campaigns),
    )


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hashed event key of every enrollment row."""
    return ev.enrollment_keys(Bronze(spark, source_dir).enrollments)


# --- funnel ----------------------------------------------------------------

def build_fct_user_course_funnel(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root, "gold")
    f = funnel.user_course_funnel(funnel_events(Bronze(spark, source_dir)))
    return lake.write(f, "gold", "fct_user_course_funnel")


def enriched_funnel(b: Bronze) -> DataFrame:
    """The enriched user-course funnel as one lazy plan over the bronze feeds."""
    f = funnel.user_course_funnel(funnel_events(b))
    return funnel.enrich_funnel(f, staging.stg_courses(b.courses), staging.stg_users(b.users))


def build_agg_user_course_funnel(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = _lake(spark, lake_root, "gold")
    return lake.write(enriched_funnel(Bronze(spark, source_dir)), "gold", "agg_user_course_funnel")


def build_agg_funnel_mart(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The marketing funnel mart, built in one plan from the feeds and written to gold.

    (:func:`funnel_mart_build` also writes every table it rests on.)
    """
    lake = _lake(spark, lake_root, "gold")
    mart = lake.write(funnel.funnel_mart(enriched_funnel(Bronze(spark, source_dir))), "gold", "agg_funnel_mart")
    return mart.orderBy(*[F.asc_nulls_last(k) for k in funnel.MART_KEYS])


def funnel_mart_build(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Full gold rebuild: dimensions, date dimension, event fact, funnel tables and the mart."""
    lake = _lake(spark, lake_root, "gold")
    b = Bronze(spark, source_dir)
    users, courses = staging.stg_users(b.users), staging.stg_courses(b.courses)
    # Downstream tables need four narrow columns: scanning them from the feeds
    # is cheaper than listing the fact's date folders again.
    events = funnel_events(b)
    with ThreadPoolExecutor(max_workers=2) as pool:
        fact = pool.submit(lake.write, ev.fct_events(event_log(b)), "gold", "fct_events", **FACT_LAYOUT)
        dims = lake.write_many({
            "dim_users": star.dim_users(users),
            "dim_courses": star.dim_courses(courses),
            "dim_campaigns": star.dim_campaigns(staging.stg_campaigns(b.campaigns)),
            "dim_date": star.dim_date(events),
            "fct_user_course_funnel": funnel.user_course_funnel(events),
        }, "gold")
        fact.result()
    dim_u, dim_c, f = dims["dim_users"], dims["dim_courses"], dims["fct_user_course_funnel"]
    enriched = lake.write(funnel.enrich_funnel(f, dim_c, dim_u), "gold", "agg_user_course_funnel")
    mart = lake.write(funnel.funnel_mart(enriched), "gold", "agg_funnel_mart")
    return mart.orderBy(*[F.asc_nulls_last(k) for k in funnel.MART_KEYS])


# --- ordered funnel and its reports ------------------------------------------

def _pair_flags(b: Bronze) -> DataFrame:
    events = ev.events_from_feeds(b.enrollments, b.course_views, b.completions, b.feedbacks, payload=True)
    return funnel.ordered_funnel(events)


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pair_flags(Bronze(spark, source_dir))


def stage_first_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.stage_first_times(funnel_events(Bronze(spark, source_dir)))


def funnel_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return funnel.funnel_stages(funnel.ordered_funnel(funnel_events(b), with_campaign=False))


def funnel_step_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return funnel.step_rates(funnel.ordered_funnel(funnel_events(b), with_campaign=False))


def funnel_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    flags = funnel.ordered_funnel(funnel_events(b), with_campaign=False)
    return funnel.funnel_by_segment(flags, b.courses, b.users)


def funnel_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_by_month(funnel_events(Bronze(spark, source_dir)))


def sliced_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered funnel for every combination of month, course, campaign and premium flag."""
    b = Bronze(spark, source_dir)
    events = ev.events_from_feeds(b.enrollments, b.course_views, b.completions, b.feedbacks, payload=True)
    return funnel.monthly_slices(events, b.users)


def stage_share_drift(spark: SparkSession, source_dir: str, earlier: dt.datetime = dt.datetime(2024, 6, 24)) -> DataFrame:
    """Per course, how each stage's share changed since the build of ``earlier``, for the weekly marketing review."""
    b = Bronze(spark, source_dir)
    feeds = [b[feed].select("user_id", "course_id", F.lit(tag).alias("event_type"), "_loaded_at")
             for feed, tag in zip(EVENT_FEEDS, EVENT_TYPES, strict=True)]
    return funnel.share_drift(reduce(DataFrame.unionByName, feeds), b.courses, b.users, earlier)


def funnel_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Bronze(spark, source_dir)
    return funnel.funnel_by_campaign(_pair_flags(b), b.campaigns)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB, over views named like the bronze tables), used by the
# tests to check the jobs above independently of Spark.
# ---------------------------------------------------------------------------

# The four feeds as one tagged event relation.
EVENTS_CTE = """
ev AS (
  SELECT 'enrollment' AS event_type, enrollment_id AS event_id, user_id, course_id,
         enrollment_date AS event_timestamp, campaign_id FROM enrollments
  UNION ALL SELECT 'view', view_id, user_id, course_id, view_date, NULL FROM course_views
  UNION ALL SELECT 'completion', completion_id, user_id, course_id, completion_date, NULL FROM completions
  UNION ALL SELECT 'feedback', feedback_id, user_id, course_id, submitted_at, NULL FROM feedbacks
)"""

# Per user, course and type: first time and per-type counts, computed with a
# self-join of events on their key as the original warehouse model did.
USER_COURSE_FUNNEL_SQL = f"""
WITH {EVENTS_CTE},
g AS (SELECT user_id, course_id, event_type, min(event_timestamp) AS first_event_time, count(*) AS n
      FROM ev GROUP BY ALL)
SELECT user_id, course_id, event_type, first_event_time,
  CAST(CASE WHEN event_type = 'view' THEN n ELSE 0 END AS BIGINT) AS total_views,
  CAST(CASE WHEN event_type = 'enrollment' THEN n ELSE 0 END AS BIGINT) AS total_enrolls,
  CAST(CASE WHEN event_type = 'completion' THEN n ELSE 0 END AS BIGINT) AS total_completes,
  CAST(CASE WHEN event_type = 'feedback' THEN n ELSE 0 END AS BIGINT) AS total_feedbacks
FROM g"""

ENRICHED_FUNNEL_SQL = f"""
WITH f AS ({USER_COURSE_FUNNEL_SQL})
SELECT f.*, c.category, u.marketing_source, f.course_id AS course_key, f.user_id AS user_key
FROM f JOIN courses c ON f.course_id = c.course_id JOIN users u ON f.user_id = u.user_id"""

# Half-up rounding of 100 n / d to two places, in integers.
_PCT = "CASE WHEN total = 0 THEN NULL ELSE CAST((20000 * {n} + total) // (2 * total) AS DOUBLE) / 100 END"

FUNNEL_MART_SQL = f"""
WITH e AS ({ENRICHED_FUNNEL_SQL}),
g AS (
  SELECT course_key, category, marketing_source, count(*) AS total,
    count(*) FILTER (WHERE total_enrolls > 0) AS ne, count(*) FILTER (WHERE total_views > 0) AS nv,
    count(*) FILTER (WHERE total_completes > 0) AS nc, count(*) FILTER (WHERE total_feedbacks > 0) AS nf
  FROM e GROUP BY ALL)
SELECT course_key, category, marketing_source, total AS total_users_in_segment,
  ne AS enrolled_users, nv AS viewed_users, nc AS completed_users, nf AS feedback_users,
  {_PCT.format(n="ne")} AS enrollment_rate, {_PCT.format(n="nv")} AS view_rate,
  {_PCT.format(n="nc")} AS completion_rate, {_PCT.format(n="nf")} AS feedback_rate
FROM g ORDER BY course_key NULLS LAST, category NULLS LAST, marketing_source NULLS LAST"""

# The ordered funnel, written with explicit EXISTS tests against first times.
ORDERED_FUNNEL_SQL = f"""
WITH {EVENTS_CTE},
pairs AS (SELECT DISTINCT user_id, course_id FROM ev),
firsts AS (
  SELECT user_id, course_id,
    min(event_timestamp) FILTER (WHERE event_type = 'enrollment') AS fe,
    min(event_timestamp) FILTER (WHERE event_type = 'view') AS fv,
    min(event_timestamp) FILTER (WHERE event_type = 'completion') AS fc,
    bool_or(event_type = 'enrollment') AS any_e
  FROM ev GROUP BY ALL),
camp AS (
  SELECT user_id, course_id, campaign_id FROM (
    SELECT user_id, course_id, campaign_id,
      row_number() OVER (PARTITION BY user_id, course_id ORDER BY event_timestamp, event_id) AS rn
    FROM ev WHERE event_type = 'enrollment' AND event_timestamp IS NOT NULL) WHERE rn = 1)
SELECT f.user_id, f.course_id, camp.campaign_id,
  CAST(f.any_e AS INTEGER) AS did_enroll,
  CAST(EXISTS (SELECT 1 FROM ev x WHERE x.event_type = 'view' AND x.user_id IS NOT DISTINCT FROM f.user_id
       AND x.course_id IS NOT DISTINCT FROM f.course_id AND x.event_timestamp >= f.fe) AS INTEGER) AS did_view,
  CAST(EXISTS (SELECT 1 FROM ev x WHERE x.event_type = 'completion' AND x.user_id IS NOT DISTINCT FROM f.user_id
       AND x.course_id IS NOT DISTINCT FROM f.course_id AND x.event_timestamp >= f.fv) AS INTEGER) AS did_complete,
  CAST(EXISTS (SELECT 1 FROM ev x WHERE x.event_type = 'feedback' AND x.user_id IS NOT DISTINCT FROM f.user_id
       AND x.course_id IS NOT DISTINCT FROM f.course_id AND x.event_timestamp >= f.fc) AS INTEGER) AS did_feedback
FROM firsts f LEFT JOIN camp ON camp.user_id IS NOT DISTINCT FROM f.user_id
  AND camp.course_id IS NOT DISTINCT FROM f.course_id"""

_STAGE_SUMS = """count(*) AS pairs, CAST(sum(did_enroll) AS BIGINT) AS enrolled, CAST(sum(did_view) AS BIGINT) AS viewed,
  CAST(sum(did_complete) AS BIGINT) AS completed, CAST(sum(did_feedback) AS BIGINT) AS feedback"""

FUNNEL_STAGES_SQL = f"""
WITH o AS ({ORDERED_FUNNEL_SQL}), s AS (SELECT {_STAGE_SUMS} FROM o)
SELECT 'enrolled' AS funnel_stage, enrolled AS usercourse_count FROM s
UNION ALL SELECT 'viewed', viewed FROM s
UNION ALL SELECT 'completed', completed FROM s
UNION ALL SELECT 'feedback', feedback FROM s"""

FUNNEL_STEP_RATES_SQL = f"""
WITH o AS ({ORDERED_FUNNEL_SQL}), s AS (SELECT {_STAGE_SUMS} FROM o)
SELECT enrolled AS total_enroll, viewed AS total_views, completed AS total_complete, feedback AS total_feedback,
  CASE WHEN enrolled = 0 THEN 0.0 ELSE viewed / enrolled END AS rate_view,
  CASE WHEN viewed = 0 THEN 0.0 ELSE completed / viewed END AS rate_complete,
  CASE WHEN completed = 0 THEN 0.0 ELSE feedback / completed END AS rate_feedback
FROM s"""

FUNNEL_BY_SEGMENT_SQL = f"""
WITH o AS ({ORDERED_FUNNEL_SQL}),
c AS (SELECT DISTINCT course_id, category FROM courses),
u AS (SELECT DISTINCT user_id, is_premium FROM users)
SELECT c.category, u.is_premium, {_STAGE_SUMS}
FROM o LEFT JOIN c ON o.course_id = c.course_id LEFT JOIN u ON o.user_id = u.user_id
GROUP BY ALL"""

FUNNEL_BY_CAMPAIGN_SQL = f"""
WITH o AS ({ORDERED_FUNNEL_SQL})
SELECT o.campaign_id, k.campaign_name, {_STAGE_SUMS}
FROM o LEFT JOIN campaigns k ON o.campaign_id = k.campaign_id
GROUP BY ALL"""

FUNNEL_BY_MONTH_SQL = f"""
WITH {EVENTS_CTE},
m AS (SELECT *, CAST(date_trunc('month', event_timestamp) AS DATE) AS month FROM ev WHERE event_timestamp IS NOT NULL),
p AS (
  SELECT month, user_id, course_id,
    bool_or(event_type = 'enrollment') AS any_e,
    min(event_timestamp) FILTER (WHERE event_type = 'enrollment') AS fe,
    min(event_timestamp) FILTER (WHERE event_type = 'view') AS fv,
    min(event_timestamp) FILTER (WHERE event_type = 'completion') AS fc
  FROM m GROUP BY ALL),
o AS (
  SELECT p.month, CAST(any_e AS INT) AS did_enroll,
    CAST(EXISTS (SELECT 1 FROM m x WHERE x.month = p.month AND x.event_type = 'view' AND x.user_id IS NOT DISTINCT FROM p.user_id
         AND x.course_id IS NOT DISTINCT FROM p.course_id AND x.event_timestamp >= p.fe) AS INT) AS did_view,
    CAST(EXISTS (SELECT 1 FROM m x WHERE x.month = p.month AND x.event_type = 'completion' AND x.user_id IS NOT DISTINCT FROM p.user_id
         AND x.course_id IS NOT DISTINCT FROM p.course_id AND x.event_timestamp >= p.fv) AS INT) AS did_complete,
    CAST(EXISTS (SELECT 1 FROM m x WHERE x.month = p.month AND x.event_type = 'feedback' AND x.user_id IS NOT DISTINCT FROM p.user_id
         AND x.course_id IS NOT DISTINCT FROM p.course_id AND x.event_timestamp >= p.fc) AS INT) AS did_feedback
  FROM p)
SELECT month, {_STAGE_SUMS} FROM o GROUP BY month"""

SLICED_FUNNEL_SQL = f"""
WITH {EVENTS_CTE},
m AS (SELECT *, CAST(date_trunc('month', event_timestamp) AS DATE) AS month FROM ev WHERE event_timestamp IS NOT NULL),
e AS (
  SELECT month, user_id, course_id, campaign_id, event_timestamp AS fe FROM m WHERE event_type = 'enrollment'
  QUALIFY row_number() OVER (PARTITION BY month, user_id, course_id ORDER BY event_timestamp, event_id) = 1),
p AS (
  SELECT month, user_id, course_id, min(event_timestamp) FILTER (WHERE event_type = 'view') AS fv,
    min(event_timestamp) FILTER (WHERE event_type = 'completion') AS fc,
    max(event_timestamp) FILTER (WHERE event_type = 'view') AS lv, max(event_timestamp) FILTER (WHERE event_type = 'completion') AS lc,
    max(event_timestamp) FILTER (WHERE event_type = 'feedback') AS lf
  FROM m GROUP BY ALL),
u AS (SELECT user_id, any_value(is_premium) AS is_premium FROM users GROUP BY 1)
SELECT p.month, p.course_id, e.campaign_id, u.is_premium, count(*) AS pairs, count(e.fe) AS enrolled,
  count(*) FILTER (WHERE lv >= fe) AS viewed, count(*) FILTER (WHERE lc >= fv) AS completed, count(*) FILTER (WHERE lf >= fc) AS feedback
FROM p LEFT JOIN e ON e.month = p.month AND e.user_id IS NOT DISTINCT FROM p.user_id AND e.course_id IS NOT DISTINCT FROM p.course_id
LEFT JOIN u ON u.user_id = p.user_id GROUP BY 1, 2, 3, 4"""

# Each build of the mart is formed by itself here, while the job forms both in one pass.
STAGE_SHARE_DRIFT_SQL = """
WITH ev AS (
  SELECT 'enrollment' AS t, user_id, course_id, _loaded_at FROM enrollments
  UNION ALL SELECT 'view', user_id, course_id, _loaded_at FROM course_views
  UNION ALL SELECT 'completion', user_id, course_id, _loaded_at FROM completions
  UNION ALL SELECT 'feedback', user_id, course_id, _loaded_at FROM feedbacks),
f AS (
  SELECT DISTINCT 'later' AS build, t, user_id, course_id FROM ev
  UNION ALL SELECT DISTINCT 'earlier', t, user_id, course_id FROM ev WHERE _loaded_at < TIMESTAMP '2024-06-24'),
c AS (
  SELECT build, course_id, t, count(*) AS n FROM f JOIN courses USING (course_id) JOIN users USING (user_id) GROUP BY ALL),
s AS (
  SELECT build, course_id, sum(n)::BIGINT AS total, {shares} FROM c GROUP BY ALL)
SELECT l.course_id, coalesce(e.total, 0), l.total, {changes}
FROM (FROM s WHERE build = 'later') l LEFT JOIN (FROM s WHERE build = 'earlier') e ON e.course_id = l.course_id""".format(
    shares=", ".join(f"floor((20000 * coalesce(sum(n) FILTER (WHERE t = '{t}'), 0) + sum(n)) / (2 * sum(n))) AS {t}" for t in EVENT_TYPES),
    changes=", ".join(f"(l.{t} - e.{t}) / 100" for t in EVENT_TYPES))

STAGE_FIRST_TIMES_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_type, event_id, user_id, course_id, event_timestamp,
  min(event_timestamp) FILTER (WHERE event_type = 'enrollment') OVER w AS min_enroll_dt,
  min(event_timestamp) FILTER (WHERE event_type = 'view') OVER w AS min_view_dt,
  min(event_timestamp) FILTER (WHERE event_type = 'completion') OVER w AS min_complete_dt
FROM ev WINDOW w AS (PARTITION BY user_id, course_id)"""

# Text form of a key part: decimal integers, millisecond timestamps, null token.
_K = "coalesce(CAST({} AS VARCHAR), '_dbt_utils_surrogate_key_null_')"
_KT = "coalesce(strftime({}, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')"

SURROGATE_KEY_SQL = f"""
SELECT enrollment_id, user_id, course_id, enrollment_date,
  md5({_K.format('enrollment_id')} || '-' || {_K.format('user_id')} || '-' || {_K.format('course_id')}
      || '-' || {_KT.format('enrollment_date')}) AS event_sk
FROM enrollments"""

EVENT_LOG_SQL = f"""
WITH b AS (
  SELECT 'enrollment' AS event_type, enrollment_id AS event_id, user_id, course_id, enrollment_date AS event_timestamp,
    campaign_id, source AS enrollment_source, is_trial AS enrollment_is_trial, updated_at AS enrollment_updated_at,
    CAST(NULL AS BIGINT) AS view_duration, CAST(NULL AS DOUBLE) AS completion_score, CAST(NULL AS BIGINT) AS completion_days,
    CAST(NULL AS DOUBLE) AS feedback_rating, CAST(NULL AS BIGINT) AS feedback_helpful_votes FROM enrollments
  UNION ALL SELECT 'view', view_id, user_id, course_id, view_date, NULL, NULL, NULL, NULL, duration_seconds, NULL, NULL, NULL, NULL
    FROM course_views
  UNION ALL SELECT 'completion', completion_id, user_id, course_id, completion_date, NULL, NULL, NULL, NULL, NULL, score,
    time_to_complete_days, NULL, NULL FROM completions
  UNION ALL SELECT 'feedback', feedback_id, user_id, course_id, submitted_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    rating, helpful_votes FROM feedbacks)
SELECT md5({_K.format('event_id')} || '-' || {_K.format('user_id')} || '-' || {_K.format('course_id')}
      || '-' || {_KT.format('event_timestamp')}) AS event_sk, *
FROM b"""

FCT_EVENTS_SQL = f"""
SELECT event_sk, event_type, event_id, user_id, course_id, event_timestamp, CAST(event_timestamp AS DATE) AS event_date,
  campaign_id, enrollment_source, enrollment_is_trial, view_duration, completion_score, completion_days,
  feedback_rating, feedback_helpful_votes
FROM ({EVENT_LOG_SQL})"""

EVENT_FLAGS_SQL = f"""
SELECT event_sk, event_type, CAST(event_type = 'view' AS INT) AS did_view, CAST(event_type = 'enrollment' AS INT) AS did_enroll,
  CAST(event_type = 'completion' AS INT) AS did_complete, CAST(event_type = 'feedback' AS INT) AS did_feedback
FROM ({EVENT_LOG_SQL})"""

DIM_DATE_SQL = f"""
WITH {EVENTS_CTE}, d AS (SELECT DISTINCT CAST(event_timestamp AS DATE) AS date_key FROM ev)
SELECT date_key, CAST(month(date_key) AS BIGINT) AS month, CAST(weekofyear(date_key) AS BIGINT) AS week_of_year,
  CAST(year(date_key) AS BIGINT) AS year, CAST(dayofweek(date_key) AS BIGINT) AS day_of_week
FROM d"""

DIM_USERS_SQL = """
SELECT md5(CAST(user_id AS VARCHAR)) AS user_sk, user_id, lower(email) AS email, signup_date, gender, country, age,
  marketing_source, is_premium
FROM users"""

DIM_COURSES_SQL = """
SELECT md5(CAST(course_id AS VARCHAR)) AS course_sk, course_id, category, level, duration_hours, language,
  instructor_id, price, release_date, is_certified, updated_at
FROM courses"""

DIM_CAMPAIGNS_SQL = """
SELECT md5(CAST(campaign_id AS VARCHAR)) AS campaign_sk, campaign_id, campaign_name, CAST(start_date AS DATE) AS start_date,
  CAST(end_date AS DATE) AS end_date, clicks, signups, enrollments, created_at, updated_at
FROM campaigns"""

EVENT_STAR_SQL = f"""
WITH {EVENTS_CTE}
SELECT ev.event_type, ev.event_id, CAST(ev.event_timestamp AS DATE) AS event_date,
  CAST(year(ev.event_timestamp) AS BIGINT) AS year, CAST(month(ev.event_timestamp) AS BIGINT) AS month,
  ev.user_id, u.marketing_source, u.is_premium, ev.course_id, c.category, ev.campaign_id, k.campaign_name
FROM ev LEFT JOIN users u ON ev.user_id = u.user_id LEFT JOIN courses c ON ev.course_id = c.course_id
LEFT JOIN campaigns k ON ev.campaign_id = k.campaign_id"""


def funnel_mart_by_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marketing funnel mart with user-course pairs as the denominator: rates read as conversions."""
    mart = funnel.funnel_mart(enriched_funnel(Bronze(spark, source_dir)), denominator="users")
    return mart.orderBy(*[F.asc_nulls_last(k) for k in funnel.MART_KEYS])


def ordered_funnel_by_campaign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered funnel keyed by user, course and campaign.

    Only enrollments carry a campaign, so views, completions and reviews land
    in the pair's null-campaign group; this shows how a campaign-keyed funnel
    loses every later stage, against :func:`ordered_funnel`.
    """
    b = Bronze(spark, source_dir)
    events = ev.events_from_feeds(b.enrollments, b.course_views, b.completions, b.feedbacks, payload=True)
    return funnel.ordered_funnel(events, keys=("user_id", "course_id", "campaign_id"), with_campaign=False)


FUNNEL_MART_BY_USERS_SQL = f"""
WITH e AS ({ENRICHED_FUNNEL_SQL}),
p AS (SELECT user_key, course_key, category, marketing_source, max(total_enrolls) AS te, max(total_views) AS tv,
        max(total_completes) AS tc, max(total_feedbacks) AS tf FROM e GROUP BY ALL),
g AS (SELECT course_key, category, marketing_source, count(*) AS total,
        count(*) FILTER (WHERE te > 0) AS ne, count(*) FILTER (WHERE tv > 0) AS nv,
        count(*) FILTER (WHERE tc > 0) AS nc, count(*) FILTER (WHERE tf > 0) AS nf FROM p GROUP BY ALL)
SELECT course_key, category, marketing_source, total AS total_users_in_segment,
  ne AS enrolled_users, nv AS viewed_users, nc AS completed_users, nf AS feedback_users,
  {_PCT.format(n="ne")} AS enrollment_rate, {_PCT.format(n="nv")} AS view_rate,
  {_PCT.format(n="nc")} AS completion_rate, {_PCT.format(n="nf")} AS feedback_rate
FROM g ORDER BY course_key NULLS LAST, category NULLS LAST, marketing_source NULLS LAST"""

ORDERED_FUNNEL_BY_CAMPAIGN_KEY_SQL = f"""
WITH {EVENTS_CTE},
k AS (SELECT user_id, course_id, campaign_id,
        bool_or(event_type = 'enrollment') AS any_e,
        min(event_timestamp) FILTER (WHERE event_type = 'enrollment') AS fe,
        min(event_timestamp) FILTER (WHERE event_type = 'view') AS fv,
        min(event_timestamp) FILTER (WHERE event_type = 'completion') AS fc,
        max(event_timestamp) FILTER (WHERE event_type = 'view') AS lv,
        max(event_timestamp) FILTER (WHERE event_type = 'completion') AS lc,
        max(event_timestamp) FILTER (WHERE event_type = 'feedback') AS lf
      FROM ev GROUP BY ALL)
SELECT user_id, course_id, campaign_id, CAST(any_e AS INT) AS did_enroll,
  CAST(coalesce(lv >= fe, false) AS INT) AS did_view, CAST(coalesce(lc >= fv, false) AS INT) AS did_complete,
  CAST(coalesce(lf >= fc, false) AS INT) AS did_feedback
FROM k"""
