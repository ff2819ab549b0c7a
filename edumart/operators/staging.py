"""Silver staging: typed, renamed and keyed views of single bronze tables.

Every function keeps every input row: nothing is deduplicated, trimmed,
filled or filtered, so data tests downstream see the feeds as delivered.
Casts are explicit so a drifting source type is caught here, not in a mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.functions.keys import surrogate_key

TS = "timestamp_ntz"


def stg_users(users: DataFrame) -> DataFrame:
    """Users with ``user_sk``, lowercased email and fixed types."""
    return users.select(
        surrogate_key(F.col("user_id").cast("long")).alias("user_sk"),
        F.col("user_id").cast("long").alias("user_id"),
        F.lower("email").alias("email"),
        F.col("full_name").cast("string").alias("full_name"),
        F.col("signup_date").cast("date").alias("signup_date"),
        F.col("gender").cast("string").alias("gender"),
        F.col("marketing_source").cast("string").alias("marketing_source"),
        F.col("country").cast("string").alias("country"),
        F.col("age").cast("long").alias("age"),
        F.col("interests").cast("string").alias("interests"),
        F.col("is_premium").cast("boolean").alias("is_premium"),
        F.col("created_at").cast(TS).alias("created_at"),
        F.col("updated_at").cast(TS).alias("updated_at"),
    )


def stg_courses(courses: DataFrame) -> DataFrame:
    """Courses with ``course_sk``; title, description and created_at are not carried."""
    return courses.select(
        surrogate_key(F.col("course_id").cast("long")).alias("course_sk"),
        F.col("course_id").cast("long").alias("course_id"),
        F.col("category").cast("string").alias("category"),
        F.col("level").cast("string").alias("level"),
        F.col("duration_hours").cast("double").alias("duration_hours"),
        F.col("language").cast("string").alias("language"),
        F.col("instructor_id").cast("long").alias("instructor_id"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("release_date").cast("date").alias("release_date"),
        F.col("is_certified").cast("boolean").alias("is_certified"),
        F.col("updated_at").cast(TS).alias("updated_at"),
    )


def stg_instructors(instructors: DataFrame) -> DataFrame:
    """Instructors; the id is taken as an integer before it is hashed."""
    iid = F.col("instructor_id").cast("long")
    return instructors.select(
        surrogate_key(iid).alias("instructor_sk"),
        iid.alias("instructor_id"),
        F.col("full_name").cast("string").alias("full_name"),
        F.col("expertise").cast("string").alias("expertise"),
        F.col("rating").cast("double").alias("rating"),
        F.col("years_of_experience").cast("long").alias("years_of_experience"),
        F.col("verified").cast("boolean").alias("verified"),
        F.col("country").cast("string").alias("country"),
        F.col("created_at").cast(TS).alias("created_at"),
        F.col("updated_at").cast(TS).alias("updated_at"),
    )


def stg_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns with calendar dates (time of day dropped) and integer counters."""
    return campaigns.select(
        surrogate_key(F.col("campaign_id").cast("long")).alias("campaign_sk"),
        F.col("campaign_id").cast("long").alias("campaign_id"),
        F.col("campaign_name").cast("string").alias("campaign_name"),
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        F.col("budget_usd").cast("double").alias("budget_usd"),
        F.col("platform").cast("string").alias("platform"),
        F.col("target_audience").cast("string").alias("target_audience"),
        F.col("cta").cast("string").alias("cta"),
        F.col("impressions").cast("long").alias("impressions"),
        F.col("clicks").cast("long").alias("clicks"),
        F.col("signups").cast("long").alias("signups"),
        F.col("enrollments").cast("long").alias("enrollments"),
        F.col("created_at").cast(TS).alias("created_at"),
        F.col("updated_at").cast(TS).alias("updated_at"),
    )


INTERACTION_COLUMNS = [
    ("timestamp", "interaction_timestamp", TS),
    ("event_type", "interaction_type", "string"),
    ("device_type", "interaction_device_type", "string"),
    ("location", "interaction_location", "string"),
    ("referral_source", "interaction_referral_source", "string"),
    ("session_duration_seconds", "interaction_session_duration_seconds", "long"),
    ("session_id", "interaction_session_id", "string"),
    ("created_at", "interaction_created_at", TS),
    ("updated_at", "interaction_updated_at", TS),
    ("event_category", "interaction_event_category", "string"),
]


def stg_interactions(user_interactions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The click stream with ``interaction_``-prefixed typed columns; event type case is kept.

    ``keep`` names source columns carried along unchanged (such as the load time).
    A prefixed column that the feed doesn't have yet is left out.
    """
    return user_interactions.select(
        F.col("interaction_id").cast("long").alias("interaction_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("course_id").cast("long").alias("course_id"),
        *[F.col(src).cast(t).alias(dst) for src, dst, t in INTERACTION_COLUMNS if src in user_interactions.columns],
        *keep,
    )


def base_enrollments(enrollments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The base columns; ``keep`` names source columns carried along unchanged (such as the load time)."""
    return enrollments.select(
        F.col("enrollment_id").cast("long").alias("enrollment_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("course_id").cast("long").alias("course_id"),
        F.col("enrollment_date").cast(TS).alias("event_timestamp"),
        F.col("campaign_id").cast("long").alias("campaign_id"),
        F.col("source").cast("string").alias("enrollment_source"),
        F.col("is_trial").cast("boolean").alias("enrollment_is_trial"),
        F.col("updated_at").cast(TS).alias("enrollment_updated_at"),
        *keep,
    )


def base_views(course_views: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The base columns; ``keep`` names source columns carried along unchanged (such as the load time)."""
    return course_views.select(
        F.col("view_id").cast("long").alias("view_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("course_id").cast("long").alias("course_id"),
        F.col("view_date").cast(TS).alias("event_timestamp"),
        F.col("duration_seconds").cast("long").alias("view_duration"),
        F.col("session_id").cast("string").alias("view_session_id"),
        *keep,
    )


def base_completions(completions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The base columns; ``keep`` names source columns carried along unchanged (such as the load time)."""
    return completions.select(
        F.col("completion_id").cast("long").alias("completion_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("course_id").cast("long").alias("course_id"),
        F.col("completion_date").cast(TS).alias("event_timestamp"),
        F.col("score").cast("double").alias("completion_score"),
        F.col("time_to_complete_days").cast("long").alias("completion_days"),
        *keep,
    )


def base_feedbacks(feedbacks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The base columns; ``keep`` names source columns carried along unchanged (such as the load time)."""
    return feedbacks.select(
        F.col("feedback_id").cast("long").alias("feedback_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("course_id").cast("long").alias("course_id"),
        F.col("submitted_at").cast(TS).alias("event_timestamp"),
        F.col("rating").cast("double").alias("feedback_rating"),
        F.col("helpful_votes").cast("long").alias("feedback_helpful_votes"),
        *keep,
    )


# Base builder and id column per event feed.
BASES = {
    "enrollments": (base_enrollments, "enrollment_id"),
    "course_views": (base_views, "view_id"),
    "completions": (base_completions, "completion_id"),
    "feedbacks": (base_feedbacks, "feedback_id"),
}
