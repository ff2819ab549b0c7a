"""Gold star schema: dimensions over the staged entities, and events related to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.functions.calendar import date_parts


def dim_users(stg_users: DataFrame) -> DataFrame:
    return stg_users.select(
        "user_sk", "user_id", "email", "signup_date", "gender", "country", "age", "marketing_source", "is_premium"
    )


def dim_courses(stg_courses: DataFrame) -> DataFrame:
    return stg_courses.select(
        "course_sk", "course_id", "category", "level", "duration_hours", "language",
        "instructor_id", "price", "release_date", "is_certified", "updated_at",
    )


def dim_campaigns(stg_campaigns: DataFrame) -> DataFrame:
    return stg_campaigns.select(
        "campaign_sk", "campaign_id", "campaign_name", "start_date", "end_date",
        "clicks", "signups", "enrollments", "created_at", "updated_at",
    )


def dim_date(events: DataFrame) -> DataFrame:
    """The calendar dates on which some event occurred, with their parts.

    One distinct over the dates (not over the timestamps); a null event time
    gives one all-null row.
    """
    dates = events.select(F.col("event_timestamp").cast("date").alias("date_key")).distinct()
    return dates.select("date_key", *date_parts("date_key"))


def event_star(events: DataFrame, users: DataFrame, courses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every event related to its date, user, course and campaign (left joins keep every event).

    ``events`` carries ``event_type, event_id, user_id, course_id,
    event_timestamp, campaign_id``.  A user listed n times yields n rows.
    """
    u = users.select("user_id", "marketing_source", "is_premium")
    c = courses.select("course_id", "category")
    k = campaigns.select("campaign_id", "campaign_name")
    dated = events.withColumn("event_date", F.col("event_timestamp").cast("date"))
    joined = dated.join(u, "user_id", "left").join(c, "course_id", "left").join(k, "campaign_id", "left")
    return joined.select(
        "event_type",
        "event_id",
        "event_date",
        F.year("event_date").cast("long").alias("year"),
        F.month("event_date").cast("long").alias("month"),
        "user_id",
        "marketing_source",
        "is_premium",
        "course_id",
        "category",
        "campaign_id",
        "campaign_name",
    )
