"""Bronze sources: the raw feeds as their loaders land them, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine raw feeds of the course platform.
ENTITY_TABLES = ("users", "courses", "instructors", "campaigns")
EVENT_FEEDS = ("enrollments", "course_views", "completions", "feedbacks")
CLICK_STREAM = "user_interactions"
BRONZE_TABLES = ENTITY_TABLES + EVENT_FEEDS + (CLICK_STREAM,)

# Per event feed: its id column and its event-time column.
FEED_ID = {
    "enrollments": "enrollment_id",
    "course_views": "view_id",
    "completions": "completion_id",
    "feedbacks": "feedback_id",
    "user_interactions": "interaction_id",
}
FEED_TIME = {
    "enrollments": "enrollment_date",
    "course_views": "view_date",
    "completions": "completion_date",
    "feedbacks": "submitted_at",
    "user_interactions": "timestamp",
}
# The load-time column declared for each source, used by freshness reports.
LOADED_AT_FIELD = {
    "users": "updated_at",
    "courses": "updated_at",
    "instructors": "updated_at",
    "campaigns": "updated_at",
    "enrollments": "updated_at",
    "course_views": "view_date",
    "completions": "completion_date",
    "feedbacks": "updated_at",
    "user_interactions": "created_at",
}

# Column separator of each table when it lands as CSV.
CSV_SEPARATOR = {name: ("," if name in ("users", "campaigns") else ";") for name in BRONZE_TABLES}


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one bronze table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Bronze:
    """Lazy access to the bronze tables of one folder, by attribute or name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_bronze(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in BRONZE_TABLES:
            return self[name]
        raise AttributeError(name)


# Declared types of the bronze tables, used when a feed lands as text (CSV).
BRONZE_DDL = {
    "users": "user_id BIGINT, email STRING, full_name STRING, signup_date DATE, gender STRING, country STRING, "
             "age BIGINT, education_level STRING, employment_status STRING, interests STRING, "
             "marketing_source STRING, is_premium BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "courses": "course_id BIGINT, title STRING, description STRING, category STRING, level STRING, "
               "duration_hours DOUBLE, language STRING, instructor_id BIGINT, price DECIMAL(10,2), "
               "release_date DATE, is_certified BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "instructors": "instructor_id BIGINT, full_name STRING, expertise STRING, rating DOUBLE, "
                   "years_of_experience BIGINT, verified BOOLEAN, country STRING, created_at TIMESTAMP_NTZ, "
                   "updated_at TIMESTAMP_NTZ",
    "campaigns": "campaign_id BIGINT, campaign_name STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, "
                 "budget_usd DOUBLE, platform STRING, target_audience STRING, cta STRING, impressions BIGINT, "
                 "clicks BIGINT, signups BIGINT, enrollments BIGINT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "enrollments": "enrollment_id BIGINT, user_id BIGINT, course_id BIGINT, enrollment_date TIMESTAMP_NTZ, "
                   "campaign_id BIGINT, source STRING, is_trial BOOLEAN, updated_at TIMESTAMP_NTZ, "
                   "_loaded_at TIMESTAMP_NTZ",
    "course_views": "view_id BIGINT, user_id BIGINT, course_id BIGINT, view_date TIMESTAMP_NTZ, "
                    "duration_seconds BIGINT, from_landing_page BOOLEAN, session_id STRING, _loaded_at TIMESTAMP_NTZ",
    "completions": "completion_id BIGINT, user_id BIGINT, course_id BIGINT, completion_date TIMESTAMP_NTZ, "
                   "score DOUBLE, time_to_complete_days BIGINT, _loaded_at TIMESTAMP_NTZ",
    "feedbacks": "feedback_id BIGINT, user_id BIGINT, course_id BIGINT, rating DOUBLE, submitted_at TIMESTAMP_NTZ, "
                 "helpful_votes BIGINT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, _loaded_at TIMESTAMP_NTZ",
    "user_interactions": "interaction_id BIGINT, user_id BIGINT, event_type STRING, course_id BIGINT, "
                         "timestamp TIMESTAMP_NTZ, device_type STRING, location STRING, referral_source STRING, "
                         "session_duration_seconds BIGINT, session_id STRING, created_at TIMESTAMP_NTZ, "
                         "updated_at TIMESTAMP_NTZ, event_category STRING, _loaded_at TIMESTAMP_NTZ",
}
