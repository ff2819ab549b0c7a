"""The unified event log: the four learning feeds as one tagged, sparse relation.

The event type is a literal per union branch, so a filter on it prunes whole
branches (and their scans) at planning time.  Payload columns that a feed
lacks are typed nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from edumart.functions.keys import surrogate_key
from edumart.operators import staging

TS = "timestamp_ntz"
TS_TYPE = TimestampNTZType()

# Tags of the four funnel feeds, in union order.
EVENT_TYPES = ("enrollment", "view", "completion", "feedback")

# Payload columns of the event log: name, type and the feed that fills it.
PAYLOAD = [
    ("campaign_id", "long", "enrollment"),
    ("enrollment_source", "string", "enrollment"),
    ("enrollment_is_trial", "boolean", "enrollment"),
    ("enrollment_updated_at", TS, "enrollment"),
    ("view_duration", "long", "view"),
    ("completion_score", "double", "completion"),
    ("completion_days", "long", "completion"),
    ("feedback_rating", "double", "feedback"),
    ("feedback_helpful_votes", "long", "feedback"),
]

_BASE_ID = {"enrollment": "enrollment_id", "view": "view_id", "completion": "completion_id", "feedback": "feedback_id"}


def event_key() -> F.Column:
    """``event_sk``: hash of the feed id, user, course and event time."""
    return surrogate_key("event_id", "user_id", "course_id", "event_timestamp", types=[None, None, None, TS_TYPE])


def _branch(base: DataFrame, event_type: str, payload: bool) -> DataFrame:
    cols = [
        F.lit(event_type).alias("event_type"),
        F.col(_BASE_ID[event_type]).alias("event_id"),
        F.col("user_id"),
        F.col("course_id"),
        F.col("event_timestamp"),
    ]
    if payload:
        for name, dtype, owner in PAYLOAD:
            cols.append((F.col(name) if owner == event_type else F.lit(None)).cast(dtype).alias(name))
    return base.select(*cols)


def union_bases(enrollments: DataFrame, views: DataFrame, completions: DataFrame, feedbacks: DataFrame,
                payload: bool = True) -> DataFrame:
    """Bag union of the four base tables, tagged by type; without payload only the shared columns."""
    out = None
    for base, tag in zip((enrollments, views, completions, feedbacks), EVENT_TYPES):
        branch = _branch(base, tag, payload)
        out = branch if out is None else out.unionByName(branch)
    return out


def stg_events(enrollments: DataFrame, views: DataFrame, completions: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """The event log over the four *base* tables: ``event_sk``, tag, shared columns, payloads."""
    u = union_bases(enrollments, views, completions, feedbacks, payload=True)
    return u.select(event_key().alias("event_sk"), *u.columns)


def events_from_feeds(enrollments: DataFrame, course_views: DataFrame, completions: DataFrame,
                      feedbacks: DataFrame, payload: bool = False) -> DataFrame:
    """The event log straight from the four bronze feeds (staging applied on the way)."""
    return union_bases(
        staging.base_enrollments(enrollments),
        staging.base_views(course_views),
        staging.base_completions(completions),
        staging.base_feedbacks(feedbacks),
        payload=payload,
    )


def fct_events(events: DataFrame) -> DataFrame:
    """Event fact: the event log with its calendar date and without the enrollment update time."""
    cols = [c for c in events.columns if c != "enrollment_updated_at"]
    at = cols.index("event_timestamp") + 1
    cols.insert(at, "event_date")
    return events.withColumn("event_date", F.col("event_timestamp").cast("date")).select(*cols)


def event_flags(events: DataFrame) -> DataFrame:
    """One-hot stage flags per event of the four funnel types (other types are dropped)."""
    t = F.col("event_type")
    return events.filter(t.isin(*EVENT_TYPES)).select(
        "event_sk",
        "event_type",
        (t == "view").cast("int").alias("did_view"),
        (t == "enrollment").cast("int").alias("did_enroll"),
        (t == "completion").cast("int").alias("did_complete"),
        (t == "feedback").cast("int").alias("did_feedback"),
    )


def enrollment_keys(enrollments: DataFrame) -> DataFrame:
    """Each enrollment row with its ``event_sk``."""
    return enrollments.select(
        F.col("enrollment_id").cast("long").alias("enrollment_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("course_id").cast("long").alias("course_id"),
        F.col("enrollment_date").cast(TS).alias("enrollment_date"),
        surrogate_key("enrollment_id", "user_id", "course_id", "enrollment_date",
                      types=[None, None, None, TS_TYPE]).alias("event_sk"),
    )
