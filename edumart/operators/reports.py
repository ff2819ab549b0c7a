"""Course, campaign and click-stream reports over the bronze feeds.

Facts are aggregated before they meet a dimension (one row per course,
campaign or instructor), so the joins carry aggregates, never raw events, and
a hot course or user is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _first_per_id(df: DataFrame, id_col: str, *cols: str) -> DataFrame:
    """One row per non-null id of a feed whose repeated ids are copies."""
    return df.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(*[F.first(c).alias(c) for c in cols])


def campaign_performance(campaigns: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per campaign: attributed enrollments and users, budget, cost per enrollment, click-through rate."""
    attributed = (
        enrollments.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count_distinct("enrollment_id").alias("attributed_enrollments"),
            F.count_distinct("user_id").alias("attributed_users"),
        )
    )
    j = campaigns.join(attributed, "campaign_id", "left")
    n = F.coalesce("attributed_enrollments", F.lit(0)).cast("long")
    return j.select(
        "campaign_id",
        "campaign_name",
        "platform",
        F.col("budget_usd").cast("double").alias("budget_usd"),
        n.alias("attributed_enrollments"),
        F.coalesce("attributed_users", F.lit(0)).cast("long").alias("attributed_users"),
        F.col("enrollments").cast("long").alias("reported_enrollments"),
        F.when(n > 0, F.col("budget_usd") / n).cast("double").alias("cost_per_enrollment"),
        F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")).cast("double").alias("click_through_rate"),
    )


def course_engagement_daily(course_views: DataFrame) -> DataFrame:
    """Per course and view day: view rows, distinct viewers and total seconds viewed."""
    v = course_views.filter(F.col("view_date").isNotNull() & F.col("course_id").isNotNull())
    return v.groupBy("course_id", F.to_date("view_date").alias("view_day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("viewers"),
        F.sum("duration_seconds").cast("long").alias("total_seconds"),
    )


def course_rating_summary(feedbacks: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course: distinct reviews, mean rating and total helpful votes (one value per review id)."""
    reviews = _first_per_id(feedbacks, "feedback_id", "course_id", "rating", "helpful_votes")
    per_course = reviews.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.sum("helpful_votes").cast("long").alias("helpful_votes"),
    )
    j = courses.select("course_id", "category").join(per_course, "course_id", "left")
    return j.select(
        "course_id", "category", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.col("avg_rating").cast("double"), "helpful_votes",
    )


def instructor_summary(instructors: DataFrame, courses: DataFrame, enrollments: DataFrame,
                       completions: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Per instructor: courses taught, distinct enrollments and completions, mean review rating."""
    teach = courses.select("course_id", "instructor_id").filter(F.col("instructor_id").isNotNull())
    n_courses = teach.groupBy("instructor_id").agg(F.count(F.lit(1)).alias("courses"))
    # A course may appear once per courses row; count each fact id once per instructor.
    owners = teach.distinct()
    enr = (enrollments.filter(F.col("enrollment_id").isNotNull()).select("enrollment_id", "course_id")
           .join(owners, "course_id").groupBy("instructor_id")
           .agg(F.count_distinct("enrollment_id").alias("enrollments")))
    com = (completions.filter(F.col("completion_id").isNotNull()).select("completion_id", "course_id")
           .join(owners, "course_id").groupBy("instructor_id")
           .agg(F.count_distinct("completion_id").alias("completions")))
    rev = _first_per_id(feedbacks, "feedback_id", "course_id", "rating")
    rat = rev.join(owners, "course_id").groupBy("instructor_id").agg(F.avg("rating").alias("avg_rating"))
    j = (instructors.select("instructor_id", "full_name", "verified")
         .join(n_courses, "instructor_id", "left")
         .join(enr, "instructor_id", "left")
         .join(com, "instructor_id", "left")
         .join(rat, "instructor_id", "left"))
    return j.select(
        "instructor_id", "full_name", "verified",
        F.coalesce("courses", F.lit(0)).cast("long").alias("courses"),
        F.coalesce("enrollments", F.lit(0)).cast("long").alias("enrollments"),
        F.coalesce("completions", F.lit(0)).cast("long").alias("completions"),
        F.col("avg_rating").cast("double"),
    )


def top_viewed_courses(course_views: DataFrame, courses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` courses with the most view rows (ties by id), ranked, with their category.

    The limit is the report itself: Spark keeps a per-partition top-k and merges
    them, so no full sort of all courses is needed.
    """
    counts = course_views.filter(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.desc("views"), F.asc("course_id")).limit(k)
    # At most k rows here, so one partition ranks them.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("views"), F.asc("course_id"))))
    # Course ids are unique, so the lookup adds at most one category per course.
    cats = courses.select("course_id", "category")
    return ranked.join(cats, "course_id", "left").select(
        F.col("rank").cast("int"), "course_id", F.col("views").cast("long"), "category"
    )


def interaction_sessions(user_interactions: DataFrame) -> DataFrame:
    """Per recorded session id: user, first and last event, events, distinct event types, device.

    The smallest device name is taken over distinct (session, device) pairs:
    a minimum over text has no fixed-width buffer and would sort every row,
    while the pairs are about one per session.
    """
    s = user_interactions.filter(F.col("session_id").isNotNull())
    main = s.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_type").alias("distinct_types"),
    )
    devices = (s.filter(F.col("device_type").isNotNull()).select("session_id", "device_type").distinct()
               .groupBy("session_id").agg(F.min("device_type").alias("device_type")))
    return main.join(devices, "session_id", "left").select(
        "session_id", "user_id", "first_event", "last_event", "events", "distinct_types", "device_type")


def view_duration_quantiles(course_views: DataFrame, courses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of view durations per course category.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error is
    at most 1/``accuracy`` of the group size, and returns observed values.
    """
    cats = courses.select("course_id", "category")  # course ids are unique
    v = course_views.filter(F.col("duration_seconds").isNotNull()).select("course_id", "duration_seconds")
    j = v.join(cats, "course_id", "left")
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    out = j.groupBy("category").agg(F.count(F.lit(1)).alias("views"), q.alias("q"))
    return out.select(
        "category", F.col("views").cast("long"),
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
