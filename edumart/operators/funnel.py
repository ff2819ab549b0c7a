"""Conversion funnels over the unified event log.

Two funnels live here.

* The *stage-share* funnel (``user_course_funnel`` -> ``enrich_funnel`` ->
  ``funnel_mart``): one row per user, course and event type, then per course,
  category and marketing source the share of those rows in each stage.
* The *ordered* funnel (``ordered_funnel`` and the reports on it): per user and
  course, whether each stage followed the previous stage's first occurrence.

Both are single aggregations with map-side partial aggregation, so a hot
course or user is combined inside each task before the shuffle.  The ordered
funnel needs no window and no self-join: "some view at or after the first
enrollment" is the same test as "the latest view is at or after the first
enrollment", so per pair we only need minima and maxima of event times.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumart.functions.calendar import month_start, ts_literal
from edumart.functions.numeric import percent, ratio

PAIR = ("user_id", "course_id")
# Funnel stage labels, in funnel order, and the flag each one counts.
STAGES = (("enrolled", "did_enroll"), ("viewed", "did_view"), ("completed", "did_complete"), ("feedback", "did_feedback"))


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def _time_of(event_type: str) -> Column:
    return F.when(_is(event_type), F.col("event_timestamp"))


# ---------------------------------------------------------------------------
# Stage-share funnel
# ---------------------------------------------------------------------------

def user_course_funnel(events: DataFrame) -> DataFrame:
    """One row per (user_id, course_id, event_type): first event time and per-type row counts.

    Exactly one of the four totals is positive in each row, and the totals add
    up to the number of event rows.  Null ids are group values.
    """
    groups = events.groupBy("user_id", "course_id", "event_type").agg(
        F.min("event_timestamp").alias("first_event_time"), F.count(F.lit(1)).alias("n"))
    return groups.select("user_id", "course_id", "event_type", "first_event_time", *stage_totals("n"))


def stage_totals(count: str) -> list[Column]:
    """The four totals of a funnel row: its ``count`` under its own event type, 0 under the others."""
    names = {"view": "total_views", "enrollment": "total_enrolls", "completion": "total_completes", "feedback": "total_feedbacks"}
    return [F.when(_is(tag), F.col(count)).otherwise(0).cast("long").alias(name) for tag, name in names.items()]


FUNNEL_COLUMNS = [
    "user_id", "course_id", "event_type", "first_event_time",
    "total_views", "total_enrolls", "total_completes", "total_feedbacks",
]
ENRICHED_COLUMNS = FUNNEL_COLUMNS + ["category", "marketing_source", "course_key", "user_key"]


def enrich_funnel(funnel: DataFrame, courses: DataFrame, users: DataFrame) -> DataFrame:
    """Funnel rows with the course category and the user's marketing source.

    Inner equi-joins: null or unknown ids drop out, and a dimension row listed
    n times multiplies its matches n times.  The dimensions are joined on their
    natural ids; adaptive execution broadcasts a side only when its measured
    size is under the broadcast threshold and sort-merges otherwise.
    """
    c = courses.select("course_id", "category")
    u = users.select("user_id", "marketing_source")
    return (
        funnel.join(c, "course_id").join(u, "user_id")
        .withColumn("course_key", F.col("course_id"))
        .withColumn("user_key", F.col("user_id"))
        .select(*ENRICHED_COLUMNS)
    )


MART_KEYS = ("course_key", "category", "marketing_source")


def funnel_mart(enriched: DataFrame, denominator: str = "rows") -> DataFrame:
    """Per course, category and marketing source: stage counts and their percentage shares.

    With ``denominator="rows"`` the rates are shares of the segment's
    user-course-stage rows, so the four add up to 100 (up to rounding).  With
    ``denominator="users"`` rows are first folded to one per distinct
    user-course pair, so each rate is the share of the segment's pairs that
    reached the stage, a conversion rate.  Rows are ordered by the
    keys, nulls last.
    """
    if denominator == "users":
        enriched = fold_to_pairs(enriched)
    elif denominator != "rows":
        raise ValueError(f"unknown denominator {denominator!r}")
    counts = enriched.groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("total_users_in_segment"),
        F.count_if(F.col("total_enrolls") > 0).alias("enrolled_users"),
        F.count_if(F.col("total_views") > 0).alias("viewed_users"),
        F.count_if(F.col("total_completes") > 0).alias("completed_users"),
        F.count_if(F.col("total_feedbacks") > 0).alias("feedback_users"),
    )
    total = F.col("total_users_in_segment")
    return counts.select(
        *MART_KEYS,
        "total_users_in_segment",
        "enrolled_users",
        "viewed_users",
        "completed_users",
        "feedback_users",
        percent("enrolled_users", total).alias("enrollment_rate"),
        percent("viewed_users", total).alias("view_rate"),
        percent("completed_users", total).alias("completion_rate"),
        percent("feedback_users", total).alias("feedback_rate"),
    ).orderBy(*[F.asc_nulls_last(k) for k in MART_KEYS])


def fold_to_pairs(enriched: DataFrame) -> DataFrame:
    """One row per distinct user-course pair of each segment with each stage's total.

    Each funnel row fills only its own stage's total, so the maximum per pair
    gathers all four; repeated (identical) user rows fold into one pair.
    """
    totals = ("total_views", "total_enrolls", "total_completes", "total_feedbacks")
    return enriched.groupBy("user_key", *MART_KEYS).agg(*[F.max(c).alias(c) for c in totals])


# ---------------------------------------------------------------------------
# Ordered funnel
# ---------------------------------------------------------------------------

def stage_times(events: DataFrame, keys=PAIR, with_campaign: bool = True) -> DataFrame:
    """Per key: first enrollment/view/completion times, latest view/completion/feedback times.

    ``events`` carries ``event_type``, ``event_timestamp`` and the keys; with
    ``with_campaign`` also ``event_id`` and ``campaign_id``, and the campaign of
    the earliest-timed enrollment (ties by the smallest id) is kept.
    """
    aggs = [
        F.max(_is("enrollment").cast("int")).alias("has_enroll"),
        F.min(_time_of("enrollment")).alias("min_enroll_dt"),
        F.min(_time_of("view")).alias("min_view_dt"),
        F.min(_time_of("completion")).alias("min_complete_dt"),
        F.max(_time_of("view")).alias("max_view_dt"),
        F.max(_time_of("completion")).alias("max_complete_dt"),
        F.max(_time_of("feedback")).alias("max_feedback_dt"),
    ]
    if with_campaign:
        aggs.append(F.min_by("campaign_id", _enrollment_order()).alias("first_campaign_id"))
    return events.groupBy(*keys).agg(*aggs)


_EPOCH = dt.datetime(1970, 1, 1)
_TWO_64 = Decimal(2) ** 64
_TWO_63 = Decimal(2) ** 63


def _enrollment_order() -> Column:
    """One exact number ordering enrollments by event time, then by id; null for other rows.

    Packing (time in microseconds, id) into a decimal(38,0) keeps the
    aggregation buffer fixed-width, so Spark plans a hash aggregate with
    map-side partial aggregation rather than sorting every event.
    """
    micros = F.timestamp_diff("MICROSECOND", ts_literal(_EPOCH), F.col("event_timestamp"))
    event_id = F.coalesce(F.col("event_id").cast("decimal(38,0)"), F.lit(_TWO_63 - 1).cast("decimal(38,0)"))
    key = micros.cast("decimal(38,0)") * F.lit(_TWO_64).cast("decimal(38,0)") + (
        event_id + F.lit(_TWO_63).cast("decimal(38,0)"))
    return F.when(_is("enrollment") & F.col("event_timestamp").isNotNull(), key.cast("decimal(38,0)"))


def _reached(later: str, earlier: str) -> Column:
    return F.coalesce((F.col(later) >= F.col(earlier)).cast("int"), F.lit(0))


def flags_from_stage_times(times: DataFrame, keys=PAIR, with_campaign: bool = True) -> DataFrame:
    out = [*keys]
    if with_campaign:
        out.append(F.col("first_campaign_id").alias("campaign_id"))
    out += [
        F.coalesce(F.col("has_enroll"), F.lit(0)).cast("int").alias("did_enroll"),
        _reached("max_view_dt", "min_enroll_dt").alias("did_view"),
        _reached("max_complete_dt", "min_view_dt").alias("did_complete"),
        _reached("max_feedback_dt", "min_complete_dt").alias("did_feedback"),
    ]
    return times.select(*out)


def ordered_funnel(events: DataFrame, keys=PAIR, with_campaign: bool = True) -> DataFrame:
    """Per key (default user and course): did_enroll, did_view, did_complete, did_feedback.

    A stage counts when some event of it is at or after the *previous* stage's
    first time, so counts may rise along the funnel.  Null times neither set a
    first time nor pass a test.  With ``with_campaign`` the campaign of the
    earliest enrollment is attached.  Passing ``keys`` with a campaign column
    gives the campaign-partitioned variant.
    """
    return flags_from_stage_times(stage_times(events, keys, with_campaign), keys, with_campaign)


def stage_first_times(events: DataFrame, keys=PAIR) -> DataFrame:
    """Every event with the first enrollment, view and completion times of its key.

    The per-key minima are one partially aggregated pass; joining them back on
    the key (null-safe, so null ids group together) is a sort-merge join whose
    aggregated side has one row per key, so adaptive execution can split a hot
    key's events across tasks instead of buffering them in one window frame.
    """
    firsts = events.groupBy(*keys).agg(
        F.min(_time_of("enrollment")).alias("min_enroll_dt"),
        F.min(_time_of("view")).alias("min_view_dt"),
        F.min(_time_of("completion")).alias("min_complete_dt"),
    )
    e, f = events.alias("e"), firsts.alias("f")
    cond = [F.col(f"e.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return e.join(f, cond, "inner").select(
        "e.event_type", "e.event_id", *[f"e.{k}" for k in keys], "e.event_timestamp",
        "f.min_enroll_dt", "f.min_view_dt", "f.min_complete_dt",
    )


def stage_counts(flags: DataFrame, by=()) -> DataFrame:
    """Pairs and pairs reaching each stage, per ``by`` group (one row when ``by`` is empty)."""
    grouped = flags.groupBy(*by) if by else flags.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.sum(flag).cast("long").alias(stage) for stage, flag in STAGES],
    )


def funnel_stages(flags: DataFrame) -> DataFrame:
    """Four rows, ``funnel_stage`` and ``usercourse_count``, in funnel order."""
    totals = stage_counts(flags)
    long = totals.unpivot([], [s for s, _ in STAGES], "funnel_stage", "usercourse_count")
    return long.select("funnel_stage", F.coalesce("usercourse_count", F.lit(0)).cast("long").alias("usercourse_count"))


def step_rates(flags: DataFrame) -> DataFrame:
    """Stage totals and each stage's conversion from the previous stage (0 when it is empty)."""
    t = stage_counts(flags)
    e, v, c, f = (F.coalesce(F.col(s), F.lit(0)).cast("long") for s, _ in STAGES)
    return t.select(
        e.alias("total_enroll"),
        v.alias("total_views"),
        c.alias("total_complete"),
        f.alias("total_feedback"),
        ratio(v, e).alias("rate_view"),
        ratio(c, v).alias("rate_complete"),
        ratio(f, c).alias("rate_feedback"),
    )


def _one_per_key(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per key of a dimension whose repeated rows are copies."""
    return df.groupBy(key).agg(*[F.first(c, ignorenulls=False).alias(c) for c in cols])


# Attributes a sliced funnel can group by, and the dimension holding each.
SLICE_SOURCES = {
    "category": ("courses", "course_id"),
    "level": ("courses", "course_id"),
    "language": ("courses", "course_id"),
    "is_premium": ("users", "user_id"),
    "marketing_source": ("users", "user_id"),
    "country": ("users", "user_id"),
    "campaign_name": ("campaigns", "campaign_id"),
}


def sliced_funnel(events: DataFrame, by=(), users: DataFrame | None = None, courses: DataFrame | None = None,
                  campaigns: DataFrame | None = None, start=None, end=None, where: Column | None = None) -> DataFrame:
    """The ordered funnel sliced for the dashboard: pairs and stage counts per ``by`` group.

    Date limits (``start`` inclusive, ``end`` exclusive, on event time) apply to
    the events before the funnel is formed; ``by`` may name pair columns
    (``user_id``, ``course_id``, ``campaign_id``) or dimension attributes from
    :data:`SLICE_SOURCES`, which are attached after it, one row per key of each
    dimension (repeated dimension rows are copies).  ``where`` filters the
    attached pairs.  Summed over the groups, each count equals the unsliced
    funnel.
    """
    if start is not None:
        events = events.filter(F.col("event_timestamp") >= ts_literal(start))
    if end is not None:
        events = events.filter(F.col("event_timestamp") < ts_literal(end))
    with_campaign = "campaign_id" in events.columns
    flags = ordered_funnel(events, with_campaign=with_campaign)
    dims = {"users": users, "courses": courses, "campaigns": campaigns}
    wanted: dict[str, list[str]] = {}
    for col in by:
        if col in SLICE_SOURCES:
            wanted.setdefault(SLICE_SOURCES[col][0], []).append(col)
    for dim, cols in wanted.items():
        table = dims[dim]
        if table is None:
            raise ValueError(f"slicing by {cols} needs the {dim} table")
        key = SLICE_SOURCES[cols[0]][1]
        flags = flags.join(_one_per_key(table, key, *cols), key, "left")
    if where is not None:
        flags = flags.filter(where)
    out = stage_counts(flags, by=tuple(by))
    return out.select(*by, "pairs", *[s for s, _ in STAGES])


def funnel_by_segment(flags: DataFrame, courses: DataFrame, users: DataFrame) -> DataFrame:
    """The ordered funnel per (course category, user premium flag); nulls are segments.

    Course ids are unique; a user listed several times is a set of copies, so
    one flag per user is taken (a fixed-width maximum, hash-aggregated).
    """
    c = courses.select("course_id", "category")
    u = users.groupBy("user_id").agg(F.max("is_premium").alias("is_premium"))
    tagged = flags.join(c, "course_id", "left").join(u, "user_id", "left")
    out = stage_counts(tagged, by=("category", "is_premium"))
    return out.select("category", "is_premium", "pairs", *[s for s, _ in STAGES])


def funnel_by_month(events: DataFrame) -> DataFrame:
    """The ordered funnel of each calendar month, using only that month's events."""
    dated = events.filter(F.col("event_timestamp").isNotNull()).withColumn("month", month_start("event_timestamp"))
    keys = ("month", *PAIR)
    flags = ordered_funnel(dated, keys=keys, with_campaign=False)
    out = stage_counts(flags, by=("month",))
    return out.select("month", "pairs", *[s for s, _ in STAGES])


def funnel_by_campaign(flags: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The ordered funnel per campaign of each pair's first enrollment, with the campaign name."""
    names = campaigns.select("campaign_id", "campaign_name")  # campaign ids are unique
    out = stage_counts(flags, by=("campaign_id",))
    return out.join(names, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "pairs", *[s for s, _ in STAGES]
    )


MONTHLY_SLICES = ["month", "course_id", "campaign_id", "is_premium"]


def monthly_slices(events: DataFrame, users: DataFrame) -> DataFrame:
    """The ordered funnel of each month by course, campaign of the first enrollment and premium flag.

    Each month uses only its own events, and nulls are values.  A pair falls into one
    row of its month, so the rows of any choice of slicers add up to its funnel.
    """
    dated = events.filter(F.col("event_timestamp").isNotNull()).withColumn("month", month_start("event_timestamp"))
    flags = ordered_funnel(dated, keys=("month", *PAIR))
    premium = users.groupBy("user_id").agg(F.max("is_premium").alias("is_premium"))  # repeated users are copies
    return stage_counts(flags.join(premium, "user_id", "left"), by=MONTHLY_SLICES)


def share_drift(events: DataFrame, courses: DataFrame, users: DataFrame, earlier: dt.datetime, loaded_at: str = "_loaded_at") -> DataFrame:
    """Per course, the change of each stage's share between two builds of the funnel mart, in percentage points.

    The earlier build sees the events loaded before ``earlier``, the later one all of
    them.  Both come from one pass over the events: a funnel row belongs to the earlier
    build if any of its events was loaded by then.  A course that the earlier build
    lacks has null changes.
    """
    rows = events.groupBy(*PAIR, "event_type").agg(F.min(loaded_at).alias("since"))
    rows = rows.join(courses.select("course_id"), "course_id").join(users.select("user_id"), "user_id")
    before, tags = F.col("since") < ts_literal(earlier), ("enrollment", "view", "completion", "feedback")
    counts = rows.groupBy(F.col("course_id").alias("course_key")).agg(
        F.count_if(before).alias("earlier_total"), F.count(F.lit(1)).alias("later_total"),
        *[F.count_if(before & _is(t)).alias(f"{t}_earlier") for t in tags], *[F.count_if(_is(t)).alias(f"{t}_later") for t in tags])
    changes = [F.round(percent(f"{t}_later", "later_total") - percent(f"{t}_earlier", "earlier_total"), 2).alias(f"{t}_change") for t in tags]
    return counts.select("course_key", "earlier_total", "later_total", *changes)
