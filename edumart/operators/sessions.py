"""Inactivity-gap sessions, maintained incrementally.

A session of a user is a maximal run of events in which each gap between
consecutive events is at most ``gap``.  Stored sessions are kept as
``(user, session_start, last_event, events)``; new events are merged by
treating every stored session as an interval and every new event as a point,
and re-forming islands: an island starts where an item begins more than
``gap`` after the latest end of everything before it (per user).  Only stored
sessions that could touch a new event (within ``gap`` of the user's new
events' time span) take part, so each merge reads a small slice of the table
and late events still land in, or bridge, the right sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edumart.functions.calendar import ts_literal

SESSION_COLUMNS = ["user_id", "session_start", "last_event", "events"]


def islands(items: DataFrame, gap: dt.timedelta, by=("user_id",)) -> DataFrame:
    """Merge (user_id, start, last, n) intervals into sessions within each ``by`` group."""
    g = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap.total_seconds()))
    w = Window.partitionBy(*by).orderBy("start", "last")
    prior_end = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = items.withColumn("_new", F.when(prior_end.isNull() | (F.col("start") > prior_end + g), 1).otherwise(0))
    numbered = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_island").agg(
        F.min("start").alias("start"),
        F.max("last").alias("last"),
        F.sum("n").cast("long").alias("n"),
    ).select("user_id", "start", "last", "n")


def as_sessions(items: DataFrame) -> DataFrame:
    return items.select("user_id", F.col("start").alias("session_start"), F.col("last").alias("last_event"),
                        F.col("n").alias("events"))


# Width of the first-level buckets: a busy user's events are split by day, so
# no single task orders all of one user's events.
BUCKET_SECONDS = 86400


def points_to_intervals(events: DataFrame, gap: dt.timedelta, user_col: str = "user_id",
                        time_col: str = "timestamp") -> DataFrame:
    """Sessions of raw events as intervals, built in two levels.

    Level one forms sessions inside each (user, day) bucket; level two merges
    those intervals per user, which joins sessions that cross a bucket edge.
    The second level sees at most a few rows per user and day.
    """
    pts = events.filter(F.col(user_col).isNotNull() & F.col(time_col).isNotNull()).select(
        F.col(user_col).alias("user_id"), F.col(time_col).alias("start"), F.col(time_col).alias("last"),
        F.lit(1).cast("long").alias("n"))
    epoch = ts_literal(dt.datetime(1970, 1, 1))
    bucketed = pts.withColumn("_bucket", F.floor(F.timestamp_diff("SECOND", epoch, F.col("start")) / BUCKET_SECONDS))
    per_bucket = islands(bucketed, gap, by=("user_id", "_bucket"))
    return islands(per_bucket, gap)


def sessionize(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30), user_col: str = "user_id",
               time_col: str = "timestamp") -> DataFrame:
    """Sessions of a batch of events (rows with a null user or time are ignored; repeats count)."""
    return as_sessions(points_to_intervals(events, gap, user_col, time_col))


def merge_sessions(stored: DataFrame, events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30),
                   user_col: str = "user_id", time_col: str = "timestamp") -> DataFrame:
    """The sessions table after adding ``events`` to ``stored`` sessions."""
    g = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap.total_seconds()))
    # Pre-merge the new events so a busy user's batch shrinks to its sessions.
    fresh = points_to_intervals(events, gap, user_col, time_col)
    span = fresh.groupBy("user_id").agg(F.min("start").alias("_lo"), F.max("last").alias("_hi"))
    s = stored.join(span, "user_id", "left")
    touching = F.col("_lo").isNotNull() & (F.col("last_event") >= F.col("_lo") - g) & (
        F.col("session_start") <= F.col("_hi") + g)
    untouched = s.filter(~touching | F.col("_lo").isNull()).select(*SESSION_COLUMNS)
    candidates = s.filter(touching).select(
        "user_id", F.col("session_start").alias("start"), F.col("last_event").alias("last"), F.col("events").alias("n"))
    merged = as_sessions(islands(candidates.unionByName(fresh), gap))
    return untouched.unionByName(merged)


def session_rows(sessions: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Final session rows: user, start, end (last event plus the gap) and event count."""
    g = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap.total_seconds()))
    return sessions.select("user_id", "session_start", (F.col("last_event") + g).alias("session_end"), "events")
