"""Dashboard measures: user growth and churn from type-2 history, actives, cohorts, premium growth.

Distinct counts are conditional ``count_distinct`` aggregations, which Spark
plans as a de-duplicating partial aggregate before the shuffle.  Running totals
and day-over-day changes use windows only over per-day or per-month rows,
whose count is bounded by the calendar rather than by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.functions.calendar import calendar_days, month_start, ts_literal

FAR_PAST = "0001-01-01 00:00:00"


def _scalar(df: DataFrame):
    return df.first()[0]


def _version_days(history: DataFrame, key: str, by=()) -> DataFrame:
    """One row per version boundary: the key, ``day`` and ``kind`` (start or end)."""
    starts = history.select(key, *by, F.to_date("dbt_valid_from").alias("day"), F.lit("start").alias("kind"))
    ends = history.select(key, *by, F.to_date("dbt_valid_to").alias("day"), F.lit("end").alias("kind"))
    return starts.unionByName(ends).filter(F.col("day").isNotNull())


def _boundary_counts(history: DataFrame, key: str, by=()) -> DataFrame:
    days = _version_days(history, key, by)
    return days.groupBy("day", *by).agg(
        F.count_distinct(F.when(F.col("kind") == "start", F.col(key))).alias("new_users"),
        F.count_distinct(F.when(F.col("kind") == "end", F.col(key))).alias("churned_users"),
    )


def user_growth(spark: SparkSession, history: DataFrame, first_day: str, last_day: str, key: str = "user_id") -> DataFrame:
    """Per calendar day: total, new, churned and active users, and the churn rate.

    New and churned count any version start or end, so a profile change counts
    as both on its day.
    """
    total = _scalar(history.agg(F.count_distinct(key)))
    counts = _boundary_counts(history, key).withColumnRenamed("day", "date_key")
    cal = calendar_days(spark, first_day, last_day)
    out = cal.join(counts, "date_key", "left")
    new = F.coalesce("new_users", F.lit(0)).cast("long")
    churned = F.coalesce("churned_users", F.lit(0)).cast("long")
    return out.select(
        "date_key",
        F.lit(total).cast("long").alias("total_users"),
        new.alias("new_users"),
        churned.alias("churned_users"),
        (F.lit(total).cast("long") - churned).alias("active_users"),
        F.when(F.lit(total) != 0, churned / F.lit(total)).cast("double").alias("churn_rate"),
    )


def user_growth_by(history: DataFrame, first_day: str, last_day: str, by: str, key: str = "user_id") -> DataFrame:
    """Per day and ``by`` value (null included): new and churned users; all-zero rows omitted."""
    counts = _boundary_counts(history, key, (by,))
    in_range = (F.col("day") >= F.lit(first_day).cast("date")) & (F.col("day") <= F.lit(last_day).cast("date"))
    return counts.filter(in_range & ((F.col("new_users") > 0) | (F.col("churned_users") > 0))).select(
        F.col("day").alias("date_key"), by, F.col("new_users").cast("long"), F.col("churned_users").cast("long")
    )


def user_lifecycle(spark: SparkSession, history: DataFrame, first_day: str, last_day: str, key: str = "user_id") -> DataFrame:
    """Per day: users whose first version starts then, and users whose last version ends then.

    Profile edits (a close followed by a successor) count as neither.
    """
    per_key = history.groupBy(key).agg(
        F.min("dbt_valid_from").alias("first_from"),
        F.max_by(
            F.struct(F.col("dbt_valid_to").alias("end")),
            F.coalesce(F.col("dbt_valid_from"), ts_literal(FAR_PAST)),
        ).alias("last"),
    )
    joined = per_key.select(key, F.to_date("first_from").alias("day"), F.lit("join").alias("kind"))
    left = per_key.select(key, F.to_date("last.end").alias("day"), F.lit("leave").alias("kind"))
    counts = joined.unionByName(left).filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count_distinct(F.when(F.col("kind") == "join", F.col(key))).alias("joined_users"),
        F.count_distinct(F.when(F.col("kind") == "leave", F.col(key))).alias("left_users"),
    )
    cal = calendar_days(spark, first_day, last_day)
    out = cal.join(counts.withColumnRenamed("day", "date_key"), "date_key", "left")
    return out.select(
        "date_key",
        F.coalesce("joined_users", F.lit(0)).cast("long").alias("joined_users"),
        F.coalesce("left_users", F.lit(0)).cast("long").alias("left_users"),
    )


def new_users_monthly(history: DataFrame, key: str = "user_id") -> DataFrame:
    """New users per month of version start, and their running total."""
    monthly = (
        history.filter(F.col("dbt_valid_from").isNotNull())
        .groupBy(month_start("dbt_valid_from").alias("month"))
        .agg(F.count_distinct(key).alias("new_users"))
    )
    # One row per month: the running total's window is bounded by the calendar.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month", F.col("new_users").cast("long"), F.sum("new_users").over(w).cast("long").alias("cumulative_users")
    )


def premium_growth(spark: SparkSession, history: DataFrame, first_day: str, last_day: str,
                   flag: str = "is_premium") -> DataFrame:
    """Premium users at the end of each day and the percentage change from the day before.

    Each premium version adds one on its start day and removes one on its end
    day; a running sum over all days (before the range too) gives the count at
    each day's end.
    """
    premium = history.filter(F.col(flag) & F.col("dbt_valid_from").isNotNull())
    deltas = (
        premium.select(F.to_date("dbt_valid_from").alias("date_key"), F.lit(1).alias("d"))
        .unionByName(
            premium.filter(F.col("dbt_valid_to").isNotNull()).select(
                F.to_date("dbt_valid_to").alias("date_key"), F.lit(-1).alias("d"))
        )
        .groupBy("date_key")
        .agg(F.sum("d").alias("d"))
    )
    cal = calendar_days(spark, first_day, last_day).select("date_key", F.lit(0).cast("long").alias("d"))
    days = deltas.unionByName(cal).groupBy("date_key").agg(F.sum("d").alias("d"))
    # One row per day: bounded by the calendar span of the history.
    w = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select("date_key", F.sum("d").over(w).cast("long").alias("premium_users"))
    in_range = running.filter(
        (F.col("date_key") >= F.lit(first_day).cast("date")) & (F.col("date_key") <= F.lit(last_day).cast("date"))
    )
    prev = F.lag("premium_users").over(Window.orderBy("date_key"))
    return in_range.select(
        "date_key",
        "premium_users",
        F.when(prev != 0, (F.col("premium_users") - prev) * F.lit(100.0) / prev).alias("pct_change"),
    )


def daily_active_users(events: DataFrame, date_col: str = "event_date", user_col: str = "user_id") -> DataFrame:
    """Distinct non-null users per date that has any event with a user."""
    return (
        events.filter(F.col(date_col).isNotNull() & F.col(user_col).isNotNull())
        .groupBy(date_col)
        .agg(F.count_distinct(user_col).alias("active_users"))
    )


def approx_daily_active_users(events: DataFrame, sketch_bits: int = 14,
                              date_col: str = "event_date", user_col: str = "user_id") -> DataFrame:
    """Estimated distinct users per date, in bounded memory.

    Each date gets one HyperLogLog sketch of 2 ** ``sketch_bits`` registers, merged
    from the tasks' sketches; by default its standard error is under 1 %.
    """
    active = events.filter(F.col(date_col).isNotNull() & F.col(user_col).isNotNull())
    sketch = F.hll_sketch_agg(user_col, F.lit(sketch_bits))
    return active.groupBy(date_col).agg(F.hll_sketch_estimate(sketch).alias("active_users"))


def cohort_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per signup-month cohort and days since signup: active users over cohort size.

    Events are first reduced to distinct (user, day) pairs, so a very active
    user adds at most one row per day to the join.
    """
    people = users.filter(F.col("signup_date").isNotNull()).select("user_id", "signup_date").distinct()
    people = people.withColumn("cohort_month", F.trunc("signup_date", "month"))
    sizes = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_days = events.filter(F.col("event_date").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", "event_date").distinct()
    act = active_days.join(people, "user_id").filter(F.col("event_date") >= F.col("signup_date"))
    act = act.select("user_id", "cohort_month", F.datediff("event_date", "signup_date").alias("days_since_signup"))
    counts = act.groupBy("cohort_month", "days_since_signup").agg(F.count_distinct("user_id").alias("active_users"))
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month",
        F.col("days_since_signup").cast("int"),
        F.col("cohort_size").cast("long"),
        F.col("active_users").cast("long"),
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


def growth_by_segment(history: DataFrame, key: str, segment: list[str], first: dt.date, last: dt.date,
                      valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Daily total, new, churned and active keys and the churn rate of every segment in a type-2 history.

    There is a row for each day from ``first`` to ``last`` and each segment, nulls being
    values, whether anything changed that day or not.  ``total_users`` counts the distinct
    keys that ever had a version in the segment.  A key that moves to another segment
    counts as churned in one and as new in the other.
    """
    events = history.select(key, *segment, F.inline(F.array(
        F.struct(F.lit("total").alias("change"), F.lit(None).cast("date").alias("date_key")),
        F.struct(F.lit("new").alias("change"), F.col(valid_from).cast("date").alias("date_key")),
        F.struct(F.lit("churned").alias("change"), F.col(valid_to).cast("date").alias("date_key")))))
    events = events.filter((F.col("change") == "total") | F.col("date_key").between(F.lit(first), F.lit(last)))
    counts = events.groupBy(*segment, "date_key", "change").agg(F.count_distinct(key).alias("n"))
    # The total of a segment gives it a row on every day; the changes of a day then join its row.
    days = F.sequence(F.lit(first), F.lit(last))
    spread = counts.withColumn("date_key", F.explode(F.when(F.col("change") == "total", days).otherwise(F.array("date_key"))))
    totals = spread.groupBy("date_key", *segment).agg(
        *[F.coalesce(F.max(F.when(F.col("change") == c, F.col("n"))), F.lit(0)).alias(f"{c}_users") for c in ("total", "new", "churned")])
    return totals.withColumn("active_users", F.col("total_users") - F.col("churned_users")).withColumn(
        "churn_rate", F.col("churned_users") / F.col("total_users"))
