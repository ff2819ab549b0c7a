"""Calendar helpers: date parts and day ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def date_parts(date_col: Column | str) -> list[Column]:
    """Month, ISO-8601 week, calendar year and weekday (Sunday 0 to Saturday 6)."""
    d = _c(date_col)
    return [
        F.month(d).cast("long").alias("month"),
        F.weekofyear(d).cast("long").alias("week_of_year"),
        F.year(d).cast("long").alias("year"),
        (F.dayofweek(d) - 1).cast("long").alias("day_of_week"),
    ]


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(_c(col).cast("date"), "month")


def calendar_days(spark: SparkSession, first: dt.date | str, last: dt.date | str, name: str = "date_key") -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive, generated on the executors."""
    first_d = dt.date.fromisoformat(str(first))
    last_d = dt.date.fromisoformat(str(last))
    n_days = (last_d - first_d).days + 1
    return spark.range(n_days).select(F.date_add(F.lit(first_d), F.col("id").cast("int")).alias(name))


def ts_literal(value) -> Column:
    """A zoneless timestamp literal, the same whatever the driver's or the session's time zone.

    A Python ``datetime`` handed to ``F.lit`` becomes a zoned timestamp read in
    the driver's local zone; going through text avoids that shift.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
