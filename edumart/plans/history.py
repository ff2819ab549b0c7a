"""Snapshot jobs: type-2 history of users, courses and instructors.

A snapshot run reads the staged entity (one row per key), applies
:func:`edumart.operators.history.snapshot` to the current history and commits
the result as a new version of the history table, so no run overwrites the
table it is reading.  After each run the job checks that no key holds two
open versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.operators import history as h
from edumart.operators import staging
from edumart.operators.incremental import one_per_key
from edumart.session import new_run_dir
from edumart.sources.bronze import Bronze
from edumart.sources.lake import Lake

USER_TRACKED = ["user_id", "email", "full_name", "signup_date", "gender", "marketing_source", "is_premium", "updated_at"]
COURSE_TRACKED = ["course_id", "category", "level", "duration_hours", "language", "instructor_id", "price",
                  "release_date", "is_certified", "updated_at"]
INSTRUCTOR_TRACKED = ["instructor_id", "full_name", "expertise", "rating", "years_of_experience", "verified",
                      "country", "created_at", "updated_at"]


def users_source(users: DataFrame) -> DataFrame:
    """Staged users tracked by the user history, one row per user id."""
    return one_per_key(staging.stg_users(users), "user_id").select(*USER_TRACKED)


def courses_source(courses: DataFrame) -> DataFrame:
    return one_per_key(staging.stg_courses(courses), "course_id").select(*COURSE_TRACKED)


def instructors_source(instructors: DataFrame) -> DataFrame:
    return one_per_key(staging.stg_instructors(instructors), "instructor_id").select(*INSTRUCTOR_TRACKED)


class SnapshotError(RuntimeError):
    pass


# Column recording the run that closed a version, in the closed-versions log.
RUN_COL = "_run"


def snapshot_run(lake: Lake, name: str, source: DataFrame, key: str, as_of: dt.datetime,
                 close_deleted: bool = True, check: bool = True) -> DataFrame:
    """One scheduled snapshot run; returns the whole history after it.

    The history is stored as ``name_open`` (the open versions, one per key,
    rewritten each run as a new version) and ``name_closed`` (a log that each
    run appends the versions it closed to), so a run's writes grow with the
    number of keys and changes, never with the length of the history.
    """
    # The durable marker moves only after the check below, so no run builds on a rejected one.
    previous = lake.marked_version("gold", f"{name}_open")
    run = 0 if previous is None else previous + 1
    empty = h.empty_history(lake.spark, source)
    open_now = empty if previous is None else lake.read_version("gold", f"{name}_open", previous)
    closed = empty if previous is None else (
        lake.versions_up_to("gold", f"{name}_closed", previous, RUN_COL).drop(RUN_COL))
    next_open, newly_closed = h.snapshot_parts(open_now, closed, source, key, as_of, close_deleted=close_deleted)
    lake.commit(newly_closed.withColumn(RUN_COL, F.lit(run)), "gold", f"{name}_closed", version=run)
    written_open = lake.commit(next_open, "gold", f"{name}_open", version=run)
    if check and not h.open_versions_per_key(written_open, key).isEmpty():
        raise SnapshotError(f"{name}: a key holds more than one open version")
    lake.mark_current("gold", f"{name}_open", run)
    all_closed = lake.versions_up_to("gold", f"{name}_closed", run, RUN_COL).drop(RUN_COL)
    return all_closed.unionByName(written_open)


def start_history(lake: Lake, name: str, history: DataFrame) -> DataFrame:
    """Store a history built elsewhere as that of a first run; later ones continue it with :func:`snapshot_run`."""
    if lake.marked_version("gold", f"{name}_open") is not None:
        raise SnapshotError(f"{name}: there is a history already")
    closed = F.col("dbt_valid_to").isNotNull()
    written_closed = lake.commit(history.filter(closed).withColumn(RUN_COL, F.lit(0)), "gold", f"{name}_closed", version=0)
    written_open = lake.commit(history.filter(~closed), "gold", f"{name}_open", version=0)
    lake.mark_current("gold", f"{name}_open", 0)
    return written_closed.drop(RUN_COL).unionByName(written_open)


ENROLLMENT_TRACKED = ["enrollment_id", "user_id", "course_id", "enrollment_date", "campaign_id", "source", "is_trial"]

ENROLLMENTS_HISTORY_SQL = """
WITH taken AS (
  SELECT * FROM enrollments QUALIFY row_number() OVER (PARTITION BY enrollment_id, _loaded_at ORDER BY updated_at DESC) = 1
), versions AS (
  SELECT * FROM taken QUALIFY updated_at > coalesce(max(updated_at) OVER (
    PARTITION BY enrollment_id ORDER BY _loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '0001-01-01')
)
SELECT enrollment_id, user_id, course_id, enrollment_date, campaign_id, source, is_trial, updated_at AS dbt_valid_from,
  lead(updated_at) OVER (PARTITION BY enrollment_id ORDER BY updated_at) AS dbt_valid_to
FROM versions
"""


def enrollments_history(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The history of enrollments from all their deliveries and corrections, stored for later snapshot runs."""
    lake = Lake(spark, lake_root or new_run_dir(spark, "history"))
    rows = Bronze(spark, source_dir).enrollments.select(*ENROLLMENT_TRACKED, "updated_at", "_loaded_at")
    history = start_history(lake, "enrollments_snapshot", h.history_of_deliveries(rows, "enrollment_id", "_loaded_at"))
    return history_columns(history, ENROLLMENT_TRACKED)


def single_run_user_history(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2024, 7, 1),
                            lake_root: str | None = None) -> DataFrame:
    """User history after one snapshot run over every user."""
    lake = Lake(spark, lake_root or new_run_dir(spark, "history"))
    return snapshot_run(lake, "users_snapshot", users_source(Bronze(spark, source_dir).users), "user_id", as_of)


def history_columns(history: DataFrame, tracked: list[str]) -> DataFrame:
    return history.select(*tracked, "dbt_valid_from", "dbt_valid_to")


def entity_versions(entity: str, history: DataFrame, key: str) -> DataFrame:
    return history.select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), "dbt_valid_from", "dbt_valid_to")
