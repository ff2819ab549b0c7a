"""Jobs that go on from stored results equal a single pass over everything."""

import datetime as dt

from edumart.operators import history as h
from edumart.plans.history import ENROLLMENTS_HISTORY_SQL, enrollments_history, snapshot_run, start_history
from edumart.session import new_run_dir
from edumart.sources.lake import Lake
from tests.compare import assert_same_bag, check_against_sql, rows_of_spark


def day(n):
    return dt.datetime(2024, 1, n)


def test_history_of_deliveries_equals_one_snapshot_for_every_load(spark):
    # Key 2's first correction comes after a newer one; key 3 gets two updates in one load; key 4 comes twice.
    loads = {1: [(1, day(1), "a"), (2, day(3), "a"), (4, day(1), "a"), (4, day(1), "a")],
             2: [(1, day(2), "a"), (2, day(2), "b"), (3, day(1), "a"), (3, day(4), "b")],
             3: [(1, day(2), "a"), (2, day(5), "c"), (3, day(2), "c"), (3, day(5), "d")],
             4: [(2, day(4), "d"), (3, day(1), "a"), (4, day(1), "a")]}
    schema = "id long, updated_at timestamp_ntz, plan string"
    rows = spark.createDataFrame([(*r, n) for n, load in loads.items() for r in load], f"{schema}, load int")
    runs = Lake(spark, new_run_dir(spark, "runs"))
    for load in loads.values():
        latest = {r[0]: r for r in sorted(load)}
        expected = snapshot_run(runs, "plans", spark.createDataFrame(list(latest.values()), schema), "id", day(9), close_deleted=False)
    history = h.history_of_deliveries(rows, "id", "load")
    assert_same_bag(rows_of_spark(history), rows_of_spark(expected))
    lake = Lake(spark, new_run_dir(spark, "started"))
    start_history(lake, "plans", history)
    update = spark.createDataFrame([(1, day(8), "z")], schema)
    later = snapshot_run(lake, "plans", update, "id", day(9), close_deleted=False)
    assert_same_bag(rows_of_spark(later), rows_of_spark(snapshot_run(runs, "plans", update, "id", day(9), close_deleted=False)))


def test_enrollments_history_matches_check_sql(spark, small, duck_small):
    check_against_sql(enrollments_history(spark, small), duck_small, ENROLLMENTS_HISTORY_SQL)
