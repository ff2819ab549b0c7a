"""Type-2 history on small rows: runs that break off, versions as of a time, and growth by segment."""

import datetime as dt

import pytest

from edumart.operators.history import version_at
from edumart.operators.measures import growth_by_segment
from edumart.plans.history import snapshot_run
from edumart.session import new_run_dir
from edumart.sources.lake import Lake


def day(n):
    return dt.datetime(2024, 1, n)


@pytest.mark.parametrize("broken", range(3))
def test_a_snapshot_run_that_breaks_off_loses_no_history(spark, monkeypatch, broken):
    """The two commits and the mark of the third run fail in turn: a commit after its files were written, the mark before."""
    root = new_run_dir(spark, "history")

    def run(n, lake=None):
        source = spark.createDataFrame([(i, day(n)) for i in range(5)], "id long, updated_at timestamp_ntz")
        return snapshot_run(lake or Lake(spark, root), "people", source, "id", day(n))

    run(1)
    run(2)
    lake, calls = Lake(spark, root), []

    def breaks(name):
        whole = getattr(lake, name)

        def write(*args, **more):
            calls.append(name)
            if len(calls) > broken:
                if name == "commit":
                    whole(*args, **more)
                raise OSError("broken off")
            return whole(*args, **more)

        monkeypatch.setattr(lake, name, write)

    breaks("commit")
    breaks("mark_current")
    with pytest.raises(OSError, match="broken off"):
        run(3, lake)
    versions = run(3).collect()
    assert sorted((r.id, r.dbt_valid_from) for r in versions) == [(i, day(n)) for i in range(5) for n in (1, 2, 3)]
    assert sum(r.dbt_valid_to is None for r in versions) == 5


def test_events_take_the_version_of_their_time(spark):
    history = spark.createDataFrame(
        [(1, day(2), day(5), "a"), (1, day(5), None, "b"), (2, None, None, "c"), (None, day(1), None, "d")],
        "user_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, plan string")
    rows = [(1, day(1)), (1, day(2)), (1, day(2)), (1, day(5)), (1, None), (2, day(3)), (3, day(3)), (None, day(3))]
    events = spark.createDataFrame(rows, "user_id long, event_timestamp timestamp_ntz")
    found = version_at(events, history, "user_id", ["plan"]).collect()
    want = [(*r, plan) for r, plan in zip(rows, [None, "a", "a", "b", None, None, None, None], strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_every_segment_has_a_row_for_every_day(spark):
    history = spark.createDataFrame(
        [(1, "x", day(1), day(2)), (1, None, day(2), None), (2, "x", day(2), None), (3, "x", None, None)],
        "id long, plan string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    rows = growth_by_segment(history, "id", ["plan"], dt.date(2024, 1, 1), dt.date(2024, 1, 3)).collect()
    assert sorted((r.plan or "", r.date_key.day, r.total_users, r.new_users, r.churned_users, r.active_users) for r in rows) == [
        ("", 1, 1, 0, 0, 1), ("", 2, 1, 1, 0, 1), ("", 3, 1, 0, 0, 1), ("x", 1, 3, 1, 0, 3), ("x", 2, 3, 1, 1, 2), ("x", 3, 3, 0, 0, 3)]
