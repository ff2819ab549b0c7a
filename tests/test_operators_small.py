"""Small hand-built cases for the operators' edge rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edumart.functions import date_parts, surrogate_key
from edumart.operators import funnel, history, incremental, measures, quality, sessions, star

T1, T2, T3 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 2, 8), dt.datetime(2024, 1, 3, 8)
EV_SCHEMA = "event_type string, event_id long, user_id long, course_id long, event_timestamp timestamp_ntz, campaign_id long"


def events(spark, rows):
    return spark.createDataFrame(rows, EV_SCHEMA)


def test_surrogate_key_text_form(spark):
    df = spark.createDataFrame([(1, 7, 8, 9, dt.datetime(2024, 1, 1, 0, 0, 7, 179575))],
                               "one long, a long, b long, c long, t timestamp_ntz")
    from pyspark.sql.types import TimestampNTZType

    row = df.select(surrogate_key("one").alias("k1"),
                    surrogate_key("a", "b", "c", "t", types=[None, None, None, TimestampNTZType()]).alias("k4")).first()
    assert row.k1 == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.k4 == "79f5da11607bfa422468508eb3a2bd6a"


def test_surrogate_key_nulls_by_position(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1] and all(k is not None for k in keys)


def test_date_parts_iso_week_and_sunday_zero(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 3),)], "d date")
    rows = df.select(*date_parts("d")).collect()
    assert tuple(rows[0]) == (1, 52, 2023, 0)


def test_dim_date_keeps_gaps_and_one_null_row(spark):
    ev = events(spark, [("view", 1, 1, 1, dt.datetime(2023, 1, 1, 5), None),
                        ("view", 2, 1, 1, dt.datetime(2023, 1, 3, 5), None),
                        ("view", 3, 1, 1, None, None), ("view", 4, 1, 1, None, None)])
    rows = star.dim_date(ev).collect()
    assert len(rows) == 3 and sum(1 for r in rows if r.date_key is None) == 1


def test_mart_shares_count_stage_rows(spark):
    ev = events(spark, [("enrollment", 1, 1, 10, T1, None), ("view", 2, 1, 10, T2, None),
                        ("view", 3, 1, 10, T3, None)])
    courses = spark.createDataFrame([(10, "data")], "course_id long, category string")
    users = spark.createDataFrame([(1, "organic")], "user_id long, marketing_source string")
    m = funnel.funnel_mart(funnel.enrich_funnel(funnel.user_course_funnel(ev), courses, users)).first()
    assert (m.total_users_in_segment, m.enrolled_users, m.viewed_users) == (2, 1, 1)
    assert (m.enrollment_rate, m.view_rate, m.completion_rate, m.feedback_rate) == (50.0, 50.0, 0.0, 0.0)


def test_unknown_course_drops_from_mart_and_is_reported(spark):
    ev = events(spark, [("view", 1, 1, 99, T1, None)])
    courses = spark.createDataFrame([(10, "data")], "course_id long, category string")
    users = spark.createDataFrame([(1, "organic")], "user_id long, marketing_source string")
    assert funnel.enrich_funnel(funnel.user_course_funnel(ev), courses, users).count() == 0
    assert quality.relationships(ev, "course_id", courses, "course_id").count() == 1


def test_shared_key_events_counted_once_each(spark):
    ev = events(spark, [("enrollment", 5, 1, 10, T1, None), ("view", 5, 1, 10, T1, None)])
    f = funnel.user_course_funnel(ev).collect()
    assert sorted((r.event_type, r.total_enrolls, r.total_views) for r in f) == [("enrollment", 1, 0), ("view", 0, 1)]
    keyed = ev.withColumn("event_sk", surrogate_key("event_id", "user_id", "course_id"))
    assert quality.unique(keyed, "event_sk").first().n == 2


def test_ordered_funnel_looks_at_previous_first_time(spark):
    ev = events(spark, [("view", 1, 1, 10, T1, None), ("enrollment", 2, 1, 10, T2, 7),
                        ("completion", 3, 1, 10, T3, None)])
    r = funnel.ordered_funnel(ev).first()
    assert (r.did_enroll, r.did_view, r.did_complete, r.did_feedback) == (1, 0, 1, 0)
    assert r.campaign_id == 7


def test_first_enrollment_campaign_ties_by_smallest_id(spark):
    ev = events(spark, [("enrollment", 9, 1, 10, T1, 90), ("enrollment", 4, 1, 10, T1, 40),
                        ("enrollment", 1, 1, 10, T2, 10), ("enrollment", 0, 1, 10, None, 5)])
    assert funnel.ordered_funnel(ev).first().campaign_id == 40


def test_newer_than_is_strict_and_admits_all_into_empty(spark):
    target = spark.createDataFrame([(1, T1), (2, T2)], "id long, t timestamp_ntz")
    batch = spark.createDataFrame([(3, T1), (4, T2), (5, T3), (6, None)], "id long, t timestamp_ntz")
    assert [r.id for r in incremental.newer_than(batch, target, "t").collect()] == [5]
    assert incremental.newer_than(batch, target.limit(0), "t").count() == 4


def test_upsert_column_modes(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y")], "id long, a string")
    batch = spark.createDataFrame([(2, 20), (3, 30)], "id long, b long")
    appended = incremental.upsert(target, batch, "id", columns="append")
    assert appended.columns == ["id", "a", "b"]
    assert sorted(tuple(r) for r in appended.collect()) == [(1, "x", None), (2, None, 20), (3, None, 30)]
    synced = incremental.upsert(target, batch, "id", columns="sync")
    assert synced.columns == ["id", "b"]
    assert sorted(tuple(r) for r in synced.collect()) == [(1, None), (2, 20), (3, 30)]


def test_upsert_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "old"), (1, "a")], "id long, v string")
    batch = spark.createDataFrame([(None, "new"), (1, "b")], "id long, v string")
    got = sorted((r.id or 0, r.v) for r in incremental.upsert(target, batch, "id").collect())
    assert got == [(0, "new"), (0, "old"), (1, "b")]


def test_one_per_key_prefers_latest_and_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, T1, "a"), (1, T2, "b"), (None, T1, "c"), (None, T1, "c")],
                               "id long, u timestamp_ntz, v string")
    got = sorted((r.id or 0, r.v) for r in incremental.one_per_key(df, "id", order_by=("u",)).collect())
    assert got == [(0, "c"), (0, "c"), (1, "b")]


def test_refresh_modes_new_groups_and_exact(spark):
    first = events(spark, [("view", 1, 1, 10, T1, None)])
    later = events(spark, [("view", 2, 1, 10, T2, None)])
    target = funnel.user_course_funnel(first)
    both = first.unionByName(later)
    stale = incremental.refresh_funnel(target, both, mode="new_groups").first()
    exact = incremental.refresh_funnel(target, both, mode="exact", new_events=later).first()
    assert stale.total_views == 1 and exact.total_views == 2


def test_enriched_refresh_keeps_both_stages_sharing_a_time(spark):
    ev = events(spark, [("view", 1, 1, 10, T1, None), ("enrollment", 2, 1, 10, T1, None)])
    courses = spark.createDataFrame([(10, "data")], "course_id long, category string")
    users = spark.createDataFrame([(1, "organic")], "user_id long, marketing_source string")
    empty = funnel.enrich_funnel(funnel.user_course_funnel(ev), courses, users).limit(0)
    assert incremental.refresh_enriched_funnel(empty, ev, courses, users).count() == 2


def test_apply_load_batches_equals_one_at_a_time(spark):
    schema = "id long, t timestamp_ntz, _loaded_at timestamp_ntz"
    L1, L2, L3 = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 3)
    loads = spark.createDataFrame([
        (1, T2, L1), (2, None, L1),          # first batch: kept whole, null time included
        (3, T1, L2), (4, T3, L2),            # t1 is late (before the mark t2); t3 passes
        (5, T2, L3), (1, dt.datetime(2024, 1, 4), L3),  # t2 is now late; id 1 is replaced
    ], schema)
    empty = spark.createDataFrame([], "id long, t timestamp_ntz")
    got = incremental.apply_load_batches(empty, loads, "id", "t")
    assert sorted((r.id, r.t) for r in got.collect()) == [
        (1, dt.datetime(2024, 1, 4)), (2, None), (4, T3)]
    step = empty
    for load in (L1, L2, L3):
        step = incremental.apply_load_batches(step, loads.filter(F.col("_loaded_at") == load), "id", "t")
    assert sorted((r.id, r.t) for r in step.collect()) == sorted((r.id, r.t) for r in got.collect())


HIST = "id long, name string, updated_at timestamp_ntz"


def test_snapshot_ignores_edits_without_newer_update(spark):
    src1 = spark.createDataFrame([(1, "a", T1)], HIST)
    src2 = spark.createDataFrame([(1, "b", T1)], HIST)
    h = history.snapshot(history.empty_history(spark, src1), src1, "id", T2)
    h = history.snapshot(h, src2, "id", T3)
    assert [(r.name, r.dbt_valid_to) for r in h.collect()] == [("a", None)]


def test_snapshot_closes_deleted_and_reopens_without_overlap(spark):
    src = spark.createDataFrame([(1, "a", T1)], HIST)
    h = history.snapshot(history.empty_history(spark, src), src, "id", T1)
    h = history.snapshot(h, src.limit(0), "id", T2)
    h = history.snapshot(h, src, "id", T3)
    versions = sorted((r.dbt_valid_from, r.dbt_valid_to) for r in h.collect())
    assert versions == [(T1, T2), (T2, None)]
    assert history.overlapping_versions(h, "id").count() == 0


def test_profile_edit_counts_as_new_and_churned_but_not_lifecycle(spark):
    src1 = spark.createDataFrame([(1, "a", T1)], HIST)
    src2 = spark.createDataFrame([(1, "b", T2)], HIST)
    h = history.snapshot(history.empty_history(spark, src1), src1, "id", T1)
    h = history.snapshot(h, src2, "id", T3).withColumnRenamed("id", "user_id")
    day = dt.date(2024, 1, 2)
    g = {r.date_key: r for r in measures.user_growth(spark, h, "2024-01-01", "2024-01-03").collect()}
    assert (g[day].new_users, g[day].churned_users) == (1, 1)
    life = {r.date_key: r for r in measures.user_lifecycle(spark, h, "2024-01-01", "2024-01-03").collect()}
    assert (life[day].joined_users, life[day].left_users) == (0, 0)


def test_checks_on_planted_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("z",), (None,), (None,)], "v string")
    assert quality.not_null(df, "v").count() == 2
    assert [tuple(r) for r in quality.unique(df, "v").collect()] == [("a", 2)]
    assert [tuple(r) for r in quality.accepted_values(df, "v", ["a"]).collect()] == [("z", 1)]
    nums = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "x long")
    assert [r.value_field for r in quality.at_least(nums, "x", 0).collect()] == [-1]
    camp = spark.createDataFrame([(1, T2, T1), (2, T2, T2), (3, T1, T2), (4, T1, None)],
                                 "id long, start timestamp_ntz, end timestamp_ntz")
    assert sorted(r.id for r in quality.greater_than(camp, "end", "start", keep=("id",)).collect()) == [1, 2]


def test_rule_on_missing_column_is_an_error_and_others_run(spark):
    df = spark.createDataFrame([(1,), (None,)], "x long")
    rules = [quality.Rule("t", "nope", "not_null"), quality.Rule("t", "x", "not_null")]
    rows = {r.column_name: r for r in quality.run_checks(spark, {"t": df}, rules).collect()}
    assert rows["nope"].status == "error" and rows["x"].failures == 1 and rows["x"].status == "fail"


def test_sessions_gap_rule_and_late_bridge(spark):
    base = dt.datetime(2024, 1, 1, 10)
    def m(k):
        return base + dt.timedelta(minutes=k)

    first = spark.createDataFrame([(1, m(0)), (1, m(30)), (1, m(80))], "user_id long, timestamp timestamp_ntz")
    s1 = sessions.sessionize(first)
    assert sorted((r.session_start, r.events) for r in s1.collect()) == [(m(0), 2), (m(80), 1)]
    late = spark.createDataFrame([(1, m(55))], "user_id long, timestamp timestamp_ntz")
    merged = sessions.merge_sessions(s1, late).collect()
    assert [(r.session_start, r.last_event, r.events) for r in merged] == [(m(0), m(80), 4)]


def test_strict_upsert_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    batch = spark.createDataFrame([(2, "b"), (2, "c"), (None, "d"), (None, "e")], "id long, v string")
    with pytest.raises(incremental.DuplicateKeyError):
        incremental.upsert(target, batch, "id", strict=True)
    fine = spark.createDataFrame([(2, "b"), (None, "d"), (None, "e")], "id long, v string")
    assert incremental.upsert(target, fine, "id", strict=True).count() == 4


def test_cluster_conf_scales_partitions():
    from edumart.session import cluster_conf

    small, big = cluster_conf(10 << 30), cluster_conf(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_marks_and_as_of_do_not_shift_with_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        target = spark.createDataFrame([(1, T2)], "id long, t timestamp_ntz")
        batch = spark.createDataFrame([(2, T2), (3, T2 + dt.timedelta(microseconds=1))], "id long, t timestamp_ntz")
        assert [r.id for r in incremental.newer_than(batch, target, "t").collect()] == [3]
        src = spark.createDataFrame([(1, "a", T1)], HIST)
        h = history.snapshot(history.empty_history(spark, src), src, "id", T1)
        h = history.snapshot(h, src.limit(0), "id", T3)
        assert [r.dbt_valid_to for r in h.collect()] == [T3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_snapshot_runs_continue_across_processes(spark):
    import tempfile

    from edumart.plans.history import snapshot_run
    from edumart.sources.lake import Lake

    root = "file://" + tempfile.mkdtemp(prefix="history-")
    src1 = spark.createDataFrame([(1, "a", T1), (2, "b", T1)], HIST)
    src2 = spark.createDataFrame([(1, "a2", T2)], HIST)
    snapshot_run(Lake(spark, root), "h", src1, "id", T1)
    # A fresh Lake object stands for the next scheduled run in a new process.
    h = snapshot_run(Lake(spark, root), "h", src2, "id", T3)
    got = sorted((r.id, r.dbt_valid_from, r.dbt_valid_to) for r in h.collect())
    assert got == [(1, T1, T2), (1, T2, None), (2, T1, T3)]


def test_keyed_log_compaction_keeps_the_table(spark):
    import tempfile

    from edumart.sources.keyed_log import KeyedLog
    from edumart.sources.lake import Lake

    lake = Lake(spark, "file://" + tempfile.mkdtemp(prefix="keyed-log-"))
    log = KeyedLog(lake, "silver", "base", "id", "t")
    schema = "id long, t timestamp_ntz, v string, _loaded_at timestamp_ntz"
    L1, L2, L3 = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 3)
    log.append(spark.createDataFrame([(1, T1, "a", L1), (2, T1, "b", L1), (None, T1, "n", L1)], schema), 0)
    log.append(spark.createDataFrame([(1, T2, "a2", L2)], schema), 1)
    before = sorted(map(tuple, log.resolved().collect()), key=str)
    log.compact()
    assert sorted(map(tuple, log.resolved().collect()), key=str) == before
    log.append(spark.createDataFrame([(2, T3, "b3", L3), (1, T1, "late", L3)], schema), 2)
    after = sorted((r.id, r.v) for r in log.resolved().collect() if r.id is not None)
    assert after == [(1, "a2"), (2, "b3")]
    rows, mark = log.state(2)
    assert rows == 5 and mark == T3  # rows appended so far; only emptiness matters


def test_snapshot_run_after_a_rejected_one(spark):
    from edumart.plans.history import SnapshotError, snapshot_run
    from edumart.session import new_run_dir
    from edumart.sources.lake import Lake

    kind = "id long, v string, updated_at timestamp_ntz"
    first = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1)), (2, "b", dt.datetime(2024, 1, 1))], kind)
    bad = spark.createDataFrame([(3, "x", dt.datetime(2024, 1, 2)), (3, "y", dt.datetime(2024, 1, 2))], kind)
    good = spark.createDataFrame([(1, "c", dt.datetime(2024, 1, 2)), (2, "b", dt.datetime(2024, 1, 1))], kind)
    lake = Lake(spark, new_run_dir(spark, "rejected"))
    snapshot_run(lake, "h", first, "id", dt.datetime(2024, 1, 1, 12))
    with pytest.raises(SnapshotError):
        snapshot_run(lake, "h", bad, "id", dt.datetime(2024, 1, 3))
    history_rows = snapshot_run(lake, "h", good, "id", dt.datetime(2024, 1, 3))
    got = sorted((r.id, r.v, r.dbt_valid_to is None) for r in history_rows.collect())
    assert got == [(1, "a", False), (1, "c", True), (2, "b", True)]


def test_relationship_failures_count_rows_not_values(spark):
    child = spark.createDataFrame([(7,), (7,), (8,), (1,), (None,)], "k long")
    tables = {"child": child, "parent": spark.createDataFrame([(1,)], "k long")}
    rules = [quality.Rule("child", "k", "relationships", parent=("parent", "k")),
             quality.Rule("child", "k", "unique", only="k > 7")]
    got = {r.check_name: (r.failures, r.status) for r in quality.run_checks(spark, tables, rules).collect()}
    assert got == {"relationships": (3, "fail"), "unique": (0, "pass")}
