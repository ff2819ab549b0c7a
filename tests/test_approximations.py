"""Approximate reports against exact brute-force answers computed in DuckDB."""

import pytest

from edumart.plans import reports


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_daily_active_users_within_five_percent(spark, request, which):
    con = request.getfixturevalue(f"duck_{which}")
    exact = dict(con.sql('SELECT CAST("timestamp" AS DATE), count(DISTINCT user_id) FROM user_interactions '
                         'WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL GROUP BY 1').fetchall())
    got = {r.event_date: r.active_users for r in reports.approx_daily_active_users(
        spark, request.getfixturevalue(which)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_view_duration_quantiles_rank_error(spark, request, which):
    con = request.getfixturevalue(f"duck_{which}")
    rows = con.sql("SELECT c.category, v.duration_seconds FROM course_views v LEFT JOIN courses c "
                   "ON v.course_id = c.course_id WHERE v.duration_seconds IS NOT NULL").fetchall()
    groups: dict = {}
    for cat, d in rows:
        groups.setdefault(cat, []).append(d)
    got = {r.category: r for r in reports.approx_view_duration_quantiles(spark, request.getfixturevalue(which)).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        r = got[cat]
        assert r.views == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            target = q * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
