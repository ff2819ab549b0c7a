"""The declared data-test suite and the dashboard refresh over dirty tables."""

import pytest

from edumart.plans import refresh


def test_declared_suite_has_every_rule():
    rules = refresh.declared_rules()
    assert len(rules) == 103
    assert len({(r.table, r.column, r.check) for r in rules}) == 103


@pytest.mark.parametrize("which", ["odd"])
def test_data_tests_run_reports_each_rule(spark, request, which):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    rows = {(r["table_name"], r["column_name"], r["check_name"]): r for r in refresh.data_tests_run(spark, folder).collect()}
    assert len(rows) == 103
    errors = [k for k, r in rows.items() if r["status"] == "error"]
    assert len(errors) == 10 and all(rows[k]["failures"] is None for k in errors)
    assert all((r["status"] == "pass") == (r["failures"] == 0) for r in rows.values() if r["status"] != "error")
    dup_views = con.sql("SELECT count(*) FROM (SELECT view_id FROM course_views WHERE view_id IS NOT NULL "
                        "GROUP BY 1 HAVING count(*) > 1)").fetchall()[0][0]
    assert rows[("base_views", "view_id", "unique")]["failures"] == dup_views
    orphans = con.sql("SELECT count(*) FROM enrollments e WHERE campaign_id IS NOT NULL AND NOT EXISTS "
                      "(SELECT 1 FROM campaigns c WHERE c.campaign_id = e.campaign_id)").fetchall()[0][0]
    assert rows[("base_enrollments", "campaign_id", "relationships")]["failures"] == orphans
    inverted = con.sql("SELECT count(*) FROM campaigns WHERE CAST(end_date AS DATE) <= CAST(start_date AS DATE)"
                       ).fetchall()[0][0]
    assert rows[("dim_campaigns", "end_date", "greater_than")]["failures"] == inverted


@pytest.mark.parametrize("which", ["odd"])
def test_dashboard_refresh_writes_every_measure(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = {r["table_name"]: r["row_count"] for r in refresh.marketing_dashboard_refresh(spark, folder).collect()}
    assert rows["funnel_stages"] == 4 and rows["funnel_step_rates"] == 1
    assert rows["premium_growth"] == 182 and rows["user_growth_daily"] == 182
    assert all(n > 0 for n in rows.values())
