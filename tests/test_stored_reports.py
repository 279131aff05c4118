"""Reports on stored gold tables say the same as reports on landing tables."""

import pytest

from staylake import jobs

REPORTS = ["marketplace_kpis", "revenue_by_room_type", "top_cities", "monthly_city_trends", "room_type_revenue_share", "quality_report"]


@pytest.fixture(scope="module")
def built(spark, sf001):
    jobs.model_build_run(spark, sf001)
    return sf001


@pytest.mark.parametrize("name", REPORTS)
def test_stored_tables_give_the_same_report(spark, built, name):
    report = getattr(jobs, name)
    stored = report(spark, built, stored=True)
    assert all("raw_" not in f for f in stored.inputFiles())
    assert stored.collect() == report(spark, built).collect()


def test_dashboard_holds_every_figure(spark, built):
    # A new session has forgotten the tables; only the folder knows them.
    for name in ("dim_listings", "fct_bookings", "fct_monthly_listing_performance"):
        spark.sql(f"DROP TABLE {jobs.warehouse(spark, built).qualified('gold', name)}")
    got = {(r["panel"], r["label"], r["month"], r["measure"]): r["value"] for r in jobs.dashboard_refresh(spark, built).collect()}
    kpis = jobs.marketplace_kpis(spark, built).first()
    assert {m: v for (panel, _, _, m), v in got.items() if panel == "kpis"} == {m: float(v) for m, v in kpis.asDict().items()}
    trends = jobs.monthly_city_trends(spark, built).collect()
    assert all(got["city_trends", r["city"], r["performance_month"], "monthly_revenue"] == float(r["monthly_revenue"]) for r in trends)
    room_types = jobs.revenue_by_room_type(spark, built).collect()
    assert len(got) == 4 + 2 * len(room_types) + 3 * len(trends) + 1


def test_dashboard_never_builds_a_missing_table(spark, tmp_path):
    with pytest.raises(LookupError, match="dim_listings"):
        jobs.dashboard_refresh(spark, str(tmp_path / "never-built"))
