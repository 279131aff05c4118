"""Physical plans keep the work inside the JVM and scale with the data."""

from staylake import jobs
from staylake.plans import quarantine, reports, trends
from staylake.sources.tables import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_nodes(spark, sf001):
    for name in ("marketplace_kpis", "revenue_by_room_type", "monthly_city_trends", "fct_monthly_listing_performance",
                 "quality_report", "listing_month_vacancy"):
        df = getattr(jobs, name)(spark, sf001)
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_status_filter_and_pruning_reach_the_scan(spark, sf001):
    m = jobs.layers(spark, sf001)
    fct = Warehouse(spark, namespace="plan_").replace(m.fct_bookings, "gold", "fct_bookings")
    p = plan(reports.marketplace_kpis(fct))
    assert "PushedFilters: [IsNotNull(booking_status), EqualTo(booking_status,confirmed)]" in p
    assert "ReadSchema: struct<booking_id:string,nights_booked:int,booking_status:string,booking_amount" in p


def test_top_per_group_limits_before_the_shuffle(spark, sf001):
    m = jobs.layers(spark, sf001)
    p = plan(trends.top_listings_per_city_month(m.fct_monthly_listing_performance, m.dim_listings))
    assert "WindowGroupLimit" in p


def test_windows_are_partitioned(spark, sf001):
    m = jobs.layers(spark, sf001)
    p = plan(trends.city_revenue_rolling_3m(m.fct_monthly_listing_performance, m.dim_listings))
    assert "Window [" in p and "SinglePartition" not in p


def test_listing_only_reports_do_not_read_hosts(spark, sf001):
    for name in ("revenue_by_room_type", "top_cities", "listing_month_vacancy"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert "raw_hosts" not in p, name


def test_key_checks_build_the_snapshot_once(spark, sf001):
    plan = jobs.quality_report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # The snapshot's key is an MD5 of listing and month.
    assert plan.count("md5(") == 1


def test_occupancy_does_not_list_every_listing_in_every_month(spark, sf001):
    plan = jobs.occupancy_rate_city_month(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Generate explode") :].splitlines()[1]
    assert "Aggregate [city" in below


def test_bookings_are_shuffled_once_for_the_snapshot_and_for_their_checks(spark, sf001):
    m = jobs.layers(spark, sf001)
    assert plan(m.fct_monthly_listing_performance).count("Exchange") == 1
    checked = plan(quarantine.checked_bookings(m.raw.bookings, m.raw.listings.limit(0)))
    assert checked.count("hashpartitioning(booking_id") == 1
