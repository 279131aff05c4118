"""Laws that tie the layers together, checked on a regular table set."""

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans import reports, trends


@pytest.fixture(scope="module")
def m(spark, sf001):
    return jobs.layers(spark, sf001)


def test_snapshot_reconciles_with_fact(m):
    rec = trends.snapshot_reconciliation(m.fct_bookings, m.fct_monthly_listing_performance)
    assert rec.where(~F.col("matches")).count() == 0
    assert rec.count() == m.fct_bookings.select("listing_id").distinct().count()


def test_status_month_bridge(m):
    bridge = reports.revenue_by_status_month(m.fct_bookings)
    all_gross = bridge.agg(F.sum("gross_revenue")).first()[0]
    snap_gross = m.fct_monthly_listing_performance.agg(F.sum("total_monthly_gross_revenue")).first()[0]
    assert all_gross == snap_gross
    confirmed = bridge.where("booking_status = 'confirmed'").agg(F.sum("gross_revenue")).first()[0]
    assert confirmed == reports.marketplace_kpis(m.fct_bookings).first()["total_revenue"]


def test_shares_add_up(m):
    shares = reports.room_type_revenue_shares(m.fct_bookings, m.dim_listings)
    assert shares.agg(F.sum("revenue_pct")).first()[0] == pytest.approx(100.0)
    city = trends.listing_share_of_city(m.fct_monthly_listing_performance, m.dim_listings)
    per_city = city.groupBy("city").agg(F.sum("share_pct").alias("s"), F.max("city_revenue").alias("r"))
    for row in per_city.where("r <> 0").collect():
        assert row["s"] == pytest.approx(100.0)


def test_layer_row_counts(m):
    assert m.fct_bookings.count() == m.stg_bookings.count() == m.raw.bookings.count()
    assert m.dim_listings.count() == m.stg_listings.count() == m.raw.listings.select("listing_id").distinct().count()
    assert m.dim_hosts.count() == m.raw.hosts.select("host_id").distinct().count()


def test_city_country_rolls_up_to_city(m):
    cc = trends.city_country_revenue(m.fct_monthly_listing_performance, m.dim_listings)
    rolled = {r["city"]: r["t"] for r in cc.groupBy("city").agg(F.sum("total_revenue").alias("t")).collect()}
    cities = {r["city"]: r["total_revenue"] for r in trends.city_revenue(m.fct_monthly_listing_performance, m.dim_listings).collect()}
    assert rolled == cities
