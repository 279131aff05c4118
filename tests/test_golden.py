"""The edge-case marketplace, from landing rows to every report."""

import datetime as dt
from decimal import Decimal as D

import pytest
from golden import golden_raw

from staylake.plans import quality, reports, trends
from staylake.plans.layers import Layers


def M(y, m):
    return dt.datetime(y, m, 1)


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(golden_raw(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dim_hosts(layers):
    got = sorted(rows(layers.dim_hosts))
    assert got == [
        (1, "Ana", dt.date(2019, 5, 1), True, 0.95, 1),
        (2, "Ben", dt.date(2020, 7, 15), False, 1.0, 1),
        (3, "Cy", dt.date(2018, 1, 1), False, None, 1),
        (4, "Di", dt.date(2022, 3, 3), True, 0.0, 1),
        (5, "Ed", dt.date(2023, 4, 4), True, 0.67, 1),
    ]


def test_dim_listings(layers):
    got = sorted(rows(layers.dim_listings.select("listing_id", "city", "bathrooms", "host_id", "is_superhost")))
    assert got == [
        (10, "Alba", 2, 1, True),
        (11, "Bern", 3, 2, False),
        (12, "Cork", 1, None, None),
        (13, "Derby", 1, 3, False),
        (14, "Essen", 1, 4, True),
        (15, "Faro", 3, 5, True),
    ]


def test_monthly_snapshot(layers):
    m = layers.fct_monthly_listing_performance
    got = sorted(rows(m.drop("monthly_performance_id")), key=lambda r: (r[0], r[1] or dt.datetime.max))
    assert got == [
        (10, M(2024, 1), 2, 10, D("800.00"), D("60.00"), D("940.00"), 1),
        (10, M(2024, 2), 1, 1, D("80.00"), None, None, 0),
        (11, M(2024, 1), 1, 3, D("600.00"), D("50.00"), D("710.00"), 0),
        (12, M(2024, 2), 1, 0, D("60.00"), D("10.00"), D("76.00"), 0),
        (13, M(2024, 2), 1, 5, D("600.00"), D("30.00"), D("690.00"), 1),
        (14, M(2024, 3), 1, 3, D("61.00"), D("9.00"), D("76.00"), 0),
        (15, M(2024, 3), 1, 1, D("45.00"), D("0.50"), D("50.00"), 0),
        (15, None, 0, 1, D("10.00"), D("1.00"), D("12.00"), 0),
        (77, M(2024, 1), 1, 2, D("1000.00"), D("0.00"), D("1100.00"), 0),
    ]
    key = m.where("listing_id = 14").select("monthly_performance_id").first()[0]
    assert key == "4f98a5e3901899db478572d564ed727e"
    assert m.where("performance_month IS NULL").select("monthly_performance_id").first()[0] is None


def test_marketplace_kpis(layers):
    (r,) = rows(reports.marketplace_kpis(layers.fct_bookings))
    assert r[:3] == (6, D("2706.00"), D("244.00"))
    assert r[3] == pytest.approx(160.055556, abs=1e-6)


def test_revenue_by_room_type_in_order(layers):
    got = rows(reports.revenue_by_room_type(layers.fct_bookings, layers.dim_listings))
    assert got == [
        (None, 1, D("1100.00")),
        ("Private room", 4, D("820.00")),
        ("Entire home", 1, D("710.00")),
        ("Shared room", 1, D("76.00")),
    ]


def test_top_cities_in_order(layers):
    got = rows(trends.top_cities(layers.fct_monthly_listing_performance, layers.dim_listings))
    assert got == [
        (None, D("1100.00")),
        ("Alba", D("940.00")),
        ("Bern", D("710.00")),
        ("Derby", D("690.00")),
        ("Cork", D("76.00")),
    ]


def test_monthly_city_trends_in_order(layers):
    got = rows(trends.monthly_city_trends(layers.fct_monthly_listing_performance, layers.dim_listings))
    assert got == [
        ("Alba", M(2024, 1), D("940.00"), 10, 1),
        ("Bern", M(2024, 1), D("710.00"), 3, 0),
        ("Alba", M(2024, 2), None, 1, 0),
        ("Cork", M(2024, 2), D("76.00"), 0, 0),
        ("Derby", M(2024, 2), D("690.00"), 5, 1),
    ]


def test_room_type_revenue_share(layers):
    (r,) = rows(reports.room_type_revenue_share(layers.fct_bookings, layers.dim_listings))
    assert r[:3] == ("Private room", D("820.00"), D("2706.00"))
    assert r[3] == pytest.approx(30.303030, abs=1e-6)


def test_quality_report(layers):
    got = {(r[0], r[1], r[2]): r[3] for r in rows(
        quality.quality_report(layers.dim_listings, layers.fct_bookings, layers.fct_monthly_listing_performance)
    )}
    assert got == {
        ("dim_listings", "listing_id", "unique"): 0,
        ("dim_listings", "listing_id", "not_null"): 0,
        ("fct_bookings", "booking_id", "unique"): 1,
        ("fct_bookings", "booking_id", "not_null"): 1,
        ("fct_bookings", "listing_id", "relationships"): 1,
        ("fct_monthly_listing_performance", "monthly_performance_id", "unique"): 0,
        ("fct_monthly_listing_performance", "monthly_performance_id", "not_null"): 1,
        ("fct_monthly_listing_performance", "listing_id", "relationships"): 1,
    }


def test_revenue_reconciles(layers):
    kpi = reports.marketplace_kpis(layers.fct_bookings).first()["total_revenue"]
    by_type = rows(reports.revenue_by_room_type(layers.fct_bookings, layers.dim_listings))
    assert sum(r[2] for r in by_type if r[2] is not None) == kpi
    assert layers.fct_bookings.count() == layers.stg_bookings.count() == 11
    assert layers.dim_listings.count() == layers.stg_listings.count() == 6


def test_no_confirmed_bookings(spark, layers):
    fct = layers.fct_bookings.where("booking_status <> 'confirmed'")
    assert rows(reports.marketplace_kpis(fct)) == [(0, None, None, None)]
    assert rows(reports.revenue_by_room_type(fct, layers.dim_listings)) == []
    assert rows(reports.room_type_revenue_share(fct, layers.dim_listings)) == [("Private room", None, None, None)]
