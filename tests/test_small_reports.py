"""What the reports say about the edge-case marketplace, checked by hand.

Each report has its columns, and its rows in any order."""

import datetime as dt
from decimal import Decimal as D

import pytest
from golden import golden_raw
from helpers import norm_rows

from staylake import jobs


def M(year, month):
    return dt.datetime(year, month, 1)


# When a record was written or landed is left out.
TIMES = ("created_at", "first_created_at", "last_created_at")

EXPECTED = {
    "booking_status_mix": (
        "booking_status n_rows n_bookings counts_as_confirmed counts_as_cancelled",
        [
            ("Confirmed", 1, 1, False, False),
            ("cancelled", 2, 2, False, True),
            ("confirmed", 7, 6, True, False),
            ("pending", 1, 0, False, False),
        ],
    ),
    "cancellation_rate_city_month": (
        "city performance_month bookings cancellations cancellation_rate",
        [
            ("Alba", M(2024, 1), 2, 1, 0.5),
            ("Alba", M(2024, 2), 1, 0, 0.0),
            ("Bern", M(2024, 1), 1, 0, 0.0),
            ("Cork", M(2024, 2), 1, 0, 0.0),
            ("Derby", M(2024, 2), 1, 1, 1.0),
            ("Essen", M(2024, 3), 1, 0, 0.0),
            ("Faro", None, 0, 0, None),
            ("Faro", M(2024, 3), 1, 0, 0.0),
            (None, M(2024, 1), 1, 0, 0.0),
        ],
    ),
    "cancellation_rate_room_type": (
        "room_type bookings cancelled cancellation_rate",
        [
            ("Entire home", 3, 1, 0.3333333333333333),
            ("Private room", 4, 1, 0.25),
            ("Shared room", 1, 0, 0.0),
            (None, 1, 0, 0.0),
        ],
    ),
    "cast_failure_profile": (
        "table_name column_name n_bad",
        [
            ("raw_bookings", "booking_amount", 0),
            ("raw_bookings", "cleaning_fee", 0),
            ("raw_bookings", "nights_booked", 0),
            ("raw_bookings", "service_fee", 0),
            ("raw_hosts", "response_rate", 0),
            ("raw_listings", "accommodates", 0),
            ("raw_listings", "bathrooms", 0),
            ("raw_listings", "bedrooms", 0),
            ("raw_listings", "price_per_night", 0),
        ],
    ),
    "city_revenue_rolling_3m": (
        "city month revenue rolling_3m_revenue",
        [
            ("Alba", M(2024, 1), D("940.00"), D("940.00")),
            ("Alba", M(2024, 2), None, D("940.00")),
            ("Bern", M(2024, 1), D("710.00"), D("710.00")),
            ("Cork", M(2024, 2), D("76.00"), D("76.00")),
            ("Derby", M(2024, 2), D("690.00"), D("690.00")),
            ("Essen", M(2024, 3), D("76.00"), D("76.00")),
            ("Faro", M(2024, 3), D("50.00"), D("50.00")),
        ],
    ),
    "city_revenue_yoy": (
        "city month revenue prior_year_revenue yoy_pct",
        [
            ("Alba", M(2024, 1), D("940.00"), None, None),
            ("Alba", M(2024, 2), None, None, None),
            ("Bern", M(2024, 1), D("710.00"), None, None),
            ("Cork", M(2024, 2), D("76.00"), None, None),
            ("Derby", M(2024, 2), D("690.00"), None, None),
            ("Essen", M(2024, 3), D("76.00"), None, None),
            ("Faro", M(2024, 3), D("50.00"), None, None),
        ],
    ),
    "country_revenue": (
        "country total_revenue nights_occupied cancellations listings",
        [
            ("CH", D("710.00"), 3, 0, 1),
            ("DE", D("76.00"), 3, 0, 1),
            ("GB", D("690.00"), 5, 1, 1),
            ("IE", D("76.00"), 0, 0, 1),
            ("IT", D("940.00"), 11, 1, 1),
            ("PT", D("62.00"), 2, 0, 1),
            (None, D("1100.00"), 2, 0, 1),
        ],
    ),
    "duplicate_booking_ids": (
        "booking_id n_records",
        [
            ("b1", 2),
        ],
    ),
    "host_revenue": (
        "host_id listings_booked total_bookings nights revenue",
        [
            (1, 1, 2, 9, D("744.00")),
            (2, 1, 1, 3, D("710.00")),
            (4, 1, 1, 3, D("76.00")),
            (None, 2, 2, 2, D("1176.00")),
        ],
    ),
    "host_tenure_cohort_revenue": (
        "cohort_year booking_year hosts total_bookings revenue",
        [
            (2019, 2024, 1, 2, D("744.00")),
            (2020, 2024, 1, 1, D("710.00")),
            (2022, 2024, 1, 1, D("76.00")),
            (None, 2024, 0, 2, D("1176.00")),
        ],
    ),
    "host_version_conflicts": (
        "host_id n_rows n_versions tied_first",
        [
            (1, 2, 2, False),
            (3, 2, 2, False),
        ],
    ),
    "late_arrivals_by_month": (
        "month n_rows late_rows early_rows max_lateness_days",
        [
            (M(2024, 1), 5, 0, 5, -4),
            (M(2024, 2), 3, 0, 3, -31),
            (M(2024, 3), 2, 0, 2, -60),
        ],
    ),
    "late_record_impact": (
        "month n_rows late_rows gross_revenue late_gross_revenue late_share_pct",
        [
            (M(2024, 1), 5, 0, D("2750.00"), None, None),
            (M(2024, 2), 3, 0, D("766.00"), None, None),
            (M(2024, 3), 2, 0, D("126.00"), None, None),
        ],
    ),
    "listing_lifetime_performance": (
        "listing_id months_active total_bookings nights gross_revenue cancellations first_month last_month",
        [
            (10, 2, 3, 11, D("940.00"), 1, M(2024, 1), M(2024, 2)),
            (11, 1, 1, 3, D("710.00"), 0, M(2024, 1), M(2024, 1)),
            (12, 1, 1, 0, D("76.00"), 0, M(2024, 2), M(2024, 2)),
            (13, 1, 1, 5, D("690.00"), 1, M(2024, 2), M(2024, 2)),
            (14, 1, 1, 3, D("76.00"), 0, M(2024, 3), M(2024, 3)),
            (15, 1, 1, 2, D("62.00"), 0, M(2024, 3), M(2024, 3)),
            (77, 1, 1, 2, D("1100.00"), 0, M(2024, 1), M(2024, 1)),
        ],
    ),
    "listing_version_conflicts": (
        "listing_id n_rows n_versions n_hosts kept_host_id tied_first",
        [
            (10, 2, 2, 2, 1, False),
            (13, 2, 2, 1, 3, False),
        ],
    ),
    "listings_per_host": (
        "host_id n_listings private_rooms n_cities n_countries",
        [
            (1, 1, 1, 1, 1),
            (2, 1, 0, 1, 1),
            (3, 1, 0, 1, 1),
            (4, 1, 0, 1, 1),
            (5, 1, 0, 1, 1),
            (None, 1, 1, 1, 1),
        ],
    ),
    "listings_unknown_host": (
        "listing_id host_id",
        [
            (12, 99),
        ],
    ),
    "marketplace_month_growth": (
        "month total_revenue prev_revenue growth_pct",
        [
            (M(2024, 1), D("2554.00"), None, None),
            (M(2024, 2), D("76.00"), D("2554.00"), -97.02427564604542),
            (M(2024, 3), D("76.00"), D("76.00"), 0.0),
        ],
    ),
    "monthly_city_trends_all": (
        "city performance_month monthly_revenue nights_occupied cancellations",
        [
            ("Alba", M(2024, 1), D("940.00"), 10, 1),
            ("Alba", M(2024, 2), None, 1, 0),
            ("Bern", M(2024, 1), D("710.00"), 3, 0),
            ("Cork", M(2024, 2), D("76.00"), 0, 0),
            ("Derby", M(2024, 2), D("690.00"), 5, 1),
            ("Essen", M(2024, 3), D("76.00"), 3, 0),
            ("Faro", None, D("12.00"), 1, 0),
            ("Faro", M(2024, 3), D("50.00"), 1, 0),
            (None, M(2024, 1), D("1100.00"), 2, 0),
        ],
    ),
    "monthly_marketplace_kpis": (
        "month total_bookings total_revenue platform_revenue avg_nightly_rate",
        [
            (M(2024, 1), 3, D("2554.00"), D("224.00"), 215.0),
            (M(2024, 2), 2, D("76.00"), D("14.00"), 80.0),
            (M(2024, 3), 1, D("76.00"), D("6.00"), 20.333333333333332),
        ],
    ),
    "new_listings_by_month": (
        "month new_listings cumulative_listings",
        [
            (M(2024, 1), 6, 6),
        ],
    ),
    "nightly_rate_percentiles_room_type": (
        "room_type n_listings min_price median_price p90_price max_price",
        [
            ("Entire home", 3, D("45.00"), D("120.00"), D("200.00"), D("200.00")),
            ("Private room", 2, D("60.00"), D("60.00"), D("80.00"), D("80.00")),
            ("Shared room", 1, D("30.00"), D("30.00"), D("30.00"), D("30.00")),
        ],
    ),
    "orphan_bookings": (
        "booking_id listing_id booking_date nights_booked booking_status booking_amount cleaning_fee service_fee total_gross_revenue",
        [
            ("b9", 77, dt.date(2024, 1, 20), 2, "confirmed", D("1000.00"), D("0.00"), D("100.00"), D("1100.00")),
        ],
    ),
    "price_tier_revenue": (
        "price_tier n_listings total_bookings revenue",
        [
            ("budget", 3, 4, D("896.00")),
            ("mid", 1, 1, D("710.00")),
            (None, 1, 1, D("1100.00")),
        ],
    ),
    "raw_key_profile": (
        "table_name n_rows n_null_keys n_distinct_keys n_repeated_keys n_repeated_rows",
        [
            ("raw_bookings", 11, 1, 9, 1, 1),
            ("raw_hosts", 7, 0, 5, 2, 0),
            ("raw_listings", 8, 0, 6, 2, 0),
        ],
    ),
    "repeated_booking_rows": (
        "booking_id listing_id booking_date nights_booked booking_amount cleaning_fee service_fee booking_status n_rows n_files",
        [
            ("b1", 10, dt.date(2024, 1, 30), 4, D("320.000000000"), D("20.000000000"), D("32.000000000"), "confirmed", 2, 1),
        ],
    ),
    "source_file_audit": (
        "table_name source_file n_rows n_keys",
        [
            ("raw_bookings", "source/bookings/2024/01/bookings.csv", 11, 9),
            ("raw_hosts", "source/hosts/hosts.csv", 7, 5),
            ("raw_listings", "source/listings/listings.csv", 8, 6),
        ],
    ),
    "stay_length_distribution": (
        "room_type nights_booked n_rows total_bookings revenue",
        [
            ("Entire home", 3, 1, 1, D("710.00")),
            ("Private room", 0, 1, 1, D("76.00")),
            ("Private room", 1, 1, 1, None),
            ("Private room", 4, 2, 1, D("744.00")),
            ("Shared room", 3, 1, 1, D("76.00")),
            (None, 2, 1, 1, D("1100.00")),
        ],
    ),
    "superhost_flag_audit": (
        "flag_text n_rows n_hosts is_superhost",
        [
            ("1", 2, 2, True),
            ("TRUE", 1, 1, False),
            ("f", 1, 1, False),
            ("t", 1, 1, True),
            ("true", 1, 1, True),
            (None, 1, 1, False),
        ],
    ),
    "superhost_revenue_month": (
        "month is_superhost total_bookings revenue avg_nightly_rate",
        [
            (M(2024, 1), False, 1, D("710.00"), 200.0),
            (M(2024, 1), None, 1, D("1100.00"), 500.0),
            (M(2024, 1), True, 1, D("744.00"), 80.0),
            (M(2024, 2), None, 1, D("76.00"), None),
            (M(2024, 2), True, 1, None, 80.0),
            (M(2024, 3), True, 1, D("76.00"), 20.333333333333332),
        ],
    ),
    "table_row_counts": (
        "table_name row_count",
        [
            ("raw_bookings", 11),
            ("raw_hosts", 7),
            ("raw_listings", 8),
        ],
    ),
    "top_listings": (
        "listing_id city room_type revenue nights",
        [
            (10, "Alba", "Private room", D("940.00"), 11),
            (11, "Bern", "Entire home", D("710.00"), 3),
            (12, "Cork", "Private room", D("76.00"), 0),
            (13, "Derby", "Entire home", D("690.00"), 5),
            (14, "Essen", "Shared room", D("76.00"), 3),
            (15, "Faro", "Entire home", D("62.00"), 2),
            (77, None, None, D("1100.00"), 2),
        ],
    ),
    "top_listings_per_city_month": (
        "city performance_month listing_id revenue revenue_rank",
        [
            ("Alba", M(2024, 1), 10, D("940.00"), 1),
            ("Alba", M(2024, 2), 10, None, 1),
            ("Bern", M(2024, 1), 11, D("710.00"), 1),
            ("Cork", M(2024, 2), 12, D("76.00"), 1),
            ("Derby", M(2024, 2), 13, D("690.00"), 1),
            ("Essen", M(2024, 3), 14, D("76.00"), 1),
            ("Faro", M(2024, 3), 15, D("50.00"), 1),
        ],
    ),
    "active_listings_rolling_year": (
        "month active_listings active_listings_12m",
        [
            (M(2024, 1), 3, 3),
            (M(2024, 2), 2, 4),
            (M(2024, 3), 1, 5),
        ],
    ),
    "listing_share_of_city": (
        "city listing_id listing_revenue city_revenue share_pct",
        [
            ("Alba", 10, D("940.00"), D("940.00"), 100.0),
            ("Bern", 11, D("710.00"), D("710.00"), 100.0),
            ("Cork", 12, D("76.00"), D("76.00"), 100.0),
            ("Derby", 13, D("690.00"), D("690.00"), 100.0),
            ("Essen", 14, D("76.00"), D("76.00"), 100.0),
            ("Faro", 15, D("62.00"), D("62.00"), 100.0),
        ],
    ),
    "city_cancellation_demand_corr": (
        "city n_months corr",
        [
            ("Alba", 2, 1.0),
            ("Bern", 1, None),
            ("Cork", 1, None),
            ("Derby", 1, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    raw = golden_raw(spark)
    for name in ("hosts", "listings", "bookings"):
        getattr(raw, name).write.parquet(f"{folder}/raw_{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, root, name):
    columns, rows = EXPECTED[name]
    got = getattr(jobs, name)(spark, root).drop(*TIMES)
    assert got.columns == columns.split()
    assert norm_rows(got.collect()) == norm_rows(rows)
