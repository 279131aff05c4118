"""Listing versions, status changes, cohorts and the quarantine on small rows
with results worked out by hand.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from staylake.plans import gold, history, quarantine, silver
from staylake.sources.raw import landing_schema


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def listings(spark, rows):
    """Rows of (listing_id, host_id, city, price, created_at)."""
    full = [(i, h, "Flat", "Private room", c, "IT", 2, 1, D(1), p, t, "a.csv") for i, h, c, p, t in rows]
    return spark.createDataFrame(full, landing_schema("listings"))


def bookings(spark, rows):
    """Rows of (booking_id, listing_id, date, status, created_at[, amount])."""
    full = [(b, i, d, 2, (a or [D(100)])[0], D(10), D(5), s, t, "b.csv") for b, i, d, s, t, *a in rows]
    return spark.createDataFrame(full, landing_schema("bookings"))


LISTINGS = [
    (1, 7, "Alba", D(80), at(1, 1)),
    (1, 7, "Alba", D(80), at(2, 1)),
    (1, 8, "Alba", D(80), at(3, 1, 5)),
    (1, 8, "Alba", D(90), at(3, 1, 9)),
    (1, 9, "Alba", D(10), at(3, 1, 9)),
    (1, 7, "Alba", D(80), at(4, 1)),
    (1, 7, "Alba", D(80), at(4, 1)),
    (2, None, None, None, at(5, 5)),
    (2, 3, "Bern", D(5), None),
    (None, 3, "Bern", D(5), at(1, 1)),
]


def test_listing_versions(spark):
    got = history.dim_listings_history(listings(spark, LISTINGS)).selectExpr(
        "listing_id", "CAST(valid_from AS STRING)", "CAST(valid_to AS STRING)", "is_current", "host_id", "price_per_night"
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, "2024-01-01 00:00:00", "2024-03-01 05:00:00", False, 7, D("80.00")),
        (1, "2024-03-01 05:00:00", "2024-03-01 09:00:00", False, 8, D("80.00")),
        (1, "2024-03-01 09:00:00", "2024-04-01 00:00:00", False, 8, D("90.00")),
        (1, "2024-04-01 00:00:00", None, True, 7, D("80.00")),
        (2, "2024-05-05 00:00:00", None, True, None, None),
    ]


def test_bookings_take_the_version_of_their_day(spark):
    rows = [
        ("early", 1, dt.date(2023, 12, 31), "confirmed", at(1, 1)),
        ("first", 1, dt.date(2024, 1, 1), "confirmed", at(1, 1)),
        ("moved", 1, dt.date(2024, 3, 1), "cancelled", at(1, 1)),
        ("moved", 1, dt.date(2024, 3, 1), "cancelled", at(1, 1)),
        ("back", 1, dt.date(2024, 9, 1), "confirmed", at(1, 1)),
        ("blank", 2, dt.date(2024, 9, 1), "confirmed", at(1, 1)),
        ("undated", 1, None, "confirmed", at(1, 1)),
        ("unknown", 5, dt.date(2024, 9, 1), "confirmed", at(1, 1)),
        (None, None, dt.date(2024, 9, 1), "confirmed", at(1, 1)),
    ]
    fact = gold.fct_bookings(silver.stg_bookings(bookings(spark, rows)))
    got = history.fct_bookings_as_of_listing(fact, history.dim_listings_history(listings(spark, LISTINGS)))
    found = got.selectExpr("coalesce(booking_id, '')", "version_from IS NOT NULL", "host_id", "price_per_night").collect()
    assert sorted(map(tuple, found)) == [
        ("", False, None, None),
        ("back", True, 7, D("80.00")),
        ("blank", True, None, None),
        ("early", False, None, None),
        ("first", True, 7, D("80.00")),
        ("moved", True, 8, D("90.00")),
        ("moved", True, 8, D("90.00")),
        ("undated", False, None, None),
        ("unknown", False, None, None),
    ]


def test_status_transitions(spark):
    day = dt.date(2024, 1, 1)
    rows = [
        ("a", 1, day, "pending", at(1, 1)),
        ("a", 1, day, "confirmed", at(1, 2)),
        ("a", 1, day, "confirmed", at(1, 2)),
        ("a", 1, day, "confirmed", at(1, 5)),
        ("a", 1, day, "pending", at(1, 6)),
        ("a", 1, day, "confirmed", at(1, 6, 12)),
        ("b", 1, day, "pending", at(1, 1)),
        ("b", 1, day, None, at(1, 1)),
        ("c", 1, day, "pending", None),
        (None, 1, day, "pending", at(1, 1)),
        (None, 1, day, "confirmed", at(1, 2)),
    ]
    got = {tuple(r) for r in history.booking_status_transitions(bookings(spark, rows)).collect()}
    assert got == {("pending", "confirmed", 2, 1, 0.75), ("confirmed", "pending", 1, 1, 1.0), ("pending", None, 1, 1, 0.0)}


def test_retention_cohorts(spark):
    rows = [
        ("a", 1, dt.date(2023, 12, 31), "confirmed", None),
        ("b", 1, dt.date(2024, 2, 1), "confirmed", None),
        ("b", 1, dt.date(2024, 2, 9), "confirmed", None),
        ("c", 2, dt.date(2023, 12, 1), "confirmed", None),
        ("d", 3, dt.date(2023, 12, 1), "cancelled", None),
        ("e", 3, dt.date(2024, 2, 1), "confirmed", None),
        ("f", None, dt.date(2024, 2, 1), "confirmed", None),
        ("g", 2, None, "confirmed", None),
    ]
    fact = gold.fct_bookings(silver.stg_bookings(bookings(spark, rows)))
    december, february = dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1)
    assert {tuple(r) for r in history.listing_retention_cohorts(fact).collect()} == {
        (december, 0, 2, 2, 1.0),
        (december, 2, 2, 1, 0.5),
        (february, 0, 1, 1, 1.0),
    }


def test_quarantine_reasons(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPY_BLOCK", 2)
    day = dt.date(2024, 1, 1)
    rows = [
        ("good", 1, day, "confirmed", at(1, 1)),
        *[("copied", 1, day, "confirmed", at(1, 1))] * 5,
        ("newer", 1, day, "pending", None),
        ("newer", 1, day, "confirmed", at(1, 1)),
        ("torn", 1, day, "pending", at(1, 1)),
        ("torn", 1, day, "confirmed", at(1, 1)),
        ("huge", 44, day, "confirmed", at(1, 1), D("99999999.995")),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ]
    checked = quarantine.checked_bookings(bookings(spark, rows), listings(spark, LISTINGS))
    got = sorted((r["booking_id"] or "", *r["reasons"]) for r in checked.collect())
    assert got == sorted(
        [
            ("good",),
            ("copied",),
            *[("copied", "repeat")] * 4,
            ("newer", "superseded"),
            ("newer",),
            ("torn", "conflict"),
            ("torn", "conflict"),
            ("huge", "misfit", "unknown_listing"),
            ("", "no_id"),
            ("", "no_id", "repeat"),
        ]
    )
