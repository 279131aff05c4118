"""A tiny, hand-made marketplace with one edge case per row.

All hosts, listings and bookings here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from staylake.sources.raw import RawTables, landing_schema

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

HOSTS = [
    (1, "Ana", dt.date(2019, 5, 1), "t", 95),
    (1, "Ana later", dt.date(2021, 2, 1), "f", 80),
    (2, "Ben", dt.date(2020, 7, 15), "TRUE", 100),
    (3, "Cy undated", None, "1", 50),
    (3, "Cy", dt.date(2018, 1, 1), None, None),
    (4, "Di", dt.date(2022, 3, 3), "1", 0),
    (5, "Ed", dt.date(2023, 4, 4), "true", 67),
]

LISTINGS = [
    (10, 1, "Apartment", "Private room", "Alba", "IT", 2, 1, D("1.5"), D("80.00")),
    (10, 2, "House", "Entire home", "Wrong", "IT", 6, 3, D("2"), D("300.00")),
    (11, 2, "House", "Entire home", "Bern", "CH", 6, 3, D("2.5"), D("200.00")),
    (12, 99, "Loft", "Private room", "Cork", "IE", 2, 1, D("1"), D("60.00")),
    (13, None, "Condo", "Shared room", "Wrong", "GB", 1, 1, D("1"), D("10.00")),
    (13, 3, "Condo", "Entire home", "Derby", "GB", 4, 2, D("1"), D("120.00")),
    (14, 4, "Cabin", "Shared room", "Essen", "DE", 1, 1, D("0.5"), D("30.00")),
    (15, 5, "Villa", "Entire home", "Faro", "PT", 8, 4, D("3"), D("45.00")),
]

BOOKINGS = [
    ("b1", 10, dt.date(2024, 1, 30), 4, D("320.00"), D("20.00"), D("32.00"), "confirmed"),
    ("b1", 10, dt.date(2024, 1, 30), 4, D("320.00"), D("20.00"), D("32.00"), "confirmed"),
    ("b2", 10, dt.date(2024, 1, 5), 2, D("160.00"), D("20.00"), D("16.00"), "cancelled"),
    ("b3", 10, dt.date(2024, 2, 29), 1, D("80.00"), None, D("8.00"), "confirmed"),
    ("b4", 11, dt.date(2024, 1, 10), 3, D("600.00"), D("50.00"), D("60.00"), "confirmed"),
    ("b5", 12, dt.date(2024, 2, 1), 0, D("60.00"), D("10.00"), D("6.00"), "confirmed"),
    ("b6", 13, dt.date(2024, 2, 14), 5, D("600.00"), D("30.00"), D("60.00"), "cancelled"),
    ("b7", 14, dt.date(2024, 3, 1), 3, D("61.00"), D("9.00"), D("6.00"), "confirmed"),
    ("b8", 15, dt.date(2024, 3, 2), 1, D("45.00"), D("0.50"), D("4.50"), "Confirmed"),
    ("b9", 77, dt.date(2024, 1, 20), 2, D("1000.00"), D("0.00"), D("100.00"), "confirmed"),
    (None, 15, None, 1, D("10.00"), D("1.00"), D("1.00"), "pending"),
]


def golden_raw(spark) -> RawTables:
    def frame(rows, dataset, source):
        return spark.createDataFrame([(*r, T0, source) for r in rows], landing_schema(dataset))

    return RawTables(
        hosts=frame(HOSTS, "hosts", "source/hosts/hosts.csv"),
        listings=frame(LISTINGS, "listings", "source/listings/listings.csv"),
        bookings=frame(BOOKINGS, "bookings", "source/bookings/2024/01/bookings.csv"),
    )
