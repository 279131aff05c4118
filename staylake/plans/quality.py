"""The declared key checks on the gold tables.

Eight checks: listing ids of the listing dimension are unique and present;
booking ids of the booking fact are unique and present and its listing ids
exist in the dimension; snapshot keys are unique and present and its
listing ids exist in the dimension.  A check passes when its failure count
is 0; failures are reported, never raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import lookup, missing_parent
from staylake.operators.quality import key_failures, null_rows, relationship_failures, repeated_values


def _checked(model: str, failures: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """One row per (column, check), from the one row of ``failures`` with a
    column named after each check."""
    found = [F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), F.col(check).cast("bigint").alias("failures")) for column, check in checks]
    return failures.select(F.lit(model).alias("model"), F.inline(F.array(*found)))


def _snapshot_failures(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """All three checks of the snapshot from one pass over it.  It has a few
    rows per listing, so they can meet their listing before they are counted."""
    known = dim_listings.select("listing_id", F.lit(True).alias("_known")).where("listing_id IS NOT NULL").distinct()
    rows = lookup(monthly.select("monthly_performance_id", "listing_id"), known, "listing_id", ["_known"])
    orphan = F.col("listing_id").isNotNull() & F.col("_known").isNull()
    keys = rows.groupBy("monthly_performance_id").agg(F.count("*").alias("_n"), F.count(F.when(orphan, 1)).alias("_orphans"))
    absent = F.col("monthly_performance_id").isNull()
    return keys.agg(
        F.count(F.when(~absent & (F.col("_n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(absent, F.col("_n"))), F.lit(0)).alias("not_null"),
        F.coalesce(F.sum("_orphans"), F.lit(0)).alias("relationships"),
    )


def quality_report(dim_listings: DataFrame, fct_bookings: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row per declared check: (model, column_name, check_name, failures)."""
    keys = ["unique", "not_null"]
    parts = [
        _checked("dim_listings", key_failures(dim_listings, "listing_id"), [("listing_id", check) for check in keys]),
        _checked("fct_bookings", key_failures(fct_bookings, "booking_id"), [("booking_id", check) for check in keys]),
        _checked(
            "fct_bookings",
            relationship_failures(fct_bookings, "listing_id", dim_listings, "listing_id"),
            [("listing_id", "relationships")],
        ),
        _checked(
            "fct_monthly_listing_performance",
            _snapshot_failures(monthly, dim_listings),
            [*(("monthly_performance_id", check) for check in keys), ("listing_id", "relationships")],
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_booking_ids(fct_bookings: DataFrame) -> DataFrame:
    """Booking ids on more than one fact row, with their row counts."""
    return repeated_values(fct_bookings, "booking_id", "n_records")


def null_booking_id_rows(fct_bookings: DataFrame) -> DataFrame:
    """Fact rows without a booking id."""
    return null_rows(fct_bookings, "booking_id")


def orphan_bookings(fct_bookings: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Fact rows whose listing id is missing from the listing dimension."""
    return missing_parent(fct_bookings, "listing_id", dim_listings)


def orphan_monthly_rows(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Snapshot rows whose listing id is missing from the listing dimension."""
    return missing_parent(monthly, "listing_id", dim_listings)
