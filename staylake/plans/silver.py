"""Silver layer: typed, standardised staging tables.

``stg_bookings`` keeps every record (no filter, no deduplication: repeats
are visible downstream and caught by the key checks).  ``stg_hosts`` and
``stg_listings`` keep one record per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions import (
    percent_to_fraction,
    round_to_int,
    standardize_flag,
    to_money,
)
from staylake.operators.dedup import keep_first


def typed_bookings(bronze_bookings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight staged booking columns, strictly cast (ANSI casts fail the
    job on money of 10^8 or more or nights outside the int range), followed
    by the ``keep`` columns unchanged."""
    b = bronze_bookings
    return b.select(
        F.col("booking_id").cast("string").alias("booking_id"),
        F.col("listing_id").cast("bigint").alias("listing_id"),
        F.col("booking_date").cast("date").alias("booking_date"),
        F.col("nights_booked").cast("int").alias("nights_booked"),
        to_money("booking_amount").alias("booking_amount"),
        to_money("cleaning_fee").alias("cleaning_fee"),
        to_money("service_fee").alias("service_fee"),
        F.col("booking_status").cast("string").alias("booking_status"),
        *keep,
    )


def stg_bookings(bronze_bookings: DataFrame) -> DataFrame:
    """One staged row per landed booking row, every status kept."""
    return typed_bookings(bronze_bookings)


def typed_hosts(bronze_hosts: DataFrame) -> DataFrame:
    return bronze_hosts.select(
        F.col("host_id").cast("bigint").alias("host_id"),
        F.col("host_name").cast("string").alias("host_name"),
        F.col("host_since").cast("date").alias("host_since_date"),
        standardize_flag("is_superhost").alias("is_superhost"),
        percent_to_fraction("response_rate").alias("response_rate"),
    )


def stg_hosts(bronze_hosts: DataFrame) -> DataFrame:
    """One row per host_id (NULL ids one row): the earliest-joined record,
    NULL join dates last."""
    first = keep_first(typed_hosts(bronze_hosts), ["host_id"], ["host_since_date"])
    return first.withColumn("row_num", F.lit(1).cast("bigint"))


def typed_listings(bronze_listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The staged listing columns, followed by the ``keep`` columns unchanged."""
    return bronze_listings.select(
        F.col("listing_id").cast("bigint").alias("listing_id"),
        F.col("host_id").cast("bigint").alias("host_id"),
        F.col("property_type").cast("string").alias("property_type"),
        F.col("room_type").cast("string").alias("room_type"),
        F.col("city").cast("string").alias("city"),
        F.col("country").cast("string").alias("country"),
        F.col("accommodates").cast("int").alias("accommodates"),
        F.col("bedrooms").cast("int").alias("bedrooms"),
        round_to_int("bathrooms").alias("bathrooms"),
        to_money("price_per_night").alias("price_per_night"),
        *keep,
    )


def stg_listings(bronze_listings: DataFrame) -> DataFrame:
    """One row per listing_id (NULL ids one row): the record with the lowest
    host_id, NULL host ids last."""
    return keep_first(typed_listings(bronze_listings), ["listing_id"], ["host_id"])
