"""Gold layer: the star schema.

``dim_hosts`` and ``dim_listings`` are dimensions without history,
``fct_bookings`` is the transaction fact (one row per staged booking row)
and ``fct_monthly_listing_performance`` the periodic snapshot per listing
and booking month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions import CANCELLED, gross_revenue, month_bucket, month_key_text, surrogate_key
from staylake.operators.joins import denormalize

HOST_ATTRIBUTES = ("host_name", "is_superhost", "response_rate")

FCT_BOOKINGS_COLUMNS = (
    "booking_id",
    "listing_id",
    "booking_date",
    "nights_booked",
    "booking_status",
    "booking_amount",
    "cleaning_fee",
    "service_fee",
    "total_gross_revenue",
)

SNAPSHOT_COLUMNS = (
    "monthly_performance_id",
    "listing_id",
    "performance_month",
    "total_bookings_received",
    "total_nights_occupied",
    "monthly_rental_revenue",
    "monthly_cleaning_revenue",
    "total_monthly_gross_revenue",
    "total_bookings_cancelled",
)


def dim_hosts(stg_hosts: DataFrame) -> DataFrame:
    """The staged hosts, published unchanged."""
    return stg_hosts.select("*")


def dim_listings(stg_listings: DataFrame, stg_hosts: DataFrame) -> DataFrame:
    """Each staged listing with its host's id, name, flag and response rate.

    The host id comes from the host side, so a listing whose host is unknown
    (or NULL) carries NULL in all four host columns."""
    joined = denormalize(stg_listings, stg_hosts, "host_id", HOST_ATTRIBUTES)
    return joined.select(
        "listing_id",
        "property_type",
        "room_type",
        "city",
        "country",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "price_per_night",
        "host_id",
        *HOST_ATTRIBUTES,
    )


def fct_bookings(stg_bookings: DataFrame) -> DataFrame:
    """Every staged booking row, every status, with its gross revenue."""
    return stg_bookings.select(
        *FCT_BOOKINGS_COLUMNS[:-1],
        gross_revenue("booking_amount", "cleaning_fee", "service_fee").alias("total_gross_revenue"),
    )


def booking_month_partials(stg_bookings: DataFrame) -> DataFrame:
    """Bookings pre-aggregated to (listing_id, performance_month, booking_id).

    Repeated records of one booking collapse here, so the snapshot's distinct
    counts become plain counts of this table's non-NULL ids.  Each partial sum
    is NULL when all its inputs are NULL, so sums of partials keep SQL's NULL
    semantics.

    Bookings are shuffled once, by listing and month.  That also serves the
    snapshot, so only staged values move and no sums.  The months of a hot
    listing go to different tasks."""
    b = stg_bookings.select(
        "listing_id",
        month_bucket("booking_date").alias("performance_month"),
        "booking_id",
        "nights_booked",
        "booking_amount",
        "cleaning_fee",
        gross_revenue("booking_amount", "cleaning_fee", "service_fee").alias("gross"),
        (F.col("booking_status") == F.lit(CANCELLED)).alias("cancelled"),
    ).repartition("listing_id", "performance_month")
    return b.groupBy("listing_id", "performance_month", "booking_id").agg(
        F.sum("nights_booked").alias("nights"),
        F.sum("booking_amount").alias("rental"),
        F.sum("cleaning_fee").alias("cleaning"),
        F.sum("gross").alias("gross"),
        F.max("cancelled").alias("any_cancelled"),
    )


def snapshot_from_partials(partials: DataFrame) -> DataFrame:
    """Roll (listing, month, booking) partials up to the monthly snapshot."""
    snap = partials.groupBy("listing_id", "performance_month").agg(
        F.count("booking_id").alias("total_bookings_received"),
        F.sum("nights").cast("bigint").alias("total_nights_occupied"),
        F.sum("rental").cast("decimal(20,2)").alias("monthly_rental_revenue"),
        F.sum("cleaning").cast("decimal(20,2)").alias("monthly_cleaning_revenue"),
        F.sum("gross").cast("decimal(22,2)").alias("total_monthly_gross_revenue"),
        F.count(F.when(F.col("any_cancelled"), F.col("booking_id"))).alias("total_bookings_cancelled"),
    )
    return snap.select(
        surrogate_key("listing_id", month_key_text("performance_month")).alias("monthly_performance_id"),
        *SNAPSHOT_COLUMNS[1:],
    )


def monthly_sums(stg_bookings: DataFrame) -> DataFrame:
    """The snapshot's revenue and nights alone.  Plain sums need no grouping
    by booking id, so each task adds up its own bookings before the shuffle."""
    return stg_bookings.groupBy("listing_id", month_bucket("booking_date").alias("performance_month")).agg(
        F.sum("nights_booked").cast("bigint").alias("total_nights_occupied"),
        F.sum(gross_revenue("booking_amount", "cleaning_fee", "service_fee")).cast("decimal(22,2)").alias("total_monthly_gross_revenue"),
    )


def fct_monthly_listing_performance(stg_bookings: DataFrame) -> DataFrame:
    """Bookings, nights, revenue and cancellations per listing and booking
    month, over every status; months without bookings have no row."""
    return snapshot_from_partials(booking_month_partials(stg_bookings))
