"""Changes over time: listing versions, bookings priced by the version of their
day, booking status changes and how long listings stay booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import month_bucket, month_index, safe_divide, utc_date
from staylake.operators.dedup import keep_first
from staylake.plans.reports import confirmed
from staylake.plans.silver import typed_listings

VERSIONED = (
    "host_id",
    "property_type",
    "room_type",
    "city",
    "country",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "price_per_night",
)
# What a booking takes from the listing version of its day.
AS_OF_COLUMNS = ("host_id", "room_type", "city", "price_per_night")


def dim_listings_history(bronze_listings: DataFrame) -> DataFrame:
    """Every version of each listing with its period of validity.

    Of records with the same ``created_at`` the smallest counts (NULLs last).
    A record equal to the one before it starts no version.  Records without a
    listing id or ``created_at`` have no place in a history."""
    records = typed_listings(bronze_listings, keep=("created_at",)).where("listing_id IS NOT NULL AND created_at IS NOT NULL")
    counted = keep_first(records, ["listing_id", "created_at"], VERSIONED)
    by_time = Window.partitionBy("listing_id").orderBy("created_at")
    state = F.struct(*VERSIONED)
    changed = counted.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(by_time))).where("_changed")
    until = F.lead("created_at").over(by_time)
    return changed.select(
        "listing_id", F.col("created_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"), *VERSIONED
    )


def fct_bookings_as_of_listing(fct_bookings: DataFrame, history: DataFrame) -> DataFrame:
    """Each booking with its listing as it stood on the booking date.

    The version is looked up once per listing and date, not per booking: the
    window then holds at most one row per calendar day of a listing, however
    many bookings it has, and bookings join on listing and date together."""
    version = F.struct(F.col("valid_from").alias("version_from"), *AS_OF_COLUMNS)
    days = history.select("listing_id", utc_date("valid_from").alias("booking_date"), version.alias("version"))
    booked = fct_bookings.where("listing_id IS NOT NULL AND booking_date IS NOT NULL").select("listing_id", "booking_date")
    # The latest version of each day; NULL on days with bookings only.
    by_day = days.unionByName(booked, allowMissingColumns=True).groupBy("listing_id", "booking_date").agg(F.max("version").alias("version"))
    so_far = F.last("version", ignorenulls=True).over(Window.partitionBy("listing_id").orderBy("booking_date"))
    valid = by_day.select("listing_id", "booking_date", so_far.alias("version"))
    return fct_bookings.join(valid, ["listing_id", "booking_date"], "left").select(*fct_bookings.columns, "version.*")


def booking_status_transitions(bronze_bookings: DataFrame) -> DataFrame:
    """How often bookings move from one status to another, and the mean time
    between the two records in days.

    Delivering a record again changes nothing.  NULL is a status of its own."""
    keys = ["booking_id", "created_at", "booking_status"]
    records = bronze_bookings.where("booking_id IS NOT NULL AND created_at IS NOT NULL").select(*keys).distinct()
    by_time = Window.partitionBy("booking_id").orderBy("created_at", F.col("booking_status").asc_nulls_last())
    moves = (
        records.select(
            "booking_id",
            F.lag("booking_status").over(by_time).alias("from_status"),
            F.col("booking_status").alias("to_status"),
            (F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(by_time))).alias("micros"),
        )
        .where(F.col("micros").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    )
    # Counted per booking first, on the window's own partitioning.
    per_booking = moves.groupBy("booking_id", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("micros").cast("decimal(20,0)")).alias("micros")
    )
    return per_booking.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("n_transitions"),
        F.count(F.lit(1)).alias("n_bookings"),
        (safe_divide(F.sum("micros"), F.sum("n")) / F.lit(86_400_000_000.0)).alias("avg_days"),
    )


def listing_retention_cohorts(fct_bookings: DataFrame) -> DataFrame:
    """Share of the listings first booked in a month that are booked again in
    later months, by confirmed bookings."""
    active = (
        confirmed(fct_bookings)
        .where("listing_id IS NOT NULL AND booking_date IS NOT NULL")
        .select("listing_id", month_bucket("booking_date").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("listing_id"))
    since = month_index("month") - month_index("cohort_month")
    counts = active.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_listings")
    )
    # Every listing of a cohort is active in the cohort's own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_listings"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_listings", size).select(
        "cohort_month", "months_since", "cohort_listings", "active_listings", safe_divide("active_listings", "cohort_listings").alias("retention")
    )
