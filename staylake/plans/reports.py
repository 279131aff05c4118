"""Reports over the booking fact.

Headline figures use confirmed bookings only, matched as exact text:
'Confirmed', 'confirmed ' and NULL are not confirmed.  Measures that are
plain sums or row counts are aggregated per listing *before* joining the
listing dimension, so the join sees one row per listing however many
bookings a hot listing has.  Distinct counts across listings need the
booking id and are aggregated after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import (
    CANCELLED,
    CONFIRMED,
    month_bucket,
    month_index,
    percent_of,
    safe_divide,
)
from staylake.operators.joins import lookup


def confirmed(fct_bookings: DataFrame) -> DataFrame:
    """Fact rows whose status is exactly 'confirmed'."""
    return fct_bookings.where(F.col("booking_status") == F.lit(CONFIRMED))


def _kpi_measures() -> list:
    return [
        F.count_distinct("booking_id").alias("total_bookings"),
        F.sum("total_gross_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("service_fee").cast("decimal(20,2)").alias("platform_revenue"),
        F.avg(safe_divide("booking_amount", "nights_booked")).alias("avg_nightly_rate"),
    ]


def marketplace_kpis(fct_bookings: DataFrame) -> DataFrame:
    """Distinct confirmed bookings, gross revenue, platform fees and the
    unweighted mean of per-row nightly rates; always one row."""
    return confirmed(fct_bookings).agg(*_kpi_measures())


def monthly_marketplace_kpis(fct_bookings: DataFrame) -> DataFrame:
    """The headline figures per booking month (NULL date one group)."""
    c = confirmed(fct_bookings).withColumn("month", month_bucket("booking_date"))
    return c.groupBy("month").agg(*_kpi_measures())


def marketplace_month_growth(monthly_kpis: DataFrame) -> DataFrame:
    """Month-over-month change of confirmed gross revenue.

    The previous month comes from a range frame of exactly one calendar
    month back over a month index, so a gap in the calendar gives NULL.
    The input has one row per calendar month, so this single window stays
    small however many bookings there are."""
    cur = monthly_kpis.where(F.col("month").isNotNull()).select("month", "total_revenue")
    w = Window.orderBy(month_index("month")).rangeBetween(-1, -1)
    with_prev = cur.withColumn("prev_revenue", F.max("total_revenue").over(w))
    return with_prev.select(
        "month",
        "total_revenue",
        "prev_revenue",
        percent_of(F.col("total_revenue") - F.col("prev_revenue"), "prev_revenue").alias("growth_pct"),
    )


def _room_type_revenue(fct_bookings: DataFrame, dim_listings: DataFrame) -> DataFrame:
    per_listing = confirmed(fct_bookings).groupBy("listing_id").agg(
        F.count("booking_id").alias("n"), F.sum("total_gross_revenue").alias("rev")
    )
    joined = lookup(per_listing, dim_listings, "listing_id", ["room_type"])
    return joined.groupBy("room_type").agg(
        F.sum("n").cast("bigint").alias("total_bookings"),
        F.sum("rev").cast("decimal(22,2)").alias("revenue"),
    )


def revenue_by_room_type(fct_bookings: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Confirmed rows (repeats counted) and gross revenue per room type of
    the booked listing, highest revenue first; orphans form the NULL group."""
    return _room_type_revenue(fct_bookings, dim_listings).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("room_type").asc_nulls_last()
    )


def room_type_revenue_share(
    fct_bookings: DataFrame, dim_listings: DataFrame, room_type: str = "Private room"
) -> DataFrame:
    """One room type's confirmed revenue as a percentage of all confirmed
    revenue (orphans included in the total); always one row."""
    by_type = _room_type_revenue(fct_bookings, dim_listings)
    totals = by_type.agg(
        F.sum(F.when(F.col("room_type") == F.lit(room_type), F.col("revenue"))).cast("decimal(22,2)").alias("revenue"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
    )
    return totals.select(
        F.lit(room_type).alias("room_type"),
        "revenue",
        "total_revenue",
        percent_of("revenue", "total_revenue").alias("revenue_pct"),
    )


def room_type_revenue_shares(fct_bookings: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Every room type's share of confirmed gross revenue.

    The grand total is a window over the grouped result, which holds one
    row per distinct room-type label; the bookings are aggregated once."""
    by_type = _room_type_revenue(fct_bookings, dim_listings)
    total = F.sum("revenue").over(Window.partitionBy()).cast("decimal(22,2)")
    with_total = by_type.withColumn("total_revenue", total)
    return with_total.select(
        "room_type",
        "revenue",
        "total_revenue",
        percent_of("revenue", "total_revenue").alias("revenue_pct"),
    )


def host_revenue(fct_bookings: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Confirmed listings booked, distinct bookings, nights and revenue per
    host of the booked listing, highest revenue first."""
    joined = lookup(confirmed(fct_bookings), dim_listings, "listing_id", ["host_id"])
    out = joined.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings_booked"),
        F.count_distinct("booking_id").alias("total_bookings"),
        F.sum("nights_booked").cast("bigint").alias("nights"),
        F.sum("total_gross_revenue").cast("decimal(22,2)").alias("revenue"),
    )
    return out.orderBy(F.col("revenue").desc_nulls_last(), F.col("host_id").asc_nulls_last())


def price_tier(price: str = "price_per_night", low: float = 100, high: float = 250):
    p = F.col(price)
    return (
        F.when(p < F.lit(low), F.lit("budget"))
        .when(p < F.lit(high), F.lit("mid"))
        .when(p >= F.lit(high), F.lit("premium"))
    )


def price_tier_revenue(
    fct_bookings: DataFrame,
    dim_listings: DataFrame,
    low: float = 100,
    high: float = 250
) -> DataFrame:
    """Confirmed bookings and revenue per nightly price tier of the booked
    listing: budget below ``low``, mid below ``high``, premium above."""
    joined = lookup(confirmed(fct_bookings), dim_listings, "listing_id", ["price_per_night"])
    tiered = joined.withColumn("price_tier", price_tier("price_per_night", low, high))
    return tiered.groupBy("price_tier").agg(
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_distinct("booking_id").alias("total_bookings"),
        F.sum("total_gross_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def stay_length_distribution(
    fct_bookings: DataFrame, dim_listings: DataFrame
) -> DataFrame:
    """Confirmed rows, distinct bookings and revenue per room type and
    number of nights."""
    joined = lookup(confirmed(fct_bookings), dim_listings, "listing_id", ["room_type"])
    return joined.groupBy("room_type", "nights_booked").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("booking_id").alias("total_bookings"),
        F.sum("total_gross_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def cancellation_rate_room_type(
    fct_bookings: DataFrame, dim_listings: DataFrame
) -> DataFrame:
    """Distinct bookings, distinct cancelled bookings ('cancelled' exactly)
    and their ratio per room type, over every status."""
    joined = lookup(
        fct_bookings.select("listing_id", "booking_id", "booking_status"),
        dim_listings,
        "listing_id",
        ["room_type"]
    )
    out = joined.groupBy("room_type").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.count_distinct(F.when(F.col("booking_status") == F.lit(CANCELLED), F.col("booking_id"))).alias("cancelled"),
    )
    return out.withColumn("cancellation_rate", safe_divide("cancelled", "bookings"))


def host_tenure_cohort_revenue(
    fct_bookings: DataFrame, dim_listings: DataFrame, dim_hosts: DataFrame
) -> DataFrame:
    """Confirmed hosts, bookings and revenue by the year hosts joined and the
    year of booking.  Listings and hosts are joined to each other first, so
    the fact meets a single listing-to-cohort lookup."""
    cohorts = lookup(
        dim_listings.select("listing_id", "host_id"), dim_hosts, "host_id", ["host_since_date"]
    ).select("listing_id", "host_id", F.year("host_since_date").alias("cohort_year"))
    joined = lookup(confirmed(fct_bookings), cohorts, "listing_id", ["host_id", "cohort_year"])
    return joined.groupBy("cohort_year", F.year("booking_date").alias("booking_year")).agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct("booking_id").alias("total_bookings"),
        F.sum("total_gross_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def revenue_by_status_month(fct_bookings: DataFrame) -> DataFrame:
    """Rows, distinct bookings, rental and gross revenue per booking month and
    exact status text: the bridge between snapshot revenue (every status)
    and headline revenue (confirmed only)."""
    b = fct_bookings.withColumn("month", month_bucket("booking_date"))
    return b.groupBy("month", "booking_status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("booking_id").alias("n_bookings"),
        F.sum("booking_amount").cast("decimal(20,2)").alias("rental_revenue"),
        F.sum("total_gross_revenue").cast("decimal(22,2)").alias("gross_revenue"),
    )


def superhost_revenue_month(
    fct_bookings: DataFrame, dim_listings: DataFrame
) -> DataFrame:
    """Confirmed bookings, gross revenue and mean nightly rate per booking
    month for listings of superhosts against other hosts.  ``is_superhost``
    is the flag of the booked listing's host, NULL for orphans and listings
    without a known host."""
    joined = lookup(confirmed(fct_bookings), dim_listings, "listing_id", ["is_superhost"])
    return joined.groupBy(month_bucket("booking_date").alias("month"), "is_superhost").agg(
        F.count_distinct("booking_id").alias("total_bookings"),
        F.sum("total_gross_revenue").cast("decimal(22,2)").alias("revenue"),
        F.avg(safe_divide("booking_amount", "nights_booked")).alias("avg_nightly_rate"),
    )


def active_listings_rolling_year(fct_bookings: DataFrame) -> DataFrame:
    """Per calendar month, the listings with a confirmed booking in it
    (``active_listings``) and in the twelve months up to it
    (``active_listings_12m``), both exact.

    A listing counts in a window through its latest booked month there.  So each
    of its months enters the rolling count when it begins, and leaves it a year
    later or when the listing's next booked month takes over.  The rolling count
    is the running sum of these changes, and no month is counted twice over."""
    booked = fct_bookings.where(
        (F.col("booking_status") == CONFIRMED) & F.col("listing_id").isNotNull() & F.col("booking_date").isNotNull()
    )
    months = booked.select("listing_id", month_index("booking_date").alias("at")).distinct()
    following = F.lead("at").over(Window.partitionBy("listing_id").orderBy("at"))
    spans = months.select("at", F.least(F.col("at") + 12, following).alias("until"))
    enter = spans.groupBy("at").agg(F.count("*").alias("entered"))
    leave = spans.groupBy(F.col("until").alias("at")).agg(F.count("*").alias("left"))
    # From here on there is one row per calendar month.
    calendar = enter.agg(F.min("at").alias("first"), F.max("at").alias("last")).select(F.explode(F.sequence("first", "last")).alias("at"))
    changes = calendar.join(enter, "at", "left").join(leave, "at", "left").fillna(0)
    rolling = F.sum(F.col("entered") - F.col("left")).over(Window.orderBy("at"))
    first_day = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    return changes.select(
        first_day.cast("timestamp_ntz").alias("month"), F.col("entered").alias("active_listings"), rolling.alias("active_listings_12m")
    )
