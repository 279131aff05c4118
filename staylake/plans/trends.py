"""Reports over the monthly listing snapshot.

The snapshot already holds one row per listing and month, so joining it to
the listing dimension never meets a hot key: a listing contributes at most
one row per month.  Per-listing totals are computed before the join where
the report does not need the month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import (
    CANCELLED,
    month_bucket,
    month_index,
    percent_of,
    safe_divide,
)
from staylake.operators.joins import lookup


def _with_dim(monthly: DataFrame, dim_listings: DataFrame, attrs: list[str]) -> DataFrame:
    return lookup(monthly, dim_listings, "listing_id", attrs)


def _revenue_per_listing(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("listing_id").agg(F.sum("total_monthly_gross_revenue").alias("rev"))


def city_revenue(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """All-time snapshot gross revenue per city (exact text, NULL a group)."""
    joined = _with_dim(_revenue_per_listing(monthly), dim_listings, ["city"])
    return joined.groupBy("city").agg(F.sum("rev").cast("decimal(32,2)").alias("total_revenue"))


def top_cities(monthly: DataFrame, dim_listings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest all-time revenue, every status
    included; ties at place ``k`` go to the alphabetically first city."""
    return (
        city_revenue(monthly, dim_listings)
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_last())
        .limit(k)
    )


def _city_month(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    joined = _with_dim(monthly, dim_listings, ["city"])
    return joined.groupBy("city", "performance_month").agg(
        F.sum("total_monthly_gross_revenue").cast("decimal(32,2)").alias("monthly_revenue"),
        F.sum("total_nights_occupied").cast("bigint").alias("nights_occupied"),
        F.sum("total_bookings_cancelled").cast("bigint").alias("cancellations"),
    )


def monthly_city_trends(monthly: DataFrame, dim_listings: DataFrame, k: int = 5) -> DataFrame:
    """Monthly revenue, nights and cancellations of the top-``k`` cities,
    oldest month first.  A NULL city in the top list matches nothing.

    The city-month aggregate is computed once and used twice: ranked by its
    per-city totals for the top list, and semi-joined to that list.  The
    ranking refers to every measure of the aggregate (the trailing sort keys
    never decide, since cities are unique), so both uses keep the same
    columns and Spark reuses one shuffle instead of rebuilding the snapshot.
    The top list has at most ``k`` rows, so broadcasting it is bounded."""
    city_month = _city_month(monthly, dim_listings)
    top = (
        city_month.groupBy("city")
        .agg(
            F.sum("monthly_revenue").alias("total_revenue"),
            F.sum("nights_occupied").alias("_nights"),
            F.sum("cancellations").alias("_cancellations"),
        )
        .orderBy(
            F.col("total_revenue").desc_nulls_last(),
            F.col("city").asc_nulls_last(),
            F.col("_nights").asc_nulls_last(),
            F.col("_cancellations").asc_nulls_last(),
        )
        .limit(k)
        .select("city")
        .where(F.col("city").isNotNull())
    )
    out = city_month.join(F.broadcast(top), on="city", how="left_semi")
    return out.orderBy(F.col("performance_month").asc_nulls_last(), F.col("city").asc_nulls_last())


def monthly_city_trends_all(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """The trend data for every city, NULL city and month included."""
    return _city_month(monthly, dim_listings)


def city_cancellation_demand_corr(monthly: DataFrame, dim_listings: DataFrame, k: int = 5) -> DataFrame:
    """Per top city, the Pearson correlation of monthly cancellations with
    occupied nights; NULL with fewer than two months or a constant series."""
    trends = monthly_city_trends(monthly, dim_listings, k)
    valid = (
        F.col("performance_month").isNotNull()
        & F.col("nights_occupied").isNotNull()
        & F.col("cancellations").isNotNull()
    )
    x = F.when(valid, F.col("cancellations").cast("double"))
    y = F.when(valid, F.col("nights_occupied").cast("double"))
    agg = trends.groupBy("city").agg(
        F.count(F.when(valid, F.lit(1))).alias("n_months"),
        F.corr(x, y).alias("_corr"),
        (F.min(x) < F.max(x)).alias("_vx"),
        (F.min(y) < F.max(y)).alias("_vy"),
    )
    ok = (F.col("n_months") >= 2) & F.coalesce(F.col("_vx"), F.lit(False)) & F.coalesce(F.col("_vy"), F.lit(False))
    return agg.select("city", "n_months", F.when(ok, F.col("_corr")).alias("corr"))


def country_revenue(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """All-time revenue, nights, cancellations and listings per country."""
    per = monthly.groupBy("listing_id").agg(
        F.sum("total_monthly_gross_revenue").alias("rev"),
        F.sum("total_nights_occupied").alias("nights"),
        F.sum("total_bookings_cancelled").alias("cancellations"),
    )
    joined = _with_dim(per, dim_listings, ["country"])
    return joined.groupBy("country").agg(
        F.sum("rev").cast("decimal(32,2)").alias("total_revenue"),
        F.sum("nights").cast("bigint").alias("nights_occupied"),
        F.sum("cancellations").cast("bigint").alias("cancellations"),
        F.count("listing_id").alias("listings"),
    )


def city_country_revenue(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """All-time revenue and listings per (city, country): same-named cities
    of different countries stay apart."""
    joined = _with_dim(_revenue_per_listing(monthly), dim_listings, ["city", "country"])
    return joined.groupBy("city", "country").agg(
        F.sum("rev").cast("decimal(32,2)").alias("total_revenue"),
        F.count("listing_id").alias("listings"),
    )


def top_listings(monthly: DataFrame, dim_listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listings with the highest all-time revenue.  The top-k is
    taken before the dimension lookup, so only ``k`` rows are joined."""
    per = (
        monthly.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            F.sum("total_monthly_gross_revenue").cast("decimal(32,2)").alias("revenue"),
            F.sum("total_nights_occupied").cast("bigint").alias("nights"),
        )
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("listing_id").asc()]
    top = per.orderBy(*order).limit(k)
    joined = lookup(top, dim_listings, "listing_id", ["city", "room_type"])
    return joined.select("listing_id", "city", "room_type", "revenue", "nights").orderBy(*order)


def top_listings_per_city_month(monthly: DataFrame, dim_listings: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-grossing listings per city and month, ties sharing a
    rank (NULL revenue ranks last).  Filtering on ``rank() <= n`` lets Spark
    keep only the top rows of each group in every task before the shuffle."""
    joined = _with_dim(monthly, dim_listings, ["city"]).where(
        F.col("city").isNotNull() & F.col("performance_month").isNotNull()
    )
    w = Window.partitionBy("city", "performance_month").orderBy(F.col("total_monthly_gross_revenue").desc_nulls_last())
    ranked = joined.select(
        "city",
        "performance_month",
        "listing_id",
        F.col("total_monthly_gross_revenue").alias("revenue"),
        F.rank().over(w).alias("revenue_rank"),
    )
    return ranked.where(F.col("revenue_rank") <= n)


def listing_lifetime_performance(monthly: DataFrame) -> DataFrame:
    """Each listing's totals across its snapshot months."""
    return monthly.groupBy("listing_id").agg(
        F.count("performance_month").alias("months_active"),
        F.sum("total_bookings_received").cast("bigint").alias("total_bookings"),
        F.sum("total_nights_occupied").cast("bigint").alias("nights"),
        F.sum("total_monthly_gross_revenue").cast("decimal(32,2)").alias("gross_revenue"),
        F.sum("total_bookings_cancelled").cast("bigint").alias("cancellations"),
        F.min("performance_month").alias("first_month"),
        F.max("performance_month").alias("last_month"),
    )


def cancellation_rate_city_month(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Bookings, cancellations and their ratio per city and month."""
    joined = _with_dim(monthly, dim_listings, ["city"])
    out = joined.groupBy("city", "performance_month").agg(
        F.sum("total_bookings_received").cast("bigint").alias("bookings"),
        F.sum("total_bookings_cancelled").cast("bigint").alias("cancellations"),
    )
    return out.withColumn("cancellation_rate", safe_divide("cancellations", "bookings"))


def listing_share_of_city(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Each listing's share of its city's all-time revenue.  City totals are
    an aggregate joined back by city (one row per city), not a window over
    all listings of a city, so a city holding a third of all listings is
    not sorted in one task."""
    per = _with_dim(_revenue_per_listing(monthly), dim_listings, ["city"]).where(F.col("city").isNotNull())
    per = per.select("city", "listing_id", F.col("rev").cast("decimal(32,2)").alias("listing_revenue"))
    cities = per.groupBy("city").agg(F.sum("listing_revenue").cast("decimal(32,2)").alias("city_revenue"))
    joined = per.join(cities, on="city", how="inner")
    return joined.select(
        "city",
        "listing_id",
        "listing_revenue",
        "city_revenue",
        percent_of("listing_revenue", "city_revenue").alias("share_pct"),
    )


def _city_month_revenue(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    joined = _with_dim(monthly, dim_listings, ["city"]).where(
        F.col("city").isNotNull() & F.col("performance_month").isNotNull()
    )
    return joined.groupBy("city", F.col("performance_month").alias("month")).agg(
        F.sum("total_monthly_gross_revenue").cast("decimal(32,2)").alias("revenue")
    )


def city_revenue_yoy(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Each city's monthly revenue against the same month a year earlier.

    A range frame of exactly twelve calendar months back, over a month
    index, finds the prior-year row in the same pass (NULL when that month
    has no row); a city's window holds at most one row per month."""
    cm = _city_month_revenue(monthly, dim_listings).withColumn("_mi", month_index("month"))
    w = Window.partitionBy("city").orderBy("_mi").rangeBetween(-12, -12)
    with_prior = cm.withColumn("prior_year_revenue", F.max("revenue").over(w))
    return with_prior.select(
        "city",
        "month",
        "revenue",
        "prior_year_revenue",
        percent_of(F.col("revenue") - F.col("prior_year_revenue"), "prior_year_revenue").alias("yoy_pct"),
    )


def city_revenue_rolling_3m(monthly: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Each city's revenue over the current and two preceding calendar
    months.  The frame ranges over a month index, so missing months add
    nothing; a city's window holds at most one row per calendar month."""
    cm = _city_month_revenue(monthly, dim_listings).withColumn("_mi", month_index("month"))
    w = Window.partitionBy("city").orderBy("_mi").rangeBetween(-2, 0)
    return cm.select(
        "city",
        "month",
        "revenue",
        F.sum("revenue").over(w).cast("decimal(32,2)").alias("rolling_3m_revenue"),
    )


def snapshot_reconciliation(fct_bookings: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per listing of the fact (NULL one group): fact and snapshot revenue
    and nights side by side, and whether both pairs agree."""
    fact = fct_bookings.groupBy("listing_id").agg(
        F.sum("total_gross_revenue").cast("decimal(22,2)").alias("fact_gross"),
        F.sum("nights_booked").cast("bigint").alias("fact_nights"),
    )
    snap = monthly.groupBy(F.col("listing_id").alias("_lid")).agg(
        F.sum("total_monthly_gross_revenue").cast("decimal(32,2)").alias("snapshot_gross"),
        F.sum("total_nights_occupied").cast("bigint").alias("snapshot_nights"),
    )
    joined = fact.join(snap, fact["listing_id"].eqNullSafe(snap["_lid"]), "left")
    return joined.select(
        "listing_id",
        "fact_gross",
        "snapshot_gross",
        "fact_nights",
        "snapshot_nights",
        (
            F.col("fact_gross").eqNullSafe(F.col("snapshot_gross"))
            & F.col("fact_nights").eqNullSafe(F.col("snapshot_nights"))
        ).alias("matches"),
    )


def _booked_months(stg_bookings: DataFrame) -> Column:
    """All months from the first to the last dated booking, as an array.

    They are found as one aggregate row (a min and max over one column, no
    shuffle) rather than by building the snapshot."""
    # Bounds travel as dates: a date literal has no time zone, unlike a
    # timestamp that would pass through the Python process's local zone.
    first, last = stg_bookings.agg(F.trunc(F.min("booking_date"), "month"), F.trunc(F.max("booking_date"), "month")).first()
    if first is None:
        return F.array().cast("array<timestamp_ntz>")
    return F.transform(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")), month_bucket)


def _nights_by_month(stg_bookings: DataFrame) -> DataFrame:
    """Nights booked per listing and month, over every status except exactly
    'cancelled'."""
    cancelled = F.coalesce(F.col("booking_status") == F.lit(CANCELLED), F.lit(False))
    kept = stg_bookings.where(F.col("listing_id").isNotNull() & F.col("booking_date").isNotNull() & ~cancelled)
    return kept.groupBy("listing_id", month_bucket("booking_date").alias("month")).agg(F.sum("nights_booked").alias("nights"))


def _days_in_month(month: Column | str = "month") -> Column:
    return F.dayofmonth(F.last_day((F.col(month) if isinstance(month, str) else month).cast("date")))


def listing_month_vacancy(dim_listings: DataFrame, stg_bookings: DataFrame) -> DataFrame:
    """Occupied and vacant nights for every listing in every month of the
    snapshot's range, months without bookings included.

    Occupied nights are gathered into one month->nights map per listing
    (bounded by the number of months in the range), so the join with the
    dimension is one row per listing on each side; the months are spread out
    after it."""
    nights = F.map_from_entries(F.collect_list(F.struct("month", "nights"))).alias("_nights")
    occupied = _nights_by_month(stg_bookings).groupBy("listing_id").agg(nights)
    joined = dim_listings.select("listing_id").where(F.col("listing_id").isNotNull()).join(occupied, on="listing_id", how="left")
    grid = joined.select("listing_id", "_nights", F.explode(_booked_months(stg_bookings)).alias("month"))
    occ = F.coalesce(F.try_element_at(F.col("_nights"), F.col("month")), F.lit(0)).cast("bigint")
    return grid.select(
        "listing_id",
        "month",
        _days_in_month().alias("days_in_month"),
        occ.alias("occupied_nights"),
        F.greatest(_days_in_month().cast("bigint") - occ, F.lit(0).cast("bigint")).alias("vacant_nights"),
    )


def occupancy_rate_city_month(dim_listings: DataFrame, stg_bookings: DataFrame) -> DataFrame:
    """Occupancy per city and month: listings, available listing-nights,
    occupied nights (capped at the month's days per listing) and their ratio.
    Listings without a known city form the NULL group.

    A city has as many available nights as its listings times the month's days,
    so only listing-months with bookings are looked at one by one."""
    listings = dim_listings.where(F.col("listing_id").isNotNull()).select("listing_id", "city")
    cities = listings.groupBy("city").agg(F.count("*").alias("listings")).select("city", "listings", F.explode(_booked_months(stg_bookings)).alias("month"))
    stays = _nights_by_month(stg_bookings).join(listings, "listing_id")
    capped = F.least(F.coalesce("nights", F.lit(0)), _days_in_month().cast("bigint"))
    occupied = stays.groupBy("city", "month").agg(F.sum(capped).alias("occupied"))
    # NULL is a city like any other here.
    same = cities["city"].eqNullSafe(occupied["city"]) & (cities["month"] == occupied["month"])
    out = cities.join(occupied, same, "left").select(
        cities["city"],
        cities["month"],
        "listings",
        (F.col("listings") * _days_in_month(cities["month"])).alias("available_nights"),
        F.coalesce("occupied", F.lit(0)).cast("bigint").alias("occupied_nights"),
    )
    return out.withColumn("occupancy_rate", safe_divide("occupied_nights", "available_nights"))
