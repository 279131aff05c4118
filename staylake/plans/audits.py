"""Audits of the landing tables and the dimensions.

These explain what the cleaning layers do to the data: how many records
repeat, which keys arrive in several versions, which values would fail the
strict casts, which labels differ only by spelling, and how late records
arrive.
"""

from __future__ import annotations

import math

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import (
    CANCELLED,
    CONFIRMED,
    TRUTHY_FLAG_TEXTS,
    gross_revenue,
    month_bucket,
    normal_form,
    percent_of,
    standardize_flag,
    utc_date,
    utc_month,
)
from staylake.operators.joins import missing_parent
from staylake.plans import silver
from staylake.sources.raw import RAW_TABLE_NAMES, RawTables
from staylake.sources.tables import row_counts

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MONEY_LIMIT = 10**8


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw_by_name(raw: RawTables) -> dict[str, tuple[DataFrame, str]]:
    return {
        RAW_TABLE_NAMES["hosts"]: (raw.hosts, "host_id"),
        RAW_TABLE_NAMES["listings"]: (raw.listings, "listing_id"),
        RAW_TABLE_NAMES["bookings"]: (raw.bookings, "booking_id"),
    }


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats and NULL-filled rows included."""
    return row_counts(tables)


def raw_key_profile(raw: RawTables) -> DataFrame:
    """Per landing table: rows, NULL keys, distinct keys, repeated keys and
    repeated whole rows.

    Whole rows are grouped once (NULL equals NULL); the per-row multiplicities
    are then rolled up by key, so one chain of aggregations answers all five
    counts without joining."""
    parts = []
    for name, (df, key) in _raw_by_name(raw).items():
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
        per_key = whole.groupBy(key).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
        stats = per_key.agg(
            F.sum("_rows").alias("n_rows"),
            F.sum(F.when(F.col(key).isNull(), F.col("_rows"))).alias("n_null_keys"),
            F.count(key).alias("n_distinct_keys"),
            F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), F.lit(1))).alias("n_repeated_keys"),
            F.sum("_distinct_rows").alias("_distinct_rows"),
        )
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.col("n_null_keys"), F.lit(0)).cast("bigint").alias("n_null_keys"),
                F.col("n_distinct_keys").cast("bigint").alias("n_distinct_keys"),
                F.col("n_repeated_keys").cast("bigint").alias("n_repeated_keys"),
                F.coalesce(F.col("n_rows") - F.col("_distinct_rows"), F.lit(0)).cast("bigint").alias("n_repeated_rows"),
            )
        )
    return _union(parts)


def source_file_audit(raw: RawTables) -> DataFrame:
    """Per delivered file: rows, distinct keys and the span of creation times."""
    parts = []
    for name, (df, key) in _raw_by_name(raw).items():
        per_file = df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(key).alias("n_keys"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        parts.append(per_file.select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


BOOKING_RECORD_COLUMNS = (
    "booking_id",
    "listing_id",
    "booking_date",
    "nights_booked",
    "booking_amount",
    "cleaning_fee",
    "service_fee",
    "booking_status",
    "created_at",
)


def repeated_booking_rows(raw_bookings: DataFrame) -> DataFrame:
    """Booking records delivered more than once with identical values, with
    the number of copies and of distinct files they came in."""
    return (
        raw_bookings.groupBy(*BOOKING_RECORD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
        .where(F.col("n_rows") > 1)
    )


def superhost_flag_audit(raw_hosts: DataFrame) -> DataFrame:
    """Each stored superhost text with its rows, hosts and standardised flag."""
    return raw_hosts.groupBy(F.col("is_superhost").alias("flag_text")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("host_id").alias("n_hosts"),
    ).withColumn("is_superhost", standardize_flag("flag_text", TRUTHY_FLAG_TEXTS))


def booking_status_mix(raw_bookings: DataFrame) -> DataFrame:
    """Each stored status text with its rows, distinct bookings and whether
    reports count it as confirmed or cancelled (exact text only)."""
    mix = raw_bookings.groupBy("booking_status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("booking_id").alias("n_bookings"),
    )
    s = F.col("booking_status")
    return mix.select(
        "booking_status",
        "n_rows",
        "n_bookings",
        F.coalesce(s == F.lit(CONFIRMED), F.lit(False)).alias("counts_as_confirmed"),
        F.coalesce(s == F.lit(CANCELLED), F.lit(False)).alias("counts_as_cancelled"),
    )


def _version_conflicts(df: DataFrame, key: str, order_col: str, version_cols: list[str]) -> DataFrame:
    """Per key with two or more distinct versions: rows, versions, and the
    versions that tie for first place under ``order_col`` (ascending, NULL
    last).  Versions are counted per (key, order value) first, so the tie
    test is a ``min_by`` rather than a join back to the versions."""
    versions = df.where(F.col(key).isNotNull()).groupBy(key, *version_cols).agg(F.count(F.lit(1)).alias("_rows"))
    per_order = versions.groupBy(key, order_col).agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_order.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_versions").cast("bigint").alias("n_versions"),
        F.min(order_col).alias("_first"),
        F.min_by("_versions", order_col).alias("_versions_at_first"),
        F.count(order_col).alias("_with_order"),
    ).where(F.col("n_versions") >= 2)


def host_version_conflicts(raw_hosts: DataFrame) -> DataFrame:
    """Hosts delivered in several differing versions, and whether the kept
    record (earliest join date) must be chosen among tied versions."""
    v = _version_conflicts(raw_hosts, "host_id", "host_since", ["host_name", "host_since", "is_superhost", "response_rate"])
    tied = (F.col("_with_order") == 0) | F.coalesce(F.col("_versions_at_first") >= 2, F.lit(False))
    return v.select("host_id", "n_rows", "n_versions", tied.alias("tied_first"))


LISTING_VERSION_COLUMNS = [
    "host_id",
    "property_type",
    "room_type",
    "city",
    "country",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "price_per_night",
]


def listing_version_conflicts(raw_listings: DataFrame) -> DataFrame:
    """Listings delivered in several differing versions (host transfers and
    edits), with their hosts, the kept (lowest) host and whether the kept
    record must be chosen among tied versions."""
    v = _version_conflicts(raw_listings, "listing_id", "host_id", LISTING_VERSION_COLUMNS)
    tied = (F.col("_with_order") == 0) | F.coalesce(F.col("_versions_at_first") >= 2, F.lit(False))
    return v.select(
        "listing_id",
        "n_rows",
        "n_versions",
        F.col("_with_order").cast("bigint").alias("n_hosts"),
        F.col("_first").alias("kept_host_id"),
        tied.alias("tied_first"),
    )


def listings_unknown_host(stg_listings: DataFrame, raw_hosts: DataFrame) -> DataFrame:
    """Staged listings whose host id names no host of the hosts data."""
    return missing_parent(stg_listings.select("listing_id", "host_id"), "host_id", raw_hosts)


def cast_failure_profile(raw: RawTables) -> DataFrame:
    """Per staged numeric column: non-NULL raw values that do not fit the
    staging type and would fail the silver build."""

    def out_of_int(c: str):
        return (F.col(c) < F.lit(INT_MIN)) | (F.col(c) > F.lit(INT_MAX))

    def rounded_out_of_int(c: str):
        r = F.round(F.col(c), 0)
        return (r < F.lit(INT_MIN)) | (r > F.lit(INT_MAX))

    def money_overflow(c: str):
        return F.abs(F.round(F.col(c), 2)) >= F.lit(MONEY_LIMIT)

    checks = [
        ("raw_bookings", raw.bookings, "nights_booked", out_of_int),
        ("raw_bookings", raw.bookings, "booking_amount", money_overflow),
        ("raw_bookings", raw.bookings, "cleaning_fee", money_overflow),
        ("raw_bookings", raw.bookings, "service_fee", money_overflow),
        ("raw_listings", raw.listings, "accommodates", out_of_int),
        ("raw_listings", raw.listings, "bedrooms", out_of_int),
        ("raw_listings", raw.listings, "bathrooms", rounded_out_of_int),
        ("raw_listings", raw.listings, "price_per_night", money_overflow),
        ("raw_hosts", raw.hosts, "response_rate", lambda c: (F.col(c) >= 1000) | (F.col(c) <= -1000)),
    ]
    parts = []
    for table in ("raw_bookings", "raw_listings", "raw_hosts"):
        mine = [(col, bad) for t, _, col, bad in checks if t == table]
        df = next(d for t, d, _, _ in checks if t == table)
        counts = df.agg(*[F.count_if(F.coalesce(bad(col), F.lit(False))).alias(col) for col, bad in mine])
        pairs = ", ".join(f"'{col}', `{col}`" for col, _ in mine)
        parts.append(
            counts.selectExpr(f"stack({len(mine)}, {pairs}) AS (column_name, n_bad)").select(
                F.lit(table).alias("table_name"), "column_name", F.col("n_bad").cast("bigint").alias("n_bad")
            )
        )
    return _union(parts)


AUDITED_LABELS = {
    "raw_listings": ("room_type", "city", "country", "property_type"),
    "raw_bookings": ("booking_status",),
}


def text_variant_audit(raw: RawTables) -> DataFrame:
    """Labels that differ only by case, surrounding blanks or Unicode form.

    Each table is scanned once, its label columns unpivoted with ``stack``;
    stored values are counted first, the normal form (a pandas UDF) runs on
    distinct values only, then values are grouped by normal form."""
    frames = {"raw_listings": raw.listings, "raw_bookings": raw.bookings}
    parts = []
    for table, cols in AUDITED_LABELS.items():
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        labels = frames[table].selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
        parts.append(
            labels.where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("_rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "_rows")
        )
    values = _union(parts).withColumn("normal_form", normal_form("value"))
    grouped = values.groupBy("table_name", "column_name", "normal_form").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sort_array(F.collect_list("value")).alias("variants"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def late_arrivals_by_month(raw_bookings: DataFrame) -> DataFrame:
    """Per booking month: records, records that arrived in a later month,
    records stamped before their booking date, and the largest delay."""
    b = raw_bookings.where(F.col("booking_date").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("booking_date"), utc_date("created_at").alias("arrival")
    )
    late = F.trunc("arrival", "month") > F.trunc("booking_date", "month")
    return b.groupBy(month_bucket("booking_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("arrival") < F.col("booking_date")).alias("early_rows"),
        F.max(F.datediff("arrival", "booking_date")).alias("max_lateness_days"),
    )


def new_listings_by_month(raw_listings: DataFrame) -> DataFrame:
    """Listings first seen per UTC month and the running total.

    The running total is a window over the per-month counts, which hold one
    row per calendar month however many listings there are."""
    first_seen = (
        raw_listings.where(F.col("listing_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("listing_id")
        .agg(F.min("created_at").alias("first_seen"))
    )
    per_month = first_seen.groupBy(utc_month("first_seen").alias("month")).agg(
        F.count(F.lit(1)).alias("new_listings")
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("cumulative_listings", F.sum("new_listings").over(w).cast("bigint"))


def listings_per_host(dim_listings: DataFrame) -> DataFrame:
    """Each host's portfolio: listings, private rooms, cities and countries."""
    return dim_listings.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.coalesce(F.col("room_type") == F.lit("Private room"), F.lit(False))).alias("private_rooms"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("country").alias("n_countries"),
    )


def nightly_rate_percentiles_room_type(dim_listings: DataFrame) -> DataFrame:
    """Exact minimum, nearest-rank median and 90th percentile, and maximum
    listed price per room type.  ``percentile_disc`` keeps a value->count map
    per group, so memory follows the number of distinct prices, not rows."""
    priced = dim_listings.where(F.col("price_per_night").isNotNull())
    return priced.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.min("price_per_night").alias("min_price"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price_per_night)").cast("decimal(10,2)").alias("median_price"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY price_per_night)").cast("decimal(10,2)").alias("p90_price"),
        F.max("price_per_night").alias("max_price"),
    )


# Size of the distinct-count sketches (base-2 logarithm of their registers):
# a standard error of about 0.6%, and near-exact small counts.
SKETCH_SIZE = 14


def approx_distinct_bookings_month(fct_bookings: DataFrame) -> DataFrame:
    """Rows and a sketched estimate of distinct bookings per month."""
    return fct_bookings.groupBy(month_bucket("booking_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("booking_id", SKETCH_SIZE)).cast("double").alias("approx_bookings"),
    )


def approx_active_listings_month(fct_bookings: DataFrame) -> DataFrame:
    """Sketched estimate of listings with a confirmed booking per month."""
    c = fct_bookings.where(F.col("booking_status") == F.lit(CONFIRMED))
    return c.groupBy(month_bucket("booking_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("listing_id", SKETCH_SIZE)).cast("double").alias("approx_listings")
    )


def approx_nightly_rate_quantiles_city(dim_listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th-percentile price per city
    (Greenwald-Khanna summaries, rank error about 1/accuracy)."""
    priced = dim_listings.where(F.col("price_per_night").isNotNull())
    q = priced.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.percentile_approx("price_per_night", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "city",
        "n_listings",
        F.col("_q")[0].cast("decimal(10,2)").alias("approx_median"),
        F.col("_q")[1].cast("decimal(10,2)").alias("approx_p90"),
    )


def late_record_impact(raw_bookings: DataFrame) -> DataFrame:
    """Per booking month: gross revenue of all its records, and the part
    carried by records that arrived (UTC date of ``created_at``) in a later
    calendar month, i.e. what a snapshot taken at month end would have
    missed.  Records without an arrival time are never counted as late."""
    staged = silver.typed_bookings(raw_bookings, keep=("created_at",)).where(F.col("booking_date").isNotNull())
    gross = gross_revenue("booking_amount", "cleaning_fee", "service_fee")
    late = F.coalesce(F.trunc(utc_date("created_at"), "month") > F.trunc("booking_date", "month"), F.lit(False))
    out = staged.groupBy(month_bucket("booking_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("late_rows"),
        F.sum(gross).cast("decimal(22,2)").alias("gross_revenue"),
        F.sum(F.when(late, gross)).cast("decimal(22,2)").alias("late_gross_revenue"),
    )
    return out.withColumn("late_share_pct", percent_of("late_gross_revenue", "gross_revenue"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of ``tables``.

    Values are counted before they are counted as distinct, so a value that
    fills most of a column reaches the shuffle once a task.  Until then a column
    is a number, and a time is its microseconds: short, and never the same for two
    instants."""
    columns = [(name, c) for name, df in tables.items() for c in df.columns]
    parts = []
    for name, df in tables.items():
        values = [F.unix_micros(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        cells = [F.struct(F.lit(columns.index((name, c))).alias("place"), v.cast("string").alias("value")) for c, v in zip(df.columns, values)]
        parts.append(df.select(F.inline(F.array(*cells))))
    values = reduce(DataFrame.unionByName, parts).groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("place").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0).cast("bigint")).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )
    names = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name")) for name, c in columns])
    return counts.select(F.get(names, F.col("place")).alias("of"), "*").select("of.table_name", "of.column_name", "n_rows", "n_null", "n_distinct")


def frequent_listings_estimate(fct_bookings: DataFrame, share: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Listings with at least ``share`` of all booking rows, and about how many
    rows they have (``approx_rows``).

    Every such listing is found, none with less than ``share - error`` of the
    rows is, and each count is off by at most ``error`` of all rows.  Each task
    keeps a frequent-items sketch of fixed size, and only sketches are merged,
    however many listings there are."""
    # A sketch of m counters is off by at most 3.5 / m of its rows; m is a power
    # of two.  Half of ``error`` is left for the listings around the threshold.
    counters = 1 << math.ceil(math.log2(3.5 / (error / 2)))
    most = math.ceil(1 / (share - error))
    rows = fct_bookings.where("listing_id IS NOT NULL")
    found = rows.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(listing_id, {most}, {counters})").alias("items"))
    counts = found.select("n", F.explode("items").alias("found"))
    frequent = counts.where(F.col("found.count") >= (share - error / 2) * F.col("n"))
    return frequent.select(F.col("found.item").alias("listing_id"), F.col("found.count").alias("approx_rows"))
