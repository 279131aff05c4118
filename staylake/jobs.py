"""Runnable jobs: each takes a session and the folder holding the landing
tables (``raw_hosts``, ``raw_listings``, ``raw_bookings`` as Parquet) and
returns its result as a DataFrame.

Jobs whose purpose is to build a table write it to the session's warehouse
(see :class:`staylake.sources.tables.Warehouse`) and return the stored
table; report jobs return a lazy plan over the landing tables that the
caller collects or writes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import audits, forecast, history, quality, quarantine, reports, stays, trends
from staylake.plans.build import bronze_copy as _bronze_copy
from staylake.plans.build import model_build_run as _model_build_run
from staylake.plans.dashboard import StoredLayers
from staylake.plans.dashboard import dashboard_refresh as _dashboard_refresh
from staylake.plans.incremental import DEFAULT_CUTOFF, later, latest_records, staged_booking_records
from staylake.plans.incremental import bookings_latest_state as _bookings_latest_state
from staylake.plans.incremental import monthly_performance_incremental as _monthly_performance_incremental
from staylake.plans.layers import Layers
from staylake.plans.publish import publish_gold
from staylake.plans.refresh import warehouse_refresh as _warehouse_refresh
from staylake.session import configure
from staylake.sources.raw import RawTables, read_raw
from staylake.sources.tables import Warehouse


def layers(spark: SparkSession, root: str) -> Layers:
    configure(spark)
    return Layers(read_raw(spark, root))


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse of the landing folder ``root``.

    Its databases are prefixed with a name derived from ``root`` (for
    example ``landing_3f2a9c1e_gold``), so the tables built from one landing
    folder, and in particular the upsert targets, never mix with those of
    another folder read by the same session."""
    configure(spark)
    tail = re.sub(r"[^0-9A-Za-z]+", "_", root.rstrip("/").rsplit("/", 1)[-1]).strip("_").lower() or "root"
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:8]
    return Warehouse(spark, namespace=f"{tail}_{digest}_")


def gold_tables(spark: SparkSession, root: str, stored: bool) -> Layers | StoredLayers:
    """What reports read: models derived from the landing tables or, if
    ``stored``, the gold tables of the last ``model_build_run``."""
    return StoredLayers(warehouse(spark, root)) if stored else layers(spark, root)


# -- models that write their table -------------------------------------------


def stg_bookings(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).replace(layers(spark, root).stg_bookings, "silver", "stg_bookings")


def stg_hosts(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).replace(layers(spark, root).stg_hosts, "silver", "stg_hosts")


def stg_listings(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).replace(layers(spark, root).stg_listings, "silver", "stg_listings")


def dim_hosts(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).replace(layers(spark, root).dim_hosts, "gold", "dim_hosts")


def dim_listings(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).replace(layers(spark, root).dim_listings, "gold", "dim_listings")


def fct_bookings(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).replace(layers(spark, root).fct_bookings, "gold", "fct_bookings")


def fct_monthly_listing_performance(spark: SparkSession, root: str) -> DataFrame:
    built = layers(spark, root).fct_monthly_listing_performance
    return warehouse(spark, root).replace(built, "gold", "fct_monthly_listing_performance")


def bronze_copy(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_copy(warehouse(spark, root), read_raw(spark, root))


def model_build_run(spark: SparkSession, root: str) -> DataFrame:
    return _model_build_run(warehouse(spark, root), read_raw(spark, root))


def bookings_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return _bookings_latest_state(warehouse(spark, root), read_raw(spark, root).bookings)


def monthly_performance_incremental(spark: SparkSession, root: str) -> DataFrame:
    return _monthly_performance_incremental(warehouse(spark, root), read_raw(spark, root).bookings)


def warehouse_refresh(spark: SparkSession, root: str, since: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Apply the landing rows written from ``since`` on (or at an unknown time)
    to the ten tables that ``model_build_run`` has stored."""
    raw = layers(spark, root).raw
    arrived = RawTables(*(later(table, since) for table in (raw.hosts, raw.listings, raw.bookings)))
    return _warehouse_refresh(warehouse(spark, root), arrived, f"from-{since:%Y%m%d-%H%M%S}")


def gated_gold_publish(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild gold and publish it only if all its key checks pass; read it with
    ``published_tables``."""
    return publish_gold(warehouse(spark, root), layers(spark, root))


def dim_listings_history(spark: SparkSession, root: str) -> DataFrame:
    built = history.dim_listings_history(layers(spark, root).raw.listings)
    return warehouse(spark, root).replace(built, "gold", "dim_listings_history")


def bookings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    raw = layers(spark, root).raw
    return quarantine.bookings_quarantine(warehouse(spark, root), raw.bookings, raw.listings)


# -- dashboard reports -------------------------------------------------------


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All dashboard figures from the gold tables that ``model_build_run``
    has stored; fails if one is missing."""
    return _dashboard_refresh(StoredLayers(warehouse(spark, root)))


def marketplace_kpis(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    return reports.marketplace_kpis(gold_tables(spark, root, stored).fct_bookings)


def revenue_by_room_type(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    m = gold_tables(spark, root, stored)
    return reports.revenue_by_room_type(m.fct_bookings, m.dim_listings)


def top_cities(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    m = gold_tables(spark, root, stored)
    return trends.top_cities(m.monthly_sums, m.dim_listings)


def monthly_city_trends(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    m = gold_tables(spark, root, stored)
    return trends.monthly_city_trends(m.fct_monthly_listing_performance, m.dim_listings)


def room_type_revenue_share(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    m = gold_tables(spark, root, stored)
    return reports.room_type_revenue_share(m.fct_bookings, m.dim_listings)


def quality_report(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    m = gold_tables(spark, root, stored)
    return quality.quality_report(m.dim_listings, m.fct_bookings, m.fct_monthly_listing_performance)


# -- changes over time -------------------------------------------------------


def fct_bookings_as_of_listing(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return history.fct_bookings_as_of_listing(m.fct_bookings, history.dim_listings_history(m.raw.listings))


def booking_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return history.booking_status_transitions(layers(spark, root).raw.bookings)


def listing_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return history.listing_retention_cohorts(layers(spark, root).fct_bookings)


# -- further reports on the booking fact -------------------------------------


def room_type_revenue_shares(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return reports.room_type_revenue_shares(m.fct_bookings, m.dim_listings)


def monthly_marketplace_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_marketplace_kpis(layers(spark, root).fct_bookings)


def marketplace_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.marketplace_month_growth(reports.monthly_marketplace_kpis(layers(spark, root).fct_bookings))


def host_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return reports.host_revenue(m.fct_bookings, m.dim_listings)


def price_tier_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return reports.price_tier_revenue(m.fct_bookings, m.dim_listings)


def stay_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return reports.stay_length_distribution(m.fct_bookings, m.dim_listings)


def cancellation_rate_room_type(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return reports.cancellation_rate_room_type(m.fct_bookings, m.dim_listings)


def host_tenure_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return reports.host_tenure_cohort_revenue(m.fct_bookings, m.dim_listings, m.dim_hosts)


def revenue_by_status_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_status_month(layers(spark, root).fct_bookings)


def active_listings_rolling_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_listings_rolling_year(layers(spark, root).fct_bookings)


def double_booked_stays(spark: SparkSession, root: str) -> DataFrame:
    records = staged_booking_records(layers(spark, root).raw.bookings)
    return stays.double_booked_stays(latest_records(records))


# -- reports on the monthly snapshot -----------------------------------------


def monthly_city_trends_all(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.monthly_city_trends_all(m.fct_monthly_listing_performance, m.dim_listings)


def city_demand_forecast(spark: SparkSession, root: str, start: dt.date = forecast.FIRST_FORECAST_MONTH) -> DataFrame:
    """Occupied nights that each city can expect in the year from ``start``."""
    return forecast.city_demand_forecast(monthly_city_trends_all(spark, root), start)


def city_cancellation_demand_corr(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.city_cancellation_demand_corr(m.fct_monthly_listing_performance, m.dim_listings)


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.country_revenue(m.fct_monthly_listing_performance, m.dim_listings)


def city_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.city_country_revenue(m.monthly_sums, m.dim_listings)


def top_listings(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.top_listings(m.monthly_sums, m.dim_listings)


def top_listings_per_city_month(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.top_listings_per_city_month(m.monthly_sums, m.dim_listings)


def listing_lifetime_performance(spark: SparkSession, root: str) -> DataFrame:
    return trends.listing_lifetime_performance(layers(spark, root).fct_monthly_listing_performance)


def cancellation_rate_city_month(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.cancellation_rate_city_month(m.fct_monthly_listing_performance, m.dim_listings)


def listing_share_of_city(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.listing_share_of_city(m.monthly_sums, m.dim_listings)


def city_revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.city_revenue_yoy(m.monthly_sums, m.dim_listings)


def city_revenue_rolling_3m(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.city_revenue_rolling_3m(m.monthly_sums, m.dim_listings)


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.snapshot_reconciliation(m.fct_bookings, m.fct_monthly_listing_performance)


def listing_month_vacancy(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.listing_month_vacancy(m.dim_listings, m.stg_bookings)


# -- key checks --------------------------------------------------------------


def duplicate_booking_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_booking_ids(layers(spark, root).fct_bookings)


def null_booking_id_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_booking_id_rows(layers(spark, root).fct_bookings)


def orphan_bookings(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return quality.orphan_bookings(m.fct_bookings, m.dim_listings)


def orphan_monthly_rows(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return quality.orphan_monthly_rows(m.fct_monthly_listing_performance, m.dim_listings)


# -- audits ------------------------------------------------------------------


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = layers(spark, root).raw
    return audits.table_row_counts({"raw_hosts": raw.hosts, "raw_listings": raw.listings, "raw_bookings": raw.bookings})


def raw_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.raw_key_profile(layers(spark, root).raw)


def source_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.source_file_audit(layers(spark, root).raw)


def repeated_booking_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.repeated_booking_rows(layers(spark, root).raw.bookings)


def superhost_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.superhost_flag_audit(layers(spark, root).raw.hosts)


def booking_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return audits.booking_status_mix(layers(spark, root).raw.bookings)


def host_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.host_version_conflicts(layers(spark, root).raw.hosts)


def listing_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.listing_version_conflicts(layers(spark, root).raw.listings)


def listings_unknown_host(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return audits.listings_unknown_host(m.stg_listings, m.raw.hosts)


def cast_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.cast_failure_profile(layers(spark, root).raw)


def text_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.text_variant_audit(layers(spark, root).raw)


def late_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrivals_by_month(layers(spark, root).raw.bookings)


def new_listings_by_month(spark: SparkSession, root: str) -> DataFrame:
    return audits.new_listings_by_month(layers(spark, root).raw.listings)


def listings_per_host(spark: SparkSession, root: str) -> DataFrame:
    return audits.listings_per_host(layers(spark, root).dim_listings)


def nightly_rate_percentiles_room_type(spark: SparkSession, root: str) -> DataFrame:
    return audits.nightly_rate_percentiles_room_type(layers(spark, root).dim_listings)


def frequent_listings_estimate(spark: SparkSession, root: str) -> DataFrame:
    return audits.frequent_listings_estimate(layers(spark, root).fct_bookings)


def approx_distinct_bookings_month(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_distinct_bookings_month(layers(spark, root).fct_bookings)


def approx_active_listings_month(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_active_listings_month(layers(spark, root).fct_bookings)


def approx_nightly_rate_quantiles_city(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_nightly_rate_quantiles_city(layers(spark, root).dim_listings)


def occupancy_rate_city_month(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return trends.occupancy_rate_city_month(m.dim_listings, m.stg_bookings)


def late_record_impact(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_record_impact(layers(spark, root).raw.bookings)


def superhost_revenue_month(spark: SparkSession, root: str) -> DataFrame:
    m = layers(spark, root)
    return reports.superhost_revenue_month(m.fct_bookings, m.dim_listings)
