"""Bring all stored layers up to date from newly delivered records.

The ten tables of a full build are taken as stored, and only the new rows of the
landing tables are read.  Afterwards they hold what a full build over all rows
would give:

* bronze tables, ``stg_bookings`` and ``fct_bookings`` gain the new rows as a
  part of their own, named after the delivery;
* ``stg_hosts`` and ``stg_listings`` take a new record where it ranks before the
  kept one, and the dimensions follow, also where a host arrives after its
  listings;
* the monthly snapshot recomputes the listing-months that new bookings touch.

Every step is derived from the delivery and not from what an earlier step
changed, and writes whole parts.  So a refresh that failed half-way is repeated
under the same name and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions import month_bucket
from staylake.operators.dedup import keep_first
from staylake.operators.quality import relationship_failures
from staylake.plans import gold, silver
from staylake.plans.build import BRONZE
from staylake.plans.incremental import SNAPSHOT_KEYS, keep_in_buckets, part_list, refresh_months, upsert
from staylake.sources.raw import RawTables
from staylake.sources.tables import Warehouse

GOLD = ("dim_hosts", "dim_listings", "fct_bookings", "fct_monthly_listing_performance")


def _add(warehouse: Warehouse, rows: DataFrame, layer: str, name: str, delivery: str) -> DataFrame:
    """Store ``rows`` as the table's part of this delivery; returns that part."""
    warehouse.replace_parts(rows, layer, name, delivery)
    return warehouse.parts(layer, name, [delivery])


def refresh_layers(warehouse: Warehouse, arrived: RawTables, delivery: str) -> None:
    """Apply the ``arrived`` landing rows to all ten stored tables.

    ``delivery`` names these rows in letters, digits and dashes; repeat a failed
    refresh under the same name."""
    hosts, listings, bookings = (
        _add(warehouse, rows, "bronze", BRONZE[dataset], delivery)
        for dataset, rows in (("hosts", arrived.hosts), ("listings", arrived.listings), ("bookings", arrived.bookings))
    )
    new_bookings = _add(warehouse, silver.stg_bookings(bookings), "silver", "stg_bookings", delivery)
    _add(warehouse, gold.fct_bookings(new_bookings), "gold", "fct_bookings", delivery)
    _refresh_dimensions(warehouse, silver.stg_hosts(hosts), silver.stg_listings(listings))

    touched = new_bookings.select("listing_id", month_bucket("booking_date").alias("performance_month")).distinct()
    booked = warehouse.table("silver", "stg_bookings")
    listing, month = (touched[k].alias(f"_{k}") for k in SNAPSHOT_KEYS)
    # Bookings of touched listing-months only, before any of them is grouped.
    own = F.col("_listing_id").eqNullSafe(booked["listing_id"]) & F.col("_performance_month").eqNullSafe(month_bucket(booked["booking_date"]))
    booked = booked.join(touched.select(listing, month), own, "left_semi")
    refresh_months(warehouse, touched, gold.booking_month_partials(booked), "fct_monthly_listing_performance")


def _refresh_dimensions(warehouse: Warehouse, hosts: DataFrame, listings: DataFrame) -> None:
    """Merge new staged hosts and listings, and rewrite the parts of the
    dimensions that hold them or a listing of such a host."""
    stg_hosts = upsert(warehouse, hosts, "silver", "stg_hosts", "host_id", lambda rows: keep_first(rows, ["host_id"], ["host_since_date"]))
    stg_listings = upsert(warehouse, listings, "silver", "stg_listings", "listing_id", lambda rows: keep_first(rows, ["listing_id"], ["host_id"]))

    part = keep_in_buckets(warehouse, "gold", "dim_hosts", "host_id")
    changed = part_list(hosts, part)
    warehouse.replace_parts(gold.dim_hosts(stg_hosts.where(part.isin(*changed))), "gold", "dim_hosts", part)

    part = keep_in_buckets(warehouse, "gold", "dim_listings", "listing_id")
    hosted = stg_listings.join(hosts.select("host_id"), "host_id", "left_semi")
    changed = part_list(listings.select("listing_id").unionByName(hosted.select("listing_id")), part)
    rebuilt = gold.dim_listings(stg_listings.where(part.isin(*changed)), stg_hosts)
    warehouse.replace_parts(rebuilt, "gold", "dim_listings", part)


def gold_state(warehouse: Warehouse) -> list[tuple[str, int, int]]:
    """Each gold table's rows, and those without their parent: listings
    without a known host, and facts without their listing."""
    listings = warehouse.table("gold", "dim_listings")
    out = []
    for name in GOLD:
        table = warehouse.table("gold", name)
        if name == "dim_hosts":
            unlinked = 0
        elif name == "dim_listings":
            unlinked = table.where("host_id IS NULL").count()
        else:
            unlinked = relationship_failures(table, "listing_id", listings, "listing_id").first()[0]
        out.append((name, table.count(), unlinked))
    return out


def warehouse_refresh(warehouse: Warehouse, arrived: RawTables, delivery: str) -> DataFrame:
    """:func:`refresh_layers`, and per gold table its ``rows_before`` and
    ``rows_after``, ``unlinked_before`` and ``unlinked_after``."""
    before = gold_state(warehouse)
    refresh_layers(warehouse, arrived, delivery)
    rows = [(name, n, now, unlinked, still) for (name, n, unlinked), (_, now, still) in zip(before, gold_state(warehouse))]
    layout = "table_name string, rows_before long, rows_after long, unlinked_before long, unlinked_after long"
    return warehouse.spark.createDataFrame(rows, layout)
