"""Publish a rebuilt gold layer only if it passes its key checks.

Each build is stored as a release of its own, which no reader looks at yet.
After the checks, a single stored row that names the current release is replaced,
so readers move to all tables of the new release at once or stay with all of the
old one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from staylake.plans import gold
from staylake.plans.build import replace_all
from staylake.plans.layers import Layers
from staylake.plans.quality import quality_report
from staylake.sources.tables import Warehouse, row_counts, version_id

log = logging.getLogger(__name__)

SNAPSHOT = "fct_monthly_listing_performance"
GOLD = ("dim_hosts", "dim_listings", "fct_bookings", SNAPSHOT)
LAYER = "published"
CURRENT = "current_release"


def published_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The gold tables of the current release by name; empty if nothing has
    been published."""
    if not warehouse.exists(LAYER, CURRENT):
        return {}
    release = warehouse.table(LAYER, CURRENT).first()["release"]
    return {name: warehouse.stored(LAYER, f"{name}_{release}") for name in GOLD}


def _counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in row_counts(tables).collect()} if tables else {}


def publish_gold(warehouse: Warehouse, models: Layers) -> DataFrame:
    """Build the gold tables of ``models``, check them, and publish all of them
    if no check fails; otherwise log the failed checks and leave the published
    tables as they are.

    Returns per table: ``table_name``, ``built_rows``, ``failures`` of its checks,
    ``published``, and ``published_rows``, which readers find afterwards.  A build
    that dies half-way publishes nothing and can simply be repeated."""
    release = version_id("r").replace("-", "_").lower()
    stored = replace_all(warehouse, LAYER, {f"{name}_{release}": getattr(models, name) for name in GOLD if name != SNAPSHOT})
    # The booking fact has all that the snapshot needs, so bookings are staged once.
    snapshot = gold.fct_monthly_listing_performance(stored[f"fct_bookings_{release}"])
    stored |= replace_all(warehouse, LAYER, {f"{SNAPSHOT}_{release}": snapshot})
    built = {name: stored[f"{name}_{release}"] for name in GOLD}
    checks = quality_report(*(built[name] for name in GOLD if name != "dim_hosts")).collect()  # eight rows
    failures = dict.fromkeys(GOLD, 0)
    for check in checks:
        failures[check["model"]] += check["failures"]
        if check["failures"]:
            log.warning("not published: %s.%s fails %s on %d rows", check["model"], check["column_name"], check["check_name"], check["failures"])
    passed = not any(failures.values())
    if passed:
        warehouse.replace(warehouse.spark.createDataFrame([(release,)], "release string"), LAYER, CURRENT)
    rows, readable = _counts(built), _counts(published_tables(warehouse))
    return warehouse.spark.createDataFrame(
        [(name, rows[name], failures[name], passed, readable.get(name, 0)) for name in GOLD],
        "table_name string, built_rows long, failures long, published boolean, published_rows long",
    )
