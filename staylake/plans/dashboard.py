"""All dashboard figures in one run, from the stored gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.plans import reports, trends
from staylake.sources.tables import Warehouse


class StoredLayers:
    """The gold tables as the last build stored them, named as in
    :class:`staylake.plans.layers.Layers`.  A missing table is an error."""

    def __init__(self, warehouse: Warehouse):
        self.dim_listings = warehouse.stored("gold", "dim_listings")
        self.fct_bookings = warehouse.stored("gold", "fct_bookings")
        self.fct_monthly_listing_performance = self.monthly_sums = warehouse.stored("gold", "fct_monthly_listing_performance")


def _figures(report: DataFrame, panel: str, label: Column, month: Column, measures: list[str]) -> DataFrame:
    """One row per figure of a report."""
    figures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    return report.select(
        F.lit(panel).alias("panel"), label.cast("string").alias("label"), month.cast("timestamp_ntz").alias("month"), figures.alias("f")
    ).select("panel", "label", "month", "f.*")


def dashboard_refresh(gold: StoredLayers) -> DataFrame:
    """Every dashboard figure: panel, label, month, measure and value."""
    none = F.lit(None)
    kpis = reports.marketplace_kpis(gold.fct_bookings)
    panels = [
        _figures(kpis, "kpis", none, none, kpis.columns),
        _figures(
            reports.revenue_by_room_type(gold.fct_bookings, gold.dim_listings), "room_types", F.col("room_type"), none, ["total_bookings", "revenue"]
        ),
        _figures(
            trends.monthly_city_trends(gold.fct_monthly_listing_performance, gold.dim_listings),
            "city_trends",
            F.col("city"),
            F.col("performance_month"),
            ["monthly_revenue", "nights_occupied", "cancellations"],
        ),
        _figures(reports.room_type_revenue_share(gold.fct_bookings, gold.dim_listings), "room_type_share", F.col("room_type"), none, ["revenue_pct"]),
    ]
    return reduce(DataFrame.unionByName, panels)
