"""The silver and gold models of one set of landing tables, built lazily.

Each attribute is a DataFrame plan; nothing runs until a caller acts on it.
Report jobs take what they need from here, so Catalyst sees the whole chain
from the landing scan to the report and prunes columns and pushes filters
all the way down to the Parquet files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from staylake.plans import gold, silver
from staylake.sources.raw import RawTables


class Layers:
    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def stg_hosts(self) -> DataFrame:
        return silver.stg_hosts(self.raw.hosts)

    @cached_property
    def stg_listings(self) -> DataFrame:
        return silver.stg_listings(self.raw.listings)

    @cached_property
    def stg_bookings(self) -> DataFrame:
        return silver.stg_bookings(self.raw.bookings)

    @cached_property
    def dim_hosts(self) -> DataFrame:
        return gold.dim_hosts(self.stg_hosts)

    @cached_property
    def dim_listings(self) -> DataFrame:
        return gold.dim_listings(self.stg_listings, self.stg_hosts)

    @cached_property
    def fct_bookings(self) -> DataFrame:
        return gold.fct_bookings(self.stg_bookings)

    @cached_property
    def fct_monthly_listing_performance(self) -> DataFrame:
        return gold.fct_monthly_listing_performance(self.stg_bookings)

    @cached_property
    def monthly_sums(self) -> DataFrame:
        """Revenue and nights of the monthly snapshot, for reports that need
        neither booking nor cancellation counts."""
        return gold.monthly_sums(self.stg_bookings)
