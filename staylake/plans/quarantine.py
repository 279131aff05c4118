"""Raw bookings split into rows fit for the booking fact and rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import MONEY
from staylake.operators.joins import lookup
from staylake.plans import silver
from staylake.sources.raw import LANDING_COLUMNS
from staylake.sources.tables import Warehouse

COLUMNS = [name for name, _ in LANDING_COLUMNS["bookings"]]
# Copies of one row are written out in blocks of this many.
COPY_BLOCK = 10_000


def _misfit() -> Column:
    """Whether a value is too large for its staged type."""
    money = [F.round(F.col(c).cast("decimal(38,9)"), 2) for c in ("booking_amount", "cleaning_fee", "service_fee")]
    pairs = [(m, m.try_cast(MONEY)) for m in money] + [(F.col("nights_booked"), F.col("nights_booked").try_cast("int"))]
    found = F.lit(False)
    for value, staged in pairs:
        found = found | (value.isNotNull() & staged.isNull())
    return found


def checked_bookings(bronze_bookings: DataFrame, bronze_listings: DataFrame) -> DataFrame:
    """Every raw booking row, without its source file, and the sorted
    ``reasons`` against it (none: an empty array).

    * ``conflict``: another record of the same booking and time differs
    * ``misfit``: a value does not fit its staged type
    * ``no_id``: no booking id
    * ``repeat``: a further copy of the same row
    * ``superseded``: the booking has a later record
    * ``unknown_listing``: the listing was never delivered

    Equal rows are counted before they are compared, so a row delivered very
    often reaches the later steps once."""
    # Rows without an id are compared with nothing; a hash spreads them.
    spread = F.when(F.col("booking_id").isNull(), F.xxhash64(*COLUMNS))
    # Whole rows are shuffled once: counting and comparing both find the records
    # of a booking together.
    together = bronze_bookings.select(*COLUMNS, spread.alias("_spread")).repartition("booking_id", "_spread")
    rows = together.groupBy(*COLUMNS, "_spread").agg(F.count(F.lit(1)).alias("_copies"))
    booking = Window.partitionBy("booking_id", "_spread")
    same_time = Window.partitionBy("booking_id", "_spread", "created_at")
    has_id = F.col("booking_id").isNotNull()
    latest = F.max("created_at").over(booking)
    rows = rows.select(
        *COLUMNS,
        "_copies",
        (has_id & latest.isNotNull() & ~latest.eqNullSafe(F.col("created_at"))).alias("_superseded"),
        (has_id & (F.count(F.lit(1)).over(same_time) > 1)).alias("_conflict"),
    )
    known = bronze_listings.where("listing_id IS NOT NULL").select("listing_id").distinct().withColumn("_known", F.lit(True))
    rows = lookup(rows, known, "listing_id", ["_known"])

    last = F.col("_copies") - 1
    block = F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(COPY_BLOCK).cast("bigint")))
    copy = F.explode(F.sequence(F.col("_block"), F.least(F.col("_block") + (COPY_BLOCK - 1), last)))
    rows = rows.withColumn("_block", block).withColumn("_copy", copy)
    reasons = [
        ("conflict", F.col("_conflict")),
        ("misfit", _misfit()),
        ("no_id", ~has_id),
        ("repeat", F.col("_copy") > 0),
        ("superseded", F.col("_superseded")),
        ("unknown_listing", F.col("listing_id").isNotNull() & F.col("_known").isNull()),
    ]
    return rows.select(*COLUMNS, F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in reasons])).alias("reasons"))


def bookings_quarantine(warehouse: Warehouse, bronze_bookings: DataFrame, bronze_listings: DataFrame) -> DataFrame:
    """Store the checked rows, then the accepted ones staged as
    ``silver.bookings_accepted`` and the others as ``silver.bookings_rejected``;
    returns the rejected rows."""
    checked = warehouse.replace(checked_bookings(bronze_bookings, bronze_listings), "silver", "bookings_checked")
    warehouse.replace(silver.stg_bookings(checked.where(F.size("reasons") == 0)), "silver", "bookings_accepted")
    return warehouse.replace(checked.where(F.size("reasons") > 0), "silver", "bookings_rejected")
