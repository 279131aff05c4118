"""Stays as spans of nights: which of them overlap.

A stay begins on its booking date, as bookings carry no date of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import CONFIRMED


def double_booked_stays(latest_bookings: DataFrame) -> DataFrame:
    """Confirmed stays that share a night with another confirmed stay in the
    same listing, and with how many (``n_overlaps``).

    ``latest_bookings`` holds one row per booking.  Stays are not compared with
    each other.  A stay overlaps all that have begun before it ends, except
    itself and those that ended by the day it begins.  Both numbers are running
    counts per listing and day, so a listing with very many bookings needs one
    row for each day, not for each booking."""
    stays = latest_bookings.where(
        (F.col("booking_status") == CONFIRMED) & F.col("listing_id").isNotNull() & F.col("booking_date").isNotNull() & (F.col("nights_booked") >= 1)
    ).select("booking_id", "listing_id", "booking_date", "nights_booked", F.date_add("booking_date", F.col("nights_booked")).alias("leaves"))

    marks = F.explode(
        F.array(
            F.struct(F.col("booking_date").alias("day"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
            F.struct(F.col("leaves").alias("day"), F.lit(0).alias("begins"), F.lit(1).alias("ends")),
        )
    )
    days = stays.select("listing_id", marks.alias("mark")).groupBy("listing_id", "mark.day").agg(F.sum("mark.begins").alias("begins"), F.sum("mark.ends").alias("ends"))
    so_far = Window.partitionBy("listing_id").orderBy("day")
    days = days.select(
        "listing_id",
        "day",
        F.coalesce(F.sum("begins").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("begun_before"),
        F.sum("ends").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("ended_by"),
    )
    arrival = days.select("listing_id", F.col("day").alias("booking_date"), "ended_by")
    departure = days.select("listing_id", F.col("day").alias("leaves"), "begun_before")
    counted = stays.join(arrival, ["listing_id", "booking_date"]).join(departure, ["listing_id", "leaves"])
    overlaps = (F.col("begun_before") - F.col("ended_by") - 1).alias("n_overlaps")
    return counted.select("booking_id", "listing_id", "booking_date", "nights_booked", overlaps).where("n_overlaps > 0")
