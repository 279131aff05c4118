"""Forecast of the nights that guests will occupy in each city.

A single city's month swings widely from year to year, so last year's figure is a
poor guide.  The forecast takes the city's yearly level from its last two years,
and the growth and the shape of the year from all cities together.  The shape is
mixed with the city's own as far as its nights suffice to show one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylake.functions import month_index

FIRST_FORECAST_MONTH = dt.date(2025, 1, 1)
# Nights a year at which a city's own seasons count as much as those of all
# cities.
OWN_SEASON_NIGHTS = 20_000
# Nights change by at most this factor a year, or its inverse.
MOST_GROWTH = 2.0


def _filled(mean: str, group: WindowSpec) -> Column:
    """Mean nights of a calendar month; one that no history covers takes the
    average of the others."""
    return F.coalesce(mean, F.avg(mean).over(group), F.lit(0.0))


def city_demand_forecast(city_months: DataFrame, start: dt.date = FIRST_FORECAST_MONTH) -> DataFrame:
    """``forecast_nights`` per ``city`` and ``month``, for the twelve months from
    ``start``, the first day of a month.

    ``city_months`` holds ``city``, ``performance_month`` and ``nights_occupied``;
    rows from ``start`` on or without a month are not used.  Every city with an
    earlier row is forecast, NULL as one city.  Months without nights count as 0,
    and no forecast is below 0."""
    index = start.year * 12 + start.month - 1
    history = city_months.where(F.col("performance_month") < F.lit(start).cast("timestamp_ntz")).select(
        "city",
        (F.lit(index) - month_index("performance_month")).alias("age"),
        F.coalesce("nights_occupied", F.lit(0)).cast("double").alias("nights"),
    )
    # Nights of each calendar month in the last year and the one before, month 0
    # being that of ``start``.
    def nights_at(age: int) -> Column:
        return F.sum(F.when(F.col("age") == age, F.col("nights")).otherwise(0.0))

    years = [F.array(*[nights_at(months - i) for i in range(12)]).alias(name) for months, name in ((12, "last"), (24, "before"))]
    cities = history.groupBy("city").agg(F.max("age").alias("oldest"), *years)
    cities = cities.select("city", "oldest", F.posexplode(F.arrays_zip("last", "before")).alias("ahead", "nights")).select("city", "oldest", "ahead", "nights.*")

    # Twelve rows: how many years cover the month, how nights grow from year to
    # year, and the month's share of a year.
    year = Window.partitionBy()
    shape = cities.groupBy("ahead").agg(F.sum("last").alias("last"), F.sum("before").alias("before"), F.max("oldest").alias("oldest"))
    covered = sum((F.col("oldest") >= months - F.col("ahead")).cast("int") for months in (12, 24))
    growth = F.try_divide(F.sum("last").over(year), F.sum("before").over(year))
    growth = F.when(F.col("oldest") >= 24, F.greatest(F.lit(1 / MOST_GROWTH), F.least(F.lit(MOST_GROWTH), growth)))
    shape = shape.select("ahead", "last", "before", covered.alias("years"), F.coalesce(growth, F.lit(1.0)).alias("growth"))
    # Nights a year on, if every month grows as the whole does.
    grown = F.try_divide(F.col("last") * F.col("growth") + F.col("before") * F.col("growth") ** 2, "years")
    shape = shape.withColumn("mean", grown).withColumn("mean", _filled("mean", year))
    share = F.coalesce(F.try_divide("mean", F.sum("mean").over(year)), F.lit(1 / 12))
    shape = shape.select("ahead", "years", "growth", share.alias("share"))

    city = Window.partitionBy("city")
    rows = cities.join(F.broadcast(shape), "ahead").withColumn("mean", grown)
    rows = rows.withColumn("mean", _filled("mean", city)).withColumn("level", F.greatest(F.sum("mean").over(city), F.lit(0.0)))
    weight = F.col("level") / (F.col("level") + OWN_SEASON_NIGHTS)
    nights = weight * F.col("mean") + (1 - weight) * F.col("level") * F.col("share")
    month = F.add_months(F.lit(start), F.col("ahead")).cast("timestamp_ntz")
    return rows.select("city", month.alias("month"), F.greatest(nights, F.lit(0.0)).alias("forecast_nights"))
