"""The silver build fails on values that do not fit their staging types,
instead of turning them into NULL."""

import datetime as dt
from decimal import Decimal as D

import pytest
from golden import T0, golden_raw
from pyspark.errors import ArithmeticException

from staylake.plans import silver
from staylake.session import configure
from staylake.sources.raw import landing_schema


def _bookings(spark, nights, amount):
    # An invented booking whose numbers are out of range.
    row = ("x1", 10, dt.date(2024, 1, 2), nights, amount, D("1.00"), D("1.00"), "confirmed", T0, "f.csv")
    return spark.createDataFrame([row], landing_schema("bookings"))


def test_nights_outside_int_range_fail(spark):
    configure(spark)
    with pytest.raises(ArithmeticException):
        silver.stg_bookings(_bookings(spark, 2**31, D("10.00"))).collect()


def test_money_of_ten_to_the_eighth_fails(spark):
    configure(spark)
    with pytest.raises(ArithmeticException):
        silver.stg_bookings(_bookings(spark, 1, D("100000000.00"))).collect()


def test_money_just_below_the_limit_fits(spark):
    configure(spark)
    row = silver.stg_bookings(_bookings(spark, 1, D("99999999.994"))).first()
    assert row["booking_amount"] == D("99999999.99")


def test_response_rate_of_1000_fails(spark):
    configure(spark)
    raw = golden_raw(spark)
    bad = raw.hosts.limit(1).withColumn("response_rate", raw.hosts["response_rate"] * 0 + 1000)
    with pytest.raises(ArithmeticException):
        silver.stg_hosts(bad).collect()
