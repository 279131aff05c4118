"""Column functions and their strict failure modes."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from staylake.functions import (
    month_bucket,
    month_key_text,
    percent_to_fraction,
    round_to_int,
    standardize_flag,
    surrogate_key,
    to_money,
    utc_date,
)
from staylake.functions.text import normal_form, normal_form_text
from staylake.session import configure


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "value,expected",
    [(D("1.005"), D("1.01")), (D("-1.005"), D("-1.01")), (D("2.004999999"), D("2.00")), (None, None)],
)
def test_money_rounds_half_away_from_zero(spark, value, expected):
    assert one(spark, to_money, value, "decimal(38,9)") == expected


def test_money_that_does_not_fit_fails(spark):
    configure(spark)
    with pytest.raises(ArithmeticException):
        one(spark, to_money, D("100000000"), "decimal(38,9)")


@pytest.mark.parametrize("value,expected", [(D("2.5"), 3), (D("1.5"), 2), (D("1.25"), 1), (D("0.5"), 1), (D("-2.5"), -3)])
def test_round_to_int(spark, value, expected):
    assert one(spark, round_to_int, value, "decimal(38,9)") == expected


def test_percent_to_fraction(spark):
    assert one(spark, percent_to_fraction, 95, "bigint") == 0.95
    assert one(spark, percent_to_fraction, -1, "bigint") == -0.01
    configure(spark)
    with pytest.raises(ArithmeticException):
        one(spark, percent_to_fraction, 1000, "bigint")


@pytest.mark.parametrize(
    "text,expected",
    [("t", True), ("true", True), ("1", True), ("TRUE", False), (" t", False), ("yes", False), ("f", False), (None, False)],
)
def test_standardize_flag(spark, text, expected):
    assert one(spark, standardize_flag, text, "string") is expected


def test_surrogate_key_vector(spark):
    df = spark.createDataFrame([(14, dt.date(2024, 3, 17))], "l bigint, d date")
    key = df.select(surrogate_key("l", month_key_text(month_bucket("d")))).first()[0]
    assert key == "4f98a5e3901899db478572d564ed727e"
    nulls = spark.createDataFrame([(14, None)], "l bigint, d date")
    assert nulls.select(surrogate_key("l", month_key_text(month_bucket("d")))).first()[0] is None


def test_month_bucket_is_timestamp_ntz(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date").select(month_bucket("d").alias("m"))
    assert df.schema["m"].dataType.typeName() == "timestamp_ntz"
    assert df.first()["m"] == dt.datetime(2024, 2, 1)


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_bad_text_number_fails(spark):
    configure(spark)
    with pytest.raises(NumberFormatException):
        spark.createDataFrame([("95%",)], "x string").select(percent_to_fraction("x")).collect()


def test_normal_form(spark):
    # Invented labels: a decomposed accent, padding and capitals.
    values = ["Zürich ", "zürich", "ZÜRICH", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(normal_form("v")).collect()]
    assert got == ["zürich", "zürich", "zürich", None]
    assert normal_form_text(" Private Room ") == "private room"
