"""City forecasts: against repeating last year, and on small made-up histories."""

import datetime as dt

import pytest

from staylake import jobs
from staylake.plans.forecast import city_demand_forecast

SCHEMA = "city string, performance_month timestamp_ntz, nights_occupied long"
START = dt.date(2025, 1, 1)


def month(year: int, number: int) -> dt.datetime:
    return dt.datetime(year, number, 1)


def forecast(spark, rows: list, start: dt.date = START) -> dict:
    out = city_demand_forecast(spark.createDataFrame(rows, SCHEMA), start).collect()
    assert len({(r.city, r.month) for r in out}) == len(out)
    return {(r.city, r.month): r.forecast_nights for r in out}


def test_beats_repeating_last_year(spark, sf001):
    trends = jobs.monthly_city_trends_all(spark, sf001).select("city", "performance_month", "nights_occupied").collect()
    actual = {(r[0], r[1]): r[2] or 0 for r in trends if r[1]}
    got = {(r.city, r.month): r.forecast_nights for r in jobs.city_demand_forecast(spark, sf001).collect()}
    cities = {c for c, m in actual if m < month(2025, 1)}
    assert set(got) == {(c, month(2025, i)) for c in cities for i in range(1, 13)}
    error = sum(abs(nights - actual.get(key, 0)) for key, nights in got.items())
    repeated = sum(abs(actual.get((c, m.replace(year=2024)), 0) - actual.get((c, m), 0)) for c, m in got)
    assert error < 0.85 * repeated


def test_growth_and_seasons(spark):
    # Made-up nights: summer doubles them, and each year has a tenth more.
    rows = [("Rome", month(y, m), n * (20 if m in (7, 8) else 10)) for y, n in ((2023, 10), (2024, 11)) for m in range(1, 13)]
    got = forecast(spark, rows)
    assert got["Rome", month(2025, 7)] == pytest.approx(242)
    assert got["Rome", month(2025, 1)] == pytest.approx(121)


def test_later_rows_and_rows_without_a_month_change_nothing(spark):
    rows = [("Rome", month(2024, m), 10 * m) for m in range(1, 13)] + [(None, month(2023, 5), None), ("Oslo", month(2020, 1), 7)]
    got = forecast(spark, rows)
    assert got == forecast(spark, [*rows, ("Rome", month(2025, 1), 900), ("Rome", None, 900), ("Bern", month(2025, 3), 5)])
    assert {c for c, _ in got} == {"Rome", None, "Oslo"}
    assert got[None, month(2025, 5)] == got["Oslo", month(2025, 1)] == 0


def test_short_history_and_none(spark):
    # Half a year: months not seen yet take the average of the others.
    got = forecast(spark, [("Rome", month(2024, m), 30) for m in range(7, 13)], dt.date(2025, 1, 1))
    assert all(nights == pytest.approx(30) for nights in got.values()) and len(got) == 12
    assert forecast(spark, []) == {}
    assert min(forecast(spark, [("Rome", month(2024, 3), -5)]).values()) == 0
    assert max(m for _, m in forecast(spark, [("Rome", month(2024, 3), 5)], dt.date(2024, 9, 1))) == month(2025, 8)
