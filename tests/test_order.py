"""Jobs whose result is ordered return their rows in that order."""

import datetime as dt

import pytest

from staylake import jobs


def _desc_nulls_last(values):
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert all(v is None for v in values[len(present):])


@pytest.mark.parametrize(
    "name,column",
    [("revenue_by_room_type", "revenue"), ("host_revenue", "revenue"), ("top_cities", "total_revenue"),
     ("top_listings", "revenue")],
)
def test_descending_revenue(spark, sf001, name, column):
    _desc_nulls_last([r[column] for r in getattr(jobs, name)(spark, sf001).collect()])


def test_trends_oldest_month_first(spark, sf001):
    months = [r["performance_month"] for r in jobs.monthly_city_trends(spark, sf001).collect()]
    present = [m for m in months if m is not None]
    assert present == sorted(present)
    assert all(m is None for m in months[len(present):])
    assert len({r for r in present}) > 1 and all(isinstance(m, dt.datetime) for m in present)


def test_top_k_sizes(spark, sf001):
    assert jobs.top_cities(spark, sf001).count() == 5
    assert jobs.top_listings(spark, sf001).count() == 10
    cities = {r["city"] for r in jobs.monthly_city_trends(spark, sf001).collect()}
    assert 1 <= len(cities) <= 5 and None not in cities
