"""Sketch-based estimates stay within their stated error of the exact
answers, computed here by brute force over the same rows."""

import math
from collections import defaultdict

from staylake import jobs


def _month_key(d):
    return None if d is None else (d.year, d.month)


def test_approx_distinct_bookings_month(spark, sf001):
    got = {(r["month"].year, r["month"].month) if r["month"] else None: r for r in
           jobs.approx_distinct_bookings_month(spark, sf001).collect()}
    exact_ids, rows = defaultdict(set), defaultdict(int)
    for r in jobs.layers(spark, sf001).fct_bookings.select("booking_date", "booking_id").collect():
        k = _month_key(r["booking_date"])
        rows[k] += 1
        if r["booking_id"] is not None:
            exact_ids[k].add(r["booking_id"])
    assert set(got) == set(rows)
    for k, r in got.items():
        exact = len(exact_ids[k])
        assert r["n_rows"] == rows[k]
        assert (r["approx_bookings"] == 0) == (exact == 0)
        assert abs(r["approx_bookings"] - exact) <= 0.05 * exact


def test_approx_active_listings_month(spark, sf001):
    got = {(r["month"].year, r["month"].month) if r["month"] else None: r["approx_listings"] for r in
           jobs.approx_active_listings_month(spark, sf001).collect()}
    exact = defaultdict(set)
    seen = set()
    for r in jobs.layers(spark, sf001).fct_bookings.where("booking_status = 'confirmed'").select(
        "booking_date", "listing_id"
    ).collect():
        k = _month_key(r["booking_date"])
        seen.add(k)
        if r["listing_id"] is not None:
            exact[k].add(r["listing_id"])
    assert set(got) == seen
    for k, v in got.items():
        n = len(exact[k])
        assert (v == 0) == (n == 0)
        assert abs(v - n) <= 0.05 * n


def test_approx_nightly_rate_quantiles_city(spark, sf001):
    prices = defaultdict(list)
    for r in jobs.layers(spark, sf001).dim_listings.where("price_per_night IS NOT NULL").select(
        "city", "price_per_night"
    ).collect():
        prices[r["city"]].append(r["price_per_night"])
    got = jobs.approx_nightly_rate_quantiles_city(spark, sf001).collect()
    assert {r["city"] for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r["city"]])
        n = len(values)
        assert r["n_listings"] == n
        for p, v in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            # The rank of a returned value counts its ties, so a value is
            # acceptable when any of its tied positions falls in the window.
            first = sum(1 for x in values if x < v) + 1
            assert first <= hi and rank >= lo, (r["city"], p, v, first, rank, lo, hi)


def test_frequent_listings(spark, sf001):
    from collections import Counter

    from staylake.plans.audits import frequent_listings_estimate

    bookings = jobs.layers(spark, sf001).fct_bookings
    exact = Counter(r.listing_id for r in bookings.where("listing_id IS NOT NULL").select("listing_id").collect())
    n = sum(exact.values())
    # With few counters most listings share them, and counts are really rough.
    for share, error in ((0.001, 0.0002), (0.02, 0.01)):
        got = {r.listing_id: r.approx_rows for r in frequent_listings_estimate(bookings.repartition(7), share, error).collect()}
        assert {k for k, rows in exact.items() if rows >= share * n} <= got.keys()
        assert all(exact[k] >= (share - error) * n for k in got)
        assert all(abs(rows - exact[k]) <= error * n for k, rows in got.items())
    assert frequent_listings_estimate(bookings.limit(0)).collect() == []
