"""Deduplication, joins and key checks."""

import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylake.operators.dedup import keep_first, keep_latest
from staylake.operators.joins import denormalize, missing_parent
from staylake.operators.quality import key_failures, relationship_failures, repeated_values

ROW = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None]))


def brute_keep_first(rows):
    best = {}
    for r in rows:
        k = r[0]
        rank = (r[1] is None, r[1] if r[1] is not None else 0, r[2] is not None, r[2] or "")
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, max_size=30))
def test_keep_first_matches_brute_force_and_ignores_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, p string")
    expected = brute_keep_first(rows)
    got = sorted((tuple(r) for r in keep_first(df, ["k"], ["o"]).collect()), key=repr)
    assert got == expected
    shuffled = list(rows)
    random.Random(7).shuffle(shuffled)
    again = keep_first(spark.createDataFrame(shuffled, "k int, o int, p string").repartition(3), ["k"], ["o"])
    assert sorted((tuple(r) for r in again.collect()), key=repr) == expected
    twice = keep_first(keep_first(df, ["k"], ["o"]), ["k"], ["o"])
    assert sorted((tuple(r) for r in twice.collect()), key=repr) == expected


def test_keep_latest_prefers_newest_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [("x", 1, "old"), ("x", 2, "new"), ("x", None, "undated"), ("y", None, "only"), (None, 5, "nokey")],
        "k string, t int, v string",
    )
    assert sorted(tuple(r) for r in keep_latest(df, "k", "t").collect()) == [("x", 2, "new"), ("y", None, "only")]


def test_denormalize_takes_parent_key(spark):
    child = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id int, pid int")
    parent = spark.createDataFrame([(10, "p")], "pid int, name string")
    got = sorted(tuple(r) for r in denormalize(child, parent, "pid", ["name"]).collect())
    assert got == [(1, 10, "p"), (2, None, None), (3, None, None)]


def test_key_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert tuple(key_failures(df, "k").first()) == (1, 2)
    assert [tuple(r) for r in repeated_values(df, "k").collect()] == [("a", 2)]
    parent = spark.createDataFrame([("a",)], "k string")
    assert relationship_failures(df, "k", parent, "k").first()[0] == 1
    assert sorted(r[0] for r in missing_parent(df, "k", parent).collect()) == ["b"]


def test_hot_keys_are_split_at_run_time(spark, sf001):
    from staylake import jobs
    from staylake.operators.joins import lookup

    # Thresholds for tiny tables, where nothing is broadcast.
    tiny = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in tiny}
    try:
        for k, v in tiny.items():
            spark.conf.set(k, v)
        m = jobs.layers(spark, sf001)
        joined = lookup(m.fct_bookings.repartition(8), m.dim_listings, "listing_id", ["room_type"])
        split = joined.groupBy("room_type").agg(F.countDistinct("booking_id"))
        got = {tuple(r) for r in split.collect()}
        assert "skew=true" in split._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    types = {r.listing_id: r.room_type for r in m.dim_listings.collect() if r.listing_id is not None}
    ids = defaultdict(set)
    for r in m.fct_bookings.where("booking_id IS NOT NULL").select("listing_id", "booking_id").collect():
        ids[types.get(r.listing_id)].add(r.booking_id)
    assert got == {(room_type, len(booked)) for room_type, booked in ids.items()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 3)), max_size=40))
def test_lookup_and_missing_parent_match_brute_force(spark, facts):
    from staylake.operators.joins import lookup

    dim_rows = [(k, f"attr{k}") for k in range(0, 3)]  # keys 3 and 4 are orphans
    fact = spark.createDataFrame(facts, "k int, v int")
    dim = spark.createDataFrame(dim_rows, "k int, a string")
    expected = sorted(((k, v, dict(dim_rows).get(k)) for k, v in facts), key=repr)
    assert sorted((tuple(r) for r in lookup(fact, dim, "k", ["a"]).collect()), key=repr) == expected
    orphans = sorted(f for f in facts if f[0] in (3, 4))
    assert sorted(tuple(r) for r in missing_parent(fact, "k", dim).collect()) == orphans
