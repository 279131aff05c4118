"""Readers get a new gold layer only if its keys are sound."""

import tempfile

from golden import golden_raw
from pyspark.sql import functions as F

from staylake.plans.layers import Layers
from staylake.plans.publish import GOLD, publish_gold, published_tables
from staylake.sources.raw import RawTables
from staylake.sources.tables import Warehouse


def test_only_sound_builds_are_published(spark):
    raw = golden_raw(spark)
    listed = raw.listings.where("listing_id IS NOT NULL")
    sound = raw.bookings.where("booking_id IS NOT NULL AND booking_date IS NOT NULL").dropDuplicates(["booking_id"])
    sound = sound.join(listed.select("listing_id").distinct(), "listing_id", "left_semi")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="staylake-publish-"), "publish_")

    # Nothing to read before the first sound build.
    twice = RawTables(raw.hosts, listed, sound.unionByName(sound))
    rows = publish_gold(warehouse, Layers(twice)).collect()
    assert [(r.published, r.published_rows) for r in rows] == [(False, 0)] * 4
    assert published_tables(warehouse) == {}

    rows = publish_gold(warehouse, Layers(RawTables(raw.hosts, listed, sound))).collect()
    assert all(r.published and r.failures == 0 and r.built_rows == r.published_rows for r in rows)
    kept = {name: table.collect() for name, table in published_tables(warehouse).items()}
    assert list(kept) == list(GOLD) and len(kept["fct_bookings"]) == sound.count() > 0

    # One booking without an id: no table changes, not even those without fault.
    broken = sound.unionByName(sound.limit(1).withColumn("booking_id", F.lit(None).cast("string")))
    rows = {r.table_name: r for r in publish_gold(warehouse, Layers(RawTables(raw.hosts.limit(0), listed, broken))).collect()}
    assert rows["fct_bookings"].failures == 1 and not any(r.published for r in rows.values())
    assert rows["dim_hosts"].built_rows == 0 and rows["dim_hosts"].published_rows == len(kept["dim_hosts"])
    assert {name: table.collect() for name, table in published_tables(warehouse).items()} == kept
