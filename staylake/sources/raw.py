"""The three landing tables of the marketplace and their declared types.

Landing tables hold the records exactly as they arrived: every column may be
NULL, keys and whole rows may repeat, and text is untouched.  ``source_file``
names the CSV file a row came from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# Declared landing types per dataset, in header order.  ``booking_id`` and
# ``is_superhost`` stay text: booking ids mix digits and codes, and flags are
# standardised in silver from the text as typed.
LANDING_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "hosts": [
        ("host_id", "bigint"),
        ("host_name", "string"),
        ("host_since", "date"),
        ("is_superhost", "string"),
        ("response_rate", "bigint"),
        ("created_at", "timestamp"),
    ],
    "listings": [
        ("listing_id", "bigint"),
        ("host_id", "bigint"),
        ("property_type", "string"),
        ("room_type", "string"),
        ("city", "string"),
        ("country", "string"),
        ("accommodates", "bigint"),
        ("bedrooms", "bigint"),
        ("bathrooms", "decimal(38,9)"),
        ("price_per_night", "decimal(38,9)"),
        ("created_at", "timestamp"),
    ],
    "bookings": [
        ("booking_id", "string"),
        ("listing_id", "bigint"),
        ("booking_date", "date"),
        ("nights_booked", "bigint"),
        ("booking_amount", "decimal(38,9)"),
        ("cleaning_fee", "decimal(38,9)"),
        ("service_fee", "decimal(38,9)"),
        ("booking_status", "string"),
        ("created_at", "timestamp"),
    ],
}

# Key column of each dataset.
DATASET_KEYS = {"hosts": "host_id", "listings": "listing_id", "bookings": "booking_id"}

# Dataset name -> landing table name as delivered in a folder of Parquet tables.
RAW_TABLE_NAMES = {"hosts": "raw_hosts", "listings": "raw_listings", "bookings": "raw_bookings"}


def landing_schema(dataset: str, with_source_file: bool = True) -> StructType:
    fields = [StructField(name, _parse_type(t), True) for name, t in LANDING_COLUMNS[dataset]]
    if with_source_file:
        fields.append(StructField("source_file", _parse_type("string"), True))
    return StructType(fields)


def _parse_type(t: str):
    return StructType.fromDDL(f"x {t}").fields[0].dataType


@dataclass(frozen=True)
class RawTables:
    hosts: DataFrame
    listings: DataFrame
    bookings: DataFrame


def read_raw_table(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """One landing table stored as ``<root>/raw_<dataset>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{RAW_TABLE_NAMES[dataset]}.parquet")


def read_raw(spark: SparkSession, root: str) -> RawTables:
    """The three landing tables under ``root``; reads are lazy and pruned."""
    return RawTables(
        hosts=read_raw_table(spark, root, "hosts"),
        listings=read_raw_table(spark, root, "listings"),
        bookings=read_raw_table(spark, root, "bookings"),
    )
