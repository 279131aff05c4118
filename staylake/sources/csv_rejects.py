"""Landing of CSV files that hold broken records.

A record is broken if it has another number of fields than its file's header,
or a value that cannot take its column's declared type.  Such records do not
fail the load: they are stored beside the landing table with their file, their
text and the reason, together with the values that could still be read.  All
other records land as :func:`staylake.sources.csv_landing.ingest` lands them.
Blank lines are no records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.sources.csv_landing import CSV_OPTIONS, _schema, header_groups, landing_types, relative_path
from staylake.sources.tables import Warehouse

# Text of a broken record; NULL for a good one.
RECORD = "_record"
KEEP_BROKEN = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD}


def _has_fields(record: Column, number: int) -> Column:
    """Whether a record has this number of fields.  Read as text, no value can
    be broken, so only their number is left to fail."""
    layout = ", ".join([*(f"f{i} string" for i in range(number)), f"{RECORD} string"])
    return F.from_csv(record, layout, KEEP_BROKEN)[RECORD].isNull()


def scan_records(spark: SparkSession, root: str, dataset: str, multi_line: bool = True) -> DataFrame:
    """Every record of the ``<dataset>.csv`` files under ``root``: its columns,
    ``source_file``, and for broken ones ``_record`` and ``_reason``
    (``fields`` or ``value``).

    Spark only tests the values of columns that a query uses.  Take all of them
    wherever ``_record`` is used.  ``multi_line`` allows line breaks in quoted
    fields; files without any can be split if it is off."""
    types = landing_types(dataset)
    parts = []
    for columns, paths in header_groups(spark, root, f"{dataset}.csv"):
        schema = _schema([*columns, RECORD], types)
        rows = spark.read.schema(schema).options(**KEEP_BROKEN).option("multiLine", str(multi_line).lower()).csv(paths)
        reason = F.when(~_has_fields(F.col(RECORD), len(columns)), "fields").otherwise("value")
        parts.append(
            rows.withColumn("source_file", relative_path(spark, root)).withColumn("_reason", F.when(F.col(RECORD).isNotNull(), reason))
        )
    if not parts:
        return spark.createDataFrame([], _schema([*types, "source_file", RECORD, "_reason"], types))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def ingest_with_rejects(
    warehouse: Warehouse,
    root: str,
    datasets: Sequence[str] = ("hosts", "listings", "bookings"),
    layer: str = "landing",
    multi_line: bool = True,
) -> DataFrame:
    """Append the good records of every ``<dataset>.csv`` under ``root`` to
    ``layer.<dataset>`` and the broken ones to ``layer.<dataset>_rejected``.
    ``layer.<dataset>_scanned`` holds all records of the last load.

    Returns all stored rejects, those of earlier loads included: ``table_name``,
    ``source_file``, ``record`` (as in the file, without its line end) and
    ``reason``."""
    rejected = []
    for dataset in datasets:
        # Testing values takes longest, so it is done once for both tables.
        rows = warehouse.replace(scan_records(warehouse.spark, root, dataset, multi_line), layer, f"{dataset}_scanned")
        warehouse.append(rows.where(F.col(RECORD).isNull()).drop(RECORD, "_reason"), layer, dataset)
        broken = warehouse.append(rows.where(F.col(RECORD).isNotNull()), layer, f"{dataset}_rejected")
        rejected.append(
            broken.select(F.lit(dataset).alias("table_name"), "source_file", F.col(RECORD).alias("record"), F.col("_reason").alias("reason"))
        )
    return reduce(DataFrame.unionByName, rejected)
