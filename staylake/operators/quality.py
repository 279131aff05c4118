"""Key checks: uniqueness, completeness and relationships.

Each check has two forms: the violating rows (for investigation) and a
failure count (for the report).  Counts are computed from per-key
aggregates, so a key that repeats a billion times costs one partial row per
task, and the relationship check joins distinct child keys (with their row
counts) to distinct parent keys instead of joining every child row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """One row per non-NULL value found on more than one row, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def key_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: ``unique`` (distinct non-NULL values on more than one row)
    and ``not_null`` (rows with NULL) failures of ``column``, from a single
    aggregation by value."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.count(F.when(F.col(column).isNotNull() & (F.col("_n") > 1), F.lit(1))).alias("unique"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("not_null"),
    )


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: ``relationships``, the number of child rows whose non-NULL
    ``column`` equals no ``field`` of ``parent``."""
    per_key = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = per_key.join(parents, on=column, how="left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("relationships"))
