"""Joins of facts to dimensions.

Dimensions are never broadcast by hint: they grow with the data (listings and
hosts scale with the marketplace), so Spark broadcasts one only if its size is
known to be small.  Callers aggregate facts to the join key first wherever the
measures allow, so a hot key reaches the join as one row.

Where fact rows must meet the dimension one by one, adaptive execution splits the
partition of a hot key, for which both sides must be shuffled for the join.  A
dimension built by deduplication is already partitioned by its key and would not
be.  So the joins here also compare a hash of the key: a partitioning by the key
alone does not serve such a join, and Spark shuffles both sides whatever their
origin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key`` in a way that lets Spark split hot keys."""
    digest = F.hash(key)
    return left.withColumn("_digest", digest).join(right.withColumn("_digest", digest), on=[key, "_digest"], how=how).drop("_digest")


def lookup(fact: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Left join: every ``fact`` row keeps its place and gains ``attrs`` of
    the ``dim`` row with an equal ``key``; rows without a match (and NULL
    keys, which never match) get NULL attributes.  ``dim`` must hold at most
    one row per non-NULL key."""
    return _join(fact, dim.select(key, *attrs), key, "left")


def denormalize(child: DataFrame, parent: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Left join that takes ``key`` itself from the parent side, so a child
    whose parent is missing loses its key together with the attributes."""
    p = parent.select(key, F.col(key).alias("_parent_key"), *attrs)
    joined = lookup(child, p, key, ["_parent_key", *attrs])
    cols = [c for c in child.columns if c != key]
    return joined.select(*cols, F.col("_parent_key").alias(key), *attrs)


def missing_parent(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` equals no key of ``parent``."""
    keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return _join(child.where(F.col(key).isNotNull()), keys, key, "left_anti").select(*child.columns)
