"""Keep one whole record per key.

Deduplication is written as a grouped ``min`` over a struct whose leading
fields are the ordering and whose trailing fields are the record itself.
Because ``min`` is an algebraic aggregate, Spark combines it map-side before
the shuffle: a key that holds a third of all rows (or the single group of
NULL keys) reaches the reducer as one partial row per map task, never as one
giant sorted window partition.  The result is the same as
``row_number() OVER (PARTITION BY key ORDER BY ...) = 1`` with the record's
own columns as final tie-breakers, so the choice among tied records is
deterministic and never mixes values of different records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ascending_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group).

    The kept record has the smallest ``order_by`` values (ascending, NULLs
    last); remaining ties go to the record that is smallest over all other
    columns.  Output columns keep ``df``'s order.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordering: list[Column] = []
    for c in order_by:
        ordering += _ascending_nulls_last(c)
    fields = [o.alias(f"_o{i}") for i, o in enumerate(ordering)]
    fields += [F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(
        *[F.col(c) if c in keys else F.col(f"_best._p{payload.index(c)}").alias(c) for c in df.columns]
    )


def keep_latest(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per non-NULL ``key``: the record with the greatest ``order_col``.

    NULL ``order_col`` ranks below any value; ties go to the record that is
    greatest over all other columns, so the result does not depend on the
    order in which the input files were read.
    """
    payload = [c for c in df.columns if c != key]
    fields = [F.col(order_col).isNotNull().alias("_o0"), F.col(order_col).alias("_o1")]
    fields += [F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(
        *[F.col(c) if c == key else F.col(f"_best._p{payload.index(c)}").alias(c) for c in df.columns]
    )


def latest_per_group(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form groups): the row with
    the greatest ``order_col``, ties going to the greatest row.  The order
    column is dropped from the result."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c != order_col]
    fields = [F.col(order_col).alias("_o0")] + [F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(
        *[F.col(c) if c in keys else F.col(f"_best._p{payload.index(c)}").alias(c) for c in df.columns if c != order_col]
    )
