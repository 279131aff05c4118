"""A compact overview of a set of ids, to keep most rows out of a join.

A join on ids shuffles every row with its text, though often few rows have a
partner.  Each id marks one place of a fixed number, and rows whose place is not
marked cannot have a partner.  The marks are at most 2²⁰ numbers of 64 bits, so
every task can hold them, however many ids there are; with very many ids they
only let more rows through to the join that settles the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 26


def _place(key: str) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    return F.floor(place / 64).cast("int"), (place % 64).cast("int")


def may_be_among(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``_maybe``: false only where ``key`` (a long) is surely not
    in the one column of ``ids``.  Rows with a null ``key`` get false."""
    number, bit = _place(ids.columns[0])
    marks = ids.select(number.alias("_number"), bit.alias("_bit")).groupBy("_number").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    number, bit = _place(key)
    placed = rows.withColumns({"_number": number, "_bit": bit}).join(F.broadcast(marks), "_number", "left")
    maybe = F.col(key).isNotNull() & F.coalesce(F.expr("(shiftright(_marks, _bit) & 1L) = 1"), F.lit(False))
    return placed.withColumn("_maybe", maybe).drop("_number", "_bit", "_marks")
