"""Column expressions shared by the silver, gold and report jobs.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation and
behave the same on a laptop and on a cluster.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored superhost texts that the silver layer reads as true.  Anything else,
# including 'TRUE', ' t', 'yes' and NULL, is false.
TRUTHY_FLAG_TEXTS = ("true", "t", "1")

# Booking statuses, matched as exact text ('Confirmed' and 'confirmed ' are
# different values and match neither).
CONFIRMED = "confirmed"
CANCELLED = "cancelled"

MONEY = "decimal(10,2)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Round to cents, halves away from zero, as ``decimal(10,2)``.

    ``round`` on a decimal rounds half up (away from zero); the cast then
    fails the job under ANSI mode when the value needs more than eight
    integer digits.
    """
    return F.round(col_of(c).cast("decimal(38,9)"), 2).cast(MONEY)


def round_to_int(c: Column | str) -> Column:
    """Round a decimal to a whole number, halves away from zero (2.5 -> 3)."""
    return F.round(col_of(c).cast("decimal(38,9)"), 0).cast("int")


def percent_to_fraction(c: Column | str) -> Column:
    """95 -> 0.95 as double.  Rates of 1000 or more do not fit decimal(5,2)
    and fail the job under ANSI mode."""
    return col_of(c).cast("decimal(5,2)").cast("double") / F.lit(100.0)


def standardize_flag(c: Column | str, truthy: Iterable[str] = TRUTHY_FLAG_TEXTS) -> Column:
    """True exactly when the stored text is one of ``truthy``; NULL is false."""
    return F.coalesce(col_of(c).cast("string").isin(*truthy), F.lit(False))


def gross_revenue(amount: Column | str, cleaning: Column | str, service: Column | str) -> Column:
    """Amount + cleaning fee + service fee; NULL when any part is NULL."""
    return (col_of(amount) + col_of(cleaning) + col_of(service)).cast("decimal(12,2)")


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den in double, NULL on a NULL or zero denominator."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """part / whole x 100 in double, NULL when either is NULL or whole is 0."""
    return safe_divide(part, whole) * F.lit(100.0)


def month_bucket(c: Column | str) -> Column:
    """First instant of the date's month as ``timestamp_ntz`` (time-zone free)."""
    return F.trunc(col_of(c).cast("date"), "month").cast("timestamp_ntz")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First instant of an instant's UTC calendar month as ``timestamp_ntz``."""
    return month_bucket(utc_date(ts))


def month_key_text(month: Column | str) -> Column:
    """Text form of a month bucket, ``YYYY-MM-01 00:00:00``."""
    return F.concat(col_of(month).cast("date").cast("string"), F.lit(" 00:00:00"))


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``_``; NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(col_of(p).cast("string"))
    return F.md5(F.concat(*pieces))


def month_index(month: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1): consecutive calendar
    months differ by exactly 1, so range frames can count calendar months."""
    m = col_of(month)
    return F.year(m) * F.lit(12) + F.month(m) - F.lit(1)


def add_months_ntz(month: Column | str, n: int) -> Column:
    """Shift a ``timestamp_ntz`` month bucket by ``n`` calendar months."""
    return F.add_months(col_of(month).cast("date"), n).cast("timestamp_ntz")


def is_status(c: Column | str, status: str) -> Column:
    """Exact, case-sensitive status match; NULL status never matches."""
    return F.coalesce(col_of(c) == F.lit(status), F.lit(False))
