"""Column functions: casts, rounding, flags, revenue, months and keys."""

from staylake.functions.columns import (
    CANCELLED,
    CONFIRMED,
    MONEY,
    TRUTHY_FLAG_TEXTS,
    add_months_ntz,
    gross_revenue,
    is_status,
    month_bucket,
    month_index,
    month_key_text,
    percent_of,
    percent_to_fraction,
    round_to_int,
    safe_divide,
    standardize_flag,
    surrogate_key,
    to_money,
    utc_date,
    utc_month,
)
from staylake.functions.text import normal_form

__all__ = [
    "CANCELLED",
    "CONFIRMED",
    "MONEY",
    "TRUTHY_FLAG_TEXTS",
    "add_months_ntz",
    "gross_revenue",
    "is_status",
    "month_bucket",
    "month_index",
    "month_key_text",
    "normal_form",
    "percent_of",
    "percent_to_fraction",
    "round_to_int",
    "safe_divide",
    "standardize_flag",
    "surrogate_key",
    "to_money",
    "utc_date",
    "utc_month",
]
