"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from tickerlake.functions.columns import (
    calendar_part,
    growth,
    growth_to_percent,
    iso_date,
    nan_to_null,
    parse_day_first_date,
    price_ratio,
    with_suffix,
)

__all__ = [
    "calendar_part",
    "growth",
    "growth_to_percent",
    "iso_date",
    "nan_to_null",
    "parse_day_first_date",
    "price_ratio",
    "with_suffix",
]
