"""Scalar and window column expressions.

They spell out the numeric rules of the returns table explicitly, so results do
not depend on whether the session runs in ANSI mode:

- a missing price is SQL NULL; NaN read from the source is turned into NULL;
- ``x / 0`` is +/-Infinity and ``0 / 0`` is missing, as in floating-point math;
- compounding skips missing variations but shows NULL on the row that has none.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

POSITIVE_INFINITY = float("inf")
NEGATIVE_INFINITY = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_day_first_date(c: Column | str, label: str = "date") -> Column:
    """Parse day-first ``d/M/yyyy`` text (leading zeros optional) into a date.

    Text that is not a real calendar date stops the job with an error naming
    the value, whatever the session's ANSI setting. NULL stays NULL.
    """
    c = _col(c)
    parsed = F.try_to_date(c, "d/M/yyyy")
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not a calendar {label} (d/M/yyyy): "), c)),
    ).otherwise(parsed)


def with_suffix(c: Column | str, suffix: str) -> Column:
    """Append the market suffix unconditionally (``ABCD3`` -> ``ABCD3.SA``)."""
    return F.concat(_col(c), F.lit(suffix))


def iso_date(c: Column | str) -> Column:
    """Date as zero-padded ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def calendar_part(part: str, c: Column | str) -> Column:
    """Year, month or day of month of a date, as a 64-bit integer."""
    fn = {"year": F.year, "month": F.month, "day": F.dayofmonth}[part]
    return fn(_col(c)).cast("bigint")


def price_ratio(close: Column | str, prev_close: Column | str) -> Column:
    """``close / prev_close`` with floating-point semantics.

    NULL if either side is NULL or both are 0; +/-Infinity when only
    ``prev_close`` is 0.
    """
    close, prev_close = _col(close), _col(prev_close)
    return (
        F.when(close.isNull() | prev_close.isNull(), F.lit(None).cast("double"))
        .when(
            prev_close == 0,
            F.when(close > 0, F.lit(POSITIVE_INFINITY)).when(close < 0, F.lit(NEGATIVE_INFINITY)),
        )
        .otherwise(close / prev_close)
    )


def growth(variation: Column | str, frame: WindowSpec) -> Column:
    """Running product of ``1 + variation`` over the non-null variations of ``frame``.

    ``F.product`` multiplies in frame order and handles zero and negative
    factors, which ``exp(sum(log(x)))`` would not.
    """
    return F.product(_col(variation) + F.lit(1.0)).over(frame)


def growth_to_percent(variation: Column | str, growth_value: Column | str) -> Column:
    """Compounded return in percent from a running growth factor.

    ``(growth - 1) * 100``; NULL on rows whose own variation is NULL and where
    the growth is NaN (0 times Infinity).
    """
    v, g = _col(variation), _col(growth_value)
    return F.when(v.isNotNull() & ~F.isnan(g), (g - F.lit(1.0)) * F.lit(100.0))
