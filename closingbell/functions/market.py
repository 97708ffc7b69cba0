"""Scalar market measures as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.functions.numbers import round_half_away, safe_ratio
from closingbell.functions.text import col_of


def pct_change(close: Column | str = "close_price", prev: Column | str = "prev_cl_pr") -> Column:
    """(close - prev) / prev as a fraction, from the feed's own previous close."""
    c, p = col_of(close), col_of(prev)
    return safe_ratio(c - p, p)


def point_change(close: Column | str = "close_price", prev: Column | str = "prev_cl_pr") -> Column:
    return (col_of(close) - col_of(prev)).cast("double")


def range_ratio(
    high: Column | str = "high_price", low: Column | str = "low_price", close: Column | str = "close_price"
) -> Column:
    """Daily range relative to the close: (high - low) / close."""
    return safe_ratio(col_of(high) - col_of(low), col_of(close))


def change_label(x: Column | str) -> Column:
    """Signed percentage label with an arrow: '+1.5 % ▲' or '-2.35 % ▼'.

    The percentage is rounded to two places, halves away from zero, written
    with at least one decimal digit and no trailing zeros; a value that rounds
    to zero is written '0.0' (never '-0.0').  Zero and losses get the down arrow.
    """
    v = col_of(x)
    r = round_half_away(v * F.lit(100.0), 2)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    # Two-decimal text, then drop one trailing zero ("1.50" -> "1.5", "0.00" -> "0.0").
    fixed = F.format_string("%.2f", r)
    text = F.regexp_replace(fixed, r"(\.[0-9])0$", "$1")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v > 0, F.concat(F.lit("+"), text, F.lit(" % ▲")))
        .otherwise(F.concat(text, F.lit(" % ▼")))
    )
