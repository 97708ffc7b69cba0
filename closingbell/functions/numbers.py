"""Number parsing and rounding expressions.

Feed numbers arrive as text that may be padded, use '-' or 'NaN' for missing
values, carry thousands separators or use exponent notation.  Only a plain
signed decimal or exponent-notation number is accepted; anything else is null,
so NaN and infinities never enter the tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.functions.text import col_of

# A signed plain or exponent-notation number, optionally padded with white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_double_raw(c: Column | str) -> Column:
    """Decimal text (padding allowed) as a double, else null; may be infinite.

    One pattern test per value; the cast itself ignores the padding.
    """
    t = col_of(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def finite(c: Column | str) -> Column:
    """Null out infinities (a number too large for a double)."""
    v = col_of(c)
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def parse_double(c: Column | str) -> Column:
    """Decimal text as a finite double, else null (single-expression form)."""
    return finite(parse_double_raw(c))


def parse_long(c: Column | str) -> Column:
    """Integer text (padding allowed) as a long, else null."""
    t = col_of(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def round_half_away(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    ``sign(x) * floor(|x| * 10^p + 0.5) / 10^p`` is computed on doubles so the
    result is the same in every engine; Spark's own ``round`` goes through
    decimals and disagrees with other engines on some halves.
    """
    scale = float(10**places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))
