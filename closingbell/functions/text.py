"""String cleaning expressions for keys and names in the raw feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of keys: space, tab, newline, carriage
# return, form feed and vertical tab (``trim`` alone only removes spaces).
WHITE_SPACE = " \t\n\r\f\u000b"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def clean_key(c: Column | str) -> Column:
    """Strip white space; empty text becomes null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_padded(c: Column | str) -> Column:
    """True when the text has leading or trailing white space."""
    return F.coalesce(col_of(c).rlike(r"^\s|\s$"), F.lit(False))
