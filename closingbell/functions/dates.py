"""Trade dates taken from report file names.

The exchange's files carry their session date only in the name:
``PdDDMMYY.csv`` / ``pdDDMMYYYY.csv`` for prices, ``GLDDMMYY.csv`` for movers,
``HLDDMMYY.csv`` for 52-week breakouts, ``MCAPDDMMYYYY.csv`` for market caps and
``PE_DDMMYY.csv`` for P/E ratios.  Two-digit years are 20YY.  Impossible dates
(31 February) give null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.functions.text import col_of

PRICE_FILE = r"(?i)^pd([0-9]{6}|[0-9]{8})\.csv$"


def _ddmmyy_digits_to_date(digits: Column) -> Column:
    """'DDMMYY' (year 20YY) or 'DDMMYYYY' digits to a date; other lengths null."""
    n = F.length(digits)
    full = (
        F.when(n == 6, F.concat(F.substring(digits, 1, 4), F.lit("20"), F.substring(digits, 5, 2)))
        .when(n == 8, digits)
    )
    return F.try_to_date(full, "ddMMyyyy")


def _digits_after(name: Column | str, pattern: str) -> Column:
    d = F.regexp_extract(col_of(name), pattern, 1)
    return F.when(d != "", d)


def price_file_digits(name: Column | str) -> Column:
    return _digits_after(name, PRICE_FILE)


def price_file_date(name: Column | str) -> Column:
    """Session date of a price file name, for both year forms."""
    return _ddmmyy_digits_to_date(price_file_digits(name))


def price_file_year_digits(name: Column | str) -> Column:
    """2 or 4 for a matched price file name, else null."""
    n = F.length(price_file_digits(name))
    return F.when(n == 6, F.lit(2)).when(n == 8, F.lit(4)).cast("int")


def movers_file_date(name: Column | str) -> Column:
    """Report date of a gainers/losers file: DDMMYY after 'GL', any case."""
    return _ddmmyy_digits_to_date(_digits_after(name, r"(?i)^gl([0-9]{6})(?![0-9])"))


def breakout_file_date(name: Column | str) -> Column:
    """Report date of a 52-week high/low file: DDMMYY after 'HL', any case."""
    return _ddmmyy_digits_to_date(_digits_after(name, r"(?i)^hl([0-9]{6})(?![0-9])"))


def mcap_file_date(name: Column | str) -> Column:
    """Snapshot date of a market-cap file: DDMMYYYY after 'MCAP', any case."""
    return _ddmmyy_digits_to_date(_digits_after(name, r"(?i)^mcap([0-9]{8})(?![0-9])"))


def pe_file_date(name: Column | str) -> Column:
    """Snapshot date of a P/E file: DDMMYY or DDMMYYYY after 'PE_'."""
    return _ddmmyy_digits_to_date(_digits_after(name, r"(?i)^pe_([0-9]{8}|[0-9]{6})(?![0-9])"))


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(col_of(d)).between(2, 6)
