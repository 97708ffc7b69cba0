"""Trading sessions: which days have data, the latest one, and the gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import is_weekday


def sessions(parsed: DataFrame) -> DataFrame:
    """Distinct non-null session dates of the price lines."""
    return parsed.select(F.col("session_date").alias("date")).filter(F.col("date").isNotNull()).distinct()


def latest_session(session_days: DataFrame, as_of: Column | None = None, lookback_days: int = 10) -> DataFrame:
    """Newest weekday session within ``lookback_days`` calendar days up to ``as_of``.

    One row always; ``session_date`` is null when no session qualifies.
    ``as_of`` defaults to the latest session date.
    """
    if as_of is None:
        anchor = session_days.agg(F.max("date").alias("as_of"))
    else:
        anchor = session_days.sparkSession.range(1).select(as_of.cast("date").alias("as_of"))
    in_reach = (F.col("date") <= F.col("as_of")) & (F.col("date") >= F.date_sub(F.col("as_of"), lookback_days - 1))
    candidates = anchor.join(session_days.filter(is_weekday("date")), in_reach, "left")
    return candidates.groupBy("as_of").agg(F.max("date").alias("session_date"))


def missing_sessions(session_days: DataFrame, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Weekdays in [start, end] with no price data (defaults: first and last session)."""
    bounds = session_days.agg(F.min("date").alias("_start"), F.max("date").alias("_end"))
    if start is not None:
        bounds = bounds.withColumn("_start", start.cast("date"))
    if end is not None:
        bounds = bounds.withColumn("_end", end.cast("date"))
    days = bounds.filter(F.col("_start") <= F.col("_end")).select(
        F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.filter(is_weekday("date")).join(session_days, "date", "left_anti")


def session_index(session_days: DataFrame) -> DataFrame:
    """Sessions numbered 1.. in date order.

    The session calendar has one row per trading day of the span, so the
    numbering window sees only that small, calendar-bounded set.
    """
    return session_days.select("date", F.row_number().over(Window.orderBy("date")).alias("_session_no"))


def symbol_session_gaps(bars: DataFrame, session_days: DataFrame) -> DataFrame:
    """Sessions without a bar inside each symbol's first-to-last trading life."""
    life = bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("bars")
    )
    idx = F.broadcast(session_index(session_days))
    first = idx.select(F.col("date").alias("first_date"), F.col("_session_no").alias("_first_no"))
    last = idx.select(F.col("date").alias("last_date"), F.col("_session_no").alias("_last_no"))
    out = life.join(first, "first_date", "left").join(last, "last_date", "left")
    n = (F.col("_last_no") - F.col("_first_no") + 1).cast("bigint")
    return out.select("symbol", "first_date", "last_date", n.alias("sessions"), "bars", (n - F.col("bars")).alias("missing"))
