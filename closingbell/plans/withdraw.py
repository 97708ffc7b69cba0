"""Taking faulty price files back out of the published tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.operators.prices import delivered_bars, file_dates, parse_lines

KEYS = ("date", "symbol")


def landing_day(landed_at: str = "landed_at") -> Column:
    """UTC day of a point in time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / 86_400).cast("int"))


def last_resent_day(day_prices: DataFrame) -> dt.date | None:
    """The newest day on which a file landed whose session another file name also covers; None without one."""
    files = day_prices.select("file_name", landing_day().alias("day")).distinct()
    dated = files.join(F.broadcast(file_dates(day_prices)), "file_name").filter(F.col("session_date").isNotNull())
    sessions = dated.groupBy("session_date").agg(F.count_distinct("file_name").alias("names"), F.max("day").alias("day"))
    return sessions.filter("names > 1").agg(F.max("day")).first()[0]


def bars_without(stored: DataFrame, withdrawn: DataFrame, rest: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The stored bars as they would be without the ``withdrawn`` price lines, given all other lines.

    Only sessions that a withdrawn file covers are resolved again, from the other
    files of these sessions; the bars of all other sessions stay.
    """
    sessions = file_dates(withdrawn).select("session_date").distinct()
    names = file_dates(rest).join(F.broadcast(sessions), "session_date", "left_semi").select("file_name")
    again = delivered_bars(parse_lines(rest.join(F.broadcast(names), "file_name", "left_semi")), cfg)
    kept = stored.join(F.broadcast(sessions), F.col("date") == F.col("session_date"), "left_anti")
    return kept.unionByName(again)


def with_changes(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows with ``changed``: whether the stored row of the same date and symbol is missing or differs.

    Moving averages differ from a relative distance of 1e-9 on.
    """
    def same(name: str) -> Column:
        new, old = F.col(f"n.{name}"), F.col(f"o.{name}")
        if not name.startswith("ma_"):
            return new.eqNullSafe(old)
        near = F.abs(new - old) <= 1e-9 * F.greatest(F.abs(new), F.abs(old))
        return F.coalesce(near, new.isNull() & old.isNull())

    equal = F.col("o.symbol").isNotNull()
    for name in rows.columns:
        if name not in KEYS:
            equal = equal & same(name)
    matched = (F.col("n.date") == F.col("o.date")) & (F.col("n.symbol") == F.col("o.symbol"))
    return rows.alias("n").join(stored.alias("o"), matched, "left").select("n.*", (~equal).alias("changed"))
