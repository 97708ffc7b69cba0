"""Daily update that writes only the months whose rows change.

``price_bars`` and ``stocks_data`` are stored as one part per month.  An update
looks at the bars from the first incoming date on.  If some differ from the
stored ones, averages are computed anew from that month on, with each symbol's
last closes before it; earlier months cannot change.  Months that end up with a
new or different row are written, and all others keep their files.

The small table ``recent_closes`` holds the last rows of each symbol before the
newest month.  While new lines touch only that month or later ones, the averages
come from it and the newest month, whatever the length of the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.operators import prices, stocks
from closingbell.operators.upserts import append_by_name
from closingbell.plans import update
from closingbell.plans.build import Inputs, TableSpec, publish
from closingbell.sources.warehouse import Warehouse

MONTHLY = ("price_bars", "stocks_data")
#: Averages that are relatively closer than this are the same.
TOLERANCE = 1e-9


def month_of(date: str = "date") -> Column:
    return F.date_format(date, "yyyy-MM")


def changed_months(new: DataFrame, old: DataFrame, keys: Sequence[str], averages: Sequence[str] = ()) -> list[str]:
    """Months in which ``new`` has a row that ``old`` lacks or holds with another value."""
    columns = [c for c in new.columns if c not in keys]
    before = old.select(*keys, F.struct(*columns).alias("_before"))
    differs = F.col("_before").isNull()
    for c in columns:
        a, b = F.col(c), F.col(f"_before.{c}")
        same = a.eqNullSafe(b)
        if c in averages:
            same = same | F.coalesce(F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        differs = differs | ~same
    rows = new.join(before, list(keys), "left").where(differs).select(month_of().alias("month")).distinct().collect()
    return sorted(row["month"] for row in rows)


def last_rows(rows: DataFrame, start: dt.date, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Each symbol's last rows before ``start``: as many as the longest average reaches back."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    earlier = rows.where(F.col("date") < F.lit(start)).select("date", "symbol", "close_price", "adjusted_pe", "mcap")
    return earlier.withColumn("_back", F.row_number().over(newest)).where(
        F.col("_back") < max(cfg.ma_windows)).drop("_back")


def recent_closes(stock_table: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The last rows of each symbol before the newest month of the stock table."""
    last = stock_table.agg(F.max("date")).first()[0]
    return last_rows(stock_table, (last or dt.date.min).replace(day=1), cfg)


def monthly_tables(tables: Mapping[str, TableSpec], cfg: MarketConfig = DEFAULT) -> dict[str, TableSpec]:
    """The tables of a build with ``recent_closes``, to be published in monthly parts."""
    return dict(tables) | {"recent_closes": lambda written: recent_closes(written["stocks_data"], cfg)}


def first_restated(stored: DataFrame, inputs: Inputs) -> dt.date | None:
    """First date of a symbol whose P/E or market cap is no longer the stored one."""
    known = stored.groupBy("symbol", "adjusted_pe", "mcap").agg(F.min("date").alias("date"))
    old = known.select("symbol", "date", F.struct("adjusted_pe", "mcap").alias("_stored"))
    now = stocks.enrich(old, inputs.pe, inputs.mcap)
    return now.where(~F.struct("adjusted_pe", "mcap").eqNullSafe(F.col("_stored"))).agg(F.min("date")).first()[0]


def changed_stocks(stored: DataFrame, bars: DataFrame, since: dt.date | None, restated: dt.date | None,
                   inputs: Inputs, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Rows of the stock table's changed months, given all current ``bars``.

    ``since`` is the first incoming date and ``restated`` the first one with another
    P/E or market cap.  ``stored`` needs the months from there on and the last rows before.
    """
    fields = [F.col(c) for c in update.STOCK_BAR_FIELDS]
    frozen = update.frozen_stocks(bars.select(*fields), stored, inputs, cfg)
    starts = [restated]
    if since is not None:
        month = since.replace(day=1)
        recent = frozen.where(F.col("date") >= F.lit(month)).select(*fields)
        months = changed_months(recent, stored.where(F.col("date") >= F.lit(month)), ["date", "symbol"])
        starts += [dt.date.fromisoformat(f"{m}-01") for m in months[:1]]
    starts = [day.replace(day=1) for day in starts if day is not None]
    if not starts:
        return stored.limit(0)
    start = F.lit(min(starts))
    rows = append_by_name(frozen.where(F.col("date") >= start), last_rows(stored, min(starts), cfg))
    # Compared first and then written: the checkpoint keeps the averages from being computed twice.
    fresh = stocks.with_stock_averages(rows, cfg).where(F.col("date") >= start).checkpoint()
    averages = [f"ma_{n}" for n in cfg.ma_windows]
    months = changed_months(fresh, stored.where(F.col("date") >= start), ["date", "symbol"], averages)
    return fresh.where(month_of().isin(months))


def apply_months(wh: Warehouse, incoming_lines: DataFrame, inputs: Inputs, cfg: MarketConfig = DEFAULT,
                 only: Sequence[str] | None = None) -> list[str]:
    """Publish the tables after applying ``incoming_lines``; returns the months of ``stocks_data`` written anew.

    The warehouse holds the tables of a full build, the two of MONTHLY in
    monthly parts.  Without a ``recent_closes`` published with them, the history is
    read instead.  ``only`` restricts the update to some tables.  The working
    folder of the session must be set, as ``session.work_dir`` does.
    """
    stored = {name: wh.read(name) for name in MONTHLY}
    parts = {name: wh.part_paths(name) for name in MONTHLY}
    newest = max(parts["stocks_data"])
    newest_month = dt.date.fromisoformat(f"{newest}-01") if newest else None
    recent = None
    if newest_month and wh.current_version("recent_closes") == wh.current_version("stocks_data"):
        recent = wh.read("recent_closes")
    history_read = False

    def with_recent(table: DataFrame) -> DataFrame:
        return append_by_name(table.where(F.col("date") >= F.lit(newest_month)), recent)

    def first_day(written: Mapping[str, DataFrame]) -> dt.date | None:
        return written["incoming_bars"].agg(F.min("date")).first()[0]

    def price_bars(written: Mapping[str, DataFrame]) -> DataFrame:
        since = first_day(written)
        if since is None:
            return stored["price_bars"].limit(0)
        old = stored["price_bars"].where(F.col("date") >= F.lit(since.replace(day=1)))
        merged = prices.newest_bars(old.unionByName(written["incoming_bars"]))
        return merged.where(month_of().isin(changed_months(merged, old, ["kind", "key", "date"])))

    def stocks_data(written: Mapping[str, DataFrame]) -> DataFrame:
        nonlocal history_read
        bars, since = prices.stock_bars_of(written["price_bars"]), first_day(written)
        if recent is not None and (since is None or since >= newest_month):
            known = with_recent(stored["stocks_data"])
            if first_restated(known, inputs) is None:
                return changed_stocks(known, bars, since, None, inputs, cfg)
        history_read = True
        known = stored["stocks_data"]
        return changed_stocks(known, bars, since, first_restated(known, inputs), inputs, cfg)

    def closes(written: Mapping[str, DataFrame]) -> DataFrame:
        table = written["stocks_data"]
        return recent_closes(table if history_read or recent is None else with_recent(table), cfg)

    tables = update.apply_days(stored, incoming_lines, inputs, cfg) | {
        "price_bars": price_bars,
        "stocks_data": stocks_data,
        "recent_closes": closes,
    }
    if only is not None:
        tables = {name: spec for name, spec in tables.items() if name in (*only, "incoming_bars", "recent_closes")}
    publish(wh, tables, month_parts=MONTHLY, reuse=parts)
    now = wh.part_paths("stocks_data")
    return sorted(month for month, path in now.items() if month and parts["stocks_data"].get(month) != path)
