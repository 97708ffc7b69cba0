"""Daily update: apply newly landed price lines to the published tables.

Incoming lines may cover any number of dates, in any order, including resent
past days.  Rows are replaced per (date, symbol) and (date, index); the stock
universe stays frozen to the symbols already stored; averages, the return
matrix, its latest row and the volatility extremes are recomputed; the two
report snapshots are replaced from the newest reports.  Applying the same
lines twice gives the same tables as applying them once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.operators import indices as idx
from closingbell.operators import prices, reports, stocks
from closingbell.operators.sessions import missing_sessions
from closingbell.operators.upserts import replace_rows
from closingbell.plans.build import Inputs, TableSpec

STOCK_BAR_FIELDS = (
    "date",
    "symbol",
    "security",
    "prev_cl_pr",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "hi_52_wk",
    "lo_52_wk",
    "net_trdval",
)
INDEX_BAR_FIELDS = ("date", "security", "prev_cl_pr", "close_price", "open_price", "high_price", "low_price",
                    "hi_52_wk", "lo_52_wk")


def frozen_stocks(bars: DataFrame, stored: DataFrame, inputs: Inputs, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Bars of the symbols already stored, with the current P/E and market cap attached.

    Nothing bounds the size of a stored table, so its symbols are broadcast only
    once adaptive execution has measured them.
    """
    symbols = stored.select("symbol").distinct()
    return stocks.enrich(bars.join(symbols, "symbol", "left_semi"), inputs.pe, inputs.mcap)


def upsert_stocks(stored: DataFrame, new_bars: DataFrame, inputs: Inputs, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Replace stored stock rows by incoming bars of already-stored symbols, re-enrich, re-average."""
    merged = replace_rows(stored.select(*STOCK_BAR_FIELDS), new_bars.select(*STOCK_BAR_FIELDS), ["date", "symbol"])
    return stocks.with_stock_averages(frozen_stocks(merged, stored, inputs, cfg), cfg)


def upsert_indices(stored: DataFrame, new_bars: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Replace stored index rows per (date, index) and recompute the averages."""
    merged = replace_rows(stored.select(*INDEX_BAR_FIELDS), new_bars.select(*INDEX_BAR_FIELDS),
                          ["date", "security"])
    return idx.index_table(merged, cfg)


def upsert_index_returns(stored_wide: DataFrame, incoming_wide: DataFrame) -> DataFrame:
    """Replace each incoming date's whole matrix row (absent indices become null)."""
    return replace_rows(stored_wide, incoming_wide, ["date"])


def apply_days(
    stored: Mapping[str, DataFrame],
    incoming_lines: DataFrame,
    snapshot_inputs: Inputs,
    cfg: MarketConfig = DEFAULT,
) -> dict[str, TableSpec]:
    """New versions of the published tables after applying ``incoming_lines``.

    ``stored`` holds the current ``price_bars`` and ``stocks_data``;
    ``snapshot_inputs`` supplies the cleaned P/E, market-cap and report feeds.
    Stored bars know their delivery, so the newest one wins whatever the order in
    which deliveries are applied.  Besides the published tables the result has
    ``incoming_bars`` (the applied lines as bars) and ``missing_sessions``:
    weekdays without data between the stored table's last date and the newest
    incoming date.
    """

    def price_bars(written):
        return prices.newest_bars(stored["price_bars"].unionByName(written["incoming_bars"]))

    def stocks_data(written):
        bars = prices.stock_bars_of(written["price_bars"])
        return stocks.with_stock_averages(frozen_stocks(bars, stored["stocks_data"], snapshot_inputs, cfg), cfg)

    def indices(written):
        return idx.index_table(prices.index_bars_of(written["price_bars"]), cfg)

    def index_pct(written):
        return idx.returns_wide(idx.index_daily_returns(written["indices"]), cfg)

    def report(fn, source):
        return lambda written: fn(source, stocks.distinct_securities(written["stocks_data"]))

    def gaps(written):
        days = written["stocks_data"].select("date").union(written["indices"].select("date")).distinct()
        incoming_days = written["incoming_bars"].select("date")
        all_days = days.union(incoming_days).distinct()
        start = stored["stocks_data"].agg(F.max("date")).first()[0]
        end = incoming_days.agg(F.max("date")).first()[0]
        if start is None or end is None or end <= start:
            return all_days.limit(0)
        return missing_sessions(all_days, F.lit(start), F.lit(end))

    # The incoming lines are parsed once into bars, written first.
    return {
        "incoming_bars": prices.delivered_bars(prices.parse_lines(incoming_lines), cfg),
        "price_bars": price_bars,
        "stocks_data": stocks_data,
        "indices": indices,
        "index_pct": index_pct,
        "index_latest": lambda written: idx.latest_labels(written["index_pct"], cfg),
        "volatility": lambda written: idx.volatility_extremes(written["indices"].select(*INDEX_BAR_FIELDS), cfg),
        "gainers_losers": report(reports.gainers_losers, snapshot_inputs.movers),
        "new_highs": report(reports.new_highs, snapshot_inputs.breakouts),
        "missing_sessions": gaps,
    }
