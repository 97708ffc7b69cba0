"""Full build: raw feeds to the seven published tables.

The build is one lazy plan per table.  Tables are written in dependency
order and later tables read earlier ones back from storage (for example the
report filters read the written stock table), which cuts lineage and means
no cached state is lost with an executor.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.operators import indices as idx
from closingbell.operators import prices, reports, snapshots, stocks
from closingbell.operators.quality import row_counts
from closingbell.operators.universe import top_by_mcap
from closingbell.sources.warehouse import Warehouse

PUBLISHED_TABLES = (
    "stocks_data",
    "indices",
    "index_pct",
    "index_latest",
    "volatility",
    "gainers_losers",
    "new_highs",
)

TableSpec = DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]


def export_orders() -> dict[str, list[Column]]:
    """Row order of each table in CSV exports."""
    return {
        "stocks_data": [F.col("mcap").desc_nulls_last(), F.col("symbol"), F.col("date")],
        "indices": [F.col("security"), F.col("date")],
        "index_pct": [F.col("date")],
        "index_latest": [F.col("date")],
        "gainers_losers": [F.col("report_date"), F.col("gain_loss"), F.col("security")],
        "new_highs": [F.col("report_date"), F.col("new_status"), F.col("security")],
    }


@dataclass
class Inputs:
    """Cleaned inputs of a build, each a lazy DataFrame."""

    parsed: DataFrame
    bars: DataFrame
    stock_bars: DataFrame
    index_bars: DataFrame
    mcap: DataFrame
    pe: DataFrame
    movers: DataFrame
    breakouts: DataFrame

    @classmethod
    def from_raw(
        cls,
        day_prices: DataFrame,
        mcap_report: DataFrame,
        pe_report: DataFrame,
        movers_report: DataFrame,
        breakout_report: DataFrame,
        cfg: MarketConfig = DEFAULT,
    ) -> Inputs:
        parsed = prices.parse_lines(day_prices)
        bars = prices.delivered_bars(parsed, cfg)
        return cls(
            parsed=parsed,
            bars=bars,
            stock_bars=prices.stock_bars_of(bars),
            index_bars=prices.index_bars_of(bars),
            mcap=snapshots.mcap_lookup(snapshots.mcap_snapshots(mcap_report), cfg),
            pe=snapshots.pe_lookup(snapshots.pe_snapshots(pe_report)),
            movers=snapshots.movers_reports(movers_report),
            breakouts=snapshots.breakout_reports(breakout_report),
        )

    @classmethod
    def from_feeds(cls, feeds, cfg: MarketConfig = DEFAULT, day_prices: DataFrame | None = None) -> Inputs:
        return cls.from_raw(
            feeds.day_prices if day_prices is None else day_prices,
            feeds.mcap_report,
            feeds.pe_report,
            feeds.movers_report,
            feeds.breakout_report,
            cfg,
        )


def universe(inputs: Inputs, cfg: MarketConfig = DEFAULT) -> DataFrame:
    return top_by_mcap(inputs.mcap, cfg.universe_size)


def build_stocks(inputs: Inputs, cfg: MarketConfig = DEFAULT) -> DataFrame:
    return stocks.stocks_table(inputs.stock_bars, universe(inputs, cfg), inputs.pe, cfg)


def derived_tables(inputs: Inputs, cfg: MarketConfig = DEFAULT) -> dict[str, TableSpec]:
    """The published tables, each derived from the cleaned bars written first.

    The price lines are parsed once into ``price_bars`` (stock and index
    bars in one pass), which is written first; every later table reads it
    back from storage.
    """
    uni = universe(inputs, cfg)

    def report(fn, source):
        return lambda written: fn(source, stocks.distinct_securities(written["stocks_data"]))

    return {
        "price_bars": inputs.bars,
        "stocks_data": lambda w: stocks.stocks_table(prices.stock_bars_of(w["price_bars"]), uni, inputs.pe, cfg),
        "indices": lambda w: idx.index_table(prices.index_bars_of(w["price_bars"]), cfg),
        "index_pct": lambda w: idx.returns_wide(idx.index_daily_returns(prices.index_bars_of(w["price_bars"])), cfg),
        "index_latest": lambda w: idx.latest_labels(w["index_pct"], cfg),
        "volatility": lambda w: idx.volatility_extremes(prices.index_bars_of(w["price_bars"]), cfg),
        "gainers_losers": report(reports.gainers_losers, inputs.movers),
        "new_highs": report(reports.new_highs, inputs.breakouts),
    }


def full_build_tables(inputs: Inputs, cfg: MarketConfig = DEFAULT) -> dict[str, TableSpec]:
    return derived_tables(inputs, cfg)


def stage_counts(inputs: Inputs, day_prices: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Row count at each stage of the build, for monitoring."""
    stocks_data = build_stocks(inputs, cfg)
    secs = stocks.distinct_securities(stocks_data)
    return row_counts(
        {
            "price_lines": day_prices,
            "stock_bars": inputs.stock_bars,
            "index_bars": inputs.index_bars,
            "mcap_lookup": inputs.mcap,
            "pe_lookup": inputs.pe,
            "universe": universe(inputs, cfg),
            "stocks": stocks_data,
            "movers": reports.gainers_losers(inputs.movers, secs),
            "breakouts": reports.new_highs(inputs.breakouts, secs),
        }
    )


class _Missing(KeyError):
    """A table spec asked for a table that is not written yet."""


class _Written(dict):
    def __missing__(self, key):
        raise _Missing(key)


def publish(warehouse: Warehouse, tables: Mapping[str, TableSpec], max_parallel: int = 4, counts: bool = False,
            **kw) -> str:
    """Write tables as one version; callables get the already-written tables read back.

    With ``counts`` the version also has a table ``row_counts`` (table, rows):
    the rows written to each table, counted while they are written.

    Tables are written in waves: every table whose inputs are written is
    started at once (Spark runs jobs from several threads concurrently), so
    independent small tables do not wait for each other.  The version becomes
    visible only after every table is written.
    """
    from concurrent.futures import ThreadPoolExecutor

    from closingbell.sources.warehouse import new_version

    version = kw.pop("version", None) or new_version()
    written = _Written()
    staged = Warehouse(warehouse.spark, f"{warehouse.root}/staging/{version}", private=True)
    pending = dict(tables)

    rows: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> None:
        seen = Observation()
        staged.publish({name: df.observe(seen, F.count(F.lit(1)).alias("rows"))}, version=version, **kw)
        rows[name] = seen.get["rows"]

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        while pending:
            ready: dict[str, DataFrame] = {}
            for name, spec in list(pending.items()):
                try:
                    ready[name] = spec(written) if callable(spec) else spec
                except _Missing:
                    continue
            if not ready:
                raise KeyError(f"tables {sorted(pending)} depend on tables that are never written")
            for future in [pool.submit(write, name, df) for name, df in ready.items()]:
                future.result()
            for name in ready:
                written[name] = staged.read(name)
                del pending[name]
    if counts:
        listed = warehouse.spark.createDataFrame(sorted(rows.items()), "table string, rows long")
        staged.publish({"row_counts": listed.coalesce(1)}, version=version)
    # Recording all parts at once makes every table of the version visible together.
    warehouse.record(staged.own_records(version))
    return version
