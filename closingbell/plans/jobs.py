"""Ready-to-run jobs over a folder of raw feed tables.

Every job takes a SparkSession and the folder holding the feeds
(``<root>/day_prices.parquet`` and the report tables) and returns a lazy
DataFrame.  Jobs that publish tables (full build, daily update) write them
under the session's shared working folder and return the published table
read back from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.operators import indices as idx
from closingbell.operators import listings, prices, quality, reports, sectors, sessions, signals, snapshots, stocks, universe
from closingbell.operators.peers import closest_peers
from closingbell.operators.windows import adjusted_for_actions, ema, trailing_returns
from closingbell.plans import build, incremental, update, withdraw
from closingbell.session import work_dir
from closingbell.sources.archives import route_members
from closingbell.sources.deliveries import DeliveredFeeds
from closingbell.sources.feeds import FeedTables
from closingbell.sources.published import read_published_csv
from closingbell.sources.warehouse import Warehouse

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _feeds(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(spark, root)


def _inputs(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT) -> build.Inputs:
    return build.Inputs.from_feeds(_feeds(spark, root), cfg)


def _stocks(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The published stock table as a lazy plan (no files written)."""
    return build.build_stocks(_inputs(spark, root, cfg), cfg)


def _date(value: str | dt.date | None) -> Column | None:
    return None if value is None else F.lit(str(value)).cast("date")


def _ts(value: dt.datetime | str) -> Column:
    """A point in time; values without a time zone are UTC, whatever the session's zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.fromisoformat(str(value))
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))


def _published(spark: SparkSession, name: str, table: DataFrame, out: str | None = None) -> DataFrame:
    """Write a table as the new version of ``name`` under ``out`` and read it back."""
    wh = Warehouse(spark, f"{out or work_dir(spark, name)}/tables")
    wh.publish({name: table})
    return wh.read(name)


# --- ingest -----------------------------------------------------------------

def parse_price_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every raw price line with its session date, trimmed keys and typed numbers (bad text is null)."""
    return prices.parse_price_fields(_feeds(spark, root).day_prices)


def session_date_from_file(spark: SparkSession, root: str) -> DataFrame:
    """Session date and year-digit form of each distinct price file name."""
    from closingbell.functions.dates import price_file_date, price_file_year_digits

    names = _feeds(spark, root).day_prices.select("file_name").distinct()
    return names.select("file_name", price_file_date("file_name").alias("session_date"),
                        price_file_year_digits("file_name").alias("year_digits"))


def read_one_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Lines of one session (default the latest) from the file that should supply it."""
    return prices.one_day_lines(_feeds(spark, root).day_prices, _date(day))


def stock_bars(spark: SparkSession, root: str) -> DataFrame:
    """One clean bar per equity symbol and date, resent and repeated lines resolved."""
    return prices.stock_bars(_feeds(spark, root).day_prices)


def index_bars(spark: SparkSession, root: str) -> DataFrame:
    """One clean bar per tracked index and date."""
    return prices.index_bars(_feeds(spark, root).day_prices)


def ingest_price_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed stock and index bars, written by month under ``out`` and read back; bad lines go to a table beside them."""
    out = out or work_dir(spark, "price_lines")
    raw = _feeds(spark, root).day_prices
    bars = prices.price_bars(raw)
    bad = prices.quarantined_lines(raw)
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    bars.withColumn("month", F.date_format("date", "yyyy-MM")).write.mode("errorifexists").partitionBy(
        "month"
    ).parquet(f"{out}/bars")
    return spark.read.schema(bars.schema).parquet(f"{out}/bars").select(*bars.columns)


def ingest_mcap_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every market-cap line typed and cleaned, with its snapshot date."""
    return _published(spark, "mcap_history", snapshots.mcap_snapshots(_feeds(spark, root).mcap_report), out)


def ingest_pe_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every P/E line typed and cleaned, with its snapshot date."""
    return _published(spark, "pe_history", snapshots.pe_snapshots(_feeds(spark, root).pe_report), out)


def ingest_movers_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gainers and losers lines typed and cleaned, with their report date."""
    return _published(spark, "movers_history", snapshots.movers_reports(_feeds(spark, root).movers_report), out)


def ingest_breakout_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """52-week high and low lines typed and cleaned, with their report date."""
    return _published(spark, "breakouts_history", snapshots.breakout_reports(_feeds(spark, root).breakout_report), out)


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    """Feed kind and landing name of every member of the landed daily archives."""
    return route_members(_feeds(spark, root).archive_members)


# --- sessions and quality ---------------------------------------------------

def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessions(prices.parse_lines(_feeds(spark, root).day_prices))


def latest_session(spark: SparkSession, root: str, as_of: str | None = None, lookback: int = 10) -> DataFrame:
    """Newest weekday session within the look-back window up to ``as_of``."""
    return sessions.latest_session(_sessions(spark, root), _date(as_of), lookback)


def missing_sessions(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Weekdays in a date range with no price data: holidays or gaps."""
    return sessions.missing_sessions(_sessions(spark, root), _date(start), _date(end))


def symbol_session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sessions without a bar inside each symbol's trading life."""
    parsed = prices.parse_lines(_feeds(spark, root).day_prices)
    return sessions.symbol_session_gaps(prices.stock_bars_from_parsed(parsed), sessions.sessions(parsed))


def price_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered price file: line counts, repeats and bad fields, and whether it is usable."""
    return quality.price_file_quality(_feeds(spark, root).day_prices)


def resolve_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Audit of keys with several lines: deliveries involved, the one kept, and whether values differ."""
    return quality.resolve_redeliveries(prices.parse_lines(_feeds(spark, root).day_prices))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the full build, for monitoring."""
    feeds = _feeds(spark, root)
    return build.stage_counts(build.Inputs.from_feeds(feeds), feeds.day_prices)


# --- lookups and universe ---------------------------------------------------

def mcap_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One market cap per equity symbol from the newest snapshot."""
    return _inputs(spark, root).mcap


def pe_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One adjusted P/E per symbol from the newest snapshot."""
    return _inputs(spark, root).pe


def top_by_mcap(spark: SparkSession, root: str, n: int = DEFAULT.universe_size) -> DataFrame:
    """The universe: the ``n`` symbols with the largest market cap, ranked."""
    return universe.top_by_mcap(_inputs(spark, root).mcap, n)


def universe_history(spark: SparkSession, root: str, n: int = DEFAULT.universe_size) -> DataFrame:
    """Price history of the universe symbols only."""
    inp = _inputs(spark, root)
    uni = universe.top_by_mcap(inp.mcap, n).select("symbol")
    bars = universe.restrict_to(inp.stock_bars, uni, "symbol", n)
    return bars.select("date", "symbol", "security", "close_price", "prev_cl_pr", "net_trdval")


def stocks_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every stock bar with its symbol's adjusted P/E and market cap (unmatched bars kept)."""
    inp = _inputs(spark, root)
    return stocks.enrich(inp.stock_bars, inp.pe, inp.mcap).select(
        "date", "symbol", "close_price", "adjusted_pe", "mcap"
    )


def _with_snapshots(feeds: FeedTables, bars: DataFrame) -> DataFrame:
    """Bars with the market cap and P/E of the latest snapshot on or before each date.

    Snapshot dates form a small calendar-bounded set: each distinct bar date
    is mapped to its snapshot date by an as-of carry-forward (broadcast), then
    the values are joined on (snapshot_date, symbol).
    """
    mc_snap = snapshots.mcap_snapshots(feeds.mcap_report)
    pe_snap = snapshots.pe_snapshots(feeds.pe_report)
    days = bars.select("date").distinct()

    def as_of(snap: DataFrame, out: str) -> DataFrame:
        # Bar days and snapshot days interleaved in date order; each bar day
        # carries the last snapshot seen.  Both sets are calendar-bounded.
        dates = snap.select(F.col("snapshot_date").alias("date")).filter(F.col("date").isNotNull()).distinct()
        marks = dates.select("date", F.lit(0).alias("_is_day"), F.col("date").alias("_snap"))
        day_rows = days.select("date", F.lit(1).alias("_is_day"), F.lit(None).cast("date").alias("_snap"))
        both = day_rows.unionByName(marks)
        w = Window.orderBy("date", "_is_day").rowsBetween(Window.unboundedPreceding, 0)
        carried = both.withColumn(out, F.last("_snap", ignorenulls=True).over(w))
        return carried.filter(F.col("_is_day") == 1).select("date", out)

    out = bars.join(F.broadcast(as_of(mc_snap, "snapshot_date")), "date", "left")
    out = out.join(F.broadcast(as_of(pe_snap, "pe_date")), "date", "left")
    out = out.join(snapshots.mcap_by_snapshot(mc_snap), ["snapshot_date", "symbol"], "left")
    pe_vals = snapshots.pe_by_snapshot(pe_snap).withColumnRenamed("snapshot_date", "pe_date")
    return out.join(pe_vals, ["pe_date", "symbol"], "left")


def stocks_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Bars with the market cap and P/E of the latest snapshot on or before each date."""
    feeds = _feeds(spark, root)
    bars = prices.stock_bars(feeds.day_prices).select("date", "symbol", "close_price")
    return _with_snapshots(feeds, bars).select(
        "date", "symbol", "close_price", "snapshot_date", "mcap", "pe_date", "adjusted_pe"
    )


def cap_category(spark: SparkSession, root: str, large: int = 100, mid: int = 250) -> DataFrame:
    """Large, mid or small class of every equity symbol by market-cap rank."""
    return universe.cap_category(_inputs(spark, root).mcap, large, mid)


def rebalance_universe(spark: SparkSession, root: str, n: int = DEFAULT.universe_size,
                       cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Frozen universe of the stored stock table against a fresh top-N selection."""
    feeds = _feeds(spark, root)
    before = feeds.day_prices.filter(F.col("landed_at") < _ts(cutoff))
    frozen = build.build_stocks(build.Inputs.from_feeds(feeds, day_prices=before)).select("symbol")
    inp = build.Inputs.from_feeds(feeds)
    return universe.rebalance(frozen, universe.top_by_mcap(inp.mcap, n), inp.mcap)


# --- published tables --------------------------------------------------------

def full_build(spark: SparkSession, root: str, out: str | None = None, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Build and publish the seven tables, export them as CSV, return the stock table."""
    out = out or work_dir(spark, "full_build")
    return _publish_build(spark, build.full_build_tables(_inputs(spark, root, cfg), cfg), out)


def _publish_build(spark: SparkSession, tables: dict[str, build.TableSpec], out: str) -> DataFrame:
    wh = Warehouse(spark, f"{out}/tables")
    build.publish(wh, tables, counts=True)
    export_tables(wh, f"{out}/csv")
    return wh.read("stocks_data")


def build_from_files(spark: SparkSession, folder: str, out: str | None = None,
                     cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Full build straight from the exchange's landed ZIP archives and CSV reports.

    The tables are those of ``full_build``, and ``set_aside`` lists the files that
    could not be used.
    """
    out = out or work_dir(spark, "build_from_files")
    feeds = DeliveredFeeds(spark, folder, f"{out}/landed")
    tables = build.full_build_tables(build.Inputs.from_feeds(feeds, cfg), cfg)
    return _publish_build(spark, tables | {"set_aside": feeds.set_aside}, out)


def export_tables(wh: Warehouse, out: str) -> str:
    """Export every published table as CSV with header in its export order."""
    names = {r["table"] for r in wh.manifest().select("table").distinct().collect()}
    tables = {name: wh.read(name) for name in build.PUBLISHED_TABLES if name in names}
    csv = Warehouse(wh.spark, out)
    return build.publish(csv, tables, fmt="csv", orders=build.export_orders())


def export_published_csv(spark: SparkSession, root: str) -> DataFrame:
    """Full build, then the CSV export; returns the export's manifest."""
    out = work_dir(spark, "export")
    full_build(spark, root, out)
    return Warehouse(spark, f"{out}/csv").manifest()


def index_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """The published index table: tracked index bars with 20/50/100/200-row averages."""
    return idx.index_table(_inputs(spark, root).index_bars)


def index_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily fractional change of each tracked index against the feed's previous close."""
    return idx.index_daily_returns(_inputs(spark, root).index_bars)


def stock_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily fractional and point change of each stock against the feed's previous close."""
    return stocks.daily_returns(_inputs(spark, root).stock_bars)


def index_returns_wide(spark: SparkSession, root: str) -> DataFrame:
    """The published date-by-index matrix of daily returns."""
    return idx.returns_wide(idx.index_daily_returns(_inputs(spark, root).index_bars))


def index_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest row of the return matrix as arrow labels plus values."""
    return idx.latest_labels(index_returns_wide(spark, root))


def volatility_extremes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sector indices with the widest and narrowest range/close on the latest date."""
    return _published(spark, "volatility", idx.volatility_extremes(_inputs(spark, root).index_bars), out)


def universe_securities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trimmed security names of the stock table, used to filter the reports."""
    return stocks.distinct_securities(_stocks(spark, root))


def gainers_losers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest gainers/losers list restricted to universe securities."""
    inp = _inputs(spark, root)
    table = reports.gainers_losers(inp.movers, stocks.distinct_securities(build.build_stocks(inp)))
    return _published(spark, "gainers_losers", table, out)


def gainers_losers_history(spark: SparkSession, root: str) -> DataFrame:
    """Gainers/losers lists of every date restricted to universe securities."""
    inp = _inputs(spark, root)
    return reports.gainers_losers_history(inp.movers, stocks.distinct_securities(build.build_stocks(inp)))


def new_highs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest 52-week highs/lows list restricted to universe securities."""
    inp = _inputs(spark, root)
    table = reports.new_highs(inp.breakouts, stocks.distinct_securities(build.build_stocks(inp)))
    return _published(spark, "new_highs", table, out)


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of report lines whose security is in the stock table (join coverage check)."""
    feeds = _feeds(spark, root)
    secs = stocks.distinct_securities(_stocks(spark, root))
    return reports.key_coverage(feeds.movers_report, feeds.breakout_report, secs)


def mover_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gainers and losers per report date, overall and within the universe."""
    inp = _inputs(spark, root)
    return reports.mover_counts(inp.movers, stocks.distinct_securities(build.build_stocks(inp)))


def breakout_counts(spark: SparkSession, root: str) -> DataFrame:
    """New 52-week highs and lows reported per day."""
    return reports.breakout_counts(_inputs(spark, root).breakouts)


# --- dashboard measures ------------------------------------------------------

def stock_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """20/50/100/200-row simple moving averages of every stock's close."""
    from closingbell.operators.windows import moving_averages

    bars = _inputs(spark, root).stock_bars.select("date", "symbol", "close_price")
    return moving_averages(bars, "symbol", DEFAULT.ma_windows)


def advance_decline(spark: SparkSession, root: str) -> DataFrame:
    """Per day: universe stocks up, down and unchanged, and the advance/decline ratio."""
    return stocks.advance_decline(_stocks(spark, root))


def breadth_above_ma(spark: SparkSession, root: str) -> DataFrame:
    """Per day and window, the share of universe stocks closing above their moving average."""
    return stocks.breadth(_stocks(spark, root), DEFAULT.breadth_windows)


def stock_ema(spark: SparkSession, root: str) -> DataFrame:
    """20/50/200-span exponential moving averages of every stock's close."""
    return ema(_inputs(spark, root).stock_bars, "symbol", DEFAULT.ema_spans)


def index_ema(spark: SparkSession, root: str) -> DataFrame:
    """20/50/200-span exponential moving averages of every tracked index's close."""
    return ema(_inputs(spark, root).index_bars, "security", DEFAULT.ema_spans)


def breadth_above_ema(spark: SparkSession, root: str, n: int = DEFAULT.universe_size) -> DataFrame:
    """Per day and span, how many universe stocks closed above their exponential average."""
    inp = _inputs(spark, root)
    uni = universe.top_by_mcap(inp.mcap, n).select("symbol")
    bars = universe.restrict_to(inp.stock_bars, uni, "symbol", n)
    return stocks.breadth(ema(bars, "symbol", DEFAULT.ema_spans), DEFAULT.ema_spans, prefix="ema_")


def benchmark_trend(spark: SparkSession, root: str, name: str = DEFAULT.benchmark) -> DataFrame:
    """The benchmark index's close and moving averages over time."""
    return idx.benchmark_trend(index_moving_averages(spark, root), name)


def top_movers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per day, the k largest percentage gains and losses among universe stocks."""
    return stocks.top_movers(_stocks(spark, root), k)


def sector_heatmap(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Sector index returns over a day, week, month and year on ``as_of``."""
    return idx.sector_heatmap(_inputs(spark, root).index_bars, _date(as_of))


def sector_trend_rebased(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Sector index closes from ``start``, also rebased to 100 at each first close."""
    return idx.sector_trend_rebased(_inputs(spark, root).index_bars, _date(start))


def volatility_index_series(spark: SparkSession, root: str, name: str = DEFAULT.volatility_gauge) -> DataFrame:
    """Level and daily change of the volatility gauge index."""
    return idx.volatility_index_series(_inputs(spark, root).index_bars, name)


def volatility_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sector indices ranked by range/close on every date."""
    return idx.volatility_ranking(_inputs(spark, root).index_bars)


def index_cards(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Dashboard cards: latest close, point and percentage change of each tracked index."""
    return idx.index_cards(_inputs(spark, root).index_bars, _date(as_of))


def stock_profile(spark: SparkSession, root: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Each universe stock's own latest price, change, P/E, market cap and 52-week range."""
    return stocks.stock_profile(_stocks(spark, root), symbols)


def week52_position(spark: SparkSession, root: str) -> DataFrame:
    """Where each close sits inside the feed's 52-week range."""
    return stocks.week52_position(_stocks(spark, root))


def stock_trailing_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's 1-day, 1-week, 1-month, 6-month and 1-year returns against calendar dates."""
    from closingbell.functions.market import pct_change

    bars = _inputs(spark, root).stock_bars.select("date", "symbol", "close_price", "prev_cl_pr")
    out = trailing_returns(bars, "symbol")
    return out.select("date", "symbol", pct_change().alias("ret_1d"), "ret_1w", "ret_1m", "ret_6m", "ret_1y")


def index_trailing_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked index's 1-day to 1-year returns against calendar dates."""
    return idx.index_trailing_returns(_inputs(spark, root).index_bars)


def price_history(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, months: int = 12) -> DataFrame:
    """Trailing ``months`` of closes and averages of chosen stocks."""
    return stocks.price_history(_stocks(spark, root), symbols, months)


def latest_session_rows(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Stock-table rows at the table-wide newest date."""
    rows = stocks.newest_rows(_stocks(spark, root), as_of=_date(as_of))
    return rows.select("date", "symbol", "security", "close_price", "prev_cl_pr", "adjusted_pe", "mcap")


def market_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Total traded value of the universe stocks per day."""
    return stocks.market_turnover(_stocks(spark, root))


def best_worst_sector(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the sector index with the highest and the lowest return."""
    return idx.best_worst_sector(idx.index_daily_returns(_inputs(spark, root).index_bars))


def sector_pe(spark: SparkSession, root: str) -> DataFrame:
    """Market-cap-weighted P/E per sector on the newest date, positive P/Es only."""
    latest = stocks.newest_rows(_stocks(spark, root))
    return sectors.sector_pe(sectors.with_sector(latest, _feeds(spark, root).sector_map))


def sector_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per day and sector, share of universe stocks above their 50 and 200-row averages."""
    rows = _stocks(spark, root).select("date", "symbol", "close_price", "ma_50", "ma_200")
    return sectors.sector_breadth(sectors.with_sector(rows, _feeds(spark, root).sector_map))


def volume_trend(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Each stock's traded quantity against its own ``n``-row average."""
    return stocks.volume_trend(_inputs(spark, root).stock_bars, n)


def return_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per day, approximate quartiles and 95th percentile of stock returns."""
    return stocks.return_quantiles(stocks.daily_returns(_inputs(spark, root).stock_bars))


# --- updates -----------------------------------------------------------------

def _split(spark: SparkSession, root: str, cutoff: dt.datetime | str) -> tuple[FeedTables, DataFrame, DataFrame]:
    feeds = _feeds(spark, root)
    t = _ts(cutoff)
    return feeds, feeds.day_prices.filter(F.col("landed_at") < t), feeds.day_prices.filter(F.col("landed_at") >= t)


def build_then_update(spark: SparkSession, root: str, cutoff: dt.datetime | str = DEFAULT_CUTOFF,
                      out: str | None = None, cfg: MarketConfig = DEFAULT) -> Warehouse:
    """Publish a full build of the lines landed before ``cutoff``, then apply the rest as one update."""
    feeds, before, after = _split(spark, root, cutoff)
    wh = Warehouse(spark, f"{out or work_dir(spark, 'daily_update')}/tables")
    inputs = build.Inputs.from_feeds(feeds, cfg, day_prices=before)
    build.publish(wh, build.full_build_tables(inputs, cfg))
    stored = {name: wh.read(name) for name in ("stocks_data", "price_bars")}
    build.publish(wh, update.apply_days(stored, after, build.Inputs.from_feeds(feeds, cfg), cfg))
    return wh


def daily_update(spark: SparkSession, root: str, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Stock table after applying the lines landed from ``cutoff`` on to a build of the earlier ones."""
    return build_then_update(spark, root, cutoff).read("stocks_data")


def update_csv_tables(spark: SparkSession, stored: Mapping[str, str], incoming_lines: DataFrame,
                      inputs: build.Inputs, out: str, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Apply new price lines to published CSV files and write all seven anew.

    ``stored`` gives the paths of ``stocks_data`` and ``indices``, from which the
    other tables follow.  The old files stay as they are; the new ones become
    visible together under ``out``.  Returns the stock table read from its new file.
    """
    old = {name: read_published_csv(spark, stored[name], name, cfg=cfg) for name in ("stocks_data", "indices")}
    tables = update.apply_days(old, incoming_lines, inputs, cfg)
    # The files do not say which delivery a row comes from, so incoming rows replace stored ones by key.
    tables = {name: tables[name] for name in ("incoming_bars", *build.PUBLISHED_TABLES)} | {
        "stocks_data": lambda w: update.upsert_stocks(
            old["stocks_data"], prices.stock_bars_of(w["incoming_bars"]), inputs, cfg),
        "indices": lambda w: update.upsert_indices(old["indices"], prices.index_bars_of(w["incoming_bars"]), cfg),
    }
    wh = Warehouse(spark, f"{out}/tables")
    build.publish(wh, tables)
    export_tables(wh, f"{out}/csv")
    path = Warehouse(spark, f"{out}/csv").part_paths("stocks_data")[""]
    return read_published_csv(spark, path, "stocks_data", cfg=cfg)


def upsert_indices(spark: SparkSession, root: str, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Index table after upserting the lines landed from ``cutoff`` on, averages recomputed.

    The table of the earlier lines is published first, the result as its next version.
    """
    _, before, after = _split(spark, root, cutoff)
    out = work_dir(spark, "indices")
    stored = _published(spark, "indices", idx.index_table(prices.index_bars(before)), out)
    now = _published(spark, "indices", update.upsert_indices(stored, prices.index_bars(after)), out)
    return now.select("date", "security", "close_price", "ma_20", "ma_50", "ma_100", "ma_200")


def upsert_index_returns(spark: SparkSession, root: str, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Return matrix after replacing each incoming date's whole row; its latest labels are published with it."""
    _, before, after = _split(spark, root, cutoff)

    def wide(lines: DataFrame) -> DataFrame:
        return idx.returns_wide(idx.index_daily_returns(prices.index_bars(lines)))

    wh = Warehouse(spark, f"{work_dir(spark, 'index_pct')}/tables")
    wh.publish({"index_pct": wide(before)})
    now = update.upsert_index_returns(wh.read("index_pct"), wide(after))
    build.publish(wh, {"index_pct": now, "index_latest": lambda written: idx.latest_labels(written["index_pct"])})
    return wh.read("index_pct")


def incremental_moving_averages(spark: SparkSession, root: str,
                                cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Stock-panel averages after applying the later lines month by month.

    The stored panel (lines landed before ``cutoff``) is published in monthly
    parts; the later lines rewrite only the months whose averages changed.
    """
    feeds, before, after = _split(spark, root, cutoff)
    wh = Warehouse(spark, f"{work_dir(spark, 'incremental')}/tables")
    tables = build.full_build_tables(build.Inputs.from_feeds(feeds, day_prices=before))
    stored = {name: tables[name] for name in incremental.MONTHLY}
    build.publish(wh, incremental.monthly_tables(stored), month_parts=incremental.MONTHLY)
    incremental.apply_months(wh, after, build.Inputs.from_feeds(feeds), only=incremental.MONTHLY)
    return wh.read("stocks_data").select("date", "symbol", "ma_20", "ma_50", "ma_100", "ma_200")


def daily_update_incremental(spark: SparkSession, root: str,
                             cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """The daily update, writing only the months whose rows change.

    Returns the stock table with ``rewritten``: whether the row's month was
    published anew or its stored files were kept.
    """
    feeds, before, after = _split(spark, root, cutoff)
    wh = Warehouse(spark, f"{work_dir(spark, 'daily_update_incremental')}/tables")
    tables = build.full_build_tables(build.Inputs.from_feeds(feeds, day_prices=before))
    build.publish(wh, incremental.monthly_tables(tables), month_parts=incremental.MONTHLY)
    months = incremental.apply_months(wh, after, build.Inputs.from_feeds(feeds))
    return wh.read("stocks_data").withColumn("rewritten", F.date_format("date", "yyyy-MM").isin(months))


def index_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked index's close against its running peak, for the risk chart."""
    return idx.drawdowns(_inputs(spark, root).index_bars)


def computed_breakouts(spark: SparkSession, root: str) -> DataFrame:
    """52-week highs and lows recomputed from the bars, flagged when the breakout list names them."""
    inp = _inputs(spark, root)
    return reports.computed_breakouts(inp.stock_bars, inp.breakouts)


def index_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns over 60 sessions, per pair of tracked indices and date."""
    return idx.return_correlations(index_daily_returns(spark, root))


def sector_rotation(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rank of each sector by one-month return, with its change, to follow money between sectors."""
    return idx.sector_rotation(_inputs(spark, root).index_bars)


def sector_contributions(spark: SparkSession, root: str) -> DataFrame:
    """What each stock added to its sector's daily move, beside the sector index's own return."""
    feeds = _feeds(spark, root)
    bars = stocks.daily_returns(prices.stock_bars(feeds.day_prices))
    return sectors.contributions(_with_snapshots(feeds, bars), feeds.sector_map, index_daily_returns(spark, root))


def report_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Gainers, losers and 52-week report lines linked to their symbols by name and price."""
    parsed = parse_price_fields(spark, root)
    return reports.with_symbols(ingest_movers_reports(spark, root), ingest_breakout_reports(spark, root), parsed)


def adjusted_stock_bars(spark: SparkSession, root: str) -> DataFrame:
    """Closes and moving averages comparable across splits and bonus issues."""
    return adjusted_for_actions(prices.flagged_stock_bars(_feeds(spark, root).day_prices), DEFAULT.ma_windows)


def breadth_signals(spark: SparkSession, root: str) -> DataFrame:
    """How breadth above exponential averages and the advance/decline ratio go with the benchmark's later returns."""
    bars = _inputs(spark, root).index_bars.filter(F.col("security") == DEFAULT.benchmark)
    ratio = advance_decline(spark, root).select("date", F.lit("advance_decline").alias("signal"), F.col("ad_ratio").alias("value"))
    shares = breadth_above_ema(spark, root).select(
        "date", F.concat(F.lit("ema_"), F.col("window")).alias("signal"), F.col("share").alias("value")
    )
    names = ["advance_decline", *(f"ema_{n}" for n in DEFAULT.ema_spans)]
    later = signals.later_returns(bars.select("date", "close_price"))
    return signals.signal_correlations(ratio.unionByName(shares), later, names)


def stock_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Company name, sector and size class of each symbol, with the period in which they held."""
    return listings.metadata_periods(ingest_mcap_snapshots(spark, root), _feeds(spark, root).sector_map)


def universe_index(spark: SparkSession, root: str) -> DataFrame:
    """An index of the largest stocks, its members chosen anew at each snapshot, beside the published broad index."""
    return listings.largest_stocks_index(
        stock_bars(spark, root), ingest_mcap_snapshots(spark, root), index_daily_returns(spark, root)
    )


def stock_peers(spark: SparkSession, root: str, k: int = 10, months: int = 12) -> DataFrame:
    """For every universe stock, the ``k`` others whose daily returns moved most closely with it over the trailing months."""
    inp = _inputs(spark, root)
    start = inp.stock_bars.agg(F.add_months(F.max("date"), -months).alias("_start"))
    members = universe.top_by_mcap(inp.mcap).select("symbol")
    bars = universe.restrict_to(inp.stock_bars, members, "symbol", DEFAULT.universe_size)
    recent = stocks.daily_returns(bars).join(F.broadcast(start), F.col("date") > F.col("_start"))
    return closest_peers(recent.filter(F.col("pct_change").isNotNull()).select("date", "symbol", "pct_change"), k)


def withdraw_delivery(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Published stock table after withdrawing every price line that landed on ``day`` (UTC).

    By default the newest day with a resent session is withdrawn. Rows that a
    withdrawn file had replaced come back, and all tables are published anew as
    one version; the landed lines stay. ``changed`` marks rows that differ from
    the table before.
    """
    feeds = _feeds(spark, root)
    wh = Warehouse(spark, f"{work_dir(spark, 'withdraw_delivery')}/tables")
    inputs = build.Inputs.from_feeds(feeds)
    build.publish(wh, build.full_build_tables(inputs))
    stored = wh.read("stocks_data")
    day = withdraw.last_resent_day(feeds.day_prices) if day is None else day
    if day is None:
        return stored.withColumn("changed", F.lit(False))
    start = _ts(f"{day}T00:00:00")
    on_day = (F.col("landed_at") >= start) & (F.col("landed_at") < start + F.expr("INTERVAL 24 HOURS"))
    bars = withdraw.bars_without(wh.read("price_bars"), feeds.day_prices.filter(on_day), feeds.day_prices.filter(~on_day))
    build.publish(wh, build.full_build_tables(replace(inputs, bars=bars)))
    return withdraw.with_changes(wh.read("stocks_data"), stored)
