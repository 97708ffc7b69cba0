"""The published stock panel and the market measures computed over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.functions.market import pct_change, point_change
from closingbell.functions.numbers import safe_ratio
from closingbell.functions.text import clean_key
from closingbell.operators.universe import bounded_side, restrict_to
from closingbell.operators.windows import keep_last, moving_averages, rolling_mean_exact_count

STOCK_TABLE_COLUMNS: tuple[str, ...] = (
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
    "adjusted_pe",
    "mcap",
    "net_trdval",
    "ma_20",
    "ma_50",
    "ma_100",
    "ma_200",
)


def enrich(bars: DataFrame, pe: DataFrame, mcap: DataFrame, max_symbols: int | None = None,
           cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Attach each symbol's adjusted P/E and market cap; unmatched bars stay.

    Both lookups hold one row per symbol, so the row count is unchanged.  They
    are broadcast only when ``max_symbols`` bounds their size.
    """
    pe_side = pe.select("symbol", "adjusted_pe")
    mc_side = mcap.select("symbol", "mcap")
    if max_symbols is not None:
        pe_side = bounded_side(pe_side, max_symbols, cfg)
        mc_side = bounded_side(mc_side, max_symbols, cfg)
    return bars.join(pe_side, "symbol", "left").join(mc_side, "symbol", "left")


def stocks_table(bars: DataFrame, universe: DataFrame, pe: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Universe bars with today's P/E and market cap and four moving averages.

    As in the published dashboard, the newest snapshot values are stamped on
    every historical date (a deliberate look-ahead; see
    ``stocks_point_in_time`` for the as-of alternative).  The universe cut is
    applied to the bars first, so lookups and averages only touch universe rows.
    """
    n = cfg.universe_size
    symbols = universe.select("symbol")
    ubars = restrict_to(bars, symbols, "symbol", n, cfg)
    upe = restrict_to(pe, symbols, "symbol", n, cfg)
    joined = enrich(ubars, upe, universe.select("symbol", "mcap"), n, cfg)
    return moving_averages(joined, "symbol", cfg.ma_windows).select(*STOCK_TABLE_COLUMNS)


def with_stock_averages(enriched_bars: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Recompute the four moving averages over a whole (enriched) stock panel."""
    base = enriched_bars.drop(*[f"ma_{n}" for n in cfg.ma_windows])
    return moving_averages(base, "symbol", cfg.ma_windows).select(*STOCK_TABLE_COLUMNS)


def advance_decline(stocks: DataFrame) -> DataFrame:
    """Per date: advances, declines and unchanged against the previous close."""
    c, p = F.col("close_price"), F.col("prev_cl_pr")
    agg = stocks.groupBy("date").agg(
        F.count_if(c > p).alias("advances"),
        F.count_if(c < p).alias("declines"),
        F.count_if(c == p).alias("unchanged"),
    )
    return agg.withColumn("ad_ratio", safe_ratio(F.col("advances"), F.col("declines")))


def breadth(stocks: DataFrame, windows: Sequence[int], prefix: str = "ma_") -> DataFrame:
    """Per date and window: rows with an average, and how many closed strictly above it.

    One partial aggregation per date computes every window; the result is then
    unpivoted to one row per (date, window).
    """
    aggs: list[Column] = []
    for n in windows:
        avg = F.col(f"{prefix}{n}")
        aggs.append(F.count_if(F.col("close_price").isNotNull() & avg.isNotNull()).alias(f"e{n}"))
        aggs.append(F.count_if(F.col("close_price") > avg).alias(f"a{n}"))
    per_date = stocks.groupBy("date").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).cast("int").alias("window"), F.col(f"e{n}").alias("eligible"), F.col(f"a{n}").alias("above"))
                for n in windows
            ]
        )
    )
    out = per_date.select("date", rows.alias("r")).select("date", "r.window", "r.eligible", "r.above")
    return out.withColumn("share", safe_ratio(F.col("above"), F.col("eligible")))


def stocks_breadth_from(stocks_data: DataFrame, first_day: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Breadth rows for dates on or after the one-row ``first_day`` (column ``_from``)."""
    rows = stocks_data.join(F.broadcast(first_day), F.col("date") >= F.col("_from"), "left_semi")
    return breadth(rows, cfg.breadth_windows)


def top_movers(stocks: DataFrame, k: int = DEFAULT.top_movers_k) -> DataFrame:
    """Per date, the k largest percentage gains and the k largest losses.

    The ``rank <= k`` filter on ``row_number`` is planned with a per-partition
    group limit before the shuffle, so a date with many stocks never moves more
    than k rows per task and direction.
    """
    pct = stocks.select("date", "symbol", "security", pct_change().alias("pct_change"))
    gains = pct.filter(F.col("pct_change") > 0).withColumn("direction", F.lit("gain"))
    losses = pct.filter(F.col("pct_change") < 0).withColumn("direction", F.lit("loss"))
    wg = Window.partitionBy("date").orderBy(F.col("pct_change").desc(), F.col("symbol").asc())
    wl = Window.partitionBy("date").orderBy(F.col("pct_change").asc(), F.col("symbol").asc())
    g = gains.withColumn("rank", F.row_number().over(wg)).filter(F.col("rank") <= k)
    l_ = losses.withColumn("rank", F.row_number().over(wl)).filter(F.col("rank") <= k)
    cols = ["date", "direction", F.col("rank").cast("int").alias("rank"), "symbol", "security", "pct_change"]
    return g.select(*cols).unionByName(l_.select(*cols))


def stock_profile(stocks: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Each symbol's own latest row: price, change, P/E, market cap, 52-week range."""
    rows = stocks if symbols is None else stocks.filter(F.col("symbol").isin(*symbols))
    last = keep_last(rows, ["symbol"], [F.col("date").desc()])
    return last.select(
        "symbol", "date", "security", "close_price", pct_change().alias("pct_change"), "adjusted_pe", "mcap",
        "hi_52_wk", "lo_52_wk",
    )


def week52_position(stocks: DataFrame) -> DataFrame:
    """Position of the close inside the feed's 52-week range (not clipped)."""
    rng = F.col("hi_52_wk") - F.col("lo_52_wk")
    pos = safe_ratio(F.col("close_price") - F.col("lo_52_wk"), rng)
    return stocks.select("date", "symbol", pos.alias("position"))


def newest_rows(df: DataFrame, date_col: str = "date", as_of: Column | None = None) -> DataFrame:
    """Rows at the table-wide newest date (on or before ``as_of`` when given)."""
    rows = df if as_of is None else df.filter(F.col(date_col) <= as_of)
    top = rows.agg(F.max(date_col).alias("_newest"))
    return rows.join(F.broadcast(top), F.col(date_col) == F.col("_newest"), "left_semi")


def price_history(stocks: DataFrame, symbols: Sequence[str] | None = None, months: int = 12) -> DataFrame:
    """Trailing ``months`` of closes and averages (averages from the full history)."""
    top = stocks.agg(F.add_months(F.max("date"), -months).alias("_start"))
    rows = stocks if symbols is None else stocks.filter(F.col("symbol").isin(*symbols))
    return rows.join(F.broadcast(top), F.col("date") > F.col("_start")).select(
        "date", "symbol", "close_price", "ma_20", "ma_50", "ma_100", "ma_200"
    )


def market_turnover(stocks: DataFrame) -> DataFrame:
    return stocks.groupBy("date").agg(
        F.sum("net_trdval").cast("double").alias("turnover"), F.count(F.lit(1)).alias("stocks")
    )


def volume_trend(bars: DataFrame, n: int = 20) -> DataFrame:
    """Traded quantity against its own n-row average."""
    out = rolling_mean_exact_count(bars.select("date", "symbol", "net_trdqty"), "symbol", "net_trdqty", n, "avg_qty")
    return out.withColumn("volume_ratio", safe_ratio(F.col("net_trdqty"), F.col("avg_qty")))


def daily_returns(bars: DataFrame, key: str = "symbol") -> DataFrame:
    return bars.select("date", key, pct_change().alias("pct_change"), point_change().alias("point_change"))


def return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: count and approximate quartiles and 95th percentile of returns.

    ``percentile_approx`` keeps a mergeable sketch per date, so the aggregate is
    partial on the map side and never gathers a date's values in one place.
    """
    r = returns.filter(F.col("pct_change").isNotNull())
    q = F.percentile_approx("pct_change", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = r.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "date", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))]
    )


def distinct_securities(stocks: DataFrame) -> DataFrame:
    """Distinct trimmed, non-null security names of a stock table."""
    return stocks.select(clean_key("security").alias("security")).filter(F.col("security").isNotNull()).distinct()
