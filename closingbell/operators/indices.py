"""Index measures: published index table, return matrix, cards and sector views.

Index data is small (16 instruments, one bar per session), but every operator
is still expressed per instrument or per date so nothing assumes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig, index_column
from closingbell.functions.market import change_label, pct_change, point_change, range_ratio
from closingbell.functions.numbers import round_half_away, safe_ratio
from closingbell.operators.stocks import newest_rows
from closingbell.operators.windows import moving_averages, trailing_returns

INDEX_TABLE_COLUMNS: tuple[str, ...] = (
    "date",
    "security",
    "prev_cl_pr",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "hi_52_wk",
    "lo_52_wk",
    "ma_20",
    "ma_50",
    "ma_100",
    "ma_200",
)


def index_table(index_bars: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Tracked index bars with their 20, 50, 100 and 200-row moving averages."""
    base = index_bars.drop(*[f"ma_{n}" for n in cfg.ma_windows])
    return moving_averages(base, "security", cfg.ma_windows).select(*INDEX_TABLE_COLUMNS)


def index_daily_returns(index_bars: DataFrame) -> DataFrame:
    return index_bars.select("date", "security", pct_change().alias("pct_change"))


def returns_wide(returns: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Date x index matrix of returns with the configured columns, whatever the data holds.

    Dates whose every return is null have no row.  Several values for one
    (date, index) are averaged.
    """
    valid = returns.filter(F.col("pct_change").isNotNull())
    cells = [
        F.avg(F.when(F.col("security") == name, F.col("pct_change"))).alias(index_column(name))
        for name in cfg.tracked_indices
    ]
    return valid.filter(F.col("security").isin(*cfg.tracked_indices)).groupBy("date").agg(*cells)


def latest_labels(wide: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Newest matrix row: a label per index, then each value as ``<index>_val``."""
    last = newest_rows(wide)
    cols = list(cfg.index_columns)
    return last.select(
        "date",
        *[change_label(F.col(c)).alias(c) for c in cols],
        *[F.col(c).alias(f"{c}_val") for c in cols],
    )


def _adr_rows(index_bars: DataFrame, cfg: MarketConfig) -> DataFrame:
    sectors = index_bars.filter(F.col("security").isin(*cfg.sector_indices))
    return sectors.select("date", "security", range_ratio().alias("adr"))


def volatility_extremes(index_bars: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Sector indices with the widest and narrowest range/close on the latest date."""
    latest = newest_rows(index_bars)
    adr = _adr_rows(latest, cfg).filter(F.col("adr").isNotNull())
    one = adr.agg(
        F.min_by("security", F.struct((-F.col("adr")).alias("k"), F.col("security"))).alias("most_volatile_name"),
        F.max("adr").alias("_most"),
        F.min_by("security", F.struct(F.col("adr").alias("k"), F.col("security"))).alias("least_volatile_name"),
        F.min("adr").alias("_least"),
    )
    return one.filter(F.col("most_volatile_name").isNotNull()).select(
        "most_volatile_name",
        round_half_away(F.col("_most"), 5).alias("most_volatile_adr"),
        "least_volatile_name",
        round_half_away(F.col("_least"), 5).alias("least_volatile_adr"),
    )


def volatility_ranking(index_bars: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Every sector bar ranked by range/close within its date (ties share a rank)."""
    adr = _adr_rows(index_bars, cfg).filter(F.col("adr").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("adr").desc())
    return adr.withColumn("rank", F.rank().over(w).cast("int"))


def index_cards(index_bars: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Latest close, point change, percentage change and label per index."""
    if as_of is None:
        rows = newest_rows(index_bars)
    else:
        rows = index_bars.filter(F.col("date") == as_of)
    pct = pct_change()
    return rows.select(
        "date", "security", "close_price", point_change().alias("point_change"), pct.alias("pct_change"),
        change_label(pct).alias("label"),
    )


def benchmark_trend(table: DataFrame, name: str = DEFAULT.benchmark) -> DataFrame:
    return table.filter(F.col("security") == name).select(
        "date", "close_price", "ma_20", "ma_50", "ma_100", "ma_200"
    )


def volatility_index_series(index_bars: DataFrame, name: str = DEFAULT.volatility_gauge) -> DataFrame:
    rows = index_bars.filter(F.col("security") == name)
    return rows.select("date", "close_price", point_change().alias("point_change"), pct_change().alias("pct_change"))


def best_worst_sector(returns: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per date, the sector with the highest and the lowest return (ties by name)."""
    r = returns.filter(F.col("security").isin(*cfg.sector_indices) & F.col("pct_change").isNotNull())
    return r.groupBy("date").agg(
        F.min_by("security", F.struct((-F.col("pct_change")).alias("k"), F.col("security"))).alias("best_sector"),
        F.max("pct_change").alias("best_return"),
        F.min_by("security", F.struct(F.col("pct_change").alias("k"), F.col("security"))).alias("worst_sector"),
        F.min("pct_change").alias("worst_return"),
    )


def sector_trend_rebased(index_bars: DataFrame, start: Column | None = None,
                         cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Sector closes from ``start``, and rebased to 100 at each sector's first close."""
    rows = index_bars.filter(F.col("security").isin(*cfg.sector_indices))
    if start is None:
        first_day = index_bars.agg(F.min("date").alias("_start"))
        rows = rows.join(F.broadcast(first_day), F.col("date") >= F.col("_start")).drop("_start")
    else:
        rows = rows.filter(F.col("date") >= start)
    w = Window.partitionBy("security").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base = F.first("close_price", ignorenulls=True).over(w)
    return rows.select(
        "date", "security", "close_price", (F.lit(100.0) * safe_ratio(F.col("close_price"), base)).alias("rebased")
    )


def index_trailing_returns(index_bars: DataFrame) -> DataFrame:
    out = trailing_returns(index_bars.select("date", "security", "close_price", "prev_cl_pr"), "security")
    return out.select("date", "security", pct_change().alias("ret_1d"), "ret_1w", "ret_1m", "ret_6m", "ret_1y")


def sector_heatmap(index_bars: DataFrame, as_of: Column | None = None, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Sector returns over 1 day, 1 week, 1 month and 1 year on ``as_of``."""
    rets = index_trailing_returns(index_bars).filter(F.col("security").isin(*cfg.sector_indices))
    if as_of is None:
        day = index_bars.agg(F.max("date").alias("_d"))
        rows = rets.join(F.broadcast(day), F.col("date") == F.col("_d"), "left_semi")
    else:
        rows = rets.filter(F.col("date") == as_of)
    return rows.select("security", "date", "ret_1d", "ret_1w", "ret_1m", "ret_1y")


def drawdowns(bars: DataFrame, key: str = "security") -> DataFrame:
    """Close against its running peak: ``drawdown`` = close / highest close so far - 1.

    The running maximum is an unbounded-preceding frame per instrument, so
    each row costs O(1); null closes keep the peak and get a null drawdown.
    """
    w = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("close_price").over(w)
    out = bars.select("date", key, "close_price", peak.alias("peak_close"))
    return out.withColumn(
        "drawdown",
        F.when(F.col("close_price").isNotNull(), safe_ratio(F.col("close_price"), F.col("peak_close")) - F.lit(1.0)),
    )


def return_correlations(returns: DataFrame, sessions: int = 60) -> DataFrame:
    """Per pair of indices and date, Pearson's correlation of their last ``sessions`` common returns.

    The pairs are bounded by the number of tracked indices.  The correlation is
    null before that many common sessions and when either index did not vary.
    """
    valid = returns.filter(F.col("pct_change").isNotNull())
    first = valid.select("date", F.col("security").alias("index_a"), F.col("pct_change").alias("_a"))
    second = valid.select("date", F.col("security").alias("index_b"), F.col("pct_change").alias("_b"))
    pairs = first.join(second, "date").filter(F.col("index_a") < F.col("index_b"))
    last = Window.partitionBy("index_a", "index_b").orderBy("date").rowsBetween(1 - sessions, 0)
    varies = (F.min("_a").over(last) < F.max("_a").over(last)) & (F.min("_b").over(last) < F.max("_b").over(last))
    spread = F.stddev_pop("_a").over(last) * F.stddev_pop("_b").over(last)
    known = (F.count("*").over(last) == sessions) & varies
    return pairs.select(
        "date", "index_a", "index_b",
        F.when(known, safe_ratio(F.covar_pop("_a", "_b").over(last), spread)).alias("correlation"),
    )


def sector_rotation(index_bars: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per week, each sector's rank by one-month return and the places it climbed since the week before."""
    returns = index_trailing_returns(index_bars).filter(F.col("security").isin(*cfg.sector_indices))
    weekly = returns.groupBy(F.date_trunc("week", "date").cast("date").alias("week_start"), "security").agg(
        F.max(F.struct("date", "ret_1m")).alias("_last")
    )
    by_return = Window.partitionBy("week_start").orderBy(F.desc_nulls_last("_last.ret_1m"))
    ranked = weekly.select(
        "week_start", "security", "_last.date", "_last.ret_1m",
        F.when(F.col("_last.ret_1m").isNotNull(), F.rank().over(by_return)).alias("rank"),
    )
    weeks = Window.partitionBy("security").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return ranked.withColumn("rank_change", F.when(follows, F.lag("rank").over(weeks) - F.col("rank")))
