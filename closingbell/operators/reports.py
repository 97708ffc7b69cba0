"""Gainers/losers and 52-week breakout reports restricted to the stock universe.

Reports are keyed by security name only, so they are matched to the stock
table by trimmed name (another company with the same name also matches).
The name set is not broadcast by hint: adaptive execution broadcasts it when
its measured size is small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.numbers import safe_ratio
from closingbell.functions.text import strip_ws
from closingbell.operators.stocks import newest_rows
from closingbell.operators.snapshots import BREAKOUT_COLUMNS, MOVER_COLUMNS


def in_securities(report: DataFrame, securities: DataFrame) -> DataFrame:
    return report.join(securities.select("security"), "security", "left_semi")


def gainers_losers(movers: DataFrame, securities: DataFrame) -> DataFrame:
    """Newest gainers/losers list, universe securities only."""
    return in_securities(newest_rows(movers, "report_date"), securities).select(*MOVER_COLUMNS)


def gainers_losers_history(movers: DataFrame, securities: DataFrame) -> DataFrame:
    return in_securities(movers, securities).select(*MOVER_COLUMNS)


def new_highs(breakouts: DataFrame, securities: DataFrame) -> DataFrame:
    """Newest 52-week highs and lows list, universe securities only."""
    return in_securities(newest_rows(breakouts, "report_date"), securities).select(*BREAKOUT_COLUMNS)


def _matched_flag(lines: DataFrame, securities: DataFrame) -> DataFrame:
    names = securities.select("security", F.lit(True).alias("_matched")).distinct()
    return lines.join(names, "security", "left").withColumn("_matched", F.coalesce("_matched", F.lit(False)))


def key_coverage(movers_raw: DataFrame, breakouts_raw: DataFrame, securities: DataFrame) -> DataFrame:
    """Report lines whose trimmed security is in the universe, against all lines."""
    parts = []
    for name, raw in (("movers", movers_raw), ("breakouts", breakouts_raw)):
        lines = raw.select(strip_ws("security").alias("security"))
        flagged = _matched_flag(lines, securities)
        parts.append(
            flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if("_matched").alias("matched")).select(
                F.lit(name).alias("report"), "rows", "matched"
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn("share", safe_ratio(F.col("matched"), F.col("rows")))


def mover_counts(movers: DataFrame, securities: DataFrame) -> DataFrame:
    """Gainers and losers per report date, overall and within the universe."""
    flagged = _matched_flag(movers, securities)
    g, l_ = F.col("gain_loss") == "G", F.col("gain_loss") == "L"
    return flagged.groupBy("report_date").agg(
        F.count_if(g).alias("gainers"),
        F.count_if(l_).alias("losers"),
        F.count_if(g & F.col("_matched")).alias("universe_gainers"),
        F.count_if(l_ & F.col("_matched")).alias("universe_losers"),
    )


def breakout_counts(breakouts: DataFrame) -> DataFrame:
    s = F.col("new_status")
    return breakouts.groupBy("report_date").agg(
        F.count_if(s == "H").alias("new_highs"), F.count_if(s == "L").alias("new_lows")
    )


def computed_breakouts(bars: DataFrame, breakouts: DataFrame) -> DataFrame:
    """New 52-week highs and lows recomputed from the bars, checked against the feed's list.

    A bar is a new high when its high exceeds every high of the same symbol in
    the 364 days before it, a new low when its low is below every earlier low
    in that span; a symbol needs at least one earlier bar in the span.
    ``reported`` tells whether the breakout list of that date names the
    security with the same status, so gaps in the feed's list show up.
    """
    span = (
        "PARTITION BY symbol ORDER BY date "
        "RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING"
    )
    prior = bars.select(
        "date", "symbol", "security", "high_price", "low_price",
        F.expr(f"max(high_price) OVER ({span})").alias("_prior_high"),
        F.expr(f"min(low_price) OVER ({span})").alias("_prior_low"),
    )

    def broken(status: str, price: str, earlier: str, beyond: Column) -> Column:
        return F.when(beyond, F.struct(F.lit(status).alias("new_status"), F.col(price).alias("new"),
                                       F.col(earlier).alias("previous")))

    high = broken("H", "high_price", "_prior_high", F.col("high_price") > F.col("_prior_high"))
    low = broken("L", "low_price", "_prior_low", F.col("low_price") < F.col("_prior_low"))
    found = prior.select("date", "symbol", "security", F.explode(F.array_compact(F.array(high, low))).alias("_broken"))
    found = found.select("date", "symbol", "security", "_broken.*")
    listed = breakouts.select(
        F.col("report_date").alias("date"), "security", "new_status", F.lit(True).alias("reported")
    ).distinct()
    return found.join(listed, ["date", "security", "new_status"], "left").select(
        "date", "symbol", "security", "new_status", "new", "previous",
        F.coalesce("reported", F.lit(False)).alias("reported"),
    )


def with_symbols(movers: DataFrame, breakouts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every report line with the symbol whose price line agrees with it in day, name and prices.

    Companies can share a name, so ``candidates`` counts the symbols that agree
    and ``symbol`` is set only when there is one.
    """
    lines = parsed.filter(F.col("symbol").isNotNull())

    def link(report: DataFrame, priced: DataFrame, keys: list[str]) -> DataFrame:
        found = priced.select(*keys, "symbol").distinct().groupBy(*keys).agg(
            F.count("*").alias("candidates"), F.min("symbol").alias("symbol")
        )
        return report.join(found, keys, "left").select(
            "report", "report_date", "flag", "security", "price", "previous",
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("symbol")).alias("symbol"),
        )

    day = F.col("session_date").alias("report_date")
    closes = lines.select(
        day, "security", "symbol", F.col("close_price").alias("price"), F.col("prev_cl_pr").alias("previous")
    )
    extremes = lines.select(day, "security", "symbol", F.lit("H").alias("flag"), F.col("high_price").alias("price")).union(
        lines.select(day, "security", "symbol", F.lit("L"), "low_price")
    )
    moved = movers.select(
        F.lit("movers").alias("report"), "report_date", F.col("gain_loss").alias("flag"), "security",
        F.col("close_price").alias("price"), F.col("prev_cl_pr").alias("previous"),
    )
    broke = breakouts.select(
        F.lit("breakouts").alias("report"), "report_date", F.col("new_status").alias("flag"), "security",
        F.col("new").alias("price"), "previous",
    )
    return link(moved, closes, ["report_date", "security", "price", "previous"]).unionByName(
        link(broke, extremes, ["report_date", "security", "flag", "price"])
    )
