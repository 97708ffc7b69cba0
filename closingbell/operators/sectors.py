"""Sector assignment of stocks and sector aggregates over the universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.numbers import safe_ratio
from closingbell.functions.text import strip_ws


def sector_assignments(sector_map: DataFrame) -> DataFrame:
    """One sector per (trimmed symbol, effective_date); ties by sector name."""
    m = sector_map.select(strip_ws("symbol").alias("symbol"), "sector", "effective_date")
    m = m.filter(F.col("symbol").isNotNull() & F.col("effective_date").isNotNull())
    return m.groupBy("symbol", "effective_date").agg(F.min("sector").alias("sector"))


def with_sector(rows: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Attach the sector in force on each row's date (as-of join on the symbol).

    The assignments are interleaved with the rows in one window per symbol
    ordered by date, and the last assignment seen is carried forward, so no
    row is paired with more than the single assignment that applies to it.
    """
    assign = sector_assignments(sector_map)
    cols = rows.columns
    tagged = rows.select(*cols, F.lit(1).alias("_is_row"), F.lit(None).cast("string").alias("_sector"))
    marks = assign.select(
        *[
            F.col("symbol") if c == "symbol" else F.col("effective_date").alias("date") if c == "date"
            else F.lit(None).cast(rows.schema[c].dataType).alias(c)
            for c in cols
        ],
        F.lit(0).alias("_is_row"),
        F.col("sector").alias("_sector"),
    )
    w = Window.partitionBy("symbol").orderBy("date", "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    both = tagged.unionByName(marks).withColumn("sector", F.last("_sector", ignorenulls=True).over(w))
    return both.filter(F.col("_is_row") == 1).drop("_is_row", "_sector")


def sector_pe(latest_rows_with_sector: DataFrame) -> DataFrame:
    """Market-cap-weighted P/E per sector over positive P/Es and caps."""
    r = latest_rows_with_sector.filter(
        F.col("sector").isNotNull() & (F.col("mcap") > 0) & (F.col("adjusted_pe") > 0)
    )
    agg = r.groupBy("sector").agg(
        F.sum("mcap").alias("total_mcap"),
        F.sum(F.col("mcap") / F.col("adjusted_pe")).alias("_earnings"),
        F.count(F.lit(1)).alias("stocks"),
    )
    return agg.select("sector", safe_ratio(F.col("total_mcap"), F.col("_earnings")).alias("sector_pe"), "stocks",
                      "total_mcap")


def sector_breadth(stocks_with_sector: DataFrame) -> DataFrame:
    """Per (date, sector): rows and the share above the 50 and 200-row averages."""
    r = stocks_with_sector.filter(F.col("sector").isNotNull())
    c = F.col("close_price")
    agg = r.groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count_if(c.isNotNull() & F.col("ma_50").isNotNull()).alias("eligible_50"),
        F.count_if(c > F.col("ma_50")).alias("_above_50"),
        F.count_if(c.isNotNull() & F.col("ma_200").isNotNull()).alias("eligible_200"),
        F.count_if(c > F.col("ma_200")).alias("_above_200"),
    )
    return agg.select(
        "date", "sector", "stocks",
        "eligible_50", safe_ratio(F.col("_above_50"), F.col("eligible_50")).alias("share_50"),
        "eligible_200", safe_ratio(F.col("_above_200"), F.col("eligible_200")).alias("share_200"),
    )


def contributions(bars: DataFrame, sector_map: DataFrame, index_returns: DataFrame) -> DataFrame:
    """How much each stock moved its sector, weighted by the market cap known before the day.

    ``bars`` holds date, symbol, pct_change and the ``mcap`` in force on the date.
    The sector index's own return stands beside the sum of the contributions.
    """
    before = F.lag("mcap").over(Window.partitionBy("symbol").orderBy("date"))
    rows = with_sector(bars.select("date", "symbol", "pct_change", before.alias("_cap")), sector_map)
    rows = rows.filter(F.col("sector").isNotNull() & F.col("pct_change").isNotNull() & (F.col("_cap") > 0))
    sector = Window.partitionBy("date", "sector")
    weighted = rows.withColumn("weight", F.col("_cap") / F.sum("_cap").over(sector)).withColumn(
        "contribution", F.col("weight") * F.col("pct_change")
    )
    published = index_returns.select("date", F.col("security").alias("sector"), F.col("pct_change").alias("index_return"))
    return weighted.withColumn("sector_return", F.sum("contribution").over(sector)).join(
        published, ["date", "sector"], "left"
    ).select("date", "symbol", "sector", "pct_change", "weight", "contribution", "sector_return", "index_return")
