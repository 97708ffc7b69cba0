"""What is known of each listed stock at every market-cap snapshot, and an index built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.operators.sectors import with_sector
from closingbell.operators.universe import mcap_order


def listed_stocks(snapshots: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """One row per snapshot and equity symbol: its name, largest market cap and number of shares."""
    lines = snapshots.filter(
        F.col("snapshot_date").isNotNull() & (F.col("series") == cfg.equity_series) & (F.col("symbol") != "")
    )
    return lines.groupBy("snapshot_date", "symbol").agg(
        F.min("security_name").alias("security_name"), F.max("mcap").alias("mcap"), F.max("issue_size").alias("shares")
    )


def largest_by_snapshot(listed: DataFrame, n: int) -> DataFrame:
    """The ``n`` largest stocks of each snapshot with their rank; only n rows per task and snapshot are shuffled."""
    by_size = Window.partitionBy("snapshot_date").orderBy(*mcap_order())
    return listed.withColumn("rank", F.row_number().over(by_size)).filter(F.col("rank") <= n)


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """The snapshots in order, each with its number and the date of the next (calendar-bounded)."""
    dates = snapshots.select("snapshot_date").filter(F.col("snapshot_date").isNotNull()).distinct()
    order = Window.orderBy("snapshot_date")
    return dates.select(
        "snapshot_date", F.row_number().over(order).alias("number"), F.lead("snapshot_date").over(order).alias("next_date")
    )


def metadata_periods(snapshots: DataFrame, sector_map: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Name, sector and size class of each symbol, with the period in which all three held.

    A period ends at the first snapshot that lists the symbol differently or not
    at all; the end is null while it lasts.
    """
    listed = listed_stocks(snapshots, cfg)
    ranks = largest_by_snapshot(listed, cfg.mid_cap_rank).select("snapshot_date", "symbol", "rank")
    size_class = (
        F.when(F.col("mcap").isNull(), F.lit(None).cast("string"))
        .when(F.col("rank") <= cfg.large_cap_rank, "Large")
        .when(F.col("rank").isNotNull(), "Mid")
        .otherwise("Small")
    )
    ranked = listed.join(ranks, ["snapshot_date", "symbol"], "left").select(
        F.col("snapshot_date").alias("date"), "symbol", "security_name", size_class.alias("market_cap_category")
    )
    numbered = with_sector(ranked, sector_map).withColumnRenamed("date", "snapshot_date").join(
        F.broadcast(snapshot_dates(snapshots)), "snapshot_date"
    )
    # Within equal attributes, consecutive snapshots keep the same distance to their row number.
    attributes = ["symbol", "security_name", "sector", "market_cap_category"]
    place = F.row_number().over(Window.partitionBy(*attributes).orderBy("number"))
    return numbered.withColumn("_run", F.col("number") - place).groupBy(*attributes, "_run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max(F.struct("number", "next_date"))["next_date"].alias("valid_to")
    ).select("symbol", "valid_from", "valid_to", "security_name", "sector", "market_cap_category")


def largest_stocks_index(bars: DataFrame, snapshots: DataFrame, index_returns: DataFrame,
                         benchmark: str = "Mkt 500", cfg: MarketConfig = DEFAULT) -> DataFrame:
    """A share-weighted index of the largest stocks, beside a published index.

    The members of a date come from the last snapshot before it, so nothing
    later than the date has a part in its value.
    """
    members = largest_by_snapshot(listed_stocks(snapshots, cfg), cfg.universe_size).filter(F.col("shares") > 0)
    days = bars.select("date").distinct().select("date", F.lit(None).cast("date").alias("snapshot_date"))
    marks = snapshot_dates(snapshots).select(F.col("snapshot_date").alias("date"), "snapshot_date")
    # A snapshot of the same date sorts after the day itself.
    before = Window.orderBy("date", F.col("snapshot_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    known = (
        days.unionByName(marks)
        .select("date", F.col("snapshot_date").isNull().alias("_day"), F.last("snapshot_date", True).over(before).alias("snapshot_date"))
        .filter("_day").drop("_day")
    )
    priced = bars.filter((F.col("close_price") > 0) & (F.col("prev_cl_pr") > 0)).select(
        "date", "symbol", "close_price", "prev_cl_pr"
    )
    value, previous = (F.sum(F.col("shares") * F.col(price)) for price in ("close_price", "prev_cl_pr"))
    daily = (
        priced.join(F.broadcast(known), "date")
        .join(members.select("snapshot_date", "symbol", "shares"), ["snapshot_date", "symbol"])
        .groupBy("date").agg(F.count("*").alias("members"), (value / previous - 1).alias("index_return"))
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    published = index_returns.filter(F.col("security") == benchmark).select("date", F.col("pct_change").alias("benchmark_return"))
    return daily.withColumn("level", 100 * F.product(1 + F.col("index_return")).over(so_far)).join(
        published, "date", "left"
    ).select("date", "members", "index_return", "level", "benchmark_return")
