"""Universe selection: the largest stocks by market capitalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig


def mcap_order() -> list[Column]:
    """Largest cap first, missing caps last, ties by symbol (binary order)."""
    return [F.col("mcap").desc_nulls_last(), F.col("symbol").asc()]


def top_by_mcap(lookup: DataFrame, n: int = DEFAULT.universe_size) -> DataFrame:
    """The ``n`` symbols with the largest market cap, ranked 1 to n.

    ``limit`` after ``orderBy`` plans as a distributed top-k
    (TakeOrderedAndProject); only the n winners reach the ranking window.
    """
    top = lookup.select("symbol", "mcap").orderBy(*mcap_order()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*mcap_order())).cast("int").alias("rank"), "symbol", "mcap"
    )


def bounded_side(df: DataFrame, max_rows: int, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Broadcast ``df`` when its row count is statically bounded by a small number."""
    return F.broadcast(df) if max_rows <= cfg.broadcast_row_limit else df


def restrict_to(df: DataFrame, keys: DataFrame, on: str | Sequence[str], max_keys: int | None,
                cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``; broadcast only with a known small bound."""
    right = bounded_side(keys, max_keys, cfg) if max_keys is not None else keys
    return df.join(right, on, "left_semi").select(*df.columns)


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Dense 1..n row numbers under ``order`` without a single-partition window.

    Rows are range-partitioned on the order, numbered inside each range, and
    offset by the sizes of the ranges before it (one small row per range).
    The ranged rows are checkpointed first, which also cuts the lineage.
    """
    from closingbell.session import shared_root

    # The range assignment comes from sampling, so both branches below must
    # read one materialised copy: a reliable checkpoint in the shared folder.
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def cap_category(lookup: DataFrame, large: int = DEFAULT.large_cap_rank, mid: int = DEFAULT.mid_cap_rank) -> DataFrame:
    """Large / Mid / Small by market-cap rank over every symbol of the lookup."""
    ranked = global_rank(lookup.select("symbol", "mcap"), mcap_order())
    category = (
        F.when(F.col("mcap").isNull(), F.lit(None).cast("string"))
        .when(F.col("rank") <= large, F.lit("Large"))
        .when(F.col("rank") <= mid, F.lit("Mid"))
        .otherwise(F.lit("Small"))
    )
    return ranked.select("symbol", "mcap", "rank", category.alias("category"))


def rebalance(frozen_symbols: DataFrame, fresh: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compare a frozen universe with a fresh top-N: kept, enters or leaves."""
    frozen = frozen_symbols.select("symbol").distinct().withColumn("_frozen", F.lit(True))
    fr = fresh.select("symbol", F.col("rank").alias("fresh_rank"), F.lit(True).alias("_fresh"))
    both = frozen.join(fr, "symbol", "full_outer")
    status = (
        F.when(F.col("_frozen") & F.col("_fresh"), F.lit("kept"))
        .when(F.col("_fresh"), F.lit("enters"))
        .otherwise(F.lit("leaves"))
    )
    return both.join(lookup.select("symbol", "mcap"), "symbol", "left").select(
        "symbol", status.alias("status"), F.col("fresh_rank").cast("int"), "mcap"
    )
