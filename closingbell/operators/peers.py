"""The stocks whose daily returns move most closely together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 16


def closest_peers(returns: DataFrame, k: int = 10, least: int = 60) -> DataFrame:
    """Per symbol, the ``k`` others with the highest correlation of returns over shared dates.

    ``returns`` (date, symbol, pct_change without nulls) holds a universe and a
    period of limited size: every task compares its share of the symbols with
    all of them as one matrix of symbols by dates. A pair needs ``least`` shared
    dates, and returns that vary on them.
    """
    series = returns.groupBy("symbol").agg(F.collect_list(F.struct("date", "pct_change")).alias("returns"))
    copies = series.select(
        "symbol", "returns", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"),
    ).withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(BLOCKS)) == F.col("block"))

    def compare(table: pa.Table) -> pa.Table:
        # In symbol order, a stable sort by correlation settles ties.
        table = table.sort_by("symbol")
        symbols = table.column("symbol").to_numpy()
        lists = table.column("returns").combine_chunks()
        points = lists.flatten()
        rows = np.repeat(np.arange(len(symbols)), pc.list_value_length(lists).to_numpy())
        days, places = np.unique(points.field("date").cast(pa.int32()).to_numpy(), return_inverse=True)
        known, values = np.zeros((2, len(symbols), len(days)))
        known[rows, places] = 1
        values[rows, places] = points.field("pct_change").to_numpy()
        own = np.flatnonzero(table.column("own").to_numpy())
        found = []
        # Correlations do not change when each series is moved to a mean of zero, and lose fewer digits.
        moved = (values - values.sum(axis=1, keepdims=True) / known.sum(axis=1, keepdims=True)) * known
        for at in own:
            here = known * known[at]
            shared = here.sum(axis=1)
            usable = np.flatnonzero((shared >= least) & (np.arange(len(symbols)) != at))
            here, shared = here[usable], shared[usable, None]
            a, b = moved[at] * here, moved[usable] * here
            a = (a - a.sum(axis=1, keepdims=True) / shared) * here
            b = (b - b.sum(axis=1, keepdims=True) / shared) * here
            varies = np.ones(len(usable), bool)
            for side in (np.broadcast_to(values[at], here.shape), values[usable]):
                varies &= np.where(here > 0, side, np.inf).min(axis=1) < np.where(here > 0, side, -np.inf).max(axis=1)
            a, b, usable, shared = a[varies], b[varies], usable[varies], shared[varies, 0]
            likeness = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            for rank, i in enumerate(np.argsort(-likeness, kind="stable")[:k], 1):
                found.append((symbols[at], rank, symbols[usable[i]], likeness[i], int(shared[i])))
        names = ["symbol", "rank", "peer", "correlation", "shared_dates"]
        types = [pa.string(), pa.int32(), pa.string(), pa.float64(), pa.int64()]
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    return copies.groupBy("block").applyInArrow(
        compare, "symbol string, rank int, peer string, correlation double, shared_dates long"
    )
