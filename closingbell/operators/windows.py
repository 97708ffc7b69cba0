"""Per-instrument time-series operators over daily bars.

All windows are partitioned by the instrument key and ordered by date, so a
window partition holds one instrument's history: its size is bounded by the
number of sessions, whatever the number of instruments.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prices are summed as integers of millionths: exact for values with up to six
# decimals, so a flat window averages to exactly its close.
_SCALE = 1_000_000
# Up to this many units a value is summed exactly; 2,000 such values fit 64 bits.
_EXACT = 4e15


def _windowed_means(
    df: DataFrame, key: Sequence[str], order: str, value: str, windows: Sequence[int], prefix: str, scale: float
) -> DataFrame:
    """Means over the last n rows from running integer sums: sum(i-n+1..i) = cum(i) - cum(i-n).

    Values are summed as exact integers (after multiplying by ``scale``), so
    the difference of running sums is exact and each row costs O(1) per
    window instead of re-adding n values.  Values too large for exact integers
    are summed apart, as doubles.  A mean is kept only when all n rows exist and
    none is null.
    """
    ordered = Window.partitionBy(*key).orderBy(order)
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    large = F.abs(F.col(value)) > F.lit(_EXACT / scale)
    whole = F.when(~large, F.col(value))
    units = F.floor(whole * F.lit(scale) + F.lit(0.5)) if scale != 1.0 else whole.cast("bigint")
    staged = df.select(
        "*",
        F.sum(F.coalesce(units, F.lit(0))).over(running).alias("_cum"),
        F.sum(F.when(large, F.col(value).cast("double")).otherwise(0.0)).over(running).alias("_big"),
        F.count(F.col(value)).over(running).alias("_cnt"),
        F.row_number().over(ordered).alias("_rn"),
    )
    outs = []
    for n in windows:
        total = F.col("_cum") - F.coalesce(F.lag("_cum", n).over(ordered), F.lit(0))
        big = F.col("_big") - F.coalesce(F.lag("_big", n).over(ordered), F.lit(0.0))
        present = F.col("_cnt") - F.coalesce(F.lag("_cnt", n).over(ordered), F.lit(0))
        full = (F.col("_rn") >= n) & (present == n)
        outs.append(F.when(full, total.cast("double") / F.lit(float(n) * scale) + big / n).alias(f"{prefix}{n}"))
    return staged.select("*", *outs).drop("_cum", "_big", "_cnt", "_rn")


def moving_averages(
    df: DataFrame,
    key: str | Sequence[str],
    windows: Sequence[int],
    value: str = "close_price",
    order: str = "date",
    prefix: str = "ma_",
) -> DataFrame:
    """Add ``ma_<n>``: the mean of ``value`` over this row and the n - 1 before it.

    Rows are counted, not days.  The mean is null unless all n rows exist and
    none of their values is null.  Prices are summed as integers of
    millionths, exact for values with up to six decimals, so a flat window
    averages to exactly its close.  All windows share one sort.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return _windowed_means(df, keys, order, value, windows, prefix, float(_SCALE))


def rolling_mean_exact_count(
    df: DataFrame, key: str | Sequence[str], value: str, n: int, out: str, order: str = "date"
) -> DataFrame:
    """Mean of an integer column over n rows, null unless all n are present."""
    keys = [key] if isinstance(key, str) else list(key)
    means = _windowed_means(df, keys, order, value, [n], "_mean_", 1.0)
    return means.withColumnRenamed(f"_mean_{n}", out)


def ema(
    df: DataFrame,
    key: str,
    spans: Sequence[int],
    value: str = "close_price",
    order: str = "date",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Exponential moving averages ``ema_<n>`` with alpha = 2 / (n + 1).

    The recursion has no window-frame form, so each instrument's history (one
    group, bounded by the number of sessions) is folded in a pandas function.
    Null closes are skipped and get a null average.
    """
    cols = [key, order, value, *keep]
    fields = [T.StructField(c, df.schema[c].dataType) for c in cols]
    fields += [T.StructField(f"ema_{n}", T.DoubleType()) for n in spans]
    schema = T.StructType(fields)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        closes = pdf[value].astype("float64").dropna()
        for n in spans:
            pdf[f"ema_{n}"] = closes.ewm(span=n, adjust=False, min_periods=n).mean()
        return pdf

    out = df.select(*cols).groupBy(key).applyInPandas(fold, schema)
    # pandas carries missing doubles as NaN; the tables use SQL nulls.
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    return out.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else F.col(c) for c in out.columns])


def adjusted_for_actions(bars: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Closes and averages made comparable across splits and bonus issues.

    On a row with a ``corp_ind`` mark the exchange restates the previous close;
    its ratio to the close published before rescales all earlier rows.  Rows
    without a usable ratio change nothing.
    """
    history = Window.partitionBy("symbol").orderBy("date")
    before = F.last("close_price", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    usable = F.col("corp_ind").isNotNull() & (F.col("prev_cl_pr") > 0) & (F.col("_before") > 0)
    ratios = bars.withColumn("_before", before).withColumn(
        "_ratio", F.when(usable, F.col("prev_cl_pr") / F.col("_before")).otherwise(1.0)
    )
    # Newest first, the frame of later rows only ever grows, so each row costs one product.
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    adjusted = ratios.select(
        "date", "symbol", "close_price", F.coalesce(F.product("_ratio").over(later), F.lit(1.0)).alias("factor")
    ).withColumn("adjusted_close", F.col("close_price") * F.col("factor"))
    means = []
    for n in windows:
        last = history.rowsBetween(1 - n, 0)
        full = F.count("adjusted_close").over(last) == n
        means.append(F.when(full, F.avg("adjusted_close").over(last)).alias(f"ma_{n}"))
    return adjusted.select("*", *means)


def trailing_returns(
    df: DataFrame,
    key: str,
    value: str = "close_price",
    order: str = "date",
    horizons: Sequence[tuple[str, str]] = (
        ("ret_1w", "INTERVAL 7 DAYS"),
        ("ret_1m", "INTERVAL 1 MONTH"),
        ("ret_6m", "INTERVAL 6 MONTHS"),
        ("ret_1y", "INTERVAL 12 MONTHS"),
    ),
) -> DataFrame:
    """Returns against the last non-null close on or before date minus each horizon.

    The base is an as-of lookup expressed as a RANGE frame ending at the
    horizon; month arithmetic clamps to the month end (31 March minus one
    month is the last day of February).
    """
    exprs = []
    for name, interval in horizons:
        base = (
            f"last({value}, true) OVER (PARTITION BY {key} ORDER BY {order} "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {interval} PRECEDING)"
        )
        exprs.append(F.try_divide(F.col(value), F.expr(base)).alias(f"_{name}"))
    out = df.select("*", *exprs)
    for name, _ in horizons:
        out = out.withColumn(name, (F.col(f"_{name}") - F.lit(1.0))).drop(f"_{name}")
    return out


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (pass descending columns for 'last wins')."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
