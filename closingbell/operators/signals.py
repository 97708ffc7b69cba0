"""How market signals go with the later returns of an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.numbers import safe_ratio

HORIZONS = ("1w", "1m")


def later_returns(closes: DataFrame) -> DataFrame:
    """Return of one index (date, close_price) over the week and the month after each of its dates.

    The last close up to the end of the horizon counts. A horizon that ends after
    the newest row has no return yet.
    """
    end = F.when(F.col("horizon") == "1w", F.date_add("date", 7)).otherwise(F.add_months("date", 1))
    rows = closes.select("date", "close_price", F.explode(F.array(*map(F.lit, HORIZONS))).alias("horizon"))
    found = F.when(F.col("close_price").isNotNull(), F.struct("date", "close_price"))
    known = rows.select("horizon", F.col("date").alias("_at"), F.lit(0).alias("_asks"), found.alias("_close"),
                        F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias("_own"))
    asked = rows.select("horizon", end.alias("_at"), F.lit(1).alias("_asks"),
                        F.lit(None).cast(known.schema["_close"].dataType).alias("_close"), "date",
                        F.col("close_price").alias("_own"))
    # Closes and the ends of horizons in date order: each end takes the last close seen.
    upto = Window.partitionBy("horizon").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.max(F.when(F.col("_asks") == 0, F.col("_at"))).over(Window.partitionBy("horizon"))
    carried = known.unionByName(asked).select(
        "horizon", "_at", "_asks", "date", "_own", F.last("_close", True).over(upto).alias("_last"), newest.alias("_newest")
    )
    usable = (F.col("_last.date") > F.col("date")) & (F.col("_at") <= F.col("_newest"))
    return carried.filter("_asks = 1").select(
        "date", "horizon", F.when(usable, safe_ratio(F.col("_last.close_price"), F.col("_own")) - 1).alias("later_return")
    )


def signal_correlations(signals: DataFrame, returns: DataFrame, names: list[str]) -> DataFrame:
    """Per signal and horizon: Pearson's correlation of ``value`` with the later return, over all dates that have both.

    Every pair has a row. The correlation is null with fewer than two dates, or
    when either side is the same on all of them.
    """
    a, b = F.col("value"), F.col("later_return")
    both = signals.join(returns, "date").filter(a.isNotNull() & b.isNotNull())
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    found = both.groupBy("signal", "horizon").agg(
        F.count("*").alias("dates"),
        F.when(varies, safe_ratio(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))).alias("correlation"),
    )
    pairs = signals.sparkSession.createDataFrame([(s, h) for s in names for h in HORIZONS], "signal string, horizon string")
    return pairs.join(found, ["signal", "horizon"], "left").fillna(0, ["dates"])
