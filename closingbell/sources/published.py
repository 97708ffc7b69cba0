"""Published CSV files read back as typed tables.

Two scripts have written these files over time, one with dates as YYYY-MM-DD and
one as DD-MM-YYYY, so a table can hold a day in both forms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.operators.stocks import STOCK_TABLE_COLUMNS
from closingbell.operators.windows import keep_last

# Options under which text survives writing and reading: quotes are doubled and padding is kept.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
KEYS = {"stocks_data": ("date", "symbol"), "indices": ("date", "security"), "index_pct": ("date",)}


def column_types(table: str, cfg: MarketConfig = DEFAULT) -> dict[str, str]:
    """Column types of the published tables that hold a history."""
    if table == "index_pct":
        columns = ("date", *cfg.index_columns)
    else:
        stock_only = ("symbol", "adjusted_pe", "mcap", "net_trdval") if table == "indices" else ()
        columns = tuple(c for c in STOCK_TABLE_COLUMNS if c not in stock_only)
    text = {"date": "date", "symbol": "string", "security": "string"}
    return {c: text.get(c, "double") for c in columns}


def read_published_csv(spark: SparkSession, path: str, table: str, keys: Sequence[str] | None = None,
                       cfg: MarketConfig = DEFAULT) -> DataFrame:
    """A published table from its CSV files, one row per key.

    A key stored under both date forms is the same row written twice; the
    DD-MM-YYYY one, which the daily script appends, is kept.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    whole, daily = F.try_to_date("date", "yyyy-MM-dd"), F.try_to_date("date", "dd-MM-yyyy")
    types = column_types(table, cfg)
    typed = raw.select(
        whole.isNull().alias("_daily"),
        F.coalesce(whole, daily).alias("date"),
        *[F.col(c).cast(kind).alias(c) for c, kind in types.items() if c != "date"],
    )
    order = [F.desc("_daily"), *[F.desc(c) for c in types]]
    return keep_last(typed, keys or KEYS[table], order).select(*types)
