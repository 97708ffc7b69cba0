"""Report feeds: market-cap and P/E snapshots, movers and 52-week breakouts.

Each report is typed, trimmed and deduplicated with its date taken from the
file name.  History is kept by snapshot or report date; the lookups used to
enrich prices take the newest snapshot only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.functions.dates import breakout_file_date, mcap_file_date, movers_file_date, pe_file_date
from closingbell.functions.numbers import parse_double, parse_long
from closingbell.functions.text import strip_ws

MCAP_COLUMNS = (
    "snapshot_date",
    "symbol",
    "series",
    "security_name",
    "category",
    "face_value",
    "issue_size",
    "close_price",
    "mcap",
)
PE_COLUMNS = ("snapshot_date", "symbol", "series", "security", "symbol_pe", "adjusted_pe")
MOVER_COLUMNS = ("report_date", "gain_loss", "security", "series", "close_price", "prev_cl_pr")
BREAKOUT_COLUMNS = ("report_date", "security", "new", "previous", "new_status")


def _mcap_value_column(df: DataFrame) -> str:
    """The market-cap column, whatever case or spelling the header used."""
    for c in df.columns:
        norm = c.strip().lower().replace(" ", "_")
        if norm in ("mcap", "market_cap_rs", "market_cap(rs.)", "market_cap_(rs.)", "market_cap"):
            return c
    raise ValueError(f"no market-cap column among {df.columns}")


def mcap_snapshots(raw: DataFrame) -> DataFrame:
    """Every market-cap line typed and cleaned, identical lines once."""
    value = _mcap_value_column(raw)
    return raw.select(
        mcap_file_date("file_name").alias("snapshot_date"),
        strip_ws("symbol").alias("symbol"),
        strip_ws("series").alias("series"),
        strip_ws("security_name").alias("security_name"),
        F.col("category"),
        parse_double("face_value").alias("face_value"),
        parse_long("issue_size").alias("issue_size"),
        parse_double("close_price").alias("close_price"),
        parse_double(value).alias("mcap"),
    ).dropDuplicates()


def pe_snapshots(raw: DataFrame) -> DataFrame:
    """Every P/E line typed and cleaned, identical lines once.  Negative P/Es stay."""
    return raw.select(
        pe_file_date("file_name").alias("snapshot_date"),
        strip_ws("symbol").alias("symbol"),
        strip_ws("series").alias("series"),
        strip_ws("security").alias("security"),
        parse_double("symbol_pe").alias("symbol_pe"),
        parse_double("adjusted_pe").alias("adjusted_pe"),
    ).dropDuplicates()


def movers_reports(raw: DataFrame) -> DataFrame:
    """Gainers ('G') and losers ('L') lines with report date; others dropped.

    The flag is matched untrimmed and case-sensitively.  Names are trimmed
    before deduplication, so a name listed padded and unpadded counts once.
    """
    return (
        raw.filter(F.col("gain_loss").isin("G", "L"))
        .select(
            movers_file_date("file_name").alias("report_date"),
            F.col("gain_loss"),
            strip_ws("security").alias("security"),
            F.col("series"),
            parse_double("close_price").alias("close_price"),
            parse_double("prev_cl_pr").alias("prev_cl_pr"),
        )
        .dropDuplicates()
    )


def breakout_reports(raw: DataFrame) -> DataFrame:
    """New 52-week highs ('H') and lows ('L') with report date, trimmed, deduplicated."""
    return raw.select(
        breakout_file_date("file_name").alias("report_date"),
        strip_ws("security").alias("security"),
        parse_double("new").alias("new"),
        parse_double("previous").alias("previous"),
        F.col("new_status"),
    ).dropDuplicates()


def newest(df: DataFrame, date_col: str) -> DataFrame:
    """Rows at the table-wide newest ``date_col``, via a one-row broadcast."""
    top = df.agg(F.max(date_col).alias("_newest"))
    return df.join(F.broadcast(top), F.col(date_col) == F.col("_newest"), "left_semi")


def mcap_lookup(snapshots: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """One market cap per equity symbol from the newest snapshot (largest value)."""
    latest = newest(snapshots.filter(F.col("snapshot_date").isNotNull()), "snapshot_date")
    eq = latest.filter((F.col("series") == cfg.equity_series) & (F.col("symbol") != ""))
    return eq.groupBy("symbol").agg(F.max("mcap").alias("mcap"))


def pe_lookup(snapshots: DataFrame) -> DataFrame:
    """One adjusted P/E per symbol from the newest P/E snapshot (largest value)."""
    latest = newest(snapshots.filter(F.col("snapshot_date").isNotNull()), "snapshot_date")
    named = latest.filter(F.col("symbol") != "")
    return named.groupBy("symbol").agg(F.max("adjusted_pe").alias("adjusted_pe"))


def mcap_by_snapshot(snapshots: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Largest equity market cap per (snapshot_date, symbol), for point-in-time joins."""
    eq = snapshots.filter(
        (F.col("series") == cfg.equity_series) & (F.col("symbol") != "") & F.col("snapshot_date").isNotNull()
    )
    return eq.groupBy("snapshot_date", "symbol").agg(F.max("mcap").alias("mcap"))


def pe_by_snapshot(snapshots: DataFrame) -> DataFrame:
    """Largest adjusted P/E per (snapshot_date, symbol), any series."""
    named = snapshots.filter((F.col("symbol") != "") & F.col("snapshot_date").isNotNull())
    return named.groupBy("snapshot_date", "symbol").agg(F.max("adjusted_pe").alias("adjusted_pe"))
