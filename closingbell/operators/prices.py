"""Daily price report lines: parsing, bar resolution and quarantine.

A price file mixes equity, bond and index lines.  Every line is parsed into
typed columns; then one bar per (date, symbol) for equities and one per
(date, index) for tracked indices is chosen from the possibly resent and
repeated deliveries: the latest landed delivery wins, a four-digit-year file
beats a two-digit one landed at the same instant, and exact repeats collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.functions.dates import price_file_date, price_file_year_digits
from closingbell.functions.numbers import finite, parse_double_raw, parse_long
from closingbell.functions.text import clean_key

PRICE_COLUMNS: tuple[str, ...] = ("prev_cl_pr", "open_price", "high_price", "low_price", "close_price")
VALUE_COLUMNS: tuple[str, ...] = PRICE_COLUMNS + ("net_trdval", "hi_52_wk", "lo_52_wk")
PARSED_COLUMNS: tuple[str, ...] = (
    "file_name",
    "landed_at",
    "session_date",
    "series",
    "symbol",
    "security",
    "ind_sec",
    "prev_cl_pr",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "net_trdval",
    "hi_52_wk",
    "lo_52_wk",
    "net_trdqty",
)
STOCK_BAR_COLUMNS: tuple[str, ...] = (
    "date",
    "symbol",
    "security",
    "prev_cl_pr",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "net_trdval",
    "net_trdqty",
    "hi_52_wk",
    "lo_52_wk",
)
INDEX_BAR_COLUMNS: tuple[str, ...] = (
    "date",
    "security",
    "prev_cl_pr",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "hi_52_wk",
    "lo_52_wk",
)


def file_dates(raw: DataFrame) -> DataFrame:
    """Session date and year digits of each distinct price file name."""
    names = raw.select("file_name").distinct()
    return names.select(
        "file_name",
        price_file_date("file_name").alias("session_date"),
        price_file_year_digits("file_name").alias("year_digits"),
    )


def parse_lines(raw: DataFrame) -> DataFrame:
    """Parsed lines plus ``year_digits`` of the file name (2, 4 or null).

    The file-name date is resolved once per distinct name and broadcast: the
    names form a small calendar-bounded set (one per delivered file), so the
    per-line work is a hash lookup.  Numbers are parsed in one projection and
    checked for overflow in the next, so each pattern test runs once per value.
    """
    typed = raw.select(
        "file_name",
        "landed_at",
        clean_key("series").alias("series"),
        clean_key("symbol").alias("symbol"),
        clean_key("security").alias("security"),
        clean_key("ind_sec").alias("ind_sec"),
        clean_key("corp_ind").alias("corp_ind"),
        *[parse_double_raw(c).alias(c) for c in VALUE_COLUMNS],
        parse_long("net_trdqty").alias("net_trdqty"),
    )
    checked = typed.select(
        *[finite(c).alias(c) if c in VALUE_COLUMNS else F.col(c) for c in typed.columns]
    )
    dated = checked.join(F.broadcast(file_dates(raw)), "file_name", "left")
    return dated.select(
        "file_name", "landed_at", "session_date", "year_digits", "series", "symbol", "security", "ind_sec",
        "corp_ind", *VALUE_COLUMNS, "net_trdqty",
    )


def parse_price_fields(raw: DataFrame) -> DataFrame:
    """Every raw line with session date, trimmed keys and typed numbers."""
    return parse_lines(raw).select(*PARSED_COLUMNS)


def is_stock_line(cfg: MarketConfig = DEFAULT) -> Column:
    return F.col("session_date").isNotNull() & F.col("symbol").isNotNull() & (F.col("series") == cfg.equity_series)


def is_index_line(cfg: MarketConfig = DEFAULT) -> Column:
    return (
        F.col("session_date").isNotNull()
        & (F.col("ind_sec") == "Y")
        & F.col("series").isNull()
        & F.col("security").isin(*cfg.tracked_indices)
    )


#: Decide between distinct lines of one delivery. Few columns, so that a query on closes does not scan all others.
TIE_COLUMNS: tuple[str, ...] = ("security", "prev_cl_pr", "close_price")


def delivery_order(content: Sequence[str]) -> list[Column]:
    """Newest delivery first; four-digit-year names before two-digit ones, then the largest ``content``."""
    keys = [F.col("landed_at").desc_nulls_last(), F.col("year_digits").desc_nulls_last(), F.col("file_name").desc()]
    return keys + [F.col(c).desc_nulls_last() for c in content]


def resolve_latest(lines: DataFrame, keys: Sequence[str], cluster: str | None = None,
                   content: Sequence[str] = TIE_COLUMNS) -> DataFrame:
    """One line per key: the one the newest delivery supplies.

    With ``cluster`` the lines are hash-partitioned on that single instrument
    column first; the per-key window then needs no shuffle of its own, and
    the per-instrument windows that usually follow (averages, returns) reuse
    the same partitioning instead of shuffling the bars again.  An
    instrument's lines are bounded by sessions times deliveries, so one key
    never outgrows a task.
    """
    if cluster is not None:
        lines = lines.repartition(cluster)
    w = Window.partitionBy(*keys).orderBy(*delivery_order(content))
    return lines.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def stock_lines(parsed: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    return parsed.filter(is_stock_line(cfg))


def index_lines(parsed: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    return parsed.filter(is_index_line(cfg))


def raw_index_lines(raw: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Raw lines of tracked indices, chosen before any number or date is parsed."""
    return raw.filter(
        (clean_key("ind_sec") == "Y")
        & clean_key("series").isNull()
        & clean_key("security").isin(*cfg.tracked_indices)
    )


BAR_COLUMNS: tuple[str, ...] = (
    "kind",
    "date",
    "key",
    "security",
    "prev_cl_pr",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "net_trdval",
    "net_trdqty",
    "hi_52_wk",
    "lo_52_wk",
)
# Which delivery a bar comes from; stored with it, so that a later merge can tell which one is newer.
DELIVERY_COLUMNS: tuple[str, ...] = ("landed_at", "year_digits", "file_name")


def keyed_lines(parsed: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Stock and tracked-index lines tagged with ``kind`` and their ``key``.

    A line can be both (an 'EQ' line flagged as an index of a tracked name
    would need a blank series, so in practice it is one or the other); it
    then counts as a stock line.
    """
    kind = F.when(is_stock_line(cfg), F.lit("stock")).when(is_index_line(cfg), F.lit("index"))
    tagged = parsed.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    key = F.when(F.col("kind") == "stock", F.col("symbol")).otherwise(F.col("security"))
    return tagged.withColumn("key", key).withColumnRenamed("session_date", "date")


def newest_bars(bars: DataFrame) -> DataFrame:
    """One delivered bar per (kind, key, date): the newest delivery's, in whatever order they were merged."""
    chosen = resolve_latest(bars, ["kind", "key", "date"], cluster="key")
    return chosen.select(*BAR_COLUMNS, *DELIVERY_COLUMNS)


def delivered_bars(parsed: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """One bar per (kind, key, date) in a single pass over the parsed lines, with its delivery.

    Index bars carry no traded value or quantity.
    """
    lines = keyed_lines(parsed, cfg)
    is_index = F.col("kind") == "index"
    lines = lines.withColumn("net_trdval", F.when(~is_index, F.col("net_trdval"))).withColumn(
        "net_trdqty", F.when(~is_index, F.col("net_trdqty"))
    )
    return newest_bars(lines)


def price_bars_from_parsed(parsed: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Delivered bars without their delivery."""
    return delivered_bars(parsed, cfg).select(*BAR_COLUMNS)


def stock_bars_of(bars: DataFrame) -> DataFrame:
    """Stock bars from a combined bar table."""
    return bars.filter(F.col("kind") == "stock").select(
        "date", F.col("key").alias("symbol"), *[c for c in STOCK_BAR_COLUMNS if c not in ("date", "symbol")]
    )


def index_bars_of(bars: DataFrame) -> DataFrame:
    """Index bars from a combined bar table."""
    return bars.filter(F.col("kind") == "index").select(
        "date", F.col("key").alias("security"), *[c for c in INDEX_BAR_COLUMNS if c not in ("date", "security")]
    )


def stock_bars_from_parsed(parsed: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    lines = stock_lines(parsed, cfg).withColumnRenamed("session_date", "date")
    return resolve_latest(lines, ["symbol", "date"], cluster="symbol").select(*STOCK_BAR_COLUMNS)


def index_bars_from_parsed(parsed: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    lines = index_lines(parsed, cfg).withColumnRenamed("session_date", "date")
    return resolve_latest(lines, ["security", "date"], cluster="security").select(*INDEX_BAR_COLUMNS)


def stock_bars(raw: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """One clean daily bar per equity symbol and session date."""
    return stock_bars_from_parsed(parse_lines(raw), cfg)


def index_bars(raw: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """One clean daily bar per tracked index and session date."""
    return index_bars_from_parsed(parse_lines(raw), cfg)


def flagged_stock_bars(raw: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Closes of the stock bars, with the corporate-action mark of the line each comes from."""
    lines = stock_lines(parse_lines(raw), cfg).withColumnRenamed("session_date", "date")
    return resolve_latest(lines, ["symbol", "date"], "symbol", [*TIE_COLUMNS, "corp_ind"]).select(
        "date", "symbol", "prev_cl_pr", "close_price", "corp_ind"
    )


def price_bars(raw: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Stock and index bars in one typed table, keyed by (kind, date, key)."""
    return price_bars_from_parsed(parse_lines(raw), cfg)


def quarantined_lines(raw: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Lines set aside, with file name and reason.

    A line is bad when its file name yields no valid session date, or when it
    is an equity line without a symbol.
    """
    parsed = parse_lines(raw)
    reason = F.when(F.col("session_date").isNull(), F.lit("no_session_date")).when(
        (F.col("series") == cfg.equity_series) & F.col("symbol").isNull(), F.lit("equity_without_symbol")
    )
    return parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "file_name", "landed_at", "reason", "series", "symbol", "security"
    )


def one_day_lines(raw: DataFrame, day: Column | None = None) -> DataFrame:
    """Price lines of one session from the file that should supply it.

    The four-digit-year file is chosen when any line of the day has one, else
    the two-digit file; within the chosen name only its latest delivery is
    kept.  ``day`` defaults to the latest session date.  The file is chosen from
    names and landing times alone; its name then filters the scan itself, so that
    only its own lines are read.
    """
    names = raw.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")).select(
        "file_name",
        "landed_at",
        F.struct(
            price_file_date("file_name").alias("date"), price_file_year_digits("file_name").alias("digits")
        ).alias("_session"),
    )
    names = names.filter(F.col("_session.date").isNotNull() if day is None else F.col("_session.date") == day)
    best = names.agg(F.max("_session").alias("_best"))
    chosen = names.join(F.broadcast(best), F.col("_session") == F.col("_best"), "left_semi")
    # The names that one day's file was delivered under: one, or a few that differ in letter case.
    found = [row["file_name"] for row in chosen.select("file_name").distinct().collect()]
    lines = raw.where(F.col("file_name").isin(found)).join(F.broadcast(chosen), ["file_name", "landed_at"], "left_semi")
    return parse_lines(lines).select(*PARSED_COLUMNS)
