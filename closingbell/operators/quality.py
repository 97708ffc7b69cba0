"""Feed validation and audit: per-file quality, redelivery audit, stage counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.config import DEFAULT, MarketConfig
from closingbell.functions.dates import price_file_date
from closingbell.functions.numbers import parse_double
from closingbell.functions.text import clean_key, is_padded, strip_ws
from closingbell.operators.prices import PRICE_COLUMNS, VALUE_COLUMNS, delivery_order, index_lines, stock_lines


def line_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a line's fields, each with its length before it, so that only identical lines agree."""
    fields = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def price_file_quality(raw: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per delivered file: line counts, repeats and bad fields, and a validity flag.

    Each line is reduced to a digest and its marks before identical lines are
    collapsed with their multiplicity, so that no whole line is shuffled; then
    every count is a weighted sum per delivery.
    """
    series = clean_key("series")
    close_bad = parse_double("close_price").isNull()
    any_bad = close_bad
    for c in PRICE_COLUMNS:
        any_bad = any_bad | parse_double(c).isNull()
    marks = {
        "stock_lines": series == cfg.equity_series,
        "index_lines": (strip_ws("ind_sec") == "Y") & series.isNull(),
        "bad_close": close_bad,
        "bad_any": any_bad,
        "padded_keys": is_padded("symbol") | is_padded("security"),
    }
    delivery = ["file_name", "landed_at"]
    distinct = raw.select(
        *delivery,
        line_digest([c for c in raw.columns if c not in delivery]).alias("_line"),
        *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in marks.items()],
    ).groupBy(*delivery, "_line", *marks).agg(F.count(F.lit(1)).alias("_copies"))
    k = F.col("_copies")
    per_file = distinct.groupBy(*delivery).agg(
        F.sum(k).cast("bigint").alias("lines"),
        (F.sum(k) - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        *[F.sum(F.when(F.col(name), k).otherwise(F.lit(0))).cast("bigint").alias(name) for name in marks],
    )
    sd = price_file_date("file_name")
    return per_file.select(
        "file_name", "landed_at", sd.alias("session_date"), "lines", "repeated", "stock_lines", "index_lines",
        "bad_close", "bad_any", "padded_keys", (sd.isNotNull() & (F.col("bad_close") == 0)).alias("valid"),
    )


def resolve_redeliveries(parsed: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Keys with more than one line: deliveries involved, which one is kept, and whether values differ."""
    s = stock_lines(parsed, cfg).withColumn("kind", F.lit("stock")).withColumn("key", F.col("symbol"))
    i = index_lines(parsed, cfg).withColumn("kind", F.lit("index")).withColumn("key", F.col("security"))
    cols = ["session_date", "kind", "key", "file_name", "landed_at", "year_digits", *VALUE_COLUMNS, "net_trdqty",
            "security"]
    lines = s.select(*cols).unionByName(i.select(*cols))
    keys = ["session_date", "kind", "key"]
    content = [c for c in ("security", *VALUE_COLUMNS, "net_trdqty")]
    w = Window.partitionBy(*keys).orderBy(*delivery_order(content))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    marked = lines.select(
        *keys, "file_name", "landed_at",
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"),
        F.first(F.struct("file_name", "landed_at")).over(whole).alias("_kept"),
        (~values.eqNullSafe(F.first(values).over(whole))).alias("_differs"),
    ).filter(F.col("_n") > 1)
    return marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("file_name", "landed_at")).alias("files"),
        F.first("_kept.file_name").alias("kept_file"),
        F.first("_kept.landed_at").alias("kept_landed_at"),
        F.max("_differs").alias("changed"),
    )


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count, as a single union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
