"""Structured Streaming jobs over landed price files.

Each newly landed file is applied once: the stream's checkpoint records
which files were consumed, and every micro-batch upserts its lines into the
published tables and publishes a new version.  Re-running a batch after a
failure is harmless because the upsert replaces rows by key.  There is no
watermark: a late or resent day is applied, never dropped.  Row-count
windows cannot run on a stream, so each batch recomputes them on the
published tables inside ``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closingbell.config import DEFAULT, MarketConfig
from closingbell.operators import indices as idx
from closingbell.operators import prices, stocks
from closingbell.plans import build, update
from closingbell.sources.feeds import PRICE_CSV_SCHEMA, RAW_PRICE_SCHEMA
from closingbell.sources.warehouse import Warehouse

#: Tables that the update stream keeps in monthly parts.
MONTHLY = ("price_bars",)


def landed_lines(spark: SparkSession, landing: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw price lines of files landing in ``landing``, oldest file first.

    ``parquet`` landings carry ``file_name`` and ``landed_at`` in the rows;
    for ``csv`` landings they come from the file's name and modification time,
    only price files are read, and a header in another order stops the stream.
    Files are read whatever their age.
    """
    reader = spark.readStream.option("maxFileAge", "365000d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        df = (
            reader.schema(PRICE_CSV_SCHEMA)
            .option("header", True)
            .option("enforceSchema", False)
            .option("pathGlobFilter", "[Pp][Dd]*.csv")
            .csv(landing)
        )
        return df.select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            *PRICE_CSV_SCHEMA.fieldNames(),
        )
    return reader.schema(RAW_PRICE_SCHEMA).parquet(landing)


def in_months_of(incoming: DataFrame) -> Column:
    """Whether a date is in a month that ``incoming`` has a date in; scans skip the other months."""
    found = F.lit(False)
    for row in incoming.select(F.trunc("date", "month").alias("first")).distinct().collect():
        first = F.lit(row["first"])
        found = found | F.col("date").between(first, F.last_day(first))
    return found


def _start(lines: DataFrame, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_updates(
    spark: SparkSession,
    landing: str,
    warehouse_root: str,
    checkpoint: str,
    snapshot_inputs: build.Inputs,
    cfg: MarketConfig = DEFAULT,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    with_breadth: bool = False,
) -> StreamingQuery:
    """Keep all seven published tables (and optionally daily breadth) current.

    The warehouse must already hold a published build.  ``price_bars`` holds all
    symbols and the whole history, so it is kept in monthly parts and a batch
    reads and writes only the months it has lines of; a table in one piece is
    split by the first batch.  With ``with_breadth`` the ``breadth`` table is
    maintained too: after each batch only the dates from the earliest incoming
    date on are recomputed (later rows of a symbol are the only ones whose
    averages can change), earlier dates are kept.
    """
    wh = Warehouse(spark, warehouse_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        stored = {name: wh.read(name) for name in ("stocks_data", "price_bars")}
        parts = wh.part_paths("price_bars")
        monthly = {} if "" in parts else parts
        tables = update.apply_days(stored, batch, snapshot_inputs, cfg)

        def price_bars(written):
            changed = stored["price_bars"].where(in_months_of(written["incoming_bars"]))
            return prices.newest_bars(changed.unionByName(written["incoming_bars"]))

        def stocks_data(written):
            # Bars of the other months are as the stock table holds them, without those of other symbols.
            bars, old = prices.stock_bars_of(written["price_bars"]), stored["stocks_data"]
            changed = in_months_of(written["incoming_bars"])
            fields = update.STOCK_BAR_FIELDS
            bars = bars.where(changed).select(*fields).unionByName(old.where(~changed).select(*fields))
            return stocks.with_stock_averages(update.frozen_stocks(bars, old, snapshot_inputs, cfg), cfg)

        if monthly:
            tables |= {"price_bars": price_bars, "stocks_data": stocks_data}
        if with_breadth:
            old = wh.read("breadth")

            def breadth(written):
                # Without any incoming bar no date is recomputed.
                first_day = written["incoming_bars"].agg(
                    F.coalesce(F.min("date"), F.lit(dt.date.max)).alias("_from"))
                fresh = stocks.stocks_breadth_from(written["stocks_data"], first_day, cfg)
                kept = old.join(F.broadcast(first_day), F.col("date") < F.col("_from"), "left_semi")
                return kept.unionByName(fresh)

            tables["breadth"] = breadth
        build.publish(wh, tables, month_parts=MONTHLY, reuse={"price_bars": monthly})

    return _start(landed_lines(spark, landing, fmt, max_files_per_trigger), apply, checkpoint, available_now)


def stream_index_returns(
    spark: SparkSession,
    landing: str,
    warehouse_root: str,
    checkpoint: str,
    cfg: MarketConfig = DEFAULT,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the index table, its return matrix and the latest labelled row current.

    The warehouse must hold ``price_bars``, which may be empty.  For each
    (date, index) the newest delivery wins, whatever the batches, and the matrix
    is re-derived, so it always equals the matrix of all lines seen so far.
    Index lines are few among the landed ones, so they are picked before parsing
    and kept while the batch is applied: the landed files are read once.
    """
    wh = Warehouse(spark, warehouse_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = prices.raw_index_lines(batch, cfg).persist()
        try:
            if not lines.isEmpty() or not batch.isEmpty():
                publish(lines)
        finally:
            lines.unpersist()

    def publish(lines: DataFrame) -> None:
        stored = wh.read("price_bars")
        incoming = prices.delivered_bars(prices.parse_lines(lines), cfg).where("kind = 'index'")
        tables = {
            "price_bars": prices.newest_bars(stored.unionByName(incoming)),
            "indices": lambda w: idx.index_table(prices.index_bars_of(w["price_bars"]), cfg),
            "index_pct": lambda w: idx.returns_wide(idx.index_daily_returns(w["indices"]), cfg),
            "index_latest": lambda w: idx.latest_labels(w["index_pct"], cfg),
        }
        build.publish(wh, tables)

    return _start(landed_lines(spark, landing, fmt, max_files_per_trigger), apply, checkpoint, available_now)
