"""Streaming updates over a small landing folder built here; the result must equal the batch update."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from closingbell.operators import prices, stocks
from closingbell.plans import build, update
from closingbell.sources.feeds import RAW_PRICE_SCHEMA
from closingbell.sources.warehouse import Warehouse
from closingbell.streaming import updates

# Made-up symbols, prices and report lines for the test.
SYMBOLS = ("ALFA", "BETA", "GAMA")


def _day_lines(day: dt.date, landed: dt.datetime, bump: float = 0.0, name: str | None = None):
    fname = name or f"Pd{day:%d%m%y}.csv"
    rows = []
    for i, s in enumerate(SYMBOLS):
        close = 100 + 10 * i + day.day + bump
        rows.append((fname, landed, "N", "EQ", s, f"{s.title()} Ltd", f"{close - 1:.2f}", f"{close:.2f}",
                     f"{close + 1:.2f}", f"{close - 2:.2f}", f"{close:.2f}", "1000.00", "10", "N", "", "1",
                     "200.00", "50.00"))
    rows.append((fname, landed, "Y", " ", None, "Mkt IT", "1000.00", "1001.00", "1010.00", "990.00",
                 f"{1000 + day.day:.2f}", None, None, "Y", "", None, "1100.00", "900.00"))
    return rows


def _snapshots(spark):
    mcap = spark.createDataFrame(
        [("MCAP31032026.csv", "31 Mar 2026", s, "EQ", f"{s.title()} Ltd", "Listed", "31-MAR-2026", "1", "100",
          "1", f"{1000 * (i + 1)}.00") for i, s in enumerate(SYMBOLS)],
        "file_name string, trade_date string, symbol string, series string, security_name string, category string,"
        " last_trade_date string, face_value string, issue_size string, close_price string, market_cap_rs string",
    )
    pe = spark.createDataFrame([("PE_310326.csv", "ALFA", "EQ", "Alfa Ltd", "10", "11")],
                               "file_name string, symbol string, series string, security string, symbol_pe string,"
                               " adjusted_pe string")
    movers = spark.createDataFrame([("GL310326.csv", "G", "Alfa Ltd ", "EQ", "1", "1")],
                                   "file_name string, gain_loss string, security string, series string,"
                                   " close_price string, prev_cl_pr string")
    breakouts = spark.createDataFrame([("HL310326.csv", "Beta Ltd", "2", "1", "H")],
                                      "file_name string, security string, new string, previous string,"
                                      " new_status string")
    return mcap, pe, movers, breakouts


def test_stream_equals_batch_update(spark, tmp_path):
    days = [dt.date(2026, 3, d) for d in (2, 3, 4, 5, 6, 9, 10)]
    history = [line for d in days[:4] for line in _day_lines(d, dt.datetime.combine(d, dt.time(14)))]
    late = [
        _day_lines(days[4], dt.datetime(2026, 3, 6, 14)),
        _day_lines(days[5], dt.datetime(2026, 3, 9, 14)),
        # A corrected resend of an old day, landed later with a four-digit-year name.
        _day_lines(days[1], dt.datetime(2026, 3, 9, 18), bump=0.5, name="pd03032026.csv"),
        _day_lines(days[6], dt.datetime(2026, 3, 10, 14)),
    ]
    stored_lines = spark.createDataFrame(history, RAW_PRICE_SCHEMA)
    mcap, pe, movers, breakouts = _snapshots(spark)
    snap = build.Inputs.from_raw(stored_lines, mcap, pe, movers, breakouts)

    landing = tmp_path / "landing"
    landing.mkdir()
    for i, rows in enumerate(late):
        path = landing / f"delivery-{i}.parquet"
        frame = spark.createDataFrame(rows, RAW_PRICE_SCHEMA).toPandas()
        frame["landed_at"] = pd.to_datetime(frame["landed_at"]).dt.tz_localize("UTC")
        frame.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        stamp = rows[0][1].replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))

    wh = Warehouse(spark, str(tmp_path / "stream"))
    build.publish(wh, build.full_build_tables(snap))
    q = updates.stream_updates(spark, str(landing), wh.root, str(tmp_path / "ckpt"), snap,
                               max_files_per_trigger=2)
    q.awaitTermination()
    streamed = wh.read("stocks_data")

    batch = Warehouse(spark, str(tmp_path / "batch"))
    build.publish(batch, build.full_build_tables(snap))
    incoming = spark.createDataFrame([r for rows in late for r in rows], RAW_PRICE_SCHEMA)
    stored = {name: batch.read(name) for name in ("stocks_data", "price_bars")}
    build.publish(batch, update.apply_days(stored, incoming, snap))
    expected = batch.read("stocks_data")

    assert streamed.count() == 3 * len(days)
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
    corrected = streamed.filter((F.col("date") == days[1]) & (F.col("symbol") == "ALFA")).first()
    assert corrected["close_price"] == 100 + 3 + 0.5
    assert wh.read("indices").count() == len(days)


def _land(spark, landing, deliveries):
    """Write each delivery's lines as one Parquet file, as old as its landing time."""
    landing.mkdir(exist_ok=True)
    for rows in deliveries:
        frame = spark.createDataFrame(rows, RAW_PRICE_SCHEMA).toPandas()
        frame["landed_at"] = pd.to_datetime(frame["landed_at"]).dt.tz_localize("UTC")
        stamp = rows[0][1].replace(tzinfo=dt.timezone.utc).timestamp()
        path = landing / f"delivery-{stamp:.0f}.parquet"
        frame.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (stamp, stamp))


def test_index_stream_parses_only_index_lines(spark, tmp_path, monkeypatch):
    days = [dt.date(2026, 3, d) for d in (2, 3)]
    _land(spark, tmp_path / "landing", [_day_lines(d, dt.datetime.combine(d, dt.time(14))) for d in days])
    wh = Warehouse(spark, str(tmp_path / "tables"))
    nothing = spark.createDataFrame([], RAW_PRICE_SCHEMA)
    build.publish(wh, {"price_bars": prices.delivered_bars(prices.parse_lines(nothing))})
    parsed, parse = [], prices.parse_lines
    monkeypatch.setattr(prices, "parse_lines", lambda raw: parsed.append(raw.count()) or parse(raw))
    updates.stream_index_returns(spark, str(tmp_path / "landing"), wh.root, str(tmp_path / "ckpt"),
                                 max_files_per_trigger=1).awaitTermination()
    assert parsed == [1, 1]
    assert [row["date"] for row in wh.read("index_pct").orderBy("date").collect()] == days


def test_update_stream_keeps_the_bars_of_other_months(spark, tmp_path):
    days = [dt.date(2026, 2, 27), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    first, second, last = [_day_lines(d, dt.datetime.combine(d, dt.time(14))) for d in days]
    bond = [(last[0][0], dt.datetime(2026, 3, 4, 14), "N", "N00A1", *last[0][4:])]
    _land(spark, tmp_path / "landing", [last, bond])
    stored_lines = spark.createDataFrame(first + second, RAW_PRICE_SCHEMA)
    snap = build.Inputs.from_raw(stored_lines, *_snapshots(spark))
    wh = Warehouse(spark, str(tmp_path / "tables"))
    tables = build.full_build_tables(snap) | {"breadth": lambda w: stocks.breadth(w["stocks_data"], (20, 50, 200))}
    build.publish(wh, tables, month_parts=["price_bars"])
    before = wh.part_paths("price_bars")
    updates.stream_updates(spark, str(tmp_path / "landing"), wh.root, str(tmp_path / "ckpt"), snap,
                           max_files_per_trigger=1, with_breadth=True).awaitTermination()
    after = wh.part_paths("price_bars")
    assert after["2026-02"] == before["2026-02"] and after["2026-03"] != before["2026-03"]
    for table, count in (("price_bars", 12), ("stocks_data", 9), ("breadth", 9)):
        rows = wh.read(table)
        assert rows.count() == count and rows.select("date").distinct().count() == 3
