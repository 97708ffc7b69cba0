"""Hand-computed cases for the operators, on small rows built here (odd rows included).

All symbols, names, file names and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from closingbell.functions.dates import price_file_date, price_file_year_digits
from closingbell.functions.market import change_label, pct_change
from closingbell.functions.numbers import parse_double
from closingbell.operators import indices as idx
from closingbell.operators import prices, reports, sessions, snapshots, stocks, universe
from closingbell.operators.upserts import replace_rows
from closingbell.operators.windows import adjusted_for_actions, ema, moving_averages, trailing_returns

D = dt.date


def test_moving_average_counts_rows_and_needs_every_close(spark):
    closes = [10, 11, 12, None, 14, 15, 16]
    rows = [(D(2026, 1, i + 1), "A", None if c is None else float(c)) for i, c in enumerate(closes)]
    df = spark.createDataFrame(list(reversed(rows)), "date date, symbol string, close_price double")
    out = moving_averages(df, "symbol", [3]).orderBy("date").select("ma_3").collect()
    assert [r[0] for r in out] == [None, None, 11.0, None, None, None, 15.0]


def test_flat_window_average_equals_the_close(spark):
    rows = [(D(2026, 1, 1) + dt.timedelta(days=i), "A", 0.1) for i in range(25)]
    df = spark.createDataFrame(rows, "date date, symbol string, close_price double")
    out = moving_averages(df, "symbol", [20]).filter("ma_20 is not null").collect()
    assert all(r["ma_20"] == r["close_price"] for r in out)
    assert stocks.breadth(moving_averages(df, "symbol", [20]), [20]).agg(F.sum("above")).first()[0] == 0


def test_huge_closes_stay_apart_from_other_symbols(spark):
    closes = {"A": [10.25] * 4, "B": [1e13, 2e13, 3.0, 3.0], "C": [1e300] * 2 + [5.0, 5.0]}
    rows = [Row(symbol=s, date=dt.date(2025, 1, i + 1), close_price=c) for s, v in closes.items() for i, c in enumerate(v)]
    out = moving_averages(spark.createDataFrame(rows), "symbol", [2]).orderBy("symbol", "date").collect()
    means = {s: [row["ma_2"] for row in out if row["symbol"] == s] for s in closes}
    assert means["A"] == [None, 10.25, 10.25, 10.25]
    assert means["B"] == [None, 1.5e13, 1.00000000000015e13, 3.0]
    assert means["C"] == [None, 1e300, 5e299, 5.0]


def test_ema_recursion_skips_missing_closes(spark):
    rows = [(D(2026, 1, 1), "A", 1.0), (D(2026, 1, 2), "A", 2.0), (D(2026, 1, 3), "A", None),
            (D(2026, 1, 4), "A", 3.0), (D(2026, 1, 5), "A", 4.0), (D(2026, 1, 1), "B", 5.0)]
    df = spark.createDataFrame(rows, "date date, symbol string, close_price double")
    out = {(r["symbol"], r["date"]): r["ema_3"] for r in ema(df, "symbol", [3]).collect()}
    assert out[("A", D(2026, 1, 1))] is None and out[("A", D(2026, 1, 2))] is None
    assert out[("A", D(2026, 1, 3))] is None
    assert out[("A", D(2026, 1, 4))] == pytest.approx(2.25)
    assert out[("A", D(2026, 1, 5))] == pytest.approx(3.125)
    assert out[("B", D(2026, 1, 1))] is None


def test_pct_change_guards_zero_and_null(spark):
    df = spark.createDataFrame([(102.0, 100.0), (5.0, 0.0), (5.0, None)], "close_price double, prev_cl_pr double")
    assert [r[0] for r in df.select(pct_change()).collect()] == [pytest.approx(0.02), None, None]


def test_change_labels(spark):
    values = [0.015, -0.02346, 0.0, 0.00001, -0.00001, None, 0.1, -1.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(change_label(F.col("x"))).collect()]
    assert got == ["+1.5 % ▲", "-2.35 % ▼", "0.0 % ▼", "+0.0 % ▲", "0.0 % ▼", None, "+10.0 % ▲", "-100.0 % ▼"]


def test_number_parsing(spark):
    texts = [" 12.5 ", " ", "-", "1,200", "NaN", "Infinity", "1.234500E+09", "\t7\t", "+.5", "1e999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_double("t")).collect()]
    assert got == [12.5, None, None, None, None, None, 1.2345e9, 7.0, 0.5, None, None]


def test_price_file_dates(spark):
    names = ["Pd150426.csv", "pd15042026.csv", "PD310226.CSV", "Pd15042.csv", "pdf_notice_150426.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(price_file_date("n"), price_file_year_digits("n")).collect()
    assert [tuple(r) for r in got] == [(D(2026, 4, 15), 2), (D(2026, 4, 15), 4), (None, 2), (None, None),
                                      (None, None)]


def _raw_lines(spark, rows):
    cols = ["file_name", "landed_at", "mkt", "series", "symbol", "security", "prev_cl_pr", "open_price",
            "high_price", "low_price", "close_price", "net_trdval", "net_trdqty", "ind_sec", "corp_ind", "trades",
            "hi_52_wk", "lo_52_wk"]
    full = []
    for r in rows:
        d = dict(zip(cols, [None] * len(cols)))
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    schema = ", ".join(f"{c} {'timestamp' if c == 'landed_at' else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


def test_stock_and_index_split(spark):
    t = dt.datetime(2026, 4, 15, 14, 0)
    raw = _raw_lines(spark, [
        dict(file_name="Pd150426.csv", landed_at=t, series="EQ", symbol="A", ind_sec="N", close_price="1"),
        dict(file_name="Pd150426.csv", landed_at=t, series="EQ", symbol="B", ind_sec="Y", close_price="2"),
        dict(file_name="Pd150426.csv", landed_at=t, series="BE", symbol="C", ind_sec="N", close_price="3"),
        dict(file_name="Pd150426.csv", landed_at=t, series=" ", security="Mkt 50", ind_sec="Y", close_price="4"),
        dict(file_name="Pd150426.csv", landed_at=t, series="", security="MKT 50", ind_sec="Y", close_price="5"),
    ])
    assert sorted(r["symbol"] for r in prices.stock_bars(raw).collect()) == ["A", "B"]
    assert [r["security"] for r in prices.index_bars(raw).collect()] == ["Mkt 50"]


def test_redelivery_latest_wins_and_repeats_collapse(spark):
    early, late = dt.datetime(2026, 4, 15, 14, 0), dt.datetime(2026, 4, 16, 9, 0)
    line = dict(series="EQ", symbol=" A", ind_sec="N", close_price="10.00")
    raw = _raw_lines(spark, [
        dict(file_name="Pd150426.csv", landed_at=early, **line),
        dict(file_name="Pd150426.csv", landed_at=early, **line),
        dict(file_name="pd15042026.csv", landed_at=late, **{**line, "close_price": "10.50"}),
    ])
    bars = prices.stock_bars(raw).collect()
    assert len(bars) == 1 and bars[0]["close_price"] == 10.5 and bars[0]["symbol"] == "A"
    one_day = prices.one_day_lines(raw).collect()
    assert [r["file_name"] for r in one_day] == ["pd15042026.csv"]


def test_top_by_mcap_ties_and_nulls(spark):
    lookup = spark.createDataFrame([("A", 5.0), ("C", 3.0), ("B", 3.0), ("D", None)], "symbol string, mcap double")
    assert [r["symbol"] for r in universe.top_by_mcap(lookup, 2).orderBy("rank").collect()] == ["A", "B"]
    cats = {r["symbol"]: (r["rank"], r["category"]) for r in universe.cap_category(lookup, 1, 2).collect()}
    assert cats == {"A": (1, "Large"), "B": (2, "Mid"), "C": (3, "Small"), "D": (4, None)}


def test_global_rank_is_dense_over_many_ranges(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("symbol"), (F.col("id") % 97).cast("double").alias("mcap"))
    ranked = universe.global_rank(df.repartition(13), universe.mcap_order())
    got = ranked.orderBy("rank").select("rank", "symbol", "mcap").collect()
    expect = sorted(((r["mcap"], r["symbol"]) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [r["rank"] for r in got] == list(range(1, 5001))
    assert [(r["mcap"], r["symbol"]) for r in got] == expect


def test_pe_lookup_keeps_largest(spark):
    raw = spark.createDataFrame(
        [("PE_150426.csv", "A", "EQ", "x", "1", "10"), ("PE_150426.csv", "A ", "EQ", "x", "1", "12"),
         ("PE_140426.csv", "B", "EQ", "y", "1", "9")],
        "file_name string, symbol string, series string, security string, symbol_pe string, adjusted_pe string",
    )
    pe = snapshots.pe_lookup(snapshots.pe_snapshots(raw)).collect()
    assert [(r["symbol"], r["adjusted_pe"]) for r in pe] == [("A", 12.0)]
    bars = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "symbol string, close_price double")
    joined = stocks.enrich(bars, snapshots.pe_lookup(snapshots.pe_snapshots(raw)),
                           spark.createDataFrame([], "symbol string, mcap double")).collect()
    assert sorted((r["symbol"], r["adjusted_pe"]) for r in joined) == [("A", 12.0), ("B", None)]


def test_movers_trim_then_dedupe_and_match_by_name(spark):
    raw = spark.createDataFrame(
        [("GL150426.csv", "G", "Acme ", "EQ", "1", "1"), ("GL150426.csv", "G", "Acme", "EQ", "1", "1"),
         ("GL150426.csv", " ", "Acme", "EQ", "1", "1"), ("GL150426.csv", "L", "Other", "EQ", "1", "1")],
        "file_name string, gain_loss string, security string, series string, close_price string, prev_cl_pr string",
    )
    secs = spark.createDataFrame([("Acme",)], "security string")
    out = reports.gainers_losers(snapshots.movers_reports(raw), secs).collect()
    assert [(r["gain_loss"], r["security"]) for r in out] == [("G", "Acme")]


def test_volatility_extremes(spark):
    d = D(2026, 4, 15)
    bars = spark.createDataFrame(
        [(d, "Mkt IT", 110.0, 100.0, 100.0), (d, "Mkt Bank", 101.0, 100.0, 100.0),
         (d, "Mkt Auto", None, 1.0, 1.0), (d, "Mkt 50", 200.0, 100.0, 100.0)],
        "date date, security string, high_price double, low_price double, close_price double",
    )
    r = idx.volatility_extremes(bars).collect()
    assert [tuple(x) for x in r] == [("Mkt IT", 0.1, "Mkt Bank", 0.01)]
    empty = bars.filter("security = 'Mkt 50'")
    assert idx.volatility_extremes(empty).count() == 0


def test_returns_wide_averages_duplicates_and_keeps_all_columns(spark):
    rets = spark.createDataFrame([(D(2026, 4, 15), "Mkt IT", 0.01), (D(2026, 4, 15), "Mkt IT", 0.03),
                                  (D(2026, 4, 16), "Mkt IT", None)], "date date, security string, pct_change double")
    wide = idx.returns_wide(rets)
    assert len(wide.columns) == 17
    rows = wide.collect()
    assert len(rows) == 1 and rows[0]["mkt_it"] == pytest.approx(0.02) and rows[0]["mkt_50"] is None


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    stored = spark.createDataFrame([(D(2026, 1, 1), "A", 10.0), (D(2026, 1, 2), "A", 11.0)],
                                   "date date, symbol string, close_price double")
    incoming = spark.createDataFrame([(D(2026, 1, 2), "A", 12.0), (D(2026, 1, 3), "A", 13.0)],
                                     "date date, symbol string, close_price double")
    once = replace_rows(stored, incoming, ["date", "symbol"])
    twice = replace_rows(once, incoming, ["date", "symbol"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r["close_price"] for r in once.collect()) == [10.0, 12.0, 13.0]


def test_trailing_returns_month_end(spark):
    df = spark.createDataFrame([(D(2024, 2, 29), "A", 100.0), (D(2024, 3, 1), "A", 105.0), (D(2024, 3, 31), "A", 110.0)],
                               "date date, symbol string, close_price double")
    out = {r["date"]: r["ret_1m"] for r in trailing_returns(df, "symbol").collect()}
    assert out[D(2024, 3, 31)] == pytest.approx(0.1)
    assert out[D(2024, 2, 29)] is None


def test_sessions_latest_and_missing(spark):
    days = spark.createDataFrame([(D(2026, 4, 10),), (D(2026, 4, 13),), (D(2026, 4, 11),)], "date date")
    latest = sessions.latest_session(days, F.lit("2026-04-14").cast("date")).collect()[0]
    assert latest["session_date"] == D(2026, 4, 13)
    none = sessions.latest_session(days, F.lit("2026-01-01").cast("date")).collect()
    assert len(none) == 1 and none[0]["session_date"] is None
    gaps = sessions.missing_sessions(days, F.lit("2026-04-10").cast("date"), F.lit("2026-04-14").cast("date"))
    assert [r["date"] for r in gaps.collect()] == [D(2026, 4, 14)]


def test_top_movers_ties_and_zero(spark):
    d = D(2026, 4, 15)
    rows = [Row(date=d, symbol=s, security=s, close_price=c, prev_cl_pr=100.0)
            for s, c in [("B", 110.0), ("A", 110.0), ("C", 100.0), ("D", 90.0), ("E", 95.0)]]
    out = stocks.top_movers(spark.createDataFrame(rows), 1).collect()
    assert sorted((r["direction"], r["symbol"]) for r in out) == [("gain", "A"), ("loss", "D")]


def test_split_rescales_earlier_closes(spark):
    rows = [(D(2026, 1, 1), "A", 98.0, 100.0, None), (D(2026, 1, 2), "A", 50.0, 50.0, "X"),
            (D(2026, 1, 3), "A", 50.0, 55.0, None), (D(2026, 1, 1), "B", 7.0, 8.0, "X"), (D(2026, 1, 2), "B", 0.0, 9.0, "X")]
    bars = spark.createDataFrame(rows, "date date, symbol string, prev_cl_pr double, close_price double, corp_ind string")
    got = adjusted_for_actions(bars, [2]).orderBy("symbol", "date").collect()
    assert [(r["factor"], r["adjusted_close"], r["ma_2"]) for r in got] == [
        (0.5, 50.0, None), (1.0, 50.0, 50.0), (1.0, 55.0, 52.5), (1.0, 8.0, None), (1.0, 9.0, 8.5)
    ]
