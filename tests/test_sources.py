"""Landed files: price and report CSVs, ZIP archives, and the versioned table store."""

from __future__ import annotations

import csv
import os
import zipfile

from pyspark.sql import functions as F

from closingbell.operators import prices, snapshots
from closingbell.sources.archives import route_members
from closingbell.sources.deliveries import DeliveredFeeds
from closingbell.sources.published import column_types, read_published_csv
from closingbell.sources.warehouse import Warehouse

# Made-up price report lines in the exchange's column layout.
PRICE_HEADER = ("MKT,SERIES,SYMBOL,SECURITY,PREV_CL_PR,OPEN_PRICE,HIGH_PRICE,LOW_PRICE,CLOSE_PRICE,NET_TRDVAL,"
                "NET_TRDQTY,IND_SEC,CORP_IND,TRADES,HI_52_WK,LO_52_WK")
PRICE_ROWS = [
    "N,EQ, ACME,Acme Tools Ltd ,10.00,10.10,10.50,9.90,10.40,1040.00,100,N,,5,12.00,8.00",
    "N,EQ,BOLT,Bolt Works\t,20.00,-,21.00,19.50, 20.50 ,2050.00,100,N,,5,25.00,15.00",
    "Y, ,,Mkt 50,1000.00,1001.00,1010.00,990.00,1005.00,,,Y,,,1100.00,900.00",
]


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def _zip(path, members, landed):
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    os.utime(path, (landed, landed))


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    columns = [line.split(",") for line in (PRICE_HEADER, *PRICE_ROWS)]
    turned = "\n".join(",".join(reversed(cells)) for cells in columns).replace("CLOSE_PRICE", " Close price ")
    resent = PRICE_HEADER.lower() + "\n" + PRICE_ROWS[0].replace("10.40", "10.60") + "\n"
    movers = 'SECURITY,Gain_Loss\n"Acme, ""Tools"" Ltd",G\n'
    landing = tmp_path / "landing"
    landing.mkdir()
    _zip(landing / "PR150426.zip", {"Pd150426.csv": turned, "Gl150426.csv": movers, "Readme.txt": "x"}, 1_776_260_000)
    _zip(landing / "PR15042026.ZIP", {"Pd150426.csv": resent, "pdf_notice_150426.txt": "Notice"}, 1_776_350_000)
    _write(landing / "PE_150426.csv", "\ufeffsymbol,ADJUSTED P/E\nACME,12.5\n")
    _write(landing / "MCAP15042026.csv", "Symbol,Series,Market Cap(Rs.)\nACME,EQ,10400.00\nBOLT\n")
    (landing / "PRbad.zip").write_bytes(b"not an archive")
    feeds = DeliveredFeeds(spark, str(landing), str(tmp_path / "landed"))

    assert feeds.day_prices.count() == 4
    assert feeds.day_prices.select("landed_at").distinct().count() == 2
    bars = {r["symbol"]: r for r in prices.stock_bars(feeds.day_prices).collect()}
    # The resend has the same file name and landed later, so its close counts.
    assert (bars["ACME"]["close_price"], bars["BOLT"]["close_price"]) == (10.6, 20.5)
    assert bars["BOLT"]["security"] == "Bolt Works" and bars["BOLT"]["open_price"] is None
    assert [r["security"] for r in prices.index_bars(feeds.day_prices).collect()] == ["Mkt 50"]
    assert [r["security"] for r in feeds.movers_report.collect()] == ['Acme, "Tools" Ltd']
    assert [r["adjusted_pe"] for r in feeds.pe_report.collect()] == ["12.5"]
    lookup = snapshots.mcap_lookup(snapshots.mcap_snapshots(feeds.mcap_report)).collect()
    assert [(r["symbol"], r["mcap"]) for r in lookup] == [("ACME", 10400.0)]
    problems = {r["file_name"]: r["problem"] for r in feeds.set_aside.collect()}
    assert set(problems) == {"pdf_notice_150426.txt", "PRbad.zip"}
    assert problems["pdf_notice_150426.txt"].startswith("no column series, symbol")


def test_published_csv_in_both_date_forms(spark, tmp_path):
    names = list(column_types("stocks_data"))
    rows = [
        {"date": "2025-09-30", "symbol": "ACME", "security": 'Acme, "Tools" Ltd', "close_price": "0.1"},
        {"date": "2025-10-01", "symbol": "ACME", "security": " padded ", "close_price": "1.2345678901234567E9"},
        {"date": "01-10-2025", "symbol": "ACME", "security": " padded ", "close_price": "1.2345678901234567E9"},
    ]
    with open(tmp_path / "stocks.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, names)
        writer.writeheader()
        writer.writerows(rows)
    found = read_published_csv(spark, str(tmp_path / "stocks.csv"), "stocks_data").orderBy("date").collect()
    assert [(str(r.date), r.security, r.close_price, r.ma_20) for r in found] == [
        ("2025-09-30", 'Acme, "Tools" Ltd', 0.1, None), ("2025-10-01", " padded ", 1.2345678901234567e9, None),
    ]


def test_member_routing_rule(spark):
    members = spark.createDataFrame(
        [("PR1.zip", n, None) for n in ["pd15042026.csv", "Pd150426.csv", "pdf_notice_150426.txt", "HL150426.csv",
                                          "MCAP15042026.csv", "Readme.txt", "etf150426.csv"]],
        "archive_name string, member_name string, landed_at timestamp",
    )
    got = {r["member_name"]: (r["kind"], r["target_name"]) for r in route_members(members).collect()}
    assert got["pd15042026.csv"] == ("prices", "Pd150426.csv")
    assert got["Pd150426.csv"] == ("prices", "Pd150426.csv")
    assert got["pdf_notice_150426.txt"][0] == "prices"
    assert got["HL150426.csv"] == ("breakouts", "HL150426.csv")
    assert got["MCAP15042026.csv"] == ("mcap", "MCAP15042026.csv")
    assert got["Readme.txt"] == (None, None) and got["etf150426.csv"] == (None, None)


def test_warehouse_versions_and_month_reuse(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame([("2026-01-05", 1), ("2026-02-05", 2)], "d string, v int").select(
        F.col("d").cast("date").alias("date"), "v")
    v1 = wh.publish({"t": df, "s": df.select("v")}, month_parts=["t"])
    assert sorted(r["v"] for r in wh.read("t").collect()) == [1, 2]
    parts = wh.part_paths("t")
    feb = spark.createDataFrame([("2026-02-05", 3)], "d string, v int").select(F.col("d").cast("date").alias("date"), "v")
    v2 = wh.publish({"t": feb}, reuse={"t": {m: p for m, p in parts.items() if m != "2026-02"}}, month_parts=["t"])
    assert v2 > v1
    assert sorted(r["v"] for r in wh.read("t").collect()) == [1, 3]
    assert sorted(r["v"] for r in wh.read("t", version=v1).collect()) == [1, 2]
    assert sorted(r["v"] for r in wh.read("s").collect()) == [1, 2]
