"""Jobs without a single SQL statement, checked against brute force, laws or round trips."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closingbell.operators import stocks
from closingbell.plans import jobs
from closingbell.plans import reference_sql as sql
from tests.compare import assert_same
from tests.conftest import duck_over


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_full_build_returns_the_stock_table_and_writes_all_tables(spark, root):
    out = jobs.full_build(spark, root)
    assert_same(out, duck_over(root).sql(sql.STOCKS_TABLE).df())


def test_daily_update_equals_build_over_all_lines_of_the_stored_universe(spark, root):
    updated = jobs.daily_update(spark, root)
    t = "TIMESTAMP '2026-01-01 00:00:00'"
    frozen = jobs.build.build_stocks(
        jobs.build.Inputs.from_feeds(jobs._feeds(spark, root),
                                     day_prices=jobs._feeds(spark, root).day_prices.filter(f"landed_at < {t}"))
    ).select("symbol").distinct()
    everything = jobs._stocks(spark, root).join(frozen, "symbol", "left_semi").select(*updated.columns)
    assert updated.exceptAll(everything).count() == 0
    assert everything.exceptAll(updated).count() == 0


def test_incremental_averages_match_full_recompute(spark, root):
    inc = jobs.incremental_moving_averages(spark, root)
    full = jobs.daily_update(spark, root).select(*inc.columns)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_upsert_indices_law(spark, root):
    got = jobs.upsert_indices(spark, root)
    want = jobs.index_moving_averages(spark, root).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_index_returns_replaces_whole_rows(spark, root):
    got = jobs.upsert_index_returns(spark, root).toPandas().set_index("date")
    cutoff = "landed_at >= TIMESTAMP '2026-01-01 00:00:00'"
    after = jobs._feeds(spark, root).day_prices.filter(cutoff)
    from closingbell.operators import indices as idx
    from closingbell.operators import prices

    incoming = idx.returns_wide(idx.index_daily_returns(prices.index_bars(after))).toPandas().set_index("date")
    for d, row in incoming.iterrows():
        pd.testing.assert_series_equal(got.loc[d], row, check_names=False)


def test_ema_matches_pandas_recursion(spark, root):
    out = jobs.stock_ema(spark, root).toPandas()
    for symbol, g in list(out.groupby("symbol"))[:25]:
        g = g.sort_values("date")
        e, seen = None, 0
        for close, got in zip(g["close_price"], g["ema_20"]):
            if close is None or (isinstance(close, float) and math.isnan(close)):
                assert got is None or math.isnan(got)
                continue
            seen += 1
            e = close if seen == 1 else 2 / 21 * close + (1 - 2 / 21) * e
            if seen >= 20:
                assert got == pytest.approx(e, rel=1e-12)
            else:
                assert got is None or math.isnan(got)


def test_breadth_above_ema_counts(spark, root):
    got = jobs.breadth_above_ema(spark, root).toPandas()
    emas = jobs.stock_ema(spark, root)
    uni = jobs.top_by_mcap(spark, root).select("symbol")
    rows = emas.join(uni, "symbol", "left_semi").toPandas()
    for n in (20, 50, 200):
        sub = rows[rows[f"ema_{n}"].notna() & rows["close_price"].notna()]
        above = sub[sub["close_price"] > sub[f"ema_{n}"]].groupby("date").size()
        mine = got[got["window"] == n].set_index("date")
        for d, cnt in above.items():
            assert mine.loc[d, "above"] == cnt


def test_return_quantiles_within_rank_tolerance(spark, root):
    got = jobs.return_quantiles_approx(spark, root).toPandas().set_index("date")
    rets = jobs.stock_daily_returns(spark, root).filter("pct_change is not null").toPandas()
    for d, g in rets.groupby("date"):
        vals = np.sort(g["pct_change"].to_numpy())
        n = len(vals)
        assert got.loc[d, "n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == got.loc[d, col])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)


def test_resolve_redeliveries_brute_force(spark, root):
    got = jobs.resolve_redeliveries(spark, root).toPandas()
    parsed = jobs.prices.parse_lines(jobs._feeds(spark, root).day_prices).toPandas()
    stock = parsed[parsed["session_date"].notna() & parsed["symbol"].notna() & (parsed["series"] == "EQ")]
    counts = stock.groupby(["session_date", "symbol"]).size()
    multi = counts[counts > 1]
    mine = {(r.session_date, r.key): r for r in got[got["kind"] == "stock"].itertuples()}
    assert len(mine) == len(multi)
    for key, n in multi.items():
        assert mine[key].lines == n
    values = ["prev_cl_pr", "open_price", "high_price", "low_price", "close_price", "net_trdval", "hi_52_wk",
              "lo_52_wk"]
    distinct = stock[["session_date", "symbol", *values]].astype(object)
    distinct[values] = distinct[values].where(stock[values].notna(), "null")
    variants = distinct.drop_duplicates().groupby(["session_date", "symbol"]).size().to_dict()
    for key in multi.index:
        assert bool(mine[key].changed) == (variants[key] > 1)


def test_stage_row_counts_match_their_queries(spark, root):
    got = {r["stage"]: r["rows"] for r in jobs.stage_row_counts(spark, root).collect()}
    assert got["stock_bars"] == jobs.stock_bars(spark, root).count()
    assert got["universe"] == jobs.top_by_mcap(spark, root).count()
    assert got["stocks"] == jobs._stocks(spark, root).count()
    assert got["movers"] == jobs.gainers_losers(spark, root).count()


def test_stocks_point_in_time_uses_no_future_snapshot(spark, root):
    got = jobs.stocks_point_in_time(spark, root)
    assert got.filter("snapshot_date > date or pe_date > date").count() == 0
    assert got.count() == jobs.stock_bars(spark, root).count()


def test_rebalance_statuses(spark, root):
    got = jobs.rebalance_universe(spark, root, n=5)
    fresh = {r["symbol"] for r in jobs.top_by_mcap(spark, root, 5).collect()}
    kinds = {r["symbol"]: r["status"] for r in got.collect()}
    assert {s for s, k in kinds.items() if k in ("kept", "enters")} == fresh


def test_ingest_price_lines_write_and_quarantine(spark, root, tmp_path):
    out = jobs.ingest_price_lines(spark, root, out=str(tmp_path / "bars"))
    assert out.filter("kind = 'stock'").count() == jobs.stock_bars(spark, root).count()
    assert out.filter("kind = 'index'").count() == jobs.index_bars(spark, root).count()


def test_export_csv_round_trip(spark, root):
    manifest = jobs.export_published_csv(spark, root).collect()
    paths = {r["table"]: r["path"] for r in manifest}
    back = spark.read.option("header", True).csv(paths["stocks_data"])
    assert back.count() == jobs._stocks(spark, root).count()
    assert "ma_200" in back.columns


def test_breadth_above_never_exceeds_eligible(spark, root):
    out = stocks.breadth(jobs._stocks(spark, root), (20,))
    assert out.filter(F.col("above") > F.col("eligible")).count() == 0


def test_missing_pe_feed_gives_null_pe(spark, root, tmp_path):
    for name in ("day_prices", "mcap_report", "movers_report", "breakout_report"):
        os.symlink(os.path.join(root, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert jobs.pe_lookup(spark, str(tmp_path)).count() == 0
    stocks_data = jobs.full_build(spark, str(tmp_path))
    assert stocks_data.count() > 0
    assert stocks_data.filter("adjusted_pe is not null").count() == 0


def test_withdrawing_a_day_without_files_changes_nothing(spark, small_root):
    rows = jobs.withdraw_delivery(spark, small_root, "1999-01-01")
    assert rows.where("changed").count() == 0
    assert rows.count() == jobs.universe_history(spark, small_root).count()


def test_a_report_replaces_the_previous_one_and_keeps_its_version(spark, root, tmp_path):
    out = str(tmp_path)
    first = jobs.ingest_movers_reports(spark, root, out)
    again = jobs.ingest_movers_reports(spark, root, out)
    assert first.inputFiles() != again.inputFiles()
    assert first.count() == again.count() == jobs.Warehouse(spark, f"{out}/tables").read("movers_history").count()


def test_breadth_scans_only_the_columns_it_needs(spark, root):
    plan = jobs.breadth_above_ma(spark, root)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "landed_at" in line]
    assert scans
    for unused in ("high_price", "low_price", "open_price", "net_trdval", "net_trdqty", "hi_52_wk"):
        assert not any(unused in line for line in scans)
