"""Signals against the later returns of the benchmark, compared with plain loops."""

from __future__ import annotations

import pandas as pd
import pytest

from closingbell.plans import jobs


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_breadth_signals_match_loops(spark, folder, request):
    root = request.getfixturevalue(folder)
    bars = jobs.index_bars(spark, root).where("security = 'Mkt 50'").select("date", "close_price").toPandas()
    closes = {pd.Timestamp(d): c for d, c in zip(bars["date"], bars["close_price"])}
    signals = {("advance_decline", pd.Timestamp(r.date)): r.ad_ratio for r in jobs.advance_decline(spark, root).collect()}
    for r in jobs.breadth_above_ema(spark, root).collect():
        signals[f"ema_{r.window}", pd.Timestamp(r.date)] = r.share

    def later(date, step):
        end = date + step
        after = [d for d, c in closes.items() if date < d <= end and pd.notna(c)]
        if not after or end > max(closes) or pd.isna(closes.get(date)) or closes[date] == 0:
            return None
        return closes[max(after)] / closes[date] - 1

    rows = {(r.signal, r.horizon): r for r in jobs.breadth_signals(spark, root).collect()}
    assert len(rows) == 8
    for (signal, horizon), row in rows.items():
        step = pd.DateOffset(days=7) if horizon == "1w" else pd.DateOffset(months=1)
        pairs = [(value, later(date, step)) for (name, date), value in signals.items() if name == signal and value is not None]
        table = pd.DataFrame([pair for pair in pairs if pair[1] is not None], columns=["value", "later"], dtype=float)
        assert row.dates == len(table)
        if len(table) < 2 or table["value"].nunique() < 2 or table["later"].nunique() < 2:
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(table["value"].corr(table["later"]), abs=1e-9)
