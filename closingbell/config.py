"""Market constants, gathered in one frozen configuration.

Every operator takes the configuration (or one of its fields) as a parameter,
so a different exchange or index family only needs a different ``MarketConfig``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# The 16 indices the dashboard tracks, in publishing order: four broad
# market gauges first, then the twelve sector indices.  Names are matched
# case-sensitively ('MKT 50' is a different, untracked index).
BROAD_INDICES: tuple[str, ...] = ("Vol Gauge", "Mkt 50", "MKT MIDSML 400", "Mkt 500")
SECTOR_INDICES: tuple[str, ...] = (
    "Mkt IT",
    "Mkt Bank",
    "Mkt Realty",
    "Mkt Infra",
    "Mkt Energy",
    "Mkt FMCG",
    "Mkt Pharma",
    "Mkt PSE",
    "Mkt PSU Bank",
    "Mkt Auto",
    "Mkt Metal",
    "Mkt Media",
)

# Simple moving-average windows (rows, not days) and exponential spans.
MA_WINDOWS: tuple[int, ...] = (20, 50, 100, 200)
BREADTH_WINDOWS: tuple[int, ...] = (20, 50, 200)
EMA_SPANS: tuple[int, ...] = (20, 50, 200)


def index_column(name: str) -> str:
    """Column name of an index in wide tables: lower case, spaces as '_'."""
    return re.sub(r"\s", "_", name.strip().lower())


@dataclass(frozen=True)
class MarketConfig:
    """Parameters of the end-of-day build."""

    universe_size: int = 1000
    equity_series: str = "EQ"
    broad_indices: tuple[str, ...] = BROAD_INDICES
    sector_indices: tuple[str, ...] = SECTOR_INDICES
    ma_windows: tuple[int, ...] = MA_WINDOWS
    breadth_windows: tuple[int, ...] = BREADTH_WINDOWS
    ema_spans: tuple[int, ...] = EMA_SPANS
    benchmark: str = "Mkt 50"
    volatility_gauge: str = "Vol Gauge"
    session_lookback_days: int = 10
    # A side is broadcast only when a static bound on its rows is at most this.
    broadcast_row_limit: int = 2_000_000
    large_cap_rank: int = 100
    mid_cap_rank: int = 250
    top_movers_k: int = 5
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def tracked_indices(self) -> tuple[str, ...]:
        return self.broad_indices + self.sector_indices

    @property
    def index_columns(self) -> tuple[str, ...]:
        return tuple(index_column(n) for n in self.tracked_indices)


DEFAULT = MarketConfig()
