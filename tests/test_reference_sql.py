"""Each job against its independently written DuckDB query, on the small and odd tables."""

from __future__ import annotations

import pytest

from closingbell.plans import jobs
from closingbell.plans import reference_sql as sql
from tests.compare import assert_same
from tests.conftest import duck_over

CASES = [
    ("parse_price_fields", sql.PARSED_PRICE_FIELDS),
    ("session_date_from_file", sql.SESSION_DATES_OF_FILES),
    ("stock_bars", sql.STOCK_BARS),
    ("index_bars", sql.INDEX_BARS),
    ("mcap_lookup", sql.MCAP_LOOKUP),
    ("pe_lookup", sql.PE_LOOKUP),
    ("top_by_mcap", sql.TOP_BY_MCAP),
    ("ingest_mcap_snapshots", sql.MCAP_SNAPSHOT_HISTORY),
    ("ingest_pe_snapshots", sql.PE_SNAPSHOT_HISTORY),
    ("ingest_movers_reports", sql.MOVERS_HISTORY),
    ("ingest_breakout_reports", sql.BREAKOUTS_HISTORY),
    ("universe_history", sql.UNIVERSE_HISTORY),
    ("stocks_enriched", sql.STOCKS_WITH_LOOKUPS),
    ("stock_moving_averages", sql.STOCK_MOVING_AVERAGES),
    ("index_moving_averages", sql.INDEX_TABLE),
    ("index_daily_returns", sql.INDEX_RETURNS),
    ("stock_daily_returns", sql.STOCK_RETURNS),
    ("index_returns_wide", sql.INDEX_RETURNS_WIDE),
    ("index_latest", sql.INDEX_LATEST_LABELS),
    ("breadth_above_ma", sql.BREADTH_ABOVE_MA),
    ("advance_decline", sql.ADVANCE_DECLINE),
    ("market_turnover", sql.MARKET_TURNOVER),
    ("week52_position", sql.WEEK52_POSITION),
    ("latest_session_rows", sql.LATEST_SESSION_ROWS),
    ("stock_profile", sql.STOCK_PROFILE),
    ("top_movers", sql.TOP_MOVERS),
    ("price_history", sql.PRICE_HISTORY),
    ("universe_securities", sql.UNIVERSE_SECURITIES),
    ("gainers_losers", sql.GAINERS_LOSERS),
    ("gainers_losers_history", sql.GAINERS_LOSERS_ALL_DATES),
    ("new_highs", sql.NEW_HIGHS),
    ("mover_counts", sql.MOVER_COUNTS),
    ("breakout_counts", sql.BREAKOUT_COUNTS),
    ("key_coverage", sql.KEY_COVERAGE),
    ("index_cards", sql.INDEX_CARDS),
    ("volatility_extremes", sql.VOLATILITY_EXTREMES),
    ("volatility_ranking", sql.VOLATILITY_RANKING),
    ("best_worst_sector", sql.BEST_WORST_SECTOR),
    ("benchmark_trend", sql.BENCHMARK_TREND),
    ("volatility_index_series", sql.VOLATILITY_GAUGE_SERIES),
    ("sector_trend_rebased", sql.SECTOR_TREND_REBASED),
    ("stock_trailing_returns", sql.STOCK_TRAILING_RETURNS),
    ("index_trailing_returns", sql.INDEX_TRAILING_RETURNS),
    ("sector_heatmap", sql.SECTOR_HEATMAP),
    ("volume_trend", sql.VOLUME_TREND),
    ("cap_category", sql.CAP_CATEGORY),
    ("sector_pe", sql.SECTOR_PE),
    ("sector_breadth", sql.SECTOR_BREADTH),
    ("latest_session", sql.LATEST_WEEKDAY_SESSION),
    ("missing_sessions", sql.MISSING_WEEKDAYS),
    ("symbol_session_gaps", sql.SYMBOL_SESSION_GAPS),
    ("price_file_quality", sql.PRICE_FILE_QUALITY),
    ("unpack_archives", sql.ARCHIVE_ROUTES),
    ("daily_update", sql.UPDATED_STOCKS),
    ("incremental_moving_averages", sql.UPDATED_MOVING_AVERAGES),
    ("upsert_indices", sql.UPSERTED_INDICES),
    ("upsert_index_returns", sql.UPSERTED_INDEX_RETURNS),
    ("full_build", sql.STOCKS_TABLE),
    ("ingest_price_lines", sql.PRICE_BARS),
    ("read_one_day", sql.ONE_DAY_LINES),
    ("stage_row_counts", sql.STAGE_ROW_COUNTS),
    ("resolve_redeliveries", sql.REDELIVERY_AUDIT),
    ("stocks_point_in_time", sql.POINT_IN_TIME_STOCKS),
    ("rebalance_universe", sql.REBALANCED_UNIVERSE),
    ("index_drawdown", sql.INDEX_DRAWDOWNS),
    ("computed_breakouts", sql.RECOMPUTED_BREAKOUTS),
    ("index_correlation", sql.INDEX_CORRELATIONS),
    ("sector_rotation", sql.SECTOR_ROTATION),
    ("sector_contributions", sql.SECTOR_CONTRIBUTIONS),
    ("report_symbols", sql.SYMBOLS_OF_REPORTS),
    ("stock_metadata", sql.METADATA_PERIODS),
    ("universe_index", sql.LARGEST_STOCKS_INDEX),
    ("stock_peers", sql.CLOSEST_PEERS),
    ("withdraw_delivery", sql.STOCKS_WITHOUT_RESENT_DAY),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, name, query, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = duck_over(root).sql(query).df()
    assert_same(getattr(jobs, name)(spark, root), expected)
