"""Reference SQL for the jobs, written independently for DuckDB.

Each constant states in plain SQL what one job returns, over views named
after the raw feed tables (``day_prices``, ``mcap_report`` ...).  The tests
run both and compare.  Shared steps are spelled out once as CTE text and
composed, so every constant is a complete, standalone query.
"""

from __future__ import annotations

from closingbell.config import BROAD_INDICES, SECTOR_INDICES, index_column

_TRACKED = BROAD_INDICES + SECTOR_INDICES


def _list(names) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _key(x: str) -> str:
    return f"NULLIF({_trim(x)}, '')"


def _num(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _int(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END)"


def _ddmmyy(d: str) -> str:
    full = f"(CASE WHEN length({d}) = 6 THEN substr({d}, 1, 4) || '20' || substr({d}, 5, 2) WHEN length({d}) = 8 THEN {d} END)"
    return f"CAST(try_strptime({full}, '%d%m%Y') AS DATE)"


def _digits(x: str, pattern: str) -> str:
    return f"NULLIF(regexp_extract({x}, '{pattern}', 1), '')"


_PRICE_DIGITS = _digits("file_name", "^(?i:pd)([0-9]{6}|[0-9]{8})\\.(?i:csv)$")

PARSED = f"""parsed AS (
  SELECT file_name, CAST(landed_at AS TIMESTAMP) AS landed_at,
    {_ddmmyy(_PRICE_DIGITS)} AS session_date,
    CASE length({_PRICE_DIGITS}) WHEN 6 THEN 2 WHEN 8 THEN 4 END AS year_digits,
    {_key('series')} AS series, {_key('symbol')} AS symbol, {_key('security')} AS security,
    {_key('ind_sec')} AS ind_sec,
    {_num('prev_cl_pr')} AS prev_cl_pr, {_num('open_price')} AS open_price, {_num('high_price')} AS high_price,
    {_num('low_price')} AS low_price, {_num('close_price')} AS close_price, {_num('net_trdval')} AS net_trdval,
    {_num('hi_52_wk')} AS hi_52_wk, {_num('lo_52_wk')} AS lo_52_wk, {_int('net_trdqty')} AS net_trdqty
  FROM day_prices
)"""

_DELIVERY = "landed_at DESC NULLS LAST, year_digits DESC NULLS LAST, file_name DESC"

STOCK_BARS_CTE = f"""stock_bars AS (
  SELECT session_date AS date, symbol, security, prev_cl_pr, open_price, high_price, low_price, close_price,
         net_trdval, net_trdqty, hi_52_wk, lo_52_wk
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, session_date ORDER BY {_DELIVERY},
        security DESC NULLS LAST, prev_cl_pr DESC NULLS LAST, open_price DESC NULLS LAST,
        high_price DESC NULLS LAST, low_price DESC NULLS LAST, close_price DESC NULLS LAST,
        net_trdval DESC NULLS LAST, net_trdqty DESC NULLS LAST, hi_52_wk DESC NULLS LAST,
        lo_52_wk DESC NULLS LAST) AS rn
    FROM parsed WHERE session_date IS NOT NULL AND symbol IS NOT NULL AND series = 'EQ'
  ) WHERE rn = 1
)"""

INDEX_BARS_CTE = f"""index_bars AS (
  SELECT session_date AS date, security, prev_cl_pr, open_price, high_price, low_price, close_price,
         hi_52_wk, lo_52_wk
  FROM (
    SELECT *, row_number() OVER (PARTITION BY security, session_date ORDER BY {_DELIVERY},
        prev_cl_pr DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
        low_price DESC NULLS LAST, close_price DESC NULLS LAST, hi_52_wk DESC NULLS LAST,
        lo_52_wk DESC NULLS LAST) AS rn
    FROM parsed WHERE session_date IS NOT NULL AND ind_sec = 'Y' AND series IS NULL
      AND security IN ({_list(_TRACKED)})
  ) WHERE rn = 1
)"""

_MCAP_DIGITS = _digits("file_name", "^(?i:mcap)([0-9]{8})([^0-9]|$)")
MCAP_SNAPSHOTS_CTE = f"""mcap_snapshots AS (
  SELECT DISTINCT {_ddmmyy(_MCAP_DIGITS)} AS snapshot_date, {_trim('symbol')} AS symbol,
    {_trim('series')} AS series, {_trim('security_name')} AS security_name, category,
    {_num('face_value')} AS face_value, {_int('issue_size')} AS issue_size,
    {_num('close_price')} AS close_price, {_num('market_cap_rs')} AS mcap
  FROM mcap_report
)"""

_PE_DIGITS = _digits("file_name", "^(?i:pe_)([0-9]{8}|[0-9]{6})([^0-9]|$)")
PE_SNAPSHOTS_CTE = f"""pe_snapshots AS (
  SELECT DISTINCT {_ddmmyy(_PE_DIGITS)} AS snapshot_date, {_trim('symbol')} AS symbol,
    {_trim('series')} AS series, {_trim('security')} AS security,
    {_num('symbol_pe')} AS symbol_pe, {_num('adjusted_pe')} AS adjusted_pe
  FROM pe_report
)"""

MCAP_LOOKUP_CTE = """mcap_lookup AS (
  SELECT symbol, max(mcap) AS mcap FROM mcap_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM mcap_snapshots)
    AND series = 'EQ' AND symbol <> ''
  GROUP BY symbol
)"""

PE_LOOKUP_CTE = """pe_lookup AS (
  SELECT symbol, max(adjusted_pe) AS adjusted_pe FROM pe_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM pe_snapshots) AND symbol <> ''
  GROUP BY symbol
)"""

UNIVERSE_CTE = """universe AS (
  SELECT CAST(row_number() OVER (ORDER BY mcap DESC NULLS LAST, symbol) AS INTEGER) AS rank, symbol, mcap
  FROM mcap_lookup ORDER BY mcap DESC NULLS LAST, symbol LIMIT 1000
)"""


def _ma(n: int, key: str) -> str:
    w = f"(PARTITION BY {key} ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (
        f"CASE WHEN count(close_price) OVER {w} = {n} "
        f"THEN CAST(sum(CAST(close_price AS DECIMAL(38, 6))) OVER {w} AS DOUBLE) / {n} END AS ma_{n}"
    )


STOCKS_CTE = f"""stocks AS (
  SELECT b.date, b.symbol, b.security, b.prev_cl_pr, b.close_price, b.open_price, b.high_price, b.low_price,
    b.hi_52_wk, b.lo_52_wk, p.adjusted_pe, u.mcap, b.net_trdval,
    {_ma(20, 'b.symbol')}, {_ma(50, 'b.symbol')}, {_ma(100, 'b.symbol')}, {_ma(200, 'b.symbol')}
  FROM stock_bars b JOIN universe u USING (symbol) LEFT JOIN pe_lookup p USING (symbol)
)"""

_BASE = [PARSED, STOCK_BARS_CTE, INDEX_BARS_CTE, MCAP_SNAPSHOTS_CTE, PE_SNAPSHOTS_CTE, MCAP_LOOKUP_CTE,
         PE_LOOKUP_CTE, UNIVERSE_CTE, STOCKS_CTE]


def _with(body: str, extra: tuple[str, ...] = ()) -> str:
    return "WITH " + ",\n".join(list(_BASE) + list(extra)) + "\n" + body


INDEX_TABLE_CTE = f"""index_table AS (
  SELECT date, security, prev_cl_pr, close_price, open_price, high_price, low_price, hi_52_wk, lo_52_wk,
    {_ma(20, 'security')}, {_ma(50, 'security')}, {_ma(100, 'security')}, {_ma(200, 'security')}
  FROM index_bars
)"""

_WIDE_COLS = ",\n    ".join(
    f"avg(CASE WHEN security = '{n}' THEN pct END) AS {index_column(n)}" for n in _TRACKED
)
WIDE_CTE = f"""wide AS (
  SELECT date,
    {_WIDE_COLS}
  FROM (SELECT date, security, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct FROM index_bars)
  WHERE pct IS NOT NULL GROUP BY date
)"""

SECURITIES_CTE = f"""securities AS (
  SELECT DISTINCT {_trim('security')} AS security FROM stocks WHERE security IS NOT NULL
)"""

MOVERS_CTE = f"""movers AS (
  SELECT DISTINCT {_ddmmyy(_digits('file_name', '^(?i:gl)([0-9]{6})([^0-9]|$)'))} AS report_date, gain_loss,
    {_trim('security')} AS security, series, {_num('close_price')} AS close_price,
    {_num('prev_cl_pr')} AS prev_cl_pr
  FROM movers_report WHERE gain_loss IN ('G', 'L')
)"""

BREAKOUTS_CTE = f"""breakouts AS (
  SELECT DISTINCT {_ddmmyy(_digits('file_name', '^(?i:hl)([0-9]{6})([^0-9]|$)'))} AS report_date,
    {_trim('security')} AS security, {_num('new')} AS new, {_num('previous')} AS previous, new_status
  FROM breakout_report
)"""

# --- one constant per job ------------------------------------------------------

PARSED_PRICE_FIELDS = _with(
    """SELECT file_name, landed_at, session_date, series, symbol, security, ind_sec, prev_cl_pr, open_price,
  high_price, low_price, close_price, net_trdval, hi_52_wk, lo_52_wk, net_trdqty FROM parsed"""
)

SESSION_DATES_OF_FILES = _with(
    "SELECT DISTINCT file_name, session_date, CAST(year_digits AS INTEGER) AS year_digits FROM parsed"
)

STOCK_BARS = _with("SELECT * FROM stock_bars")
INDEX_BARS = _with("SELECT * FROM index_bars")
MCAP_LOOKUP = _with("SELECT * FROM mcap_lookup")
PE_LOOKUP = _with("SELECT * FROM pe_lookup")
TOP_BY_MCAP = _with("SELECT * FROM universe")
MCAP_SNAPSHOT_HISTORY = _with("SELECT * FROM mcap_snapshots")
PE_SNAPSHOT_HISTORY = _with("SELECT * FROM pe_snapshots")
MOVERS_HISTORY = _with("SELECT * FROM movers", (MOVERS_CTE,))
BREAKOUTS_HISTORY = _with("SELECT * FROM breakouts", (BREAKOUTS_CTE,))

UNIVERSE_HISTORY = _with(
    """SELECT date, symbol, security, close_price, prev_cl_pr, net_trdval FROM stock_bars
WHERE symbol IN (SELECT symbol FROM universe)"""
)

STOCKS_WITH_LOOKUPS = _with(
    """SELECT b.date, b.symbol, b.close_price, p.adjusted_pe, m.mcap
FROM stock_bars b LEFT JOIN pe_lookup p USING (symbol) LEFT JOIN mcap_lookup m USING (symbol)"""
)

STOCKS_TABLE = _with("SELECT * FROM stocks")

STOCK_MOVING_AVERAGES = _with(
    f"""SELECT date, symbol, close_price, {_ma(20, 'symbol')}, {_ma(50, 'symbol')}, {_ma(100, 'symbol')},
  {_ma(200, 'symbol')} FROM stock_bars"""
)

INDEX_TABLE = _with("SELECT * FROM index_table", (INDEX_TABLE_CTE,))

INDEX_RETURNS = _with(
    "SELECT date, security, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct_change FROM index_bars"
)

STOCK_RETURNS = _with(
    """SELECT date, symbol, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct_change,
  close_price - prev_cl_pr AS point_change FROM stock_bars"""
)

INDEX_RETURNS_WIDE = _with("SELECT * FROM wide", (WIDE_CTE,))

BREADTH_ABOVE_MA = _with(
    """SELECT date, CAST(w AS INTEGER) AS window,
  count(*) FILTER (WHERE close_price IS NOT NULL AND ma IS NOT NULL) AS eligible,
  count(*) FILTER (WHERE close_price > ma) AS above,
  CAST(count(*) FILTER (WHERE close_price > ma) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE close_price IS NOT NULL AND ma IS NOT NULL), 0) AS share
FROM (
  SELECT date, close_price, 20 AS w, ma_20 AS ma FROM stocks
  UNION ALL SELECT date, close_price, 50, ma_50 FROM stocks
  UNION ALL SELECT date, close_price, 200, ma_200 FROM stocks
) GROUP BY date, w"""
)

ADVANCE_DECLINE = _with(
    """SELECT date, count(*) FILTER (WHERE close_price > prev_cl_pr) AS advances,
  count(*) FILTER (WHERE close_price < prev_cl_pr) AS declines,
  count(*) FILTER (WHERE close_price = prev_cl_pr) AS unchanged,
  CAST(count(*) FILTER (WHERE close_price > prev_cl_pr) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE close_price < prev_cl_pr), 0) AS ad_ratio
FROM stocks GROUP BY date"""
)

MARKET_TURNOVER = _with("SELECT date, sum(net_trdval) AS turnover, count(*) AS stocks FROM stocks GROUP BY date")

WEEK52_POSITION = _with(
    """SELECT date, symbol, (close_price - lo_52_wk) / NULLIF(hi_52_wk - lo_52_wk, 0) AS position FROM stocks"""
)

LATEST_SESSION_ROWS = _with(
    """SELECT date, symbol, security, close_price, prev_cl_pr, adjusted_pe, mcap FROM stocks
WHERE date = (SELECT max(date) FROM stocks)"""
)

STOCK_PROFILE = _with(
    """SELECT symbol, date, security, close_price, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct_change,
  adjusted_pe, mcap, hi_52_wk, lo_52_wk
FROM stocks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1"""
)

TOP_MOVERS = _with(
    """SELECT date, direction, CAST(rank AS INTEGER) AS rank, symbol, security, pct_change FROM (
  SELECT *, row_number() OVER (PARTITION BY date, direction ORDER BY
      CASE WHEN direction = 'gain' THEN -pct_change ELSE pct_change END, symbol) AS rank
  FROM (
    SELECT date, symbol, security, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct_change,
      CASE WHEN (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) > 0 THEN 'gain'
           WHEN (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) < 0 THEN 'loss' END AS direction
    FROM stocks
  ) WHERE direction IS NOT NULL
) WHERE rank <= 5"""
)

PRICE_HISTORY = _with(
    """SELECT date, symbol, close_price, ma_20, ma_50, ma_100, ma_200 FROM stocks
WHERE date > CAST((SELECT max(date) FROM stocks) - INTERVAL 12 MONTH AS DATE)"""
)

UNIVERSE_SECURITIES = _with("SELECT security FROM securities", (SECURITIES_CTE,))

GAINERS_LOSERS = _with(
    """SELECT * FROM movers WHERE report_date = (SELECT max(report_date) FROM movers)
  AND security IN (SELECT security FROM securities)""",
    (SECURITIES_CTE, MOVERS_CTE),
)

GAINERS_LOSERS_ALL_DATES = _with(
    "SELECT * FROM movers WHERE security IN (SELECT security FROM securities)", (SECURITIES_CTE, MOVERS_CTE)
)

NEW_HIGHS = _with(
    """SELECT * FROM breakouts WHERE report_date = (SELECT max(report_date) FROM breakouts)
  AND security IN (SELECT security FROM securities)""",
    (SECURITIES_CTE, BREAKOUTS_CTE),
)

MOVER_COUNTS = _with(
    """SELECT report_date, count(*) FILTER (WHERE gain_loss = 'G') AS gainers,
  count(*) FILTER (WHERE gain_loss = 'L') AS losers,
  count(*) FILTER (WHERE gain_loss = 'G' AND security IN (SELECT security FROM securities)) AS universe_gainers,
  count(*) FILTER (WHERE gain_loss = 'L' AND security IN (SELECT security FROM securities)) AS universe_losers
FROM movers GROUP BY report_date""",
    (SECURITIES_CTE, MOVERS_CTE),
)

BREAKOUT_COUNTS = _with(
    """SELECT report_date, count(*) FILTER (WHERE new_status = 'H') AS new_highs,
  count(*) FILTER (WHERE new_status = 'L') AS new_lows FROM breakouts GROUP BY report_date""",
    (BREAKOUTS_CTE,),
)

KEY_COVERAGE = _with(
    f"""SELECT report, count(*) AS rows, count(*) FILTER (WHERE matched) AS matched,
  CAST(count(*) FILTER (WHERE matched) AS DOUBLE) / NULLIF(count(*), 0) AS share
FROM (
  SELECT 'movers' AS report, {_trim('security')} IN (SELECT security FROM securities) AS matched FROM movers_report
  UNION ALL
  SELECT 'breakouts', {_trim('security')} IN (SELECT security FROM securities) FROM breakout_report
) GROUP BY report""",
    (SECURITIES_CTE,),
)

_LABEL = """CASE WHEN {x} IS NULL THEN NULL
  WHEN {x} > 0 THEN '+' || regexp_replace(printf('%.2f', {r}), '(\\.[0-9])0$', '\\1') || ' % ▲'
  ELSE regexp_replace(printf('%.2f', {r}), '(\\.[0-9])0$', '\\1') || ' % ▼' END"""


def _label(x: str) -> str:
    r = f"(CASE WHEN floor(abs({x}) * 10000 + 0.5) = 0 THEN 0.0 ELSE sign({x}) * floor(abs({x}) * 10000 + 0.5) / 100 END)"
    return _LABEL.format(x=x, r=r)


INDEX_LATEST_LABELS = _with(
    "SELECT date, "
    + ", ".join(f"{_label(index_column(n))} AS {index_column(n)}" for n in _TRACKED)
    + ", "
    + ", ".join(f"{index_column(n)} AS {index_column(n)}_val" for n in _TRACKED)
    + " FROM wide WHERE date = (SELECT max(date) FROM wide)",
    (WIDE_CTE,),
)

INDEX_CARDS = _with(
    f"""SELECT date, security, close_price, close_price - prev_cl_pr AS point_change, pct AS pct_change,
  {_label('pct')} AS label
FROM (SELECT *, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct FROM index_bars)
WHERE date = (SELECT max(date) FROM index_bars)"""
)

_SECTORS = _list(SECTOR_INDICES)

VOLATILITY_EXTREMES = _with(
    f"""SELECT arg_min(security, (-adr, security)) AS most_volatile_name,
  sign(max(adr)) * floor(abs(max(adr)) * 100000 + 0.5) / 100000 AS most_volatile_adr,
  arg_min(security, (adr, security)) AS least_volatile_name,
  sign(min(adr)) * floor(abs(min(adr)) * 100000 + 0.5) / 100000 AS least_volatile_adr
FROM (SELECT security, (high_price - low_price) / NULLIF(close_price, 0) AS adr FROM index_bars
      WHERE date = (SELECT max(date) FROM index_bars) AND security IN ({_SECTORS}))
WHERE adr IS NOT NULL HAVING count(*) > 0"""
)

VOLATILITY_RANKING = _with(
    f"""SELECT date, security, adr, CAST(rank() OVER (PARTITION BY date ORDER BY adr DESC) AS INTEGER) AS rank
FROM (SELECT date, security, (high_price - low_price) / NULLIF(close_price, 0) AS adr FROM index_bars
      WHERE security IN ({_SECTORS}))
WHERE adr IS NOT NULL"""
)

BEST_WORST_SECTOR = _with(
    f"""SELECT date, arg_min(security, (-pct, security)) AS best_sector, max(pct) AS best_return,
  arg_min(security, (pct, security)) AS worst_sector, min(pct) AS worst_return
FROM (SELECT date, security, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct FROM index_bars
      WHERE security IN ({_SECTORS}))
WHERE pct IS NOT NULL GROUP BY date"""
)

BENCHMARK_TREND = _with(
    "SELECT date, close_price, ma_20, ma_50, ma_100, ma_200 FROM index_table WHERE security = 'Mkt 50'",
    (INDEX_TABLE_CTE,),
)

VOLATILITY_GAUGE_SERIES = _with(
    """SELECT date, close_price, close_price - prev_cl_pr AS point_change,
  (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct_change FROM index_bars WHERE security = 'Vol Gauge'"""
)

SECTOR_TREND_REBASED = _with(
    f"""SELECT date, security, close_price,
  100 * close_price / NULLIF(first(close_price IGNORE NULLS) OVER (PARTITION BY security ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS rebased
FROM index_bars WHERE security IN ({_SECTORS}) AND date >= (SELECT min(date) FROM index_bars)"""
)


def _trailing(key: str, source: str) -> str:
    def base(interval: str) -> str:
        return (
            f"(SELECT b.close_price FROM {source} b WHERE b.{key} = t.{key} AND b.close_price IS NOT NULL "
            f"AND b.date <= CAST(t.date - INTERVAL {interval} AS DATE) ORDER BY b.date DESC LIMIT 1)"
        )

    parts = [("ret_1w", "7 DAY"), ("ret_1m", "1 MONTH"), ("ret_6m", "6 MONTH"), ("ret_1y", "12 MONTH")]
    rets = ", ".join(f"t.close_price / NULLIF({base(i)}, 0) - 1 AS {n}" for n, i in parts)
    return (
        f"SELECT t.date, t.{key}, (t.close_price - t.prev_cl_pr) / NULLIF(t.prev_cl_pr, 0) AS ret_1d, {rets} "
        f"FROM {source} t"
    )


STOCK_TRAILING_RETURNS = _with(_trailing("symbol", "stock_bars"))
INDEX_TRAILING_RETURNS = _with(_trailing("security", "index_bars"))

SECTOR_HEATMAP = _with(
    f"""SELECT security, date, ret_1d, ret_1w, ret_1m, ret_1y FROM ({_trailing('security', 'index_bars')})
WHERE security IN ({_SECTORS}) AND date = (SELECT max(date) FROM index_bars)"""
)

VOLUME_TREND = _with(
    """SELECT date, symbol, net_trdqty, avg_qty, CAST(net_trdqty AS DOUBLE) / NULLIF(avg_qty, 0) AS volume_ratio
FROM (SELECT date, symbol, net_trdqty,
  CASE WHEN count(net_trdqty) OVER w = 20 THEN avg(net_trdqty) OVER w END AS avg_qty
  FROM stock_bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))"""
)

CAP_CATEGORY = _with(
    """SELECT symbol, mcap, rank, CASE WHEN mcap IS NULL THEN NULL WHEN rank <= 100 THEN 'Large'
  WHEN rank <= 250 THEN 'Mid' ELSE 'Small' END AS category
FROM (SELECT symbol, mcap, CAST(row_number() OVER (ORDER BY mcap DESC NULLS LAST, symbol) AS INTEGER) AS rank
      FROM mcap_lookup)"""
)

SECTOR_CTE = f"""sector_of AS (
  SELECT s.date, s.symbol, (
    SELECT m.sector FROM sector_map m
    WHERE {_trim('m.symbol')} = s.symbol AND m.effective_date <= s.date
    ORDER BY m.effective_date DESC, m.sector ASC LIMIT 1) AS sector
  FROM stocks s
)"""

SECTOR_PE = _with(
    """SELECT sector, sum(mcap) / sum(mcap / adjusted_pe) AS sector_pe, count(*) AS stocks, sum(mcap) AS total_mcap
FROM stocks s JOIN sector_of o USING (date, symbol)
WHERE s.date = (SELECT max(date) FROM stocks) AND sector IS NOT NULL AND mcap > 0 AND adjusted_pe > 0
GROUP BY sector""",
    (SECTOR_CTE,),
)

SECTOR_BREADTH = _with(
    """SELECT date, sector, count(*) AS stocks,
  count(*) FILTER (WHERE close_price IS NOT NULL AND ma_50 IS NOT NULL) AS eligible_50,
  CAST(count(*) FILTER (WHERE close_price > ma_50) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE close_price IS NOT NULL AND ma_50 IS NOT NULL), 0) AS share_50,
  count(*) FILTER (WHERE close_price IS NOT NULL AND ma_200 IS NOT NULL) AS eligible_200,
  CAST(count(*) FILTER (WHERE close_price > ma_200) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE close_price IS NOT NULL AND ma_200 IS NOT NULL), 0) AS share_200
FROM stocks s JOIN sector_of o USING (date, symbol) WHERE sector IS NOT NULL GROUP BY date, sector""",
    (SECTOR_CTE,),
)

LATEST_WEEKDAY_SESSION = _with(
    """SELECT (SELECT max(session_date) FROM parsed) AS as_of, (
  SELECT max(session_date) FROM parsed
  WHERE isodow(session_date) <= 5 AND session_date <= (SELECT max(session_date) FROM parsed)
    AND session_date >= (SELECT max(session_date) FROM parsed) - INTERVAL 9 DAY) AS session_date"""
)

MISSING_WEEKDAYS = _with(
    """SELECT CAST(d AS DATE) AS date FROM range(
    (SELECT min(session_date) FROM parsed), (SELECT max(session_date) FROM parsed) + INTERVAL 1 DAY,
    INTERVAL 1 DAY) t(d)
WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT session_date FROM parsed WHERE session_date IS NOT NULL)"""
)

SYMBOL_SESSION_GAPS = _with(
    """SELECT symbol, first_date, last_date,
  (SELECT count(DISTINCT session_date) FROM parsed WHERE session_date BETWEEN first_date AND last_date) AS sessions,
  bars,
  (SELECT count(DISTINCT session_date) FROM parsed WHERE session_date BETWEEN first_date AND last_date) - bars
    AS missing
FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars FROM stock_bars
      GROUP BY symbol)"""
)

PRICE_FILE_QUALITY = _with(
    f"""SELECT file_name, CAST(landed_at AS TIMESTAMP) AS landed_at, any_value(session_date) AS session_date,
  count(*) AS lines,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM day_prices d
              WHERE d.file_name = q.file_name AND d.landed_at = q.landed_at)) AS repeated,
  count(*) FILTER (WHERE {_key('series')} = 'EQ') AS stock_lines,
  count(*) FILTER (WHERE {_trim('ind_sec')} = 'Y' AND {_key('series')} IS NULL) AS index_lines,
  count(*) FILTER (WHERE {_num('close_price')} IS NULL) AS bad_close,
  count(*) FILTER (WHERE {_num('prev_cl_pr')} IS NULL OR {_num('open_price')} IS NULL
    OR {_num('high_price')} IS NULL OR {_num('low_price')} IS NULL OR {_num('close_price')} IS NULL) AS bad_any,
  count(*) FILTER (WHERE regexp_matches(symbol, '^\\s|\\s$') OR regexp_matches(security, '^\\s|\\s$'))
    AS padded_keys,
  any_value(session_date) IS NOT NULL
    AND count(*) FILTER (WHERE {_num('close_price')} IS NULL) = 0 AS valid
FROM (SELECT *, {_ddmmyy(_PRICE_DIGITS)} AS session_date FROM day_prices) q
GROUP BY file_name, landed_at"""
)

RETURN_QUANTILES_EXACT = _with(
    """SELECT date, count(*) AS n,
  quantile_disc(pct, 0.25) AS p25, quantile_disc(pct, 0.5) AS p50,
  quantile_disc(pct, 0.75) AS p75, quantile_disc(pct, 0.95) AS p95
FROM (SELECT date, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct FROM stock_bars)
WHERE pct IS NOT NULL GROUP BY date"""
)

ARCHIVE_ROUTES = """SELECT archive_name, member_name, CAST(landed_at AS TIMESTAMP) AS landed_at, kind,
  CASE WHEN kind = 'prices' THEN
         CASE WHEN length(cased) > 12 THEN substr(cased, 1, 6) || substr(cased, 9) ELSE cased END
       WHEN kind IS NOT NULL THEN member_name END AS target_name
FROM (SELECT *, CASE lower(substr(member_name, 1, 2)) WHEN 'pd' THEN 'prices' WHEN 'gl' THEN 'movers'
                     WHEN 'hl' THEN 'breakouts' WHEN 'mc' THEN 'mcap' END AS kind,
             upper(substr(member_name, 1, 1)) || lower(substr(member_name, 2)) AS cased
      FROM archive_members)"""

# --- updates: stored tables from lines landed before the cutoff, then the rest applied ----------

CUTOFF = "TIMESTAMP '2026-01-01 00:00:00'"

FROZEN_CTE = f"""frozen AS (
  SELECT DISTINCT symbol FROM parsed
  WHERE landed_at < {CUTOFF} AND session_date IS NOT NULL AND symbol IS NOT NULL AND series = 'EQ'
    AND symbol IN (SELECT symbol FROM universe)
)"""

# Law of the daily update: the stock table over all lines, limited to the stored symbols.
UPDATED_STOCKS = _with("SELECT * FROM stocks WHERE symbol IN (SELECT symbol FROM frozen)", (FROZEN_CTE,))

UPDATED_MOVING_AVERAGES = _with(
    "SELECT date, symbol, ma_20, ma_50, ma_100, ma_200 FROM stocks WHERE symbol IN (SELECT symbol FROM frozen)",
    (FROZEN_CTE,),
)

UPDATED_BREADTH = _with(
    """SELECT date, CAST(w AS INTEGER) AS window,
  count(*) FILTER (WHERE close_price IS NOT NULL AND ma IS NOT NULL) AS eligible,
  count(*) FILTER (WHERE close_price > ma) AS above,
  CAST(count(*) FILTER (WHERE close_price > ma) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE close_price IS NOT NULL AND ma IS NOT NULL), 0) AS share
FROM (
  SELECT date, close_price, 20 AS w, ma_20 AS ma FROM kept
  UNION ALL SELECT date, close_price, 50, ma_50 FROM kept
  UNION ALL SELECT date, close_price, 200, ma_200 FROM kept
) GROUP BY date, w""",
    (FROZEN_CTE, "kept AS (SELECT * FROM stocks WHERE symbol IN (SELECT symbol FROM frozen))"),
)

UPSERTED_INDICES = _with(
    "SELECT date, security, close_price, ma_20, ma_50, ma_100, ma_200 FROM index_table", (INDEX_TABLE_CTE,)
)


def _wide_over(condition: str, name: str) -> str:
    bars = INDEX_BARS_CTE.replace("index_bars AS (", f"{name}_bars AS (", 1).replace(
        "FROM parsed WHERE", f"FROM parsed WHERE {condition} AND", 1
    )
    cols = ",\n    ".join(f"avg(CASE WHEN security = '{n}' THEN pct END) AS {index_column(n)}" for n in _TRACKED)
    wide = f"""{name} AS (
  SELECT date,
    {cols}
  FROM (SELECT date, security, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct FROM {name}_bars)
  WHERE pct IS NOT NULL GROUP BY date
)"""
    return bars + ",\n" + wide


UPSERTED_INDEX_RETURNS = _with(
    """SELECT * FROM stored_wide WHERE date NOT IN (SELECT date FROM incoming_wide)
UNION ALL SELECT * FROM incoming_wide""",
    (_wide_over(f"landed_at < {CUTOFF}", "stored_wide"), _wide_over(f"landed_at >= {CUTOFF}", "incoming_wide")),
)

PRICE_BARS = _with(
    """SELECT 'stock' AS kind, date, symbol AS key, security, prev_cl_pr, open_price, high_price, low_price,
  close_price, net_trdval, net_trdqty, hi_52_wk, lo_52_wk FROM stock_bars
UNION ALL
SELECT 'index', date, security, security, prev_cl_pr, open_price, high_price, low_price, close_price,
  CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), hi_52_wk, lo_52_wk FROM index_bars"""
)

ONE_DAY_LINES = _with(
    """SELECT l.file_name, l.landed_at, l.session_date, l.series, l.symbol, l.security, l.ind_sec, l.prev_cl_pr,
  l.open_price, l.high_price, l.low_price, l.close_price, l.net_trdval, l.hi_52_wk, l.lo_52_wk, l.net_trdqty
FROM day_lines l JOIN chosen c ON l.file_name = c.file_name AND l.landed_at = c.latest""",
    (
        "day_lines AS (SELECT * FROM parsed WHERE session_date = (SELECT max(session_date) FROM parsed))",
        """chosen AS (SELECT file_name, max(landed_at) AS latest FROM day_lines
  WHERE year_digits = (SELECT max(year_digits) FROM day_lines) GROUP BY file_name)""",
    ),
)

STAGE_ROW_COUNTS = _with(
    """SELECT 'price_lines' AS stage, (SELECT count(*) FROM day_prices) AS rows
UNION ALL SELECT 'stock_bars', (SELECT count(*) FROM stock_bars)
UNION ALL SELECT 'index_bars', (SELECT count(*) FROM index_bars)
UNION ALL SELECT 'mcap_lookup', (SELECT count(*) FROM mcap_lookup)
UNION ALL SELECT 'pe_lookup', (SELECT count(*) FROM pe_lookup)
UNION ALL SELECT 'universe', (SELECT count(*) FROM universe)
UNION ALL SELECT 'stocks', (SELECT count(*) FROM stocks)
UNION ALL SELECT 'movers', (SELECT count(*) FROM movers WHERE report_date = (SELECT max(report_date) FROM movers)
  AND security IN (SELECT security FROM securities))
UNION ALL SELECT 'breakouts', (SELECT count(*) FROM breakouts
  WHERE report_date = (SELECT max(report_date) FROM breakouts) AND security IN (SELECT security FROM securities))""",
    (SECURITIES_CTE, MOVERS_CTE, BREAKOUTS_CTE),
)

_VALUES = "prev_cl_pr, open_price, high_price, low_price, close_price, net_trdval, hi_52_wk, lo_52_wk"

REDELIVERY_AUDIT = _with(
    f"""SELECT session_date, kind, key, count(*) AS lines, count(DISTINCT (file_name, landed_at)) AS files,
  max(CASE WHEN rn = 1 THEN file_name END) AS kept_file, max(CASE WHEN rn = 1 THEN landed_at END) AS kept_landed_at,
  count(DISTINCT ({_VALUES})) > 1 AS changed
FROM (
  SELECT *, count(*) OVER (PARTITION BY session_date, kind, key) AS n,
    row_number() OVER (PARTITION BY session_date, kind, key ORDER BY {_DELIVERY},
      security DESC NULLS LAST, prev_cl_pr DESC NULLS LAST, open_price DESC NULLS LAST,
      high_price DESC NULLS LAST, low_price DESC NULLS LAST, close_price DESC NULLS LAST,
      net_trdval DESC NULLS LAST, hi_52_wk DESC NULLS LAST, lo_52_wk DESC NULLS LAST,
      net_trdqty DESC NULLS LAST) AS rn
  FROM (
    SELECT 'stock' AS kind, symbol AS key, * FROM parsed
    WHERE session_date IS NOT NULL AND symbol IS NOT NULL AND series = 'EQ'
    UNION ALL BY NAME
    SELECT 'index' AS kind, security AS key, * FROM parsed
    WHERE session_date IS NOT NULL AND ind_sec = 'Y' AND series IS NULL AND security IN ({_list(_TRACKED)})
  )
) WHERE n > 1 GROUP BY session_date, kind, key"""
)

POINT_IN_TIME_STOCKS = _with(
    """SELECT date, symbol, close_price, snapshot_date,
  (SELECT max(s.mcap) FROM mcap_snapshots s WHERE s.snapshot_date = x.snapshot_date AND s.symbol = x.symbol
     AND s.series = 'EQ' AND s.symbol <> '') AS mcap,
  pe_date,
  (SELECT max(p.adjusted_pe) FROM pe_snapshots p WHERE p.snapshot_date = x.pe_date AND p.symbol = x.symbol
     AND p.symbol <> '') AS adjusted_pe
FROM (
  SELECT b.date, b.symbol, b.close_price,
    (SELECT max(snapshot_date) FROM mcap_snapshots WHERE snapshot_date <= b.date) AS snapshot_date,
    (SELECT max(snapshot_date) FROM pe_snapshots WHERE snapshot_date <= b.date) AS pe_date
  FROM stock_bars b
) x"""
)

REBALANCED_UNIVERSE = _with(
    """SELECT symbol,
  CASE WHEN f.symbol IS NOT NULL AND u.symbol IS NOT NULL THEN 'kept'
       WHEN u.symbol IS NOT NULL THEN 'enters' ELSE 'leaves' END AS status,
  u.rank AS fresh_rank, m.mcap
FROM frozen f FULL OUTER JOIN universe u USING (symbol) LEFT JOIN mcap_lookup m USING (symbol)""",
    (FROZEN_CTE,),
)

INDEX_DRAWDOWNS = _with(
    """SELECT date, security, close_price, peak_close,
  CASE WHEN close_price IS NOT NULL THEN close_price / NULLIF(peak_close, 0) - 1 END AS drawdown
FROM (SELECT date, security, close_price, max(close_price) OVER (PARTITION BY security ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close FROM index_bars)"""
)

RECOMPUTED_BREAKOUTS = _with(
    """SELECT f.date, f.symbol, f.security, f.new_status, f.new, f.previous,
  EXISTS (SELECT 1 FROM breakouts b WHERE b.report_date = f.date AND b.security = f.security
          AND b.new_status = f.new_status) AS reported
FROM (
  SELECT date, symbol, security, 'H' AS new_status, high_price AS new, prior_high AS previous FROM prior
  WHERE high_price > prior_high
  UNION ALL
  SELECT date, symbol, security, 'L', low_price, prior_low FROM prior WHERE low_price < prior_low
) f""",
    (
        BREAKOUTS_CTE,
        """prior AS (SELECT *,
  max(high_price) OVER w AS prior_high, min(low_price) OVER w AS prior_low FROM stock_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))""",
    ),
)

INDEX_CORRELATIONS = _with(
    """SELECT date, index_a, index_b,
  CASE WHEN count(*) OVER w = 60 AND min(a) OVER w < max(a) OVER w AND min(b) OVER w < max(b) OVER w
       THEN corr(a, b) OVER w END AS correlation
FROM (SELECT x.date, x.security AS index_a, y.security AS index_b, x.pct AS a, y.pct AS b
      FROM r x JOIN r y ON x.date = y.date AND x.security < y.security)
WINDOW w AS (PARTITION BY index_a, index_b ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)""",
    ("""r AS (SELECT * FROM (SELECT date, security, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct
  FROM index_bars) WHERE pct IS NOT NULL)""",),
)

SECTOR_ROTATION = _with(
    """SELECT n.week_start, n.security, n.date, n.ret_1m, n.rank, p.rank - n.rank AS rank_change
FROM ranked n LEFT JOIN ranked p ON p.security = n.security AND p.week_start = n.week_start - 7""",
    (
        f"month_returns AS ({_trailing('security', 'index_bars')})",
        f"""weekly AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, security, date, ret_1m
  FROM month_returns WHERE security IN ({_SECTORS})
  QUALIFY row_number() OVER (PARTITION BY security, date_trunc('week', date) ORDER BY date DESC) = 1)""",
        """ranked AS (SELECT *, CAST(CASE WHEN ret_1m IS NOT NULL THEN 1 + (SELECT count(*) FROM weekly o
  WHERE o.week_start = w.week_start AND o.ret_1m > w.ret_1m) END AS INTEGER) AS rank FROM weekly w)""",
    ),
)

SECTOR_CONTRIBUTIONS = _with(
    """SELECT date, symbol, sector, pct_change, weight, weight * pct_change AS contribution,
  sum(weight * pct_change) OVER (PARTITION BY date, sector) AS sector_return,
  (SELECT (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) FROM index_bars i
   WHERE i.date = x.date AND i.security = x.sector) AS index_return
FROM (SELECT *, cap / sum(cap) OVER (PARTITION BY date, sector) AS weight FROM sized
      WHERE sector IS NOT NULL AND pct_change IS NOT NULL AND cap > 0) x""",
    (
        f"capped AS ({POINT_IN_TIME_STOCKS})",
        f"""assigned AS (SELECT {_trim('symbol')} AS symbol, effective_date, min(sector) AS sector
  FROM sector_map WHERE effective_date IS NOT NULL GROUP BY ALL)""",
        """sized AS (SELECT b.date, b.symbol, (b.close_price - b.prev_cl_pr) / NULLIF(b.prev_cl_pr, 0) AS pct_change,
  c.cap, (SELECT arg_max(a.sector, a.effective_date) FROM assigned a
          WHERE a.symbol = b.symbol AND a.effective_date <= b.date) AS sector
  FROM stock_bars b JOIN (SELECT date, symbol, lag(mcap) OVER (PARTITION BY symbol ORDER BY date) AS cap FROM capped) c
    ON c.date = b.date AND c.symbol = b.symbol)""",
    ),
)

SYMBOLS_OF_REPORTS = _with(
    """SELECT report, report_date, flag, security, price, previous, len(found) AS candidates,
  CASE WHEN len(found) = 1 THEN found[1] END AS symbol
FROM (
  SELECT 'movers' AS report, report_date, gain_loss AS flag, security, close_price AS price, prev_cl_pr AS previous,
    coalesce((SELECT list(DISTINCT symbol) FROM parsed p WHERE p.symbol IS NOT NULL AND session_date = report_date
      AND p.security = m.security AND p.close_price = m.close_price AND p.prev_cl_pr = m.prev_cl_pr), []) AS found
  FROM movers m
  UNION ALL
  SELECT 'breakouts', report_date, new_status, security, new, previous,
    coalesce((SELECT list(DISTINCT symbol) FROM parsed p WHERE p.symbol IS NOT NULL AND session_date = report_date
      AND p.security = b.security
      AND CASE b.new_status WHEN 'H' THEN p.high_price WHEN 'L' THEN p.low_price END = b.new), [])
  FROM breakouts b
)""",
    (MOVERS_CTE, BREAKOUTS_CTE),
)

_LISTED_CTE = """listed AS (
  SELECT snapshot_date, symbol, min(security_name) AS security_name, max(mcap) AS mcap, max(issue_size) AS shares,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY max(mcap) DESC NULLS LAST, symbol) AS rank
  FROM mcap_snapshots WHERE series = 'EQ' AND symbol <> '' AND snapshot_date IS NOT NULL
  GROUP BY snapshot_date, symbol
)"""

METADATA_PERIODS = _with(
    """SELECT symbol, min(snapshot_date) AS valid_from,
  (SELECT min(snapshot_date) FROM mcap_snapshots s WHERE s.snapshot_date > max(r.snapshot_date)) AS valid_to,
  security_name, sector, market_cap_category
FROM (SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS run FROM marked) r
GROUP BY symbol, run, security_name, sector, market_cap_category""",
    (
        _LISTED_CTE,
        f"""described AS (SELECT snapshot_date, symbol, security_name,
  (SELECT m.sector FROM sector_map m WHERE {_trim('m.symbol')} = l.symbol AND m.effective_date <= l.snapshot_date
   ORDER BY m.effective_date DESC, m.sector LIMIT 1) AS sector,
  CASE WHEN mcap IS NULL THEN NULL WHEN rank <= 100 THEN 'Large' WHEN rank <= 250 THEN 'Mid' ELSE 'Small' END
    AS market_cap_category,
  (SELECT max(snapshot_date) FROM mcap_snapshots s WHERE s.snapshot_date < l.snapshot_date) AS previous
  FROM listed l)""",
        """marked AS (SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NOT DISTINCT FROM previous
    AND lag(security_name) OVER w IS NOT DISTINCT FROM security_name AND lag(sector) OVER w IS NOT DISTINCT FROM sector
    AND lag(market_cap_category) OVER w IS NOT DISTINCT FROM market_cap_category AND previous IS NOT NULL
    THEN 0 ELSE 1 END AS starts
  FROM described WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_date))""",
    ),
)

LARGEST_STOCKS_INDEX = _with(
    """SELECT date, members, index_return, 100 * product(1 + index_return) OVER (ORDER BY date) AS level,
  (SELECT (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) FROM index_bars i
   WHERE i.date = d.date AND i.security = 'Mkt 500') AS benchmark_return
FROM (SELECT date, count(*) AS members, sum(shares * close_price) / sum(shares * prev_cl_pr) - 1 AS index_return
      FROM dated b JOIN listed l ON l.symbol = b.symbol AND l.snapshot_date = b.known
      WHERE rank <= 1000 AND shares > 0 AND close_price > 0 AND prev_cl_pr > 0 GROUP BY date) d""",
    (
        _LISTED_CTE,
        """dated AS (SELECT *, (SELECT max(snapshot_date) FROM mcap_snapshots s WHERE s.snapshot_date < b.date) AS known
  FROM stock_bars b)""",
    ),
)

CLOSEST_PEERS = _with(
    """SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank,
  peer, correlation, shared_dates
FROM (SELECT a.symbol, b.symbol AS peer, corr(a.pct, b.pct) AS correlation, count(*) AS shared_dates
      FROM r a JOIN r b ON a.date = b.date AND a.symbol <> b.symbol GROUP BY a.symbol, b.symbol
      HAVING count(*) >= 60 AND min(a.pct) < max(a.pct) AND min(b.pct) < max(b.pct))
QUALIFY rank <= 10""",
    ("""r AS (SELECT * FROM (SELECT date, symbol, (close_price - prev_cl_pr) / NULLIF(prev_cl_pr, 0) AS pct
  FROM stock_bars WHERE symbol IN (SELECT symbol FROM universe)
    AND date > (SELECT max(date) - INTERVAL 12 MONTH FROM stock_bars)) WHERE pct IS NOT NULL)""",),
)

_RESENT_DAY = _with(
    """SELECT max(CAST(landed_at AS DATE)) FROM parsed WHERE session_date IN (
  SELECT session_date FROM parsed GROUP BY session_date HAVING count(DISTINCT file_name) > 1)"""
)
_KEPT_LINES = f"""day_prices AS (SELECT * FROM main.day_prices
  WHERE CAST(CAST(landed_at AS TIMESTAMP) AS DATE) IS DISTINCT FROM ({_RESENT_DAY}))"""
_CHANGES = " OR ".join(
    [f"n.{c} IS DISTINCT FROM o.{c}" for c in (
        "security", "prev_cl_pr", "close_price", "open_price", "high_price", "low_price", "hi_52_wk", "lo_52_wk",
        "adjusted_pe", "mcap", "net_trdval")]
    + [f"(n.ma_{n} IS NULL) <> (o.ma_{n} IS NULL) OR coalesce(abs(n.ma_{n} / o.ma_{n} - 1) > 1e-9, false)"
       for n in (20, 50, 100, 200)]
)
STOCKS_WITHOUT_RESENT_DAY = f"""SELECT n.*, o.symbol IS NULL OR {_CHANGES} AS changed
FROM ({STOCKS_TABLE.replace("WITH ", f"WITH {_KEPT_LINES}," + chr(10), 1)}) n
LEFT JOIN ({STOCKS_TABLE}) o ON o.date = n.date AND o.symbol = n.symbol"""
