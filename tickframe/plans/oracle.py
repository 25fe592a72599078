"""DuckDB statements that define the panel from first principles.

These common table expressions restate the loading rules and every
indicator straight from its definition (the exponential averages as full
weighted sums over the history, not the block method the Spark jobs use).
The tests run them over the same tables as DuckDB views and compare the
results with the Spark jobs; the jobs never use them.
"""

from __future__ import annotations

from tickframe.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN, ISO_DATE_PATTERN
from tickframe.schema import FEATURES, MISSING_TOKENS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} IN ({_TOKENS}))"


def _dec(c: str) -> str:
    return (f"CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, '{DECIMAL_PATTERN}') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


def _int(c: str) -> str:
    return (f"CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, '{INTEGER_PATTERN}') "
            f"THEN TRY_CAST({c} AS BIGINT) END")


def _date(c: str) -> str:
    return (f"CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, '{ISO_DATE_PATTERN}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def _bad_dec(c: str) -> str:
    return f"(NOT {_missing(c)} AND NOT regexp_full_match({c}, '{DECIMAL_PATTERN}'))"


def _bad_int(c: str) -> str:
    return f"(NOT {_missing(c)} AND NOT regexp_full_match({c}, '{INTEGER_PATTERN}'))"


def _fin(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN {x} END"


PRICE_FILES = "SELECT DISTINCT file_path FROM price_lines WHERE ends_with(file_path, '.txt')"

_HDR = "string_split(header, ',')"

VERDICT_CTES = f"""
typed AS (
  SELECT file_path, line_no,
         replace(regexp_extract(file_path, '[^/]*$'), '.us.txt', '') AS symbol,
         list_has_all({_HDR}, ['Date','Open','High','Low','Close','Volume']) AS has_columns,
         list_contains({_HDR}, 'OpenInt') AS needs_open_int,
         {_date('date')} AS date_value,
         {_dec('open')} AS open_v, {_dec('high')} AS high_v, {_dec('low')} AS low_v,
         {_dec('close')} AS close_v, {_int('volume')} AS volume_v,
         CASE WHEN list_contains({_HDR}, 'OpenInt') THEN {_int('open_int')} END AS open_int_v,
         ({_bad_dec('open')} OR {_bad_dec('high')} OR {_bad_dec('low')} OR {_bad_dec('close')}
          OR {_bad_int('volume')}) AS bad_number_line,
         (NOT {_missing('date')} AND {_date('date')} IS NULL) AS bad_date_line
  FROM price_lines WHERE ends_with(file_path, '.txt')
),
file_stats AS (
  SELECT file_path, any_value(symbol) AS symbol, bool_and(has_columns) AS has_columns,
         bool_or(bad_number_line) AS bad_number, bool_or(bad_date_line) AS bad_date,
         count(date_value) <> count(DISTINCT date_value) AS dup_date
  FROM typed GROUP BY file_path
),
early AS (
  SELECT *, CASE WHEN NOT has_columns THEN 'missing_column' WHEN bad_number THEN 'bad_number'
                 WHEN bad_date THEN 'bad_date' WHEN dup_date THEN 'duplicate_date' END AS early_reason
  FROM file_stats
),
judged AS (
  SELECT file_path,
         coalesce(early_reason,
                  CASE WHEN count(*) FILTER (WHERE early_reason IS NULL) OVER (PARTITION BY symbol) > 1
                       THEN 'duplicate_symbol' END) AS reason
  FROM early
),
verdict AS (
  SELECT t.*, j.reason FROM typed t JOIN judged j ON t.file_path = j.file_path
)"""

BARS_CTES = VERDICT_CTES + """,
bars AS (
  SELECT symbol, date_value AS date, open_v AS open, high_v AS high, low_v AS low,
         close_v AS close, volume_v AS volume, open_int_v AS open_int, needs_open_int
  FROM verdict WHERE reason IS NULL AND date_value IS NOT NULL
)"""


def _full(agg: str, n: int, c: str) -> str:
    frame = f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({c}) OVER {frame} = {n} THEN {agg}({c}) OVER {frame} END"


def _ema_sum(span: int) -> str:
    r = 1.0 - 2.0 / (span + 1.0)
    num = f"sum(pow({r!r}, a.t - b.t) * b.close) FILTER (WHERE b.close IS NOT NULL)"
    den = f"sum(pow({r!r}, a.t - b.t)) FILTER (WHERE b.close IS NOT NULL)"
    return f"{num} / {den}"


def indicator_ctes(source: str = "bars") -> str:
    """CTEs ``f_all`` (every bar with label and features) over a bars CTE named ``source``."""
    return f"""
s0 AS (
  SELECT *, row_number() OVER w - 1 AS t,
         lag(close) OVER w AS pc, lag(close, 5) OVER w AS pc5, lag(volume) OVER w AS pv,
         lead(close) OVER w AS nc
  FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
s1 AS (
  SELECT *, CASE WHEN nc > close THEN 1 ELSE 0 END AS target,
         {_fin("CASE WHEN pc <> 0 THEN close / pc - 1 END")} AS ret,
         {_fin("CASE WHEN pc5 <> 0 THEN close / pc5 - 1 END")} AS momentum,
         {_fin("CASE WHEN pv <> 0 THEN CAST(volume AS DOUBLE) / pv - 1 END")} AS volume_change,
         close - pc AS delta,
         {_full('avg', 5, 'close')} AS ma5,
         {_full('avg', 10, 'close')} AS ma10,
         {_full('avg', 20, 'close')} AS bb_mean,
         {_full('stddev_samp', 20, 'close')} AS bb_sd,
         {_fin("CASE WHEN close <> 0 THEN (high - low) / close END")} AS price_range,
         {_fin("CASE WHEN close <> 0 THEN (open - close) / close END")} AS oc_spread
  FROM s0
),
s2 AS (
  SELECT *, CASE WHEN delta > 0 THEN delta WHEN delta IS NOT NULL THEN 0.0 END AS gain,
         CASE WHEN delta < 0 THEN -delta WHEN delta IS NOT NULL THEN 0.0 END AS loss,
         {_full('stddev_samp', 5, 'ret')} AS volatility,
         lag(ret, 1) OVER (PARTITION BY symbol ORDER BY date) AS lag1,
         lag(ret, 2) OVER (PARTITION BY symbol ORDER BY date) AS lag2
  FROM s1
),
s3 AS (
  SELECT *, {_full('avg', 14, 'gain')} AS g, {_full('avg', 14, 'loss')} AS l FROM s2
),
ema AS (
  SELECT a.symbol, a.t, {_ema_sum(12)} AS ema12, {_ema_sum(26)} AS ema26
  FROM s0 a JOIN s0 b ON a.symbol = b.symbol AND b.t <= a.t
  GROUP BY a.symbol, a.t
),
f_all AS (
  SELECT s3.*,
         {_fin("CASE WHEN ma10 <> 0 THEN ma5 / ma10 END")} AS ma_ratio,
         CASE WHEN l > 0 THEN 100.0 - 100.0 / (1.0 + g / l) WHEN l = 0 AND g > 0 THEN 100.0 END AS rsi,
         bb_mean + 2.0 * bb_sd AS bb_upper, bb_mean - 2.0 * bb_sd AS bb_lower,
         price_range AS hl_spread, ema.ema12, ema.ema26, ema.ema12 - ema.ema26 AS macd
  FROM s3 JOIN ema ON s3.symbol = ema.symbol AND s3.t = ema.t
)"""


COMPLETE_ROWS = " AND ".join(
    [f"{c} IS NOT NULL" for c in ["open", "high", "low", "close", "volume"] + FEATURES]
    + ["(NOT needs_open_int OR open_int IS NOT NULL)"])

FEATURE_LIST = ", ".join(FEATURES)

PANEL_CTES = BARS_CTES + "," + indicator_ctes("bars") + f""",
dash AS (
  SELECT symbol, date, open, high, low, close, volume, open_int, target, {FEATURE_LIST}
  FROM f_all WHERE {COMPLETE_ROWS}
),
panel AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM dash)
  WHERE rk <= 600
),
stacked AS (
  SELECT *, row_number() OVER (ORDER BY symbol, date) - 1 AS step,
         count(*) OVER () AS n_panel FROM panel
),
split AS (
  SELECT *, CASE WHEN step < floor(0.8 * n_panel) THEN 'train' ELSE 'test' END AS split FROM stacked
)"""
