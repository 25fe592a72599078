"""Live page jobs: merged vendor bars, trailing history, latest signals and ticker lookup."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickframe.operators import indicators as ind
from tickframe.operators.linear import LinearModel, load_linear_model, score_rows
from tickframe.plans import oracle
from tickframe.sources import quotes as q
from tickframe.sources import tables
from tickframe.session import scratch_path, spread

LIVE_MONTHS = 6


def merged_bars(spark: SparkSession, root: str) -> DataFrame:
    """One current bar per ``(symbol, bar_date)`` from all vendor pulls."""
    pulls = tables.quote_pulls(spark, root)
    return q.latest_versions(spread(pulls, pulls.count(), "symbol", "bar_date"))


def merge_quote_pulls(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert every vendor pull into the live bars table and return the table.

    The table is a versioned Parquet folder (``table``, or a fresh folder under
    the session's checkpoint folder); running the merge again on the same input
    writes an identical version.
    """
    table = table or scratch_path(spark, "live_bars")
    return q.upsert(spark, table, tables.quote_pulls(spark, root))


def inf_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Vendor rows with infinite or NaN prices set to NULL; nothing dropped."""
    return q.inf_to_null(tables.quote_pulls(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Vendor rows with no missing, NaN or infinite value in any column."""
    return q.drop_incomplete(tables.quote_pulls(spark, root))


def trailing_period(spark: SparkSession, root: str, symbols=None, months: int = LIVE_MONTHS,
                    as_of=None) -> DataFrame:
    """Merged bars of the chosen tickers over the months before ``as_of``."""
    return q.trailing_period(merged_bars(spark, root), symbols, months, as_of)


def live_features(live: DataFrame, months: int = LIVE_MONTHS) -> DataFrame:
    """Per ticker, its bars after its own latest date minus ``months``, with the 18 features
    computed on those bars only; incomplete rows dropped.  Columns as the bars plus features.
    """
    w = Window.partitionBy("symbol")
    recent = (live.withColumn("_asof", F.max("bar_date").over(w))
              .where(F.col("bar_date") > F.add_months(F.col("_asof"), -months))
              .drop("_asof").withColumnRenamed("bar_date", "date"))
    feats = ind.add_indicators(recent)
    return feats.where(ind.complete_rows(feats))


def latest_calls(live: DataFrame, model: LinearModel, months: int = LIVE_MONTHS) -> DataFrame:
    """Each ticker's latest surviving live bar with the model's call on raw features."""
    feats = live_features(live, months)
    last = (feats.withColumn("_rk", F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.col("date").desc())))
        .where(F.col("_rk") == 1).drop("_rk"))
    return score_rows(last, model).select("symbol", "date", "close", "prediction", "signal")


def latest_signal(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """UP or DOWN for each ticker's latest bar, indicators from six months of live bars only."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    return latest_calls(merged_bars(spark, root), model)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Closing prices of the live bars that survive indicator building, for charting."""
    return live_features(merged_bars(spark, root)).select("symbol", "date", "close")


@F.pandas_udf(StringType())
def normalise_ticker(text: pd.Series) -> pd.Series:
    """NFKC-normalise, strip surrounding white space and upper-case; empty gives NULL."""
    def one(s):
        if s is None or (isinstance(s, float) and pd.isna(s)):
            return None
        t = unicodedata.normalize("NFKC", s).strip().upper()
        return t or None
    return text.map(one)


def ticker_status(watch: DataFrame, live: DataFrame, calls: DataFrame) -> DataFrame:
    """``request_id, symbol, status`` for typed tickers: ``no_data``, ``too_short`` or ``ok``.

    The per-ticker tables hold one row per ticker; the joins let adaptive
    execution broadcast them and split a hot ticker's partition.
    """
    req = watch.select("request_id", normalise_ticker("ticker_text").alias("symbol"))
    known = live.select("symbol").distinct().withColumn("_known", F.lit(True))
    scored = calls.select("symbol").distinct().withColumn("_scored", F.lit(True))
    out = req.join(known, "symbol", "left").join(scored, "symbol", "left")
    status = (F.when(F.col("_known").isNull(), F.lit("no_data"))
              .when(F.col("_scored").isNull(), F.lit("too_short")).otherwise(F.lit("ok")))
    return out.select("request_id", "symbol", status.alias("status"))


def symbol_status(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """For each typed ticker: unknown, too little live history, or scorable."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    live = merged_bars(spark, root)
    return ticker_status(tables.watch_requests(spark, root), live, latest_calls(live, model))


def live_prediction(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Each typed ticker's status and, when scorable, its latest call."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    live = merged_bars(spark, root)
    calls = latest_calls(live, model)
    status = ticker_status(tables.watch_requests(spark, root), live, calls)
    joined = status.join(calls, "symbol", "left")
    ok = F.col("status") == "ok"
    return joined.select("request_id", "symbol", "status",
                         *[F.when(ok, F.col(c)).alias(c) for c in ("date", "close", "prediction", "signal")])


_MERGED_CTE = """merged AS (
  SELECT symbol, bar_date, open, high, low, close, volume, fetched_at, pull_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, pull_id DESC) AS rk
    FROM quote_pulls) WHERE rk = 1
)"""

MERGED_BARS_SQL = "WITH " + _MERGED_CTE + "\nSELECT * FROM merged"

TRAILING_PERIOD_SQL = "WITH " + _MERGED_CTE + """
SELECT * FROM merged
WHERE bar_date > (SELECT max(bar_date) FROM merged) - INTERVAL 6 MONTH
  AND bar_date <= (SELECT max(bar_date) FROM merged)"""

FINITE_PRICES_SQL = """SELECT pull_id, fetched_at, ingested_at, symbol, bar_date,
  CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
  CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close, volume
FROM quote_pulls"""

COMPLETE_PULLS_SQL = """SELECT * FROM quote_pulls
WHERE pull_id IS NOT NULL AND fetched_at IS NOT NULL AND ingested_at IS NOT NULL AND symbol IS NOT NULL
  AND bar_date IS NOT NULL AND volume IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)"""

_LIVE_CTES = "WITH " + _MERGED_CTE + """,
live_bars AS (
  SELECT symbol, bar_date AS date, open, high, low, close, volume, CAST(NULL AS BIGINT) AS open_int,
         false AS needs_open_int
  FROM (SELECT *, max(bar_date) OVER (PARTITION BY symbol) AS as_of_date FROM merged)
  WHERE bar_date > as_of_date - INTERVAL 6 MONTH
),""" + oracle.indicator_ctes("live_bars") + f""",
kept AS (SELECT * FROM f_all WHERE {oracle.COMPLETE_ROWS}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM kept) WHERE rk = 1
),
called AS (
  SELECT u.symbol, any_value(u.date) AS date, any_value(u.close) AS close,
         CASE WHEN any_value(mp.intercept) + sum(mp.weight * (u.x - mp.mean) / mp.scale) > 0 THEN 1 ELSE 0 END AS prediction
  FROM (UNPIVOT (SELECT symbol, date, close, {oracle.FEATURE_LIST} FROM latest)
        ON {oracle.FEATURE_LIST} INTO NAME feature VALUE x) u
  JOIN (SELECT DISTINCT * FROM model_params WHERE model_id = 1) mp ON mp.feature = u.feature
  GROUP BY u.symbol
)
"""

LATEST_SIGNAL_SQL = _LIVE_CTES + """SELECT symbol, date, close, CAST(prediction AS INTEGER) AS prediction,
  CASE WHEN prediction = 1 THEN 'UP' ELSE 'DOWN' END AS signal FROM called"""

PRICE_HISTORY_SQL = _LIVE_CTES + "SELECT symbol, date, close FROM kept"

# Full-width forms of the printable ASCII characters and the ideographic space
# map to their ASCII forms under NFKC; the statement below applies that part.
_WIDE = "".join(chr(0xFF01 + i) for i in range(94)) + "　"
_NARROW = "".join(chr(0x21 + i) for i in range(94)) + " "

_STATUS_CTES = _LIVE_CTES + f""",
req AS (
  SELECT request_id,
         nullif(upper(regexp_replace(translate(ticker_text, '{_WIDE}', '{_NARROW.replace("'", "''")}'),
                                     '^\\s+|\\s+$', '', 'g')), '') AS symbol
  FROM watch_requests
),
status AS (
  SELECT r.request_id, r.symbol,
         CASE WHEN r.symbol IS NULL OR r.symbol NOT IN (SELECT symbol FROM merged) THEN 'no_data'
              WHEN r.symbol NOT IN (SELECT symbol FROM called) THEN 'too_short' ELSE 'ok' END AS status
  FROM req r
)
"""

SYMBOL_STATUS_SQL = _STATUS_CTES + "SELECT request_id, symbol, status FROM status"

LIVE_PREDICTION_SQL = _STATUS_CTES + """SELECT s.request_id, s.symbol, s.status,
  CASE WHEN s.status = 'ok' THEN c.date END AS date, CASE WHEN s.status = 'ok' THEN c.close END AS close,
  CAST(CASE WHEN s.status = 'ok' THEN c.prediction END AS INTEGER) AS prediction,
  CASE WHEN s.status = 'ok' THEN CASE WHEN c.prediction = 1 THEN 'UP' ELSE 'DOWN' END END AS signal
FROM status s LEFT JOIN called c ON s.symbol = c.symbol"""
