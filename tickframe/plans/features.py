"""Per-bar indicator jobs over the loaded bars, before any row is dropped.

Each job computes the full indicator frame lazily and projects the columns
it reports; Catalyst prunes the window expressions that are not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import indicators as ind
from tickframe.operators import panel as pn
from tickframe.plans import oracle
from tickframe.sources import price_lines as pl
from tickframe.sources import tables


def bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars of the accepted price files under ``root``."""
    return pl.load_bars(tables.price_lines(spark, root))


def _indicator_frame(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_indicators(bars(spark, root))


def next_day_label(spark: SparkSession, root: str) -> DataFrame:
    """``target``: 1 when the next bar closes strictly higher, else 0."""
    return ind.add_label(bars(spark, root)).select("symbol", "date", "target")


def series_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """``t``: 0-based position of each bar in its ticker's date order."""
    return ind.add_ordinal(bars(spark, root)).select("symbol", "date", "t")


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "ret")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "ma5", "ma10")


def ma_ratio(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "ma_ratio")


def return_volatility(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "volatility")


def momentum(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "momentum")


def volume_change(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "volume_change")


def return_lags(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "lag1", "lag2")


def ema_lines(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_ema(bars(spark, root)).select("symbol", "date", "ema12", "ema26")


def macd(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "macd")


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_gain_loss(bars(spark, root)).select("symbol", "date", "gain", "loss")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "rsi")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "bb_upper", "bb_lower")


def price_range(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "price_range", "hl_spread")


def oc_spread(spark: SparkSession, root: str) -> DataFrame:
    return _indicator_frame(spark, root).select("symbol", "date", "oc_spread")


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """All 18 indicators per bar, incomplete rows dropped, no label."""
    return pn.build_features(bars(spark, root))


_ALL = "WITH " + oracle.BARS_CTES + "," + oracle.indicator_ctes("bars")

NEXT_DAY_LABEL_SQL = _ALL + "\nSELECT symbol, date, CAST(target AS INTEGER) AS target FROM f_all"
SERIES_ORDINAL_SQL = _ALL + "\nSELECT symbol, date, CAST(t AS INTEGER) AS t FROM f_all"
DAILY_RETURN_SQL = _ALL + "\nSELECT symbol, date, ret FROM f_all"
MOVING_AVERAGES_SQL = _ALL + "\nSELECT symbol, date, ma5, ma10 FROM f_all"
MA_RATIO_SQL = _ALL + "\nSELECT symbol, date, ma_ratio FROM f_all"
RETURN_VOLATILITY_SQL = _ALL + "\nSELECT symbol, date, volatility FROM f_all"
MOMENTUM_SQL = _ALL + "\nSELECT symbol, date, momentum FROM f_all"
VOLUME_CHANGE_SQL = _ALL + "\nSELECT symbol, date, volume_change FROM f_all"
RETURN_LAGS_SQL = _ALL + "\nSELECT symbol, date, lag1, lag2 FROM f_all"
EMA_LINES_SQL = _ALL + "\nSELECT symbol, date, ema12, ema26 FROM f_all"
MACD_SQL = _ALL + "\nSELECT symbol, date, macd FROM f_all"
GAIN_LOSS_SQL = _ALL + "\nSELECT symbol, date, gain, loss FROM f_all"
RSI_SQL = _ALL + "\nSELECT symbol, date, rsi FROM f_all"
BOLLINGER_BANDS_SQL = _ALL + "\nSELECT symbol, date, bb_upper, bb_lower FROM f_all"
PRICE_RANGE_SQL = _ALL + "\nSELECT symbol, date, price_range, hl_spread FROM f_all"
OC_SPREAD_SQL = _ALL + "\nSELECT symbol, date, oc_spread FROM f_all"

FEATURE_ROWS_SQL = ("WITH " + oracle.BARS_CTES + "," + oracle.indicator_ctes("bars")
                    + "\nSELECT symbol, date, open, high, low, close, volume, open_int, "
                    + oracle.FEATURE_LIST + " FROM f_all WHERE " + oracle.COMPLETE_ROWS)
