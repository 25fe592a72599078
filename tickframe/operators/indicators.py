"""Technical indicators and the next-day label as Spark window functions.

Every indicator is computed per ticker over its bars in date order, with
row-count frames (weekends and gaps are ignored).  A window that holds a
NULL yields NULL, and any non-finite result is NULL.  All windows share the
partitioning on ``symbol``, so a panel costs one exchange however many
indicators it carries; a ticker has at most one bar per trading day, which
bounds the rows any one window partition can hold.

The exponential averages have no recursive window in Spark SQL.  They are
computed from block-wise prefix sums (see :func:`add_ema`), exact to double
precision over any history length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import columns as C
from tickframe.schema import FEATURES

KEY = "symbol"
ORDER = "date"


def series_window(key: str = KEY, order: str = ORDER):
    return Window.partitionBy(key).orderBy(order)


def add_ordinal(df: DataFrame, name: str = "t", key: str = KEY, order: str = ORDER) -> DataFrame:
    """0-based position of each row within its series, in ``order``."""
    return df.withColumn(name, (F.row_number().over(series_window(key, order)) - 1).cast("int"))


def add_label(df: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """``target`` = 1 when the next bar closes strictly higher, else 0 (also for the last bar)."""
    nxt = F.lead("close").over(series_window(key, order))
    return df.withColumn("target", F.when(nxt > F.col("close"), 1).otherwise(0).cast("int"))


def ema_block_size(spans, tolerance: float = 1e-17) -> int:
    """Block length for :func:`add_ema`: a power of two with ``r**B < tolerance`` for every span."""
    r = max(1.0 - 2.0 / (s + 1.0) for s in spans)
    need = math.log(tolerance) / math.log(r)
    size = 1
    while size < need:
        size *= 2
    r_min = min(1.0 - 2.0 / (s + 1.0) for s in spans)
    if size * -math.log(r_min) > 650:  # r_min ** -B would leave the double range
        raise ValueError(f"spans {spans} are too far apart for one block length")
    return size


def add_ema(df: DataFrame, spans=(12, 26), value: str = "close", key: str = KEY,
            order: str = ORDER, prefix: str = "ema") -> DataFrame:
    """Adjusted exponential averages ``ema<span>`` of ``value`` over the whole history.

    ``ema[t] = sum r^(t-i) x[i] / sum r^(t-i)`` over the non-NULL ``x[i]``,
    ``i <= t``, with ``r = 1 - 2/(span+1)``.  A NULL is skipped but still
    ages older weights; the result is NULL until a value has been seen.

    The sums restart every ``B`` rows: within block ``b`` (rows ``bB..``,
    offset ``j``) the local sum is ``r^j * sum x[i] r^-(i-bB)``, a running
    window sum whose terms stay in range.  Earlier blocks enter through the
    local sum at the end of the previous block times ``r^(j+1)``; blocks before
    that weigh at most ``r^B < 1e-17`` relative and are dropped.
    """
    B = ema_block_size(spans)
    w = series_window(key, order)
    ordinal = F.row_number().over(w) - 1
    df = df.withColumn("_ema_t", ordinal)
    df = df.withColumns({
        "_ema_blk": F.floor(F.col("_ema_t") / B),
        "_ema_j": F.pmod(F.col("_ema_t"), F.lit(B)),
        "_ema_x": F.coalesce(F.col(value).cast("double"), F.lit(0.0)),
        "_ema_p": F.when(F.col(value).isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)),
    })
    in_block = (Window.partitionBy(key, "_ema_blk").orderBy(order)
                .rowsBetween(Window.unboundedPreceding, 0))
    local = {}
    for s in spans:
        r = 1.0 - 2.0 / (s + 1.0)
        back = F.pow(F.lit(r), -F.col("_ema_j"))
        fwd = F.pow(F.lit(r), F.col("_ema_j"))
        local[f"_ema_n{s}"] = fwd * F.sum(F.col("_ema_x") * back).over(in_block)
        local[f"_ema_d{s}"] = fwd * F.sum(F.col("_ema_p") * back).over(in_block)
    df = df.withColumns(local)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_end = F.col("_ema_j") == B - 1
    carry = {}
    for s in spans:
        for part in ("n", "d"):
            c = f"_ema_{part}{s}"
            carry[f"{c}_c"] = F.coalesce(
                F.last(F.when(is_end, F.col(c)), ignorenulls=True).over(before), F.lit(0.0))
        # After a gap of over a block, the average stays what it was at the last block with a value.
        n, d = F.col(f"_ema_n{s}"), F.col(f"_ema_d{s}")
        carry[f"_ema_o{s}"] = F.last(F.when(is_end & (d > 0), n / d), ignorenulls=True).over(before)
    df = df.withColumns(carry)
    out = {}
    for s in spans:
        r = 1.0 - 2.0 / (s + 1.0)
        age = F.pow(F.lit(r), F.col("_ema_j") + 1)
        num = F.col(f"_ema_n{s}") + age * F.col(f"_ema_n{s}_c")
        den = F.col(f"_ema_d{s}") + age * F.col(f"_ema_d{s}_c")
        out[f"{prefix}{s}"] = C.finite(F.when(den > 0, num / den).otherwise(F.col(f"_ema_o{s}")))
    df = df.withColumns(out)
    helper = [c for c in df.columns if c.startswith("_ema_")]
    return df.drop(*helper)


def add_indicators(bars: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """The 18 features of :data:`tickframe.schema.FEATURES` for every bar, nothing dropped.

    Expects ``open, high, low, close, volume`` per ``(key, order)`` row.
    Window values are taken once per row in two window passes that share
    one sort; ratios and guards are plain projections over them.
    """
    w = series_window(key, order)
    df = bars.withColumns({
        "_c1": F.lag("close").over(w),
        "_c5": F.lag("close", 5).over(w),
        "_v1": F.lag("volume").over(w),
        "_n5": F.count("close").over(w.rowsBetween(-4, 0)),
        "_m5": F.avg("close").over(w.rowsBetween(-4, 0)),
        "_n10": F.count("close").over(w.rowsBetween(-9, 0)),
        "_m10": F.avg("close").over(w.rowsBetween(-9, 0)),
        "_n20": F.count("close").over(w.rowsBetween(-19, 0)),
        "_m20": F.avg("close").over(w.rowsBetween(-19, 0)),
        "_s20": F.stddev_samp("close").over(w.rowsBetween(-19, 0)),
    })
    delta = F.col("close") - F.col("_c1")
    df = df.withColumns({
        "ret": C.relative_change("close", "_c1"),
        "momentum": C.relative_change("close", "_c5"),
        "volume_change": C.relative_change("volume", "_v1"),
        "gain": F.when(delta > 0, delta).when(delta.isNotNull(), F.lit(0.0)),
        "loss": F.when(delta < 0, -delta).when(delta.isNotNull(), F.lit(0.0)),
        "ma5": F.when(F.col("_n5") == 5, F.col("_m5")),
        "ma10": F.when(F.col("_n10") == 10, F.col("_m10")),
        "_bb_mean": F.when(F.col("_n20") == 20, F.col("_m20")),
        "_bb_sd": F.when(F.col("_n20") == 20, F.col("_s20")),
        "price_range": C.ratio(F.col("high") - F.col("low"), "close"),
        "oc_spread": C.ratio(F.col("open") - F.col("close"), "close"),
    })
    df = df.withColumns({
        "_nr5": F.count("ret").over(w.rowsBetween(-4, 0)),
        "_sr5": F.stddev_samp("ret").over(w.rowsBetween(-4, 0)),
        "lag1": F.lag("ret", 1).over(w),
        "lag2": F.lag("ret", 2).over(w),
        "_ng": F.count("gain").over(w.rowsBetween(-13, 0)),
        "_mg": F.avg("gain").over(w.rowsBetween(-13, 0)),
        "_nl": F.count("loss").over(w.rowsBetween(-13, 0)),
        "_ml": F.avg("loss").over(w.rowsBetween(-13, 0)),
    })
    g = F.when(F.col("_ng") == 14, F.col("_mg"))
    l = F.when(F.col("_nl") == 14, F.col("_ml"))
    rsi = (F.when(l > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l))
           .when((l == 0) & (g > 0), F.lit(100.0)))
    df = df.withColumns({
        "volatility": C.finite(F.when(F.col("_nr5") == 5, F.col("_sr5"))),
        "ma_ratio": C.ratio("ma5", "ma10"),
        "rsi": C.finite(rsi),
        "bb_upper": C.finite(F.col("_bb_mean") + F.lit(2.0) * F.col("_bb_sd")),
        "bb_lower": C.finite(F.col("_bb_mean") - F.lit(2.0) * F.col("_bb_sd")),
        "hl_spread": F.col("price_range"),
    })
    df = df.drop("_c1", "_c5", "_v1", "_n5", "_m5", "_n10", "_m10", "_n20", "_m20", "_s20",
                 "gain", "loss", "_bb_mean", "_bb_sd", "_nr5", "_sr5", "_ng", "_mg", "_nl", "_ml")
    df = add_ema(df, (12, 26), "close", key, order)
    return df.withColumn("macd", C.finite(F.col("ema12") - F.col("ema26")))


def add_gain_loss(bars: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """``gain`` and ``loss``: the non-negative parts of the one-bar change in close."""
    delta = F.col("close") - F.lag("close").over(series_window(key, order))
    df = bars.withColumn("_delta", delta)
    return df.withColumns({
        "gain": F.when(F.col("_delta") > 0, F.col("_delta"))
                 .when(F.col("_delta").isNotNull(), F.lit(0.0)),
        "loss": F.when(F.col("_delta") < 0, -F.col("_delta"))
                 .when(F.col("_delta").isNotNull(), F.lit(0.0)),
    }).drop("_delta")


def complete_rows(df: DataFrame, extra=("open", "high", "low", "close", "volume")) -> Column:
    """True when the bar values and every feature are present.

    ``open_int`` counts only where the bar's file lists it (``needs_open_int``).
    """
    cond = F.lit(True)
    for c in list(extra) + FEATURES:
        cond = cond & F.col(c).isNotNull()
    if "needs_open_int" in df.columns:
        cond = cond & (~F.col("needs_open_int") | F.col("open_int").isNotNull())
    return cond
