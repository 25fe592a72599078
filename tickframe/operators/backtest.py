"""Long-or-flat backtest of direction calls as table operations.

The strategy holds the bar's return when the call is UP and nothing when it
is DOWN.  Equity is the additive running total across the panel stacked in
``(symbol, date)`` order, so it runs on from one ticker into the next.

Panel-wide running values are computed without a global window: each
ticker's running sum and running peak come from a window partitioned by
``symbol``; one summary row per ticker carries its count, total, highest
and lowest running sum; prefixes over those summaries (see
:mod:`tickframe.operators.prefix`) give each ticker its offset and the peak
reached before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.prefix import exclusive_prefix


def _running():
    return Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)


def strategy_returns(scored: DataFrame, timing: str = "same_bar") -> DataFrame:
    """Add ``strategy_ret = prediction * ret``.

    ``same_bar`` multiplies a call about ``t -> t+1`` by the return of
    ``t-1 -> t`` (the return that is also an input feature), as the strategy
    page does; it therefore looks ahead.
    ``next_bar`` expects a ``next_ret`` column (the following bar's return)
    and uses it instead.
    """
    ret = F.col("ret") if timing == "same_bar" else F.col("next_ret")
    return scored.withColumn("strategy_ret", F.col("prediction").cast("double") * ret)


def _local_running(strat: DataFrame) -> DataFrame:
    return (strat.withColumn("_c", F.sum("strategy_ret").over(_running()))
            .withColumn("_pk", F.max("_c").over(_running()))
            .withColumn("_pos", F.row_number().over(Window.partitionBy("symbol").orderBy("date")) - 1))


def _summaries(local: DataFrame) -> DataFrame:
    return local.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("strategy_ret").alias("_tot"),
        F.max("_c").alias("_hi"), F.min("_c").alias("_lo"),
        F.min(F.col("_c") - F.col("_pk")).alias("_dd"))


def equity_curve(strat: DataFrame) -> DataFrame:
    """``step, symbol, date, equity``: the additive running total across the stacked panel."""
    local = _local_running(strat)
    offsets = exclusive_prefix(_summaries(local), ["symbol"],
                               {"_off_n": ("_n", "sum"), "_off_ret": ("_tot", "sum")})
    out = local.join(offsets.select("symbol", "_off_n", "_off_ret"), "symbol", "left")
    return out.select(
        (F.col("_off_n") + F.col("_pos")).cast("bigint").alias("step"), "symbol", "date",
        (F.col("_off_ret") + F.col("_c")).alias("equity"))


def max_drawdown(strat: DataFrame) -> DataFrame:
    """One row: the lowest ``equity - running peak`` of the stacked equity curve (0 with no rows).

    The peak starts at the first equity value, not at 0.
    """
    local = _local_running(strat)
    summ = exclusive_prefix(_summaries(local), ["symbol"], {"_off": ("_tot", "sum")})
    summ = summ.withColumn("_top", F.col("_off") + F.col("_hi"))
    summ = exclusive_prefix(summ, ["symbol"], {"_peak_before": ("_top", "max")})
    worst = F.least(F.col("_dd"), F.col("_off") + F.col("_lo") - F.col("_peak_before"))
    return summ.agg(F.coalesce(F.min(worst), F.lit(0.0)).alias("max_drawdown"))


def summary(strat: DataFrame) -> DataFrame:
    """One row: ``n_rows, final_return, sharpe`` over all strategy rows."""
    sd = F.stddev_pop("strategy_ret")
    return strat.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("strategy_ret"), F.lit(0.0)).alias("final_return"),
        F.coalesce(F.when(sd > 0, F.avg("strategy_ret") / sd), F.lit(0.0)).alias("sharpe"))


def sharpe_ratio(strat: DataFrame) -> DataFrame:
    """Mean over population deviation of the strategy returns; 0 when the deviation is 0."""
    return summary(strat).select("sharpe")


def final_return(strat: DataFrame) -> DataFrame:
    return summary(strat).select("final_return", "n_rows")


def by_symbol(strat: DataFrame) -> DataFrame:
    """Per ticker: ``n_rows, final_return, sharpe, max_drawdown``, each equity starting afresh."""
    local = _local_running(strat)
    sd = F.stddev_pop("strategy_ret")
    return local.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("strategy_ret").alias("final_return"),
        F.coalesce(F.when(sd > 0, F.avg("strategy_ret") / sd), F.lit(0.0)).alias("sharpe"),
        F.min(F.col("_c") - F.col("_pk")).alias("max_drawdown"))


def full_summary(strat: DataFrame) -> DataFrame:
    """One row: ``n_rows, final_return, sharpe, max_drawdown`` of the stacked panel.

    Both parts are single-row aggregates, joined on a constant key.
    """
    s = summary(strat).withColumn("_k", F.lit(1))
    d = max_drawdown(strat).withColumn("_k", F.lit(1))
    return s.join(d, "_k").drop("_k")
