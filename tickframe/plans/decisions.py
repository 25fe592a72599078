"""Jobs behind a trading decision: which calls to act on, what they amount to as trades, which
tickers are the same bet, and whether a newly trained model should take over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.ml import pipeline as mp
from tickframe.ml.presets import read_presets
from tickframe.operators import evaluation as ev
from tickframe.operators import indicators as ind
from tickframe.operators import panel as pn
from tickframe.operators.correlation import correlated_pairs
from tickframe.operators.linear import load_linear_model, model_ids, score_rows
from tickframe.operators.positions import ordered_positions
from tickframe.plans import oracle
from tickframe.plans.features import bars
from tickframe.plans.panel import dashboard_panel
from tickframe.plans.scoring import STRATEGY_CALL_CTES, clipped_values
from tickframe.plans.trading import refreshed_series
from tickframe.plans.training import SEED, TRAIN_CAP, preparation
from tickframe.session import freeze, scratch_path
from tickframe.sources import tables

BANDS = 10


def trade_ledger(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """The trades of a saved model's daily calls: from the first UP after a DOWN to the next DOWN, at closing prices.

    A trade without a DOWN after it is open: it has no exit date and is valued at the last close.
    """
    model = load_linear_model(tables.model_params(spark, root), model_id)
    series = ind.series_window()
    up, held = F.col("prediction") == 1, F.coalesce(F.lag("prediction").over(series), F.lit(0)) == 1
    calls = score_rows(dashboard_panel(spark, root), model).select("symbol", "date", "close", up.alias("up"), held.alias("held"))
    opened = F.count_if(F.col("up") & ~F.col("held")).over(series.rowsBetween(Window.unboundedPreceding, 0))
    trades = calls.withColumn("trade", opened).where("up or held").groupBy("symbol", "trade").agg(
        F.min("date").alias("entry_date"), F.min_by("close", "date").alias("entry_close"),
        F.max(F.when(~F.col("up"), F.col("date"))).alias("exit_date"), F.max_by("close", "date").alias("exit_close"),
        F.count_if("up").alias("n_up"), F.min("close").alias("lowest"))
    return trades.select("symbol", "entry_date", "entry_close", "exit_date", "exit_close", "n_up",
                         (F.try_divide("exit_close", "entry_close") - 1).alias("trade_ret"),
                         (F.try_divide("lowest", "entry_close") - 1).alias("worst_ret"))


def call_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model's calls in ten bands of rising strength: how often they are right and what follows them.

    Strength is the distance of the decision value from 0.  All calls are put in order at once,
    without a task that holds a whole model's.
    """
    params = tables.model_params(spark, root)
    following = F.try_divide(F.lead("close").over(ind.series_window()), F.col("close")) - 1
    rows = ind.add_indicators(ind.add_label(bars(spark, root).withColumn("next_ret", following)))
    calls = rows.where(ind.complete_rows(rows) & F.col("next_ret").isNotNull()).select("symbol", "date", "target", "next_ret", F.inline(F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("model_id"), load_linear_model(params, i).decision().alias("value")) for i in model_ids(params)])))
    placed = ordered_positions(calls.withColumn("strength", F.abs("value")), ["model_id", "strength", "symbol", "date"], "_at")
    # One row per model.
    sizes = placed.groupBy("model_id").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    band = F.ceil(BANDS * (F.col("_at") - F.col("_first") + 1) / F.col("_n")).cast("int")
    up = F.col("value") > 0
    return placed.join(F.broadcast(sizes), "model_id").groupBy("model_id", band.alias("band")).agg(
        F.count("*").alias("n_rows"), F.min("strength").alias("min_strength"),
        F.avg((up.cast("int") == F.col("target")).cast("double")).alias("accuracy"),
        F.avg(F.when(up, F.col("next_ret"))).alias("up_ret"), F.avg(F.when(~up, F.col("next_ret"))).alias("down_ret"))


def ticker_correlation(spark: SparkSession, root: str, min_corr: float = 0.8, min_days: int = 60) -> DataFrame:
    """Pairs of tickers whose daily returns correlate by ``min_corr`` or more over at least ``min_days`` common days."""
    closes = tables.read_table(spark, root, "adjusted_closes").distinct()
    close = F.when(F.abs("adj_close") < float("inf"), F.col("adj_close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("bar_date"))
    change = F.try_divide(F.col("close"), before) - 1
    returns = closes.withColumn("close", close).withColumn("ret", change).where(F.abs("ret") < float("inf"))
    day = F.struct(F.unix_date("bar_date").alias("day"), "ret")
    series = returns.groupBy(F.col("symbol").alias("name")).agg(F.array_sort(F.collect_list(day)).alias("r"))
    series = freeze(series.where(F.size("r") >= min_days).select("name", F.col("r.day").alias("days"), F.col("r.ret").alias("values")))
    return correlated_pairs(series, min_corr, min_days).withColumnsRenamed({"a": "symbol_a", "b": "symbol_b"})


def retrain_and_promote(spark: SparkSession, root: str, preset: str = "logistic_regression", months: int = 3,
                        fit_rows: int = TRAIN_CAP, path: str | None = None) -> DataFrame:
    """Fit ``preset`` on the refreshed panel and set it against the saved models on the latest ``months``.

    The new model knows only bars whose next close was out by the first day of the test, and at
    most ``fit_rows`` of them.  It is saved to ``path``, ready to score, only if it wins.
    """
    series = refreshed_series(spark, root)
    following = F.lead("date").over(ind.series_window())
    rows = ind.add_indicators(ind.add_label(series.withColumn("next_date", following)))
    panel = freeze(pn.tail_per_symbol(rows.where(ind.complete_rows(rows))))
    cutoff = F.lit(panel.agg(F.add_months(F.max("date"), -months)).first()[0])
    known, test = panel.where(F.col("next_date") <= cutoff), panel.where((F.col("date") > cutoff) & F.col("next_date").isNotNull())
    params = tables.model_params(spark, root)
    models = [load_linear_model(params, i) for i in model_ids(params)]
    scored = test.select("target", F.inline(F.array(*[F.struct(
        F.lit(m.model_id).cast("bigint").alias("model_id"), F.lit(m.model_name).alias("model_name"),
        m.predict(clipped_values(m)).alias("prediction")) for m in models])))
    fitted = None
    if known.select("target").distinct().count() == 2:
        chosen = next(p for p in read_presets(tables.model_presets(spark, root)) if p.preset == preset)
        fitted = mp.fit_preset(pn.cap_sample(known, fit_rows, SEED), chosen, preparation(known))
        new = mp.predict(fitted, test, keep=("target",))
        scored = scored.unionByName(new.select("target", F.lit(None).cast("bigint").alias("model_id"), F.lit(preset).alias("model_name"), "prediction"))
    names = [(m.model_id, m.model_name) for m in models] + [(None, preset)]
    candidates = spark.createDataFrame(names, "model_id bigint, model_name string")
    found = ev.metrics(scored, ["model_id", "model_name"]).select(F.col("model_id").alias("_id"), F.col("n").alias("n_rows"), "accuracy", "f1")
    board = candidates.join(found, F.col("model_id").eqNullSafe(F.col("_id")), "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0).cast("bigint")))
    # One row per candidate.
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("accuracy"), F.asc_nulls_last("model_id")))
    board = freeze(board.select("model_id", "model_name", "n_rows", "accuracy", "f1", ((best == 1) & F.col("accuracy").isNotNull()).alias("promoted")))
    if not board.where("promoted and model_id is null").isEmpty():
        mp.save(fitted, path or scratch_path(spark, "promoted_model"))
    return board


# DuckDB statements of the same results, used by the tests.
TRADE_LEDGER_SQL = STRATEGY_CALL_CTES + """,
called AS (
  SELECT s.symbol, s.date, d.close, s.prediction, coalesce(lag(s.prediction) OVER (PARTITION BY s.symbol ORDER BY s.date), 0) AS before
  FROM scored s JOIN dash d ON d.symbol = s.symbol AND d.date = s.date WHERE s.model_id = 1
),
numbered AS (
  SELECT *, sum(CASE WHEN prediction > before THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date) AS trade FROM called
)
SELECT symbol, min(date) AS entry_date, arg_min(close, date) AS entry_close,
       max(date) FILTER (WHERE prediction = 0) AS exit_date, arg_max(close, date) AS exit_close, sum(prediction) AS n_up,
       arg_max(close, date) / arg_min(close, date) - 1 AS trade_ret, min(close) / arg_min(close, date) - 1 AS worst_ret
FROM numbered WHERE prediction = 1 OR before = 1 GROUP BY symbol, trade
"""

CALL_CONFIDENCE_SQL = "WITH " + oracle.PANEL_CTES + f""",
valued AS (
  SELECT u.symbol, u.date, mp.model_id, any_value(u.target) AS target,
         any_value(mp.intercept) + sum(mp.weight * (u.x - mp.mean) / mp.scale) AS value
  FROM (UNPIVOT (SELECT symbol, date, target, {oracle.FEATURE_LIST} FROM dash) ON {oracle.FEATURE_LIST} INTO NAME feature VALUE x) u
  JOIN (SELECT DISTINCT * FROM model_params) mp ON mp.feature = u.feature
  GROUP BY u.symbol, u.date, mp.model_id
),
followed AS (
  SELECT v.*, f.nc / f.close - 1 AS next_ret FROM valued v JOIN f_all f ON f.symbol = v.symbol AND f.date = v.date WHERE f.nc IS NOT NULL
),
placed AS (
  SELECT *, CAST(ceil(10 * row_number() OVER (PARTITION BY model_id ORDER BY abs(value), symbol, date)
                      / count(*) OVER (PARTITION BY model_id)) AS INTEGER) AS band FROM followed
)
SELECT model_id, band, count(*) AS n_rows, min(abs(value)) AS min_strength, avg(CAST((value > 0) = (target = 1) AS INTEGER)) AS accuracy,
       avg(next_ret) FILTER (WHERE value > 0) AS up_ret, avg(next_ret) FILTER (WHERE value <= 0) AS down_ret
FROM placed GROUP BY model_id, band
"""

TICKER_CORRELATION_SQL = """
WITH closes AS (
  SELECT DISTINCT symbol, bar_date, CASE WHEN isfinite(adj_close) THEN adj_close END AS close FROM adjusted_closes
),
returns AS (
  SELECT symbol, bar_date, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY bar_date), 0) - 1 AS ret FROM closes
),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days, stddev_pop(a.ret) AS sa, stddev_pop(b.ret) AS sb,
         covar_pop(a.ret, b.ret) AS shared
  FROM returns a JOIN returns b ON a.bar_date = b.bar_date AND a.symbol < b.symbol
  WHERE isfinite(a.ret) AND isfinite(b.ret) GROUP BY 1, 2
)
SELECT symbol_a, symbol_b, n_days, shared / (sa * sb) AS correlation
FROM pairs WHERE n_days >= 60 AND sa > 1e-12 AND sb > 1e-12 AND shared / (sa * sb) >= 0.8
"""
