"""Jobs that judge a saved model as it would have traded, and the data it would have met.

One portfolio over all tickers, the live page's calls replayed pull by pull, the drift of live
features from those of training, and a training panel extended with newer live bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import indicators as ind
from tickframe.operators import panel as pn
from tickframe.operators.linear import load_linear_model, score_rows
from tickframe.operators.positions import in_order
from tickframe.plans import live, oracle
from tickframe.plans.features import bars
from tickframe.plans.monitoring import SPLIT_EVENTS_SQL, split_events
from tickframe.plans.panel import TAIL, training_panel, write_table
from tickframe.plans.scoring import STRATEGY_CALL_CTES
from tickframe.schema import FEATURES
from tickframe.session import freeze, scratch_path, spread
from tickframe.sources import tables

PRICES = ("open", "high", "low", "close")


def portfolio_backtest(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Per day: tickers held on an UP call, their mean return at the next bar, equity and drawdown.

    The last windows see one row per trading day.
    """
    model = load_linear_model(tables.model_params(spark, root), model_id)
    following = F.try_divide(F.lead("close").over(ind.series_window()), F.col("close")) - 1
    rows = ind.add_indicators(bars(spark, root).withColumn("next_ret", following))
    earned = F.when(F.col("prediction") == 1, F.col("next_ret"))
    days = score_rows(rows.where(ind.complete_rows(rows)), model).groupBy("date").agg(
        F.count(earned).alias("n_held"), F.coalesce(F.avg(earned), F.lit(0.0)).alias("portfolio_ret"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("equity", F.sum("portfolio_ret").over(so_far))
    return days.withColumn("drawdown", F.col("equity") - F.max("equity").over(so_far))


def grade_live_calls(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """The call each vendor download would have given on its own bars, and whether the next bar agreed.

    A download is a series of its own, about six months long, so its indicators never see
    another's bars.
    """
    model = load_linear_model(tables.model_params(spark, root), model_id)
    pulls = tables.quote_pulls(spark, root)
    rows = spread(pulls.drop("ingested_at"), pulls.count(), "pull_id").distinct().withColumnRenamed("bar_date", "date")
    rows = ind.add_indicators(rows, key="pull_id")
    kept = rows.where(ind.complete_rows(rows))
    newest = F.row_number().over(Window.partitionBy("pull_id").orderBy(F.desc("date")))
    calls = score_rows(kept.withColumn("_rank", newest).where("_rank = 1"), model).select(
        "pull_id", "symbol", "fetched_at", "date", "close", "prediction", "signal")
    merged = live.merged_bars(spark, root).select("symbol", F.col("bar_date").alias("date"), F.col("close").alias("_now"))
    after = merged.withColumn("_next", F.lead("_now").over(ind.series_window()))
    graded = calls.join(after, ["symbol", "date"], "left").withColumn(
        "target", (F.col("_next") > F.col("_now")).cast("int"))
    return graded.select("pull_id", "symbol", "fetched_at", "date", "close", "prediction", "signal", "target",
                         (F.col("prediction") == F.col("target")).alias("correct"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: its mean in training and on live bars, and the largest gap between the two distributions.

    Equal values are counted once per side, then ordered over all features together, so
    no task has to hold a whole feature.  The gap is exact.
    """
    recent = live.merged_bars(spark, root).withColumnRenamed("bar_date", "date")
    recent = ind.add_indicators(recent)
    sides = training_panel(spark, root).select(F.lit(1).alias("old"), *FEATURES).union(
        recent.where(ind.complete_rows(recent)).select(F.lit(0).alias("old"), *FEATURES))
    values = sides.select("old", F.inline(F.array(*[
        F.struct(F.lit(i).alias("index"), (F.col(f) + 0.0).alias("value")) for i, f in enumerate(FEATURES)])))
    counts = freeze(values.groupBy("index", "value").agg(
        F.count_if(F.col("old") == 1).alias("n_old"), F.count_if(F.col("old") == 0).alias("n_new")))
    gaps = distribution_gaps(counts)
    names = spark.createDataFrame(list(enumerate(FEATURES)), "index int, feature string")
    return names.join(gaps, "index", "left").select("feature", "train_mean", "live_mean", "ks")


def distribution_gaps(counts: DataFrame) -> DataFrame:
    """``index, train_mean, live_mean, ks`` from the counts ``n_old, n_new`` of each ``index, value``."""
    placed = freeze(in_order(counts, ["index", "value"]))
    upto = Window.partitionBy("index", "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # One row per feature and part.
    parts = placed.groupBy("index", "_part").agg(F.sum("n_old").alias("_old"), F.sum("n_new").alias("_new"))
    earlier = Window.partitionBy("index").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("index")
    parts = parts.select("index", "_part", *[c for side in ("old", "new") for c in (
        F.coalesce(F.sum(f"_{side}").over(earlier), F.lit(0)).alias(f"{side}_before"),
        F.sum(f"_{side}").over(whole).alias(f"{side}_all"))])
    shares = [F.try_divide(F.col(f"{side}_before") + F.sum(f"n_{side}").over(upto), F.col(f"{side}_all"))
              for side in ("old", "new")]
    means = [F.try_divide(F.sum(F.col("value") * F.col(f"n_{side}")), F.sum(f"n_{side}")) for side in ("old", "new")]
    return placed.join(parts, ["index", "_part"]).withColumn("gap", F.abs(shares[0] - shares[1])).groupBy("index").agg(
        means[0].alias("train_mean"), means[1].alias("live_mean"), F.max("gap").alias("ks"))


def refreshed_series(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's file history with its newer live bars behind it, both adjusted for splits.

    A vendor ticker belongs to the file symbols that equal it in upper case, or else stands for
    itself in lower case.  Bars from before a 2:1 split are halved in price and doubled in volume.
    """
    history = freeze(bars(spark, root).select(
        "symbol", F.upper("symbol").alias("ticker"), "date", *PRICES, "volume", F.lit(None).cast("timestamp").alias("fetched_at")))
    files = history.groupBy("symbol", "ticker").agg(F.max("date").alias("last"))
    pulled = live.merged_bars(spark, root).withColumnRenamed("symbol", "ticker").withColumnRenamed("bar_date", "date")
    newer = pulled.join(files, "ticker", "left").where("last is null or date > last").select(
        F.coalesce("symbol", F.lower("ticker")).alias("symbol"), "ticker", "date", *PRICES, "volume", "fetched_at")
    splits = split_events(spark, root).groupBy(F.col("symbol").alias("ticker")).agg(
        F.collect_list(F.struct("after_date", "seen_at")).alias("splits"))
    joined = history.unionByName(newer).join(splits, "ticker", "left")
    older = F.size(F.filter(F.coalesce("splits", F.array()), lambda s: F.when(
        F.col("fetched_at").isNull(), F.col("date") <= s["after_date"]).otherwise(F.col("fetched_at") < s["seen_at"])))
    factor = F.pow(F.lit(2.0), older)
    adjusted = joined.select("symbol", "date", *[(F.col(c) / factor).alias(c) for c in PRICES],
                             (F.col("volume") * factor).cast("bigint").alias("volume"))
    return spread(adjusted, history.count() + tables.quote_pulls(spark, root).count(), "symbol")


def refresh_training_panel(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The training panel extended with newer live bars, written as a table."""
    rows = ind.add_indicators(ind.add_label(refreshed_series(spark, root)))
    panel = pn.tail_per_symbol(rows.where(ind.complete_rows(rows)), TAIL)
    return write_table(panel.select("symbol", "date", *PRICES, "volume", "target", *FEATURES),
                       path or scratch_path(spark, "refreshed_panel"))


# DuckDB statements of the same results, used by the tests.
PORTFOLIO_SQL = STRATEGY_CALL_CTES + """,
held AS (
  SELECT s.date, CASE WHEN s.prediction = 1 THEN f.nc / f.close - 1 END AS earned
  FROM scored s JOIN f_all f ON f.symbol = s.symbol AND f.date = s.date WHERE s.model_id = 1
),
days AS (SELECT date, count(earned) AS n_held, coalesce(avg(earned), 0) AS portfolio_ret FROM held GROUP BY date),
curve AS (SELECT *, sum(portfolio_ret) OVER (ORDER BY date) AS equity FROM days)
SELECT *, equity - max(equity) OVER (ORDER BY date) AS drawdown FROM curve
"""

_PULLED = "CAST(NULL AS BIGINT) AS open_int, false AS needs_open_int"

GRADED_CALLS_SQL = f"""
WITH {live._MERGED_CTE},
pulled AS (
  SELECT DISTINCT pull_id AS symbol, symbol AS ticker, fetched_at, bar_date AS date, open, high, low, close, volume, {_PULLED}
  FROM quote_pulls
),{oracle.indicator_ctes("pulled")},
newest AS (
  SELECT * FROM f_all WHERE {oracle.COMPLETE_ROWS}
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
),
decided AS (
  SELECT u.symbol AS pull_id, any_value(mp.intercept) + sum(mp.weight * (u.x - mp.mean) / mp.scale) > 0 AS up
  FROM (UNPIVOT (SELECT symbol, {oracle.FEATURE_LIST} FROM newest) ON {oracle.FEATURE_LIST} INTO NAME feature VALUE x) u
  JOIN (SELECT DISTINCT * FROM model_params WHERE model_id = 1) mp ON mp.feature = u.feature
  GROUP BY u.symbol
),
following AS (
  SELECT symbol, bar_date, lead(close) OVER (PARTITION BY symbol ORDER BY bar_date) > close AS rose FROM merged
)
SELECT d.pull_id, n.ticker AS symbol, n.fetched_at, n.date, n.close, CAST(d.up AS INTEGER) AS prediction,
       CASE WHEN d.up THEN 'UP' ELSE 'DOWN' END AS signal, CAST(m.rose AS INTEGER) AS target, d.up = m.rose AS correct
FROM decided d JOIN newest n ON n.symbol = d.pull_id
LEFT JOIN following m ON m.symbol = n.ticker AND m.bar_date = n.date
"""

FEATURE_DRIFT_SQL = f"""
WITH recent AS (
  WITH {live._MERGED_CTE},
  live_bars AS (SELECT symbol, bar_date AS date, open, high, low, close, volume, {_PULLED} FROM merged),
  {oracle.indicator_ctes("live_bars")}
  SELECT {oracle.FEATURE_LIST} FROM f_all WHERE {oracle.COMPLETE_ROWS}
),
trained AS (WITH {oracle.PANEL_CTES} SELECT {oracle.FEATURE_LIST} FROM panel),
value AS (
  SELECT feature, x, 1 AS old FROM (UNPIVOT trained ON {oracle.FEATURE_LIST} INTO NAME feature VALUE x)
  UNION ALL
  SELECT feature, x, 0 AS old FROM (UNPIVOT recent ON {oracle.FEATURE_LIST} INTO NAME feature VALUE x)
),
share AS (
  SELECT *, sum(old) OVER upto / sum(old) OVER (PARTITION BY feature) AS a,
         sum(1 - old) OVER upto / sum(1 - old) OVER (PARTITION BY feature) AS b
  FROM value WINDOW upto AS (PARTITION BY feature ORDER BY x RANGE UNBOUNDED PRECEDING)
)
SELECT feature, avg(x) FILTER (WHERE old = 1) AS train_mean, avg(x) FILTER (WHERE old = 0) AS live_mean,
       max(abs(a - b)) AS ks
FROM share GROUP BY feature
"""

REFRESHED_PANEL_SQL = f"""
WITH {oracle.BARS_CTES},
{live._MERGED_CTE},
split_event AS ({SPLIT_EVENTS_SQL}),
ends AS (SELECT symbol, max(date) AS last FROM bars GROUP BY symbol),
whole AS (
  SELECT symbol, upper(symbol) AS ticker, date, open, high, low, close, volume, NULL AS fetched_at FROM bars
  UNION ALL
  SELECT coalesce(e.symbol, lower(m.symbol)), m.symbol, m.bar_date, open, high, low, close, volume, fetched_at
  FROM merged m LEFT JOIN ends e ON upper(e.symbol) = m.symbol WHERE e.last IS NULL OR m.bar_date > e.last
),
times AS (
  SELECT w.*, (SELECT count(*) FROM split_event s WHERE s.symbol = w.ticker
               AND CASE WHEN w.fetched_at IS NULL THEN w.date <= s.after_date ELSE w.fetched_at < s.seen_at END) AS n
  FROM whole w
),
adjusted AS (
  SELECT symbol, date, open / 2 ** n AS open, high / 2 ** n AS high, low / 2 ** n AS low, close / 2 ** n AS close,
         CAST(volume * 2 ** n AS BIGINT) AS volume, {_PULLED}
  FROM times
),{oracle.indicator_ctes("adjusted")}
SELECT symbol, date, open, high, low, close, volume, target, {oracle.FEATURE_LIST}
FROM f_all WHERE {oracle.COMPLETE_ROWS}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 600
"""
