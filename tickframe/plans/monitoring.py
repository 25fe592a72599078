"""Jobs that watch the data and the signal: stale tickers, stock splits, turnover of the calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import backtest as bt
from tickframe.operators import indicators as ind
from tickframe.operators.linear import load_linear_model, score_rows
from tickframe.plans import oracle
from tickframe.plans.features import bars
from tickframe.plans.scoring import STRATEGY_CALL_CTES
from tickframe.session import freeze, spread
from tickframe.sources import tables


def _weekdays_until(day: Column) -> Column:
    """Mondays to Fridays from Monday 1970-01-05 up to and including ``day``."""
    weekday = F.weekday(day)
    weeks = (F.datediff(day, F.lit("1970-01-05").cast("date")) - weekday) / 7
    return (weeks * 5 + F.least(weekday + 1, F.lit(5))).cast("int")


def stale_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers whose price file ends before the last trading day, with the weekdays they miss."""
    ends = freeze(bars(spark, root).groupBy("symbol").agg(F.max("date").alias("last_date")))
    latest = ends.agg(F.max("last_date")).scalar()
    missing = _weekdays_until(latest) - _weekdays_until(F.col("last_date"))
    return ends.where(F.col("last_date") < latest).select(
        "symbol", "last_date", missing.alias("missing_weekdays"))


def split_events(spark: SparkSession, root: str) -> DataFrame:
    """Vendor pulls that return earlier bars at half the price and at least twice the volume.

    Each pull is compared with the same ticker's pull before it, on the dates both hold and with
    an open and a volume in both.  It shows a 2:1 split if more than half of those bars are halved.
    The split took effect after ``after_date`` and by ``by_date``.  Close isn't compared, as that
    of an unfinished day still changes.
    """
    stored = tables.quote_pulls(spark, root)
    size = stored.count()
    rows = spread(stored.drop("ingested_at"), size, "symbol", "pull_id").distinct()
    in_order = Window.partitionBy("symbol").orderBy("fetched_at", "pull_id")
    pulls = rows.groupBy("symbol", "pull_id", "fetched_at").agg(F.max("bar_date").alias("by_date"))
    pairs = pulls.select("symbol", "pull_id", F.col("fetched_at").alias("seen_at"), "by_date",
                         F.lag("pull_id").over(in_order).alias("earlier_id"),
                         F.lag("by_date").over(in_order).alias("after_date"))
    traded = rows.where((F.col("open") != 0) & (F.col("volume") != 0)).select(
        "symbol", "pull_id", "bar_date", "open", "volume")
    earlier = traded.select("symbol", F.col("pull_id").alias("earlier_id"), "bar_date",
                            F.col("open").alias("old_open"), F.col("volume").alias("old_volume"))
    halved = (F.col("open").between(0.45 * F.col("old_open"), 0.55 * F.col("old_open"))
              & (F.col("volume") >= 2 * F.col("old_volume")))
    bar = ["symbol", "earlier_id", "bar_date"]
    both = spread(traded.join(pairs, ["symbol", "pull_id"]), size, *bar).join(spread(earlier, size, *bar), bar)
    shares = both.groupBy("symbol", "after_date", "by_date", "seen_at", "pull_id").agg(
        F.avg(halved.cast("int")).alias("share"))
    return shares.where(F.col("share") > 0.5).drop("share")


def signal_turnover(spark: SparkSession, root: str, model_id: int = 1, flip_cost: float = 0.001) -> DataFrame:
    """Per ticker: how often the saved model's call flips, and what it earns at the next bar after a cost per flip."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    following = F.try_divide(F.lead("close").over(ind.series_window()), F.col("close")) - 1
    rows = ind.add_indicators(bars(spark, root).withColumn("next_ret", F.coalesce(following, F.lit(0.0))))
    calls = bt.strategy_returns(score_rows(rows.where(ind.complete_rows(rows)), model), timing="next_bar")
    flipped = F.col("prediction") != F.lag("prediction").over(ind.series_window())
    totals = calls.withColumn("flipped", flipped).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("flipped").alias("flips"),
        F.sum("strategy_ret").alias("gross_return"))
    return totals.withColumn("net_return", F.col("gross_return") - flip_cost * F.col("flips"))


# DuckDB statements of the same results, used by the tests.
STALE_TICKERS_SQL = f"""
WITH {oracle.BARS_CTES},
ends AS (SELECT symbol, max(date) AS last_date FROM bars GROUP BY symbol),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(last_date) AS TIMESTAMP), CAST(max(last_date) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM ends
)
SELECT symbol, last_date, CAST(count(*) FILTER (WHERE isodow(day) <= 5) AS INTEGER) AS missing_weekdays
FROM ends JOIN days ON day > last_date GROUP BY symbol, last_date
"""

SPLIT_EVENTS_SQL = """
WITH bar AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM quote_pulls),
pull AS (
  SELECT symbol, pull_id, fetched_at, max(bar_date) AS newest,
         row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, pull_id) AS n
  FROM bar GROUP BY symbol, pull_id, fetched_at
)
SELECT p.symbol, q.newest AS after_date, p.newest AS by_date, p.fetched_at AS seen_at, p.pull_id
FROM pull p JOIN pull q ON q.symbol = p.symbol AND q.n = p.n - 1
JOIN bar a ON a.symbol = p.symbol AND a.pull_id = p.pull_id
JOIN bar b ON b.symbol = q.symbol AND b.pull_id = q.pull_id AND b.bar_date = a.bar_date
WHERE a.open <> 0 AND b.open <> 0 AND a.volume <> 0 AND b.volume <> 0
GROUP BY ALL
HAVING 2 * count(*) FILTER (WHERE a.open BETWEEN 0.45 * b.open AND 0.55 * b.open AND a.volume >= 2 * b.volume) > count(*)
"""

SIGNAL_TURNOVER_SQL = STRATEGY_CALL_CTES + """,
ordered AS (
  SELECT s.symbol, s.prediction, coalesce(f.nc / f.close - 1, 0) AS next_ret,
         lag(s.prediction) OVER (PARTITION BY s.symbol ORDER BY s.date) AS before
  FROM scored s JOIN f_all f ON f.symbol = s.symbol AND f.date = s.date WHERE s.model_id = 1
)
SELECT symbol, count(*) AS n_rows, count(*) FILTER (WHERE prediction <> before) AS flips,
       sum(prediction * next_ret) AS gross_return,
       sum(prediction * next_ret) - 0.001 * count(*) FILTER (WHERE prediction <> before) AS net_return
FROM ordered GROUP BY symbol
"""
