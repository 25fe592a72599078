"""Scoring with saved linear models: holdout scoring, metrics, requests, backtests.

Saved models live in the ``model_params`` table (one row per model and
selected feature).  Holdout scoring clips features to [-10, 10] as training
does; request scoring and the strategy page use raw features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import columns as C
from tickframe.operators import backtest as bt
from tickframe.operators import evaluation as ev
from tickframe.operators.importance import linear_permutation_importance
from tickframe.operators.linear import load_linear_model, model_ids, score_rows, selected_mask
from tickframe.operators.requests import parse_feature_bodies, unpack
from tickframe.plans import oracle
from tickframe.plans.panel import dashboard_panel, split_panel
from tickframe.sources import tables


def clipped_values(model) -> dict:
    return {f: C.clip(f) for f in model.features}


def scored_test_rows(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Test rows of the training panel scored with a saved model on clipped features.

    Keeps the panel's ``target`` and unclipped ``ret`` for evaluation and backtests.
    """
    model = load_linear_model(tables.model_params(spark, root), model_id)
    test = split_panel(spark, root).where(F.col("split") == "test")
    return score_rows(test, model, clipped_values(model))


def score_panel(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Predictions and UP/DOWN signals for the panel's test rows."""
    return scored_test_rows(spark, root, model_id).select(
        "symbol", "date", "model_id", "prediction", "signal")


def align_predictions(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Each test prediction paired, by key, with the unclipped return of the same bar."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    split = split_panel(spark, root)
    preds = score_rows(split.where(F.col("split") == "test"), model, clipped_values(model)).select(
        "symbol", "date", "prediction")
    returns = split.select("symbol", "date", "ret")
    return preds.join(returns, ["symbol", "date"], "inner")


def accuracy_by_symbol(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Per ticker: scored test rows and the share predicted right."""
    scored = scored_test_rows(spark, root, model_id)
    return ev.metrics(scored, ["symbol"]).select("symbol", "n", "accuracy")


def f1_by_symbol(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Per ticker: F1 of the up class."""
    scored = scored_test_rows(spark, root, model_id)
    return ev.metrics(scored, ["symbol"]).select("symbol", "f1")


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model scored on the test rows, ranked by accuracy (ties to the smaller id).

    All models are applied in one pass over the test rows; the per-model
    predictions are unpivoted and aggregated together.
    """
    params = tables.model_params(spark, root)
    models = [load_linear_model(params, i) for i in model_ids(params)]
    test = split_panel(spark, root).where(F.col("split") == "test")
    preds = test.select("target", F.inline(F.array(*[
        F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"),
                 F.lit(m.model_name).alias("model_name"),
                 m.predict(clipped_values(m)).alias("prediction"))
        for m in models])))
    board = ev.metrics(preds, ["model_id", "model_name"])
    return ev.rank_by_accuracy(board, "model_id").select(
        "model_id", "model_name", "accuracy", "f1", "rank")


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The saved model with the highest test accuracy; none when every accuracy is 0."""
    return (leaderboard(spark, root).where((F.col("rank") == 1) & (F.col("accuracy") > 0))
            .select("model_id", "model_name", "accuracy"))


def selected_feature_mask(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Which of the 18 standard features a saved model selected, and where."""
    return selected_mask(tables.model_params(spark, root), model_id)


def score_requests_frame(requests: DataFrame, model, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate bodies and score the valid ones; malformed bodies keep a row with an ``error``.

    ``keep`` names request columns to carry through next to the answer.
    """
    parsed = parse_feature_bodies(requests, "body", len(model.terms))
    by_position = sorted(model.terms, key=lambda t: t.position)
    values = unpack("features", [t.feature for t in by_position])
    scored = score_rows(parsed, model, values)
    return scored.select("request_id", *keep, "prediction", "signal", "error")


def score_api_requests(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Score raw prediction-service bodies: UP or DOWN, or an error for a malformed body."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    return score_requests_frame(tables.score_requests(spark, root), model)


def request_outcomes(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Prediction-service traffic per client and hour of receipt, by outcome.

    ``outcome`` is the answer a request got: ``UP``, ``DOWN`` or the error
    text of a malformed body.  Used to watch for clients whose requests are
    rejected.  The count is a grouped aggregate that combines map-side, so a
    client sending most of the traffic does not concentrate in one task.
    """
    model = load_linear_model(tables.model_params(spark, root), model_id)
    scored = score_requests_frame(tables.score_requests(spark, root), model,
                                  keep=("client", "received_at"))
    return scored.groupBy(
        "client",
        F.date_trunc("hour", "received_at").alias("hour"),
        F.coalesce("signal", "error").alias("outcome"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"))


def strategy_rows(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Scored test rows with ``strategy_ret = prediction * ret`` (same-bar timing)."""
    return bt.strategy_returns(scored_test_rows(spark, root, model_id))


def strategy_returns(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    return strategy_rows(spark, root, model_id).select(
        "symbol", "date", "prediction", "ret", "strategy_ret")


def equity_curve(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    return bt.equity_curve(strategy_rows(spark, root, model_id))


def final_return(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    return bt.final_return(strategy_rows(spark, root, model_id))


def sharpe_ratio(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    return bt.sharpe_ratio(strategy_rows(spark, root, model_id))


def max_drawdown(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    return bt.max_drawdown(strategy_rows(spark, root, model_id))


def backtest_by_symbol(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    return bt.by_symbol(strategy_rows(spark, root, model_id))


def strategy_backtest(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """The strategy page: every analytics row scored on raw features, then the equity summary."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    from tickframe.session import freeze
    strat = freeze(bt.strategy_returns(score_rows(dashboard_panel(spark, root), model)).select(
        "symbol", "date", "prediction", "ret", "strategy_ret"))
    return bt.full_summary(strat).select(
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        "n_rows", "final_return", "sharpe", "max_drawdown")


def permutation_importance(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Expected loss of accuracy on the analytics panel when one selected feature is shuffled."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    return linear_permutation_importance(dashboard_panel(spark, root), model)


_FEATS = oracle.FEATURE_LIST
_CLIPPED_X = "CASE WHEN u.x > 10 THEN 10.0 WHEN u.x < -10 THEN -10.0 ELSE u.x END"


def _scored_sql(source: str, clip: bool) -> str:
    """Per row and model: the decision over the model's features, joined by feature name."""
    x = _CLIPPED_X if clip else "u.x"
    return f"""SELECT u.symbol, u.date, CAST(mp.model_id AS BIGINT) AS model_id,
         any_value(mp.model_name) AS model_name, any_value(u.target) AS target, any_value(u.ret_raw) AS ret,
         CASE WHEN any_value(mp.intercept) + sum(mp.weight * ({x} - mp.mean) / mp.scale) > 0
              THEN 1 ELSE 0 END AS prediction
  FROM (UNPIVOT (SELECT symbol, date, target, ret AS ret_raw, {_FEATS} FROM {source})
        ON {_FEATS} INTO NAME feature VALUE x) u
  JOIN (SELECT DISTINCT * FROM model_params) mp ON mp.feature = u.feature
  GROUP BY u.symbol, u.date, mp.model_id"""


_P = "WITH " + oracle.PANEL_CTES + ",\n"

SCORED_SQL_CTES = _P + f"""test_rows AS (SELECT * FROM split WHERE split = 'test'),
scored AS (
  {_scored_sql("test_rows", True)}
),
strat AS (
  SELECT symbol, date, prediction, ret, prediction * ret AS strategy_ret,
         row_number() OVER (ORDER BY symbol, date) - 1 AS step
  FROM scored WHERE model_id = 1
),
equity AS (
  SELECT *, sum(strategy_ret) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
  FROM strat
),
metrics AS (
  SELECT model_id, any_value(model_name) AS model_name, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy,
         coalesce(2.0 * count(*) FILTER (WHERE prediction = 1 AND target = 1)
           / nullif(2 * count(*) FILTER (WHERE prediction = 1 AND target = 1)
                    + count(*) FILTER (WHERE prediction = 1 AND target <> 1)
                    + count(*) FILTER (WHERE prediction <> 1 AND target = 1), 0), 0.0) AS f1
  FROM scored GROUP BY model_id
),
board AS (
  SELECT *, CAST(row_number() OVER (ORDER BY accuracy DESC, model_id) AS INTEGER) AS rank FROM metrics
)
"""

SCORED_TEST_ROWS_SQL = SCORED_SQL_CTES + """SELECT symbol, date, model_id, CAST(prediction AS INTEGER) AS prediction,
  CASE WHEN prediction = 1 THEN 'UP' ELSE 'DOWN' END AS signal FROM scored WHERE model_id = 1"""
ALIGNED_PREDICTIONS_SQL = SCORED_SQL_CTES + "SELECT symbol, date, CAST(prediction AS INTEGER) AS prediction, ret FROM scored WHERE model_id = 1"
SYMBOL_ACCURACY_SQL = SCORED_SQL_CTES + """SELECT symbol, CAST(count(*) AS BIGINT) AS n,
  avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy FROM scored WHERE model_id = 1 GROUP BY symbol"""
SYMBOL_F1_SQL = SCORED_SQL_CTES + """SELECT symbol,
  coalesce(2.0 * count(*) FILTER (WHERE prediction = 1 AND target = 1)
    / nullif(2 * count(*) FILTER (WHERE prediction = 1 AND target = 1)
             + count(*) FILTER (WHERE prediction = 1 AND target <> 1)
             + count(*) FILTER (WHERE prediction <> 1 AND target = 1), 0), 0.0) AS f1
  FROM scored WHERE model_id = 1 GROUP BY symbol"""
LEADERBOARD_SQL = SCORED_SQL_CTES + "SELECT model_id, model_name, accuracy, f1, rank FROM board"
BEST_MODEL_SQL = SCORED_SQL_CTES + "SELECT model_id, model_name, accuracy FROM board WHERE rank = 1 AND accuracy > 0"
STRATEGY_RETURNS_SQL = SCORED_SQL_CTES + "SELECT symbol, date, CAST(prediction AS INTEGER) AS prediction, ret, strategy_ret FROM strat"
EQUITY_CURVE_SQL = SCORED_SQL_CTES + "SELECT CAST(step AS BIGINT) AS step, symbol, date, equity FROM equity"
FINAL_RETURN_SQL = SCORED_SQL_CTES + "SELECT coalesce(sum(strategy_ret), 0.0) AS final_return, CAST(count(*) AS BIGINT) AS n_rows FROM strat"
SHARPE_RATIO_SQL = SCORED_SQL_CTES + """SELECT coalesce(CASE WHEN stddev_pop(strategy_ret) > 0
  THEN avg(strategy_ret) / stddev_pop(strategy_ret) END, 0.0) AS sharpe FROM strat"""
MAX_DRAWDOWN_SQL = SCORED_SQL_CTES + """SELECT coalesce(min(equity - peak), 0.0) AS max_drawdown FROM (
  SELECT equity, max(equity) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM equity)"""
SYMBOL_BACKTEST_SQL = SCORED_SQL_CTES + """SELECT symbol, CAST(count(*) AS BIGINT) AS n_rows, sum(strategy_ret) AS final_return,
  coalesce(CASE WHEN stddev_pop(strategy_ret) > 0 THEN avg(strategy_ret) / stddev_pop(strategy_ret) END, 0.0) AS sharpe,
  min(c - pk) AS max_drawdown
FROM (SELECT *, max(c) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk
      FROM (SELECT *, sum(strategy_ret) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM strat))
GROUP BY symbol"""

SELECTED_MASK_SQL = """SELECT f.feature, CAST(f.idx AS INTEGER) AS index, mp.position IS NOT NULL AS selected,
  CAST(mp.position AS INTEGER) AS position
FROM (SELECT unnest(%s) AS feature, unnest(range(18)) AS idx) f
LEFT JOIN (SELECT DISTINCT feature, position FROM model_params WHERE model_id = 1) mp ON f.feature = mp.feature""" % (
    "[" + ", ".join(f"'{f}'" for f in oracle.FEATURES) + "]")

STRATEGY_CALL_CTES = "WITH " + oracle.PANEL_CTES + f""",
scored AS (
  {_scored_sql("dash", False)}
)"""

STRATEGY_PAGE_SQL = STRATEGY_CALL_CTES + """,
eq AS (
  SELECT prediction * ret AS r, row_number() OVER (ORDER BY symbol, date) AS step
  FROM scored WHERE model_id = 1
),
eq2 AS (
  SELECT r, step, sum(r) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity FROM eq
),
pk AS (
  SELECT r, equity, max(equity) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM eq2
)
SELECT CAST(1 AS BIGINT) AS model_id, CAST(count(*) AS BIGINT) AS n_rows, coalesce(sum(r), 0.0) AS final_return,
       coalesce(CASE WHEN stddev_pop(r) > 0 THEN avg(r) / stddev_pop(r) END, 0.0) AS sharpe,
       coalesce(min(equity - peak), 0.0) AS max_drawdown
FROM pk"""

SCORED_REQUESTS_SQL = """WITH req AS (
  SELECT request_id, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                       AND json_type(json_extract(body, '$.features')) = 'ARRAY' END, false) AS is_arr
  FROM score_requests
),
elems AS (
  SELECT request_id, CASE WHEN is_arr THEN json_extract(body, '$.features[*]') END AS e FROM req
),
checked AS (
  SELECT request_id, e,
         coalesce(len(e) = 15 AND list_bool_and(list_transform(e, lambda x:
             CASE WHEN json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  THEN isfinite(TRY_CAST(x AS DOUBLE)) ELSE false END)), false) AS valid
  FROM elems
),
model AS (SELECT DISTINCT * FROM model_params WHERE model_id = 1),
expanded AS (SELECT request_id, e, unnest(range(15)) AS pos FROM checked WHERE valid),
dec AS (
  SELECT x.request_id, any_value(m.intercept)
         + sum(m.weight * (CAST(x.e[x.pos + 1] AS DOUBLE) - m.mean) / m.scale) AS d
  FROM expanded x JOIN model m ON m.position = x.pos
  GROUP BY x.request_id
)
SELECT c.request_id,
       CAST(CASE WHEN c.valid THEN CASE WHEN d.d > 0 THEN 1 ELSE 0 END END AS INTEGER) AS prediction,
       CASE WHEN c.valid THEN CASE WHEN d.d > 0 THEN 'UP' ELSE 'DOWN' END END AS signal,
       CASE WHEN NOT c.valid THEN 'malformed request' END AS error
FROM checked c LEFT JOIN dec d ON c.request_id = d.request_id"""


REQUEST_OUTCOMES_SQL = f"""
WITH scored AS ({SCORED_REQUESTS_SQL})
SELECT r.client, date_trunc('hour', r.received_at) AS hour,
       coalesce(s.signal, s.error) AS outcome, CAST(count(*) AS BIGINT) AS n_requests
FROM scored s JOIN score_requests r ON s.request_id = r.request_id
GROUP BY 1, 2, 3
"""
