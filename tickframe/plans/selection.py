"""Feature scores, selection, scaling, class weights and time folds on the training split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import panel as pn
from tickframe.operators import selection as sel
from tickframe.plans import oracle
from tickframe.plans.panel import split_panel, training_rows
from tickframe.schema import FEATURES


def clipped_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with every feature clipped to [-10, 10]."""
    return pn.with_clipped(training_rows(spark, root))


def anova_f_scores(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA F score of each clipped feature against the label, on the training rows."""
    return sel.anova_f(clipped_training_rows(spark, root))


def select_k_best(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` features with the highest F scores, in standard order."""
    return sel.select_k_best(sel.anova_f(clipped_training_rows(spark, root)), k)


def standardize_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Selected clipped features of every panel row scaled by training mean and population sd."""
    split = pn.with_clipped(split_panel(spark, root))
    train = split.where(F.col("split") == "train")
    names = sel.selected_names(sel.select_k_best(sel.anova_f(train), k))
    stats = sel.scaling_stats(train, names)
    return split.select("symbol", "date", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), sel.standardized(F.col(f), *stats[f]).alias("value"))
        for f in names])))


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each training row weighted inversely to the frequency of its label."""
    train = training_rows(spark, root)
    weights = sel.class_weights(train)
    return train.select("symbol", "date", "target", sel.weight_column(weights).alias("weight"))


def walk_forward_folds(spark: SparkSession, root: str, n_splits: int = 5) -> DataFrame:
    """Expanding time folds over the training rows in ``(date, symbol)`` order."""
    return sel.walk_forward_folds(training_rows(spark, root), n_splits)


_P = "WITH " + oracle.PANEL_CTES + ",\n"
_CLIP = ", ".join(f"CASE WHEN {f} > 10 THEN 10.0 WHEN {f} < -10 THEN -10.0 ELSE {f} END AS {f}"
                  for f in FEATURES)
_NAMES = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"

_SCORES_CTES = _P + f"""train_c AS (SELECT symbol, date, target, {_CLIP} FROM split WHERE split = 'train'),
long AS (UNPIVOT train_c ON {oracle.FEATURE_LIST} INTO NAME feature VALUE x),
cls AS (SELECT feature, target, count(x) AS n, avg(x) AS m, var_pop(x) AS v FROM long GROUP BY feature, target),
tot AS (SELECT feature, sum(n) AS n, count(*) AS c, sum(n * m) / sum(n) AS gm FROM cls GROUP BY feature),
ss AS (
  SELECT t.feature, t.n, t.c, sum(cls.n * (cls.m - t.gm) * (cls.m - t.gm)) AS ssb, sum(cls.n * cls.v) AS ssw
  FROM tot t JOIN cls ON cls.feature = t.feature GROUP BY t.feature, t.n, t.c
),
scores AS (
  SELECT feature, CASE WHEN c < 2 OR (ssb = 0 AND ssw = 0) THEN NULL
                       WHEN ssw = 0 THEN CAST('inf' AS DOUBLE)
                       ELSE (ssb / (c - 1)) / (ssw / (n - c)) END AS f_score FROM ss
),
names AS (SELECT unnest({_NAMES}) AS feature, CAST(unnest(range(18)) AS INTEGER) AS index),
ranked AS (
  SELECT n.feature, n.index, s.f_score,
         row_number() OVER (ORDER BY s.f_score DESC NULLS LAST, n.index DESC) AS rk
  FROM names n JOIN scores s ON s.feature = n.feature
),
kept AS (
  SELECT feature, index, CAST(row_number() OVER (ORDER BY index) - 1 AS INTEGER) AS position
  FROM ranked WHERE rk <= 15
)
"""

F_SCORES_SQL = _SCORES_CTES + "SELECT feature, f_score FROM scores"
K_BEST_SQL = _SCORES_CTES + "SELECT feature, index, position FROM kept"
STANDARDIZED_SQL = _SCORES_CTES + f""",
all_c AS (SELECT symbol, date, split, {_CLIP} FROM split),
all_long AS (UNPIVOT all_c ON {oracle.FEATURE_LIST} INTO NAME feature VALUE x),
stats AS (
  SELECT feature, avg(x) AS m, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS s
  FROM all_long WHERE split = 'train' GROUP BY feature
)
SELECT a.symbol, a.date, a.feature, (a.x - st.m) / st.s AS value
FROM all_long a JOIN kept k ON k.feature = a.feature JOIN stats st ON st.feature = a.feature"""
BALANCED_WEIGHTS_SQL = _P + """tr AS (SELECT symbol, date, target FROM split WHERE split = 'train'),
cnt AS (SELECT target, count(*) AS ny FROM tr GROUP BY target)
SELECT tr.symbol, tr.date, CAST(tr.target AS INTEGER) AS target,
       (SELECT count(*) FROM tr) / ((SELECT count(*) FROM cnt) * cnt.ny) AS weight
FROM tr JOIN cnt ON cnt.target = tr.target"""
FOLDS_SQL = _P + """tr AS (
  SELECT symbol, date, row_number() OVER (ORDER BY date, symbol) - 1 AS p, count(*) OVER () AS n
  FROM split WHERE split = 'train'
),
f AS (SELECT tr.*, unnest(range(5)) AS fold FROM tr),
b AS (SELECT f.*, n - (5 - fold) * (n // 6) AS st, n - (4 - fold) * (n // 6) AS en FROM f)
SELECT CAST(fold AS INTEGER) AS fold, symbol, date, CASE WHEN p >= st THEN 'test' ELSE 'train' END AS role
FROM b WHERE p < en"""
