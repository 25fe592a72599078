"""The analytics panels and the row-level preparation steps of training.

The training panel is written once as a table (under the session's
checkpoint folder) and read back, so the steps after it (split, sampling,
selection, fitting) scan a compact columnar table instead of recomputing
the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import panel as pn
from tickframe.plans import oracle
from tickframe.plans.features import bars
from tickframe.schema import FEATURES, PANEL_COLUMNS
from tickframe.session import scratch_path

TAIL = 600
TRAIN_FRACTION = 0.8


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def training_panel(spark: SparkSession, root: str, tail: int = TAIL,
                   path: str | None = None) -> DataFrame:
    """Label, indicators, complete rows and each ticker's last ``tail`` rows, written as a table."""
    panel = pn.build_panel(bars(spark, root), tail)
    return write_table(panel, path or scratch_path(spark, "training_panel"))


def dashboard_panel(spark: SparkSession, root: str) -> DataFrame:
    """The analytics page's panel: every complete labelled row, no tail (lazy)."""
    return pn.build_panel(bars(spark, root), None)


def split_panel(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    """The training panel with ``step`` and ``split`` (``train``/``test``)."""
    return pn.holdout_split(training_panel(spark, root), frac)


def build_training_panel(spark: SparkSession, root: str) -> DataFrame:
    """Label each bar, add the 18 indicators, drop incomplete rows, keep each ticker's last 600."""
    return training_panel(spark, root).select(*PANEL_COLUMNS)


def build_dashboard_panel(spark: SparkSession, root: str) -> DataFrame:
    """Labelled bars with all 18 indicators for every ticker, incomplete rows dropped, no tail."""
    return dashboard_panel(spark, root)


def tail_per_symbol(spark: SparkSession, root: str, n: int = TAIL) -> DataFrame:
    """Each ticker's ``n`` latest rows of the cleaned feature table."""
    return pn.tail_per_symbol(pn.build_features(bars(spark, root)), n)


def panel_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based position of every training-panel row in ``(symbol, date)`` order."""
    return pn.panel_ordinal(training_panel(spark, root)).select("symbol", "date", "step")


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the analytics panel in ``(symbol, date)`` order (a top-k)."""
    return dashboard_panel(spark, root).orderBy("symbol", "date").limit(n)


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the analytics panel."""
    panel = dashboard_panel(spark, root)
    return panel.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                     F.lit(len(panel.columns)).cast("int").alias("n_cols"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per next-day label of the analytics panel."""
    return (dashboard_panel(spark, root).groupBy("target")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The training panel projected to key, the 18 features in order, and the label."""
    return pn.select_features(training_panel(spark, root))


def clip_features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature of the training panel clamped to [-10, 10]."""
    return pn.clip_features(training_panel(spark, root))


def narrow_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest numeric type for each training-panel column."""
    return pn.narrow_types(training_panel(spark, root))


def holdout_split(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    """``train`` for the first ``floor(frac * N)`` stacked rows, ``test`` for the rest."""
    return split_panel(spark, root, frac).select("symbol", "date", "split")


def training_rows(spark: SparkSession, root: str, cap: int | None = None,
                  seed: int = 42) -> DataFrame:
    """All training-panel rows marked ``train``, or ``cap`` of them by a repeatable draw."""
    train = split_panel(spark, root).where(F.col("split") == "train")
    return pn.cap_sample(train, cap, seed) if cap is not None else train


def cap_sample(spark: SparkSession, root: str, n: int = 500_000, seed: int = 42) -> DataFrame:
    """At most ``n`` training rows, drawn without replacement when there are more."""
    return training_rows(spark, root, n, seed).select("symbol", "date")


def align_labels(spark: SparkSession, root: str, n: int = 500_000, seed: int = 42) -> DataFrame:
    """Each kept training row paired with its own label, matched by key."""
    panel = training_panel(spark, root)
    kept = pn.cap_sample(pn.holdout_split(panel).where(F.col("split") == "train"), n, seed)
    labels = panel.select("symbol", "date", "target")
    return kept.select("symbol", "date").join(labels, ["symbol", "date"], "inner")


_P = "WITH " + oracle.PANEL_CTES + "\n"
_PANEL_COLS = ", ".join(PANEL_COLUMNS)

TRAINING_PANEL_SQL = _P + f"SELECT {_PANEL_COLS} FROM panel"
DASHBOARD_PANEL_SQL = _P + f"SELECT {_PANEL_COLS} FROM dash"
FEATURE_TAIL_SQL = _P + (
    "SELECT symbol, date, open, high, low, close, volume, open_int, " + oracle.FEATURE_LIST
    + " FROM panel")
PANEL_ORDINAL_SQL = _P + "SELECT symbol, date, CAST(step AS BIGINT) AS step FROM stacked"
PREVIEW_ROWS_SQL = _P + f"SELECT {_PANEL_COLS} FROM dash ORDER BY symbol, date LIMIT 5"
DATASET_SHAPE_SQL = _P + "SELECT CAST(count(*) AS BIGINT) AS n_rows, 27 AS n_cols FROM dash"
CLASS_DISTRIBUTION_SQL = _P + (
    "SELECT CAST(target AS INTEGER) AS target, CAST(count(*) AS BIGINT) AS n FROM dash GROUP BY 1")
SELECTED_COLUMNS_SQL = _P + f"SELECT symbol, date, {oracle.FEATURE_LIST}, target FROM panel"
CLIPPED_FEATURES_SQL = _P + "SELECT symbol, date, " + ", ".join(
    f"CASE WHEN {f} > 10 THEN 10.0 WHEN {f} < -10 THEN -10.0 ELSE {f} END AS {f}"
    for f in FEATURES) + ", target FROM panel"
HOLDOUT_SPLIT_SQL = _P + "SELECT symbol, date, split FROM split"
TRAINING_ROWS_SQL = _P + "SELECT symbol, date FROM split WHERE split = 'train'"
ALIGNED_LABELS_SQL = _P + "SELECT symbol, date, target FROM split WHERE split = 'train'"


def _narrow_sql() -> str:
    parts = []
    for c in ["open", "high", "low", "close"] + FEATURES:
        parts.append(
            f"SELECT '{c}' AS column, CASE WHEN count({c}) = 0 THEN 'double' "
            f"WHEN max(abs({c} - CAST(CAST({c} AS FLOAT) AS DOUBLE))) <= 0.0005 THEN 'float' "
            f"ELSE 'double' END AS type FROM panel")
    for c, typ in (("volume", "bigint"), ("open_int", "bigint"), ("target", "int")):
        parts.append(
            f"SELECT '{c}' AS column, CASE WHEN min({c}) IS NULL THEN '{typ}' "
            f"WHEN min({c}) >= -128 AND max({c}) <= 127 THEN 'tinyint' "
            f"WHEN min({c}) >= -32768 AND max({c}) <= 32767 THEN 'smallint' "
            f"WHEN min({c}) >= -2147483648 AND max({c}) <= 2147483647 THEN 'int' "
            f"ELSE 'bigint' END AS type FROM panel")
    return _P + "\nUNION ALL\n".join(parts)


NARROW_TYPES_SQL = _narrow_sql()
