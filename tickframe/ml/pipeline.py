"""Fitted direction models as stock MLlib ``PipelineModel`` objects.

A model is three stages: a ``SQLTransformer`` that clips the selected raw
features to [-10, 10] (and standardises them when the preset wants scaled
input) into new ``<feature>__in`` columns, a ``VectorAssembler`` over those
columns in selected order, and the fitted classifier.  Raw columns stay
untouched, so a backtest still sees the unclipped return.  Because every
stage is a stock MLlib stage, the model saves, loads and scores batch or
streaming DataFrames with no custom code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.ml.presets import Preset, estimator
from tickframe.operators.selection import weight_column
from tickframe.session import freeze

INPUT_SUFFIX = "__in"
_LINEAR_ROWS = 50_000  # rows of a task in linear fits: hundreds of short passes, which more tasks only slow down
# A column as `preparation_statement` clips it.
_CLIPPED = re.compile(r"CASE WHEN (`[^`]+`) > \S+ THEN \S+ WHEN \1 < \S+ THEN \S+ ELSE \1 END")


@dataclass(frozen=True)
class Preparation:
    """Selected features (standard order), their training scaling, and class weights."""
    features: tuple[str, ...]
    scaling: dict
    weights: dict
    lo: float = -10.0
    hi: float = 10.0


def preparation_statement(features, scaling: dict | None, lo: float = -10.0, hi: float = 10.0) -> str:
    """SQL of the first stage: clip (and optionally standardise) into ``<f>__in`` columns."""
    cols = []
    for f in features:
        x = f"CASE WHEN `{f}` > {hi!r} THEN {hi!r} WHEN `{f}` < {lo!r} THEN {lo!r} ELSE `{f}` END"
        if scaling is not None:
            m, s = scaling[f]
            x = f"(({x}) - {m!r}) / {s!r}"
        cols.append(f"CAST({x} AS DOUBLE) AS `{f}{INPUT_SUFFIX}`")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def fit_preset(train: DataFrame, preset: Preset, prep: Preparation, label: str = "target",
               seed: int = 42) -> PipelineModel:
    """Fit ``preset`` on ``train`` (raw features and label) and return the whole pipeline."""
    sql = SQLTransformer(statement=preparation_statement(
        prep.features, prep.scaling if preset.scaled else None, prep.lo, prep.hi))
    assembler = VectorAssembler(inputCols=[f + INPUT_SUFFIX for f in prep.features],
                                outputCol="features")
    data = assembler.transform(sql.transform(train))
    if preset.balanced:
        data = data.withColumn("weight", weight_column(prep.weights, label))
    data = data.select("features", F.col(label).cast("double").alias(label),
                       *(["weight"] if preset.balanced else []))
    data = freeze(data)  # learners read it many times, whatever it took to draw the rows
    n_rows = data.count()
    if preset.family == "linear":
        data = data.coalesce(n_rows // _LINEAR_ROWS + 1)
    est = estimator(preset, len(prep.features), n_rows, seed=seed)
    fitted = est.fit(data)
    return PipelineModel(stages=[sql, assembler, fitted])


def predict(model: PipelineModel, rows: DataFrame, keep=("symbol", "date")) -> DataFrame:
    """``keep`` columns and an integer ``prediction`` for every row."""
    out = model.transform(rows)
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def for_raw_values(model: PipelineModel) -> PipelineModel:
    """The same fitted model for values that are taken as they are.

    Training clips features; the prediction service and the analytics pages do not.
    """
    stages = [SQLTransformer(statement=_CLIPPED.sub(r"\1", s.getStatement())) if isinstance(s, SQLTransformer) else s
              for s in model.stages]
    return PipelineModel(stages=stages)


def selected_features(model: PipelineModel) -> list[str]:
    """The selected raw feature names, read from the assembler stage."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [c[: -len(INPUT_SUFFIX)] if c.endswith(INPUT_SUFFIX) else c
            for c in assembler.getInputCols()]


def importances(model: PipelineModel):
    """``(feature, importance)`` pairs from a tree-based classifier, largest first; empty otherwise."""
    clf = model.stages[-1]
    if not hasattr(clf, "featureImportances"):
        return []
    values = clf.featureImportances.toArray().tolist()
    pairs = list(zip(selected_features(model), [float(v) for v in values]))
    return sorted(pairs, key=lambda p: -p[1])


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a pipeline was saved at ``path``, on any storage that Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/metadata/_SUCCESS")
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
