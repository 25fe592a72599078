"""Saved linear direction models: one row per model and selected feature.

A model's rows give, for each of its selected features, the input position,
the scaling ``(x - mean) / scale`` and the weight; the intercept repeats on
every row.  A model predicts 1 when ``intercept + sum weight * scaled > 0``.

Model tables are tiny and fixed in size (one row per selected feature), so
a model is read to the driver once and applied as a literal expression: the
scoring plan is a narrow projection with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.schema import FEATURES


@dataclass(frozen=True)
class LinearTerm:
    position: int
    feature: str
    mean: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    model_id: int
    model_name: str
    intercept: float
    terms: tuple[LinearTerm, ...]

    @property
    def features(self) -> list[str]:
        return [t.feature for t in self.terms]

    def decision(self, values: dict[str, Column] | None = None) -> Column:
        """``intercept + sum weight * (x - mean) / scale``; ``values`` maps feature to column."""
        out = F.lit(float(self.intercept))
        for t in self.terms:
            x = values[t.feature] if values is not None else F.col(t.feature)
            out = out + F.lit(float(t.weight)) * ((x - F.lit(float(t.mean))) / F.lit(float(t.scale)))
        return out

    def term(self, feature: str, x: Column) -> Column:
        t = next(t for t in self.terms if t.feature == feature)
        return F.lit(float(t.weight)) * ((x - F.lit(float(t.mean))) / F.lit(float(t.scale)))

    def predict(self, values: dict[str, Column] | None = None) -> Column:
        """1 when the decision value is positive, else 0 (NULL when an input is NULL)."""
        d = self.decision(values)
        return F.when(d > 0, F.lit(1)).when(d.isNotNull(), F.lit(0)).cast("int")


def model_ids(params: DataFrame) -> list[int]:
    """Ids of the saved models (a handful of rows)."""
    return sorted(r[0] for r in params.select("model_id").distinct().collect())


def load_linear_model(params: DataFrame, model_id: int = 1) -> LinearModel:
    """Read one model's rows (at most one per feature) into a :class:`LinearModel`."""
    rows = (params.where(F.col("model_id") == model_id)
            .select("model_id", "model_name", "position", "feature", "mean", "scale",
                    "weight", "intercept")
            .dropDuplicates(["model_id", "position"])
            .limit(len(FEATURES) + 1).collect())
    if not rows:
        raise ValueError(f"no saved model with id {model_id}")
    if len(rows) > len(FEATURES):
        raise ValueError(f"model {model_id} has more rows than there are features")
    rows = sorted(rows, key=lambda r: r["position"])
    terms = tuple(LinearTerm(int(r["position"]), r["feature"], float(r["mean"]),
                             float(r["scale"]), float(r["weight"])) for r in rows)
    return LinearModel(int(rows[0]["model_id"]), rows[0]["model_name"],
                       float(rows[0]["intercept"]), terms)


def score_rows(df: DataFrame, model: LinearModel, values: dict[str, Column] | None = None) -> DataFrame:
    """Add ``model_id``, ``prediction`` and ``signal`` to each row of ``df``."""
    from tickframe.functions.columns import signal_label
    pred = model.predict(values)
    return df.withColumns({
        "model_id": F.lit(model.model_id).cast("bigint"),
        "prediction": pred,
    }).withColumn("signal", signal_label("prediction"))


def selected_mask(params: DataFrame, model_id: int = 1) -> DataFrame:
    """One row per standard feature: whether the model selected it, and at which position."""
    spark = params.sparkSession
    std = spark.createDataFrame([(f, i) for i, f in enumerate(FEATURES)], "feature string, index int")
    chosen = (params.where(F.col("model_id") == model_id)
              .select("feature", F.col("position").cast("int").alias("position"))
              .dropDuplicates(["feature"]))
    return (std.join(F.broadcast(chosen), "feature", "left")
            .select("feature", "index", F.col("position").isNotNull().alias("selected"), "position"))
