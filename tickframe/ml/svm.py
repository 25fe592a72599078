"""Linear support vectors with the squared hinge loss, by Newton's method.

The objective is half the squared length of the weights, intercept included, plus ``cost`` times
the sum of ``max(0, 1 - y * f(x)) ** 2``.  A pass over the rows sums its gradient and
curvature, a second pass tries several step lengths at once.  Both give a few numbers per task.
The loss is quadratic piece by piece, so some ten steps find the minimum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 0.5 ** np.arange(12)


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part(x, y)`` over all rows, in the order of the tasks."""
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"].to_numpy())
                total += part(np.column_stack([x, np.ones(len(x))]), frame["y"].to_numpy())
        yield pd.DataFrame({"total": [total.tolist()]})

    return np.sum([r["total"] for r in rows.mapInPandas(sums, "total array<double>").collect()], 0)


@dataclass(frozen=True)
class SquaredHinge:
    """Settings of a fit on ``features`` (a vector) and a 0/1 ``label``."""
    cost: float = 1.0
    steps: int = 100
    tolerance: float = 1e-9
    label: str = "target"

    def fit(self, data: DataFrame) -> SeparatingPlane:
        rows = data.select(vector_to_array("features").alias("x"), (2 * F.col(self.label) - 1).cast("double").alias("y")).persist()
        first = rows.first()
        weights = np.zeros(len(first["x"]) + 1 if first else 1)
        for _ in range(self.steps if first else 0):
            step = self._newton_step(rows, weights)
            losses = _summed(rows, lambda x, y: (np.maximum(0, 1 - y[:, None] * (x @ (weights[:, None] + step[:, None] * _STEPS))) ** 2).sum(0), len(_STEPS))
            values = 0.5 * ((weights[:, None] + step[:, None] * _STEPS) ** 2).sum(0) + self.cost * losses
            weights = weights + step * _STEPS[int(values.argmin())]
            if np.abs(step).max() <= self.tolerance * max(1.0, np.abs(weights).max()):
                break
        rows.unpersist()
        return SeparatingPlane()._set(weights=[float(w) for w in weights])

    def _newton_step(self, rows: DataFrame, weights: np.ndarray) -> np.ndarray:
        size = len(weights)

        def slopes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            room = 1 - y * (x @ weights)
            x, y, room = x[room > 0], y[room > 0], room[room > 0]
            return np.concatenate([-(y * room) @ x, (x.T @ x).ravel()])

        found = 2 * self.cost * _summed(rows, slopes, size + size * size)
        return -np.linalg.solve(np.eye(size) + found[size:].reshape(size, size), weights + found[:size])


class SeparatingPlane(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model as a pipeline stage: adds ``margin`` and ``prediction``, with Spark expressions only."""

    weights = Param(Params._dummy(), "weights", "one weight per feature, then the intercept", TypeConverters.toListFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *weights, margin = self.getOrDefault(self.weights)
        values = vector_to_array(self.getFeaturesCol())
        margin = F.lit(margin)
        for i, weight in enumerate(weights):
            margin = margin + F.lit(weight) * values[i]
        return dataset.withColumn("margin", margin).withColumn(self.getPredictionCol(), (F.col("margin") > 0).cast("double"))
