"""Support vectors with the squared hinge loss: the minimum is where no direction leads down."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from tickframe.ml.svm import SquaredHinge


def plain_weights(x, y, cost):
    """Gradient descent on one machine, with steps short enough for the steepest direction."""
    x, y, w = np.column_stack([x, np.ones(len(x))]), 2 * y - 1, np.zeros(x.shape[1] + 1)
    short = 1 / (1 + 2 * cost * np.linalg.norm(x, 2) ** 2)
    for _ in range(200_000):
        slope = w - 2 * cost * (y * np.maximum(0, 1 - y * (x @ w))) @ x
        w = w - short * slope
        if np.abs(slope).max() < 1e-9:
            break
    return w


@pytest.mark.parametrize("cost, noise", [(1.0, 0.8), (0.01, 0.0)])
def test_weights_equal_a_plain_solver(spark, tmp_path, cost, noise):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * [1, 2, 0.5]
    y = (x[:, 0] - 0.3 * x[:, 1] + 0.4 + noise * rng.normal(size=400) > 0).astype(int)
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "x array<double>, target int").select(array_to_vector("x").alias("features"), "target")
    model = SquaredHinge(cost).fit(rows)
    weights = np.array(model.getOrDefault("weights"))
    assert weights == pytest.approx(plain_weights(x, y, cost), abs=1e-4)
    PipelineModel([model]).write().save(f"{tmp_path}/model")
    found = PipelineModel.load(f"{tmp_path}/model").transform(rows).collect()
    assert [r.prediction for r in found] == (x @ weights[:-1] + weights[-1] > 0).astype(float).tolist()


def test_no_rows_give_a_constant(spark):
    rows = spark.createDataFrame([([1.0], 1)], "x array<double>, target int").select(array_to_vector("x").alias("features"), "target")
    assert SquaredHinge().fit(rows.limit(0)).transform(rows).first().prediction == 0
