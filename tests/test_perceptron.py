"""The perceptron's fit on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector

from tickframe.ml import perceptron
from tickframe.ml.perceptron import Perceptron


@pytest.fixture(scope="module")
def crossed(spark):
    """1,500 rows whose label is the sign of a product, which no plane separates."""
    x = np.random.default_rng(3).normal(size=(1500, 3))
    rows = [(a.tolist(), int(a[0] * a[1] > 0)) for a in x]
    return spark.createDataFrame(rows, "x array<double>, target int").repartition(3).select(array_to_vector("x").alias("features"), "target").cache()


def test_it_learns_what_no_plane_separates_in_one_job(crossed, monkeypatch):
    jobs, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: jobs.append(1) or collect(rdd))
    model = Perceptron((3, 8, 4, 2), steps=100).fit(crossed)
    assert len(jobs) == 1
    assert model.transform(crossed).where("prediction = target").count() > 1400


def test_several_tasks_find_the_same_weights(crossed, monkeypatch):
    alone = Perceptron((3, 5, 2), steps=8).fit(crossed).weights.toArray()
    monkeypatch.setattr(perceptron, "_PARTITION_ROWS", 600)
    assert Perceptron((3, 5, 2), steps=8).fit(crossed).weights.toArray() == pytest.approx(alone, abs=1e-6)


def test_slopes_equal_differences_of_the_loss():
    rng, net = np.random.default_rng(5), Perceptron((3, 4, 3, 2))
    blocks, start = [(rng.normal(size=(20, 3)), rng.integers(0, 2, 20))], net._start()
    found = net._slopes(blocks, start)[1:]
    moved = [(net._slopes(blocks, start + d)[0] - net._slopes(blocks, start - d)[0]) / 2e-5 for d in 1e-5 * np.eye(len(start))]
    assert found == pytest.approx(moved, abs=1e-5)
