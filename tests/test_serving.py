"""Fitted pipelines at work: answers to requests in batch and as a stream, and what a model relies on."""

from __future__ import annotations

import datetime
import json
import os
import random

import pytest

from tickframe.ml import pipeline as mp
from tickframe.ml.presets import Preset
from tickframe.ml.serving import answer_requests
from tickframe.operators import selection as sel

NAMES = ["momentum", "rsi", "macd", "lag1"]
TREE = Preset("decision_tree", 1, "tree", False, False, max_depth=4)
FOREST = Preset("random_forest", 2, "forest", False, True, n_trees=20, max_depth=5)
LINEAR = Preset("logistic_regression", 3, "linear", True, True, max_iter=50)


@pytest.fixture(scope="module")
def rows(spark):
    """Made up: the label is mostly the sign of one feature; `lag1` never changes."""
    rng, start = random.Random(9), datetime.date(2020, 1, 1)
    found = []
    for i in range(6000):
        momentum, rsi, macd = rng.gauss(0, 1), rng.gauss(5, 20), rng.gauss(0, 1)
        found.append((f"S{i % 7}", start + datetime.timedelta(days=i), int(momentum + 0.3 * macd + rng.gauss(0, 0.3) > 0), momentum, rsi, macd, 1.0))
    return spark.createDataFrame(found, "symbol string, date date, target int, " + ", ".join(f"{n} double" for n in NAMES)).cache()


@pytest.fixture(scope="module")
def fitted(rows):
    prep = mp.Preparation(tuple(NAMES), sel.scaling_stats(rows, NAMES), sel.class_weights(rows))
    return {p.preset: mp.fit_preset(rows, p, prep) for p in (TREE, FOREST, LINEAR)}, prep


@pytest.mark.parametrize("preset", ["decision_tree", "random_forest", "logistic_regression"])
def test_a_saved_model_answers_as_it_predicts(spark, rows, fitted, tmp_path, preset):
    model = fitted[0][preset]
    mp.save(model, f"{tmp_path}/model")
    want = mp.predict(model, rows.filter("abs(rsi) <= 10").limit(200), keep=NAMES).collect()
    bodies = [(i, json.dumps({"features": [r[n] for n in NAMES]})) for i, r in enumerate(want)]
    # Made-up bodies that are not valid.
    bad = [None, "", "{}", '{"features": [1, 2, 3]}', '{"features": [1, 2, 3, "4"]}', '{"features": [1, 2, 3, null]}']
    table = spark.createDataFrame(bodies + [(1000 + i, b) for i, b in enumerate(bad)], "request_id long, body string")
    found = {r.request_id: r for r in answer_requests(table, mp.load(f"{tmp_path}/model")).collect()}
    assert len(found) == len(want) + len(bad)
    for i, r in enumerate(want):
        assert tuple(found[i])[1:] == (r.prediction, "UP" if r.prediction else "DOWN", None)
    for i in range(len(bad)):
        assert found[1000 + i].error and found[1000 + i].prediction is None and found[1000 + i].signal is None


def test_requests_are_scaled_but_not_clipped(spark, fitted):
    model = mp.for_raw_values(fitted[0]["logistic_regression"])
    weights, (mean, scale) = model.stages[-1].coefficients, fitted[1].scaling["rsi"]
    far = spark.createDataFrame([(0.0, 500.0, 0.0, 1.0)], ", ".join(f"{n} double" for n in NAMES))
    found = model.transform(far).first()
    assert found["rsi__in"] == pytest.approx((500 - mean) / scale)
    assert len(weights) == 4 and fitted[0]["logistic_regression"].transform(far).first()["rsi__in"] == pytest.approx((10 - mean) / scale)
