"""Histogram boosting against a plain single-machine version, on small made-up tables."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tickframe.ml import boosting
from tickframe.ml.boosting import Boosting
from tickframe.ml.presets import Preset, estimator


def plain_margins(x, y, w, trees, rate, leaves, depth, penalty, least_rows, least_curvature):
    """Best-first growth with every distinct value as a possible cut."""
    share = (w * y).sum() / w.sum()
    margin = np.full(len(y), np.log(share / (1 - share)))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = w * (p - y), w * p * (1 - p)

        def best(rows, level):
            found = (1e-9, None, None)
            for f in range(x.shape[1]) if level < depth else ():
                for cut in np.unique(x[rows, f])[:-1]:
                    left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                    if min(len(left), len(right)) >= least_rows and min(h[left].sum(), h[right].sum()) >= least_curvature:
                        gain = sum(s * g[r].sum() ** 2 / (h[r].sum() + penalty) for s, r in ((1, left), (1, right), (-1, rows)))
                        if gain > found[0] + 1e-7:
                            found = (gain, left, right)
            return found

        open_leaves = [(np.arange(len(y)), 0, best(np.arange(len(y)), 0))]
        while len(open_leaves) < leaves:
            at = max(range(len(open_leaves)), key=lambda i: open_leaves[i][2][0])
            rows, level, (_, left, right) = open_leaves[at]
            if left is None:
                break
            open_leaves[at:at + 1] = [(part, level + 1, best(part, level + 1)) for part in (left, right)]
        for rows, _, _ in open_leaves:
            margin[rows] -= rate * g[rows].sum() / (h[rows].sum() + penalty)
    return margin


def table(spark, x, y, w):
    rows = [(i, a.tolist(), int(b), float(c)) for i, (a, b, c) in enumerate(zip(x, y, w))]
    return spark.createDataFrame(rows, "id long, x array<double>, target int, weight double").repartition(3).select(
        "id", array_to_vector("x").alias("features"), "target", "weight").cache()


@pytest.mark.parametrize("settings", [
    dict(trees=4, rate=0.3, leaves=8, depth=3, penalty=1.0, least_rows=1, least_curvature=1.0),
    dict(trees=3, rate=0.1, leaves=11, depth=100, penalty=0.0, least_rows=5, least_curvature=1e-3)], ids=["levels", "leaves"])
def test_margins_equal_a_plain_version(spark, settings):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=300), rng.integers(0, 4, 300), rng.normal(size=300)])
    y, w = (x[:, 0] * x[:, 2] + 0.5 * x[:, 1] + rng.normal(0, 0.3, 300) > 0.7).astype(int), rng.choice([1.0, 2.5], 300)
    rows = table(spark, x, y, w)
    model = Boosting(bins=256, weight="weight", **settings).fit(rows)
    found = np.array([r.margin for r in model.transform(rows).orderBy("id").collect()])
    # Columns with more distinct values than bins would be cut at quantiles; 300 rows need a plain version on the same cuts.
    edges = np.column_stack([np.searchsorted(np.unique(np.quantile(c, np.linspace(0, 1, 257)[1:-1], method="lower")), c) if len(np.unique(c)) > 256 else c for c in x.T])
    assert found == pytest.approx(plain_margins(edges, y, w, **settings), abs=1e-6)


def test_it_beats_first_order_trees_and_survives_saving(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 6))
    y = (np.sin(2 * x[:, 0]) + x[:, 1] * x[:, 2] + rng.normal(0, 0.5, 4000) > 0).astype(int)
    train, test = table(spark, x[:3000], y[:3000], np.ones(3000)), table(spark, x[3000:], y[3000:], np.ones(1000))
    model = Boosting(trees=40, rate=0.1, leaves=64, depth=6).fit(train)
    PipelineModel([model]).write().save(f"{tmp_path}/model")
    found = PipelineModel.load(f"{tmp_path}/model").transform(test).orderBy("id").collect()
    assert [r.margin for r in found] == [r.margin for r in Boosting(trees=40, rate=0.1, leaves=64, depth=6).fit(train).transform(test).orderBy("id").collect()]
    other = GBTClassifier(labelCol="target", maxIter=40, maxDepth=6, stepSize=0.1, maxBins=256, seed=1).fit(train).transform(test).orderBy("id").collect()

    def loss(chances):
        return -np.mean(np.log(np.where(y[3000:] == 1, chances, 1 - np.array(chances))))

    assert loss([1 / (1 + np.exp(-r.margin)) for r in found]) < loss([r.probability[1] for r in other])
    gains = model.featureImportances.toArray()
    assert gains.sum() == pytest.approx(1) and gains[:3].min() > gains[3:].max()


@pytest.mark.parametrize("settings", [dict(leaves=16, depth=4), dict(leaves=16, depth=1000)], ids=["levels", "leaves"])
def test_histograms_stay_off_the_driver(spark, monkeypatch, settings):
    rng, sizes, collect = np.random.default_rng(9), [], RDD.collect

    def counted(rdd):
        found = collect(rdd)
        sizes.append(len(pickle.dumps(found)))
        return found

    x = rng.normal(size=(2000, 4))
    rows = table(spark, x, x[:, 0] * x[:, 1] > 0, np.ones(2000))
    monkeypatch.setattr(RDD, "collect", counted)
    alone = Boosting(trees=2, rate=0.1, **settings).fit(rows)
    monkeypatch.setattr(boosting, "_PARTITION_ROWS", 900)
    assert Boosting(trees=2, rate=0.1, **settings).fit(rows)._content() == alone._content()
    # One histogram alone has 4 features, 256 bins and 3 sums of 8 bytes: 24,576 bytes.
    assert sizes and max(sizes) < 20_000


def test_trees_of_31_leaves_and_odd_tables(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 2))
    y = (np.sin(5 * x[:, 0]) * x[:, 1] > 0).astype(int)
    model = Boosting(trees=2, rate=0.1, leaves=31, depth=1000, penalty=0.0, least_rows=20, least_curvature=1e-3).fit(table(spark, x, y, np.ones(3000)))
    assert [sum(f < 0 for f in t["feature"]) for t in model._content()["trees"]] == [31, 31]
    constant = table(spark, np.zeros((10, 2)), np.ones(10), np.ones(10))
    assert {r.prediction for r in Boosting(3, 0.1, 4, 2).fit(constant).transform(constant).collect()} == {1.0}
    assert Boosting(3, 0.1, 4, 2).fit(constant.limit(0)).transform(constant).filter(F.col("prediction") == 0).count() == 10


def test_a_tree_of_few_rows_takes_one_job(spark, monkeypatch):
    rng, jobs, collect = np.random.default_rng(11), [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: jobs.append(1) or collect(rdd))
    x = rng.normal(size=(2000, 4))
    model = Boosting(trees=3, rate=0.1, leaves=31, depth=1000).fit(table(spark, x, x[:, 0] * x[:, 1] > 0, np.ones(2000)))
    # Two more: labels are summed, and the stored rows counted.
    assert len(model._content()["trees"]) == 3 and len(jobs) <= 5


def test_rows_stay_off_the_driver_when_bins_are_cut(spark, monkeypatch):
    x = np.random.default_rng(13).normal(size=(2000, 4))
    rows = table(spark, x, x[:, 0] > 0, np.ones(2000))
    monkeypatch.setattr(type(rows), "toPandas", lambda _: pytest.fail("rows were collected"))
    assert len(Boosting(trees=1, rate=0.1, leaves=4, depth=2).fit(rows)._content()["trees"]) == 1


def test_all_trees_of_a_small_table_take_one_job(spark, monkeypatch):
    rng, jobs, collect = np.random.default_rng(15), [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: jobs.append(1) or collect(rdd))
    x = rng.normal(size=(2000, 4))
    model = Boosting(trees=20, rate=0.1, leaves=8, depth=3).fit(table(spark, x, x[:, 0] * x[:, 1] > 0, np.ones(2000)))
    # One more sums the labels.
    assert len(model._content()["trees"]) == 20 and len(jobs) == 2


def test_the_gradient_boosting_preset_takes_one_job(spark, monkeypatch):
    rng, jobs, collect = np.random.default_rng(17), [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: jobs.append(1) or collect(rdd))
    x = rng.normal(size=(2000, 4))
    rows = table(spark, x, x[:, 0] * x[:, 1] > 0, np.ones(2000))
    preset = Preset("gradient_boosting", 4, "boosting", False, False, n_trees=30, max_depth=3, learning_rate=0.1)
    model = estimator(preset, 4, 2000).fit(rows)
    # One more sums the labels.
    assert len(jobs) == 2 and len(model._content()["trees"]) == 30
    assert model.transform(rows).where("prediction = target").count() > 1700
