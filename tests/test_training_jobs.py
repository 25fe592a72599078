"""The training jobs as a user calls them, with small presets: repeatable, consistent, no look-ahead."""

from __future__ import annotations

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F
from tickframe.plans import panel, training
from tickframe.sources import tables


def _presets(spark, small, root, names=None):
    """The presets with few trees and steps, so that a fit takes seconds."""
    presets = tables.model_presets(spark, small)
    presets = presets.where(F.col("preset").isin(names)) if names else presets
    presets.withColumns({"n_trees": F.least("n_trees", F.lit(3)), "max_iter": F.least("max_iter", F.lit(5)),
                         "max_depth": F.least("max_depth", F.lit(3))}).write.parquet(tables.table_path(root, "model_presets"))


@pytest.fixture(scope="module")
def root(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    os.symlink(tables.table_path(small, "price_lines"), tables.table_path(folder, "price_lines"))
    _presets(spark, small, folder, ["logistic_regression", "decision_tree"])
    return folder


@pytest.fixture(scope="module")
def labels(spark, root):
    return panel.split_panel(spark, root).where("split = 'test'").select("symbol", "date", "target").cache()


def test_a_repeated_fit_predicts_the_same(spark, root, labels):
    first, second = (training.fit_decision_tree(spark, root).collect() for _ in range(2))
    assert sorted(first) == sorted(second) and len(first) == labels.count()


def test_fold_scores_and_their_mean(spark, root):
    scores = {r.fold: r.accuracy for r in training.walk_forward_score(spark, root).collect()}
    mean = scores.pop(None)
    assert sorted(scores) == list(range(5)) and mean == pytest.approx(sum(scores.values()) / 5)


@pytest.fixture(scope="module")
def trees(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trees"))
    os.symlink(tables.table_path(small, "price_lines"), tables.table_path(folder, "price_lines"))
    _presets(spark, small, folder, ["decision_tree", "random_forest", "gradient_boosting", "hist_boosting", "light_boosting"])
    return folder


def test_importances_of_the_winning_tree_sum_to_one(spark, trees):
    values = [r.importance for r in training.model_importance(spark, trees).collect()]
    assert len(values) == 15 and sum(values) == pytest.approx(1) and values == sorted(values, reverse=True)


def test_the_whole_run_reports_every_part(spark, root, tmp_path):
    report = {(r.section, r.name): r.value for r in training.train_direction_model(spark, root, f"{tmp_path}/model").collect()}
    accuracy = {name.split(".")[0]: value for (section, name), value in report.items() if name.endswith(".accuracy")}
    assert set(accuracy) == {"logistic_regression", "decision_tree"}
    best = max(accuracy, key=accuracy.get)
    assert report["best", best] == accuracy[best] and report["model", f"{tmp_path}/model"] == 15
    folds = [report["validation", f"fold{i}"] for i in range(5)]
    assert report["validation", "mean"] == pytest.approx(sum(folds) / 5)
    assert report["backtest", "n_rows"] > 0 and report["backtest", "max_drawdown"] <= 0


def test_a_saved_model_predicts_as_before(spark, root, tmp_path):
    path = f"{tmp_path}/model"
    assert len(training.save_model(spark, root, path=path).first().features) == 15
    loaded = training.load_model(spark, root, path).select("symbol", "date", "prediction")
    assert sorted(loaded.collect()) == sorted(training.fit_logistic_regression(spark, root).select(*loaded.columns).collect())


def _price_table(spark, small, folder, last_close):
    """Made-up daily prices of six tickers; ``last_close`` is the final close of each."""
    rng, start, rows = random.Random(4), datetime.date(2020, 1, 1), []
    for s in range(6):
        closes = [100.0]
        for _ in range(179):
            closes.append(round(closes[-1] * (1 + rng.gauss(0, 0.02)), 2))
        closes[-1] = last_close
        for i, c in enumerate(closes):
            rows.append((f"t{s}.us.txt", i + 1, "Date,Open,High,Low,Close,Volume", str(start + datetime.timedelta(days=i)),
                         str(c), str(c + 1 + rng.random()), str(c - 1), str(c), str(1000 + rng.randrange(500)), None))
    spark.createDataFrame(rows, "file_path string, line_no int, header string, date string, open string, high string, low string, "
                                "close string, volume string, open_int string").write.parquet(tables.table_path(folder, "price_lines"))
    _presets(spark, small, folder)


def test_fold_backtest_does_not_look_ahead(spark, small, tmp_path):
    found = []
    for name, last in (("a", 50.0), ("b", 500.0)):
        os.mkdir(tmp_path / name)
        _price_table(spark, small, str(tmp_path / name), last)
        rows = training.walk_forward_backtest(spark, str(tmp_path / name), summary_path=f"{tmp_path}/{name}-summary").collect()
        found.append({(r.symbol, r.date): r for r in rows})
        total = spark.read.parquet(f"{tmp_path}/{name}-summary").first()
        assert total.n_rows == len(rows) and total.final_return == pytest.approx(sum(r.strategy_ret for r in rows))
        assert all(r.strategy_ret == pytest.approx(r.prediction * (r.next_ret or 0)) for r in rows)
    last_day = max(day for _, day in found[0])
    assert found[0].keys() == found[1].keys() and {r.fold for r in found[0].values()} == set(range(5))
    assert all(r.next_ret is None for (_, day), r in found[0].items() if day == last_day)
    assert all(found[1][key].prediction == r.prediction for key, r in found[0].items() if key[1] < last_day)
