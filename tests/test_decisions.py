"""Whether a new model takes over, against a plain version, and tickers that move together in several blocks."""

from __future__ import annotations

import datetime
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe.ml import pipeline as mp
from tickframe.operators.correlation import correlated_pairs
from tickframe.plans import decisions, trading
from tickframe.sources import tables


def test_a_new_model_is_judged_on_the_latest_months(spark, small, tmp_path):
    found = decisions.retrain_and_promote(spark, small, path=f"{tmp_path}/model").collect()
    panel = trading.refresh_training_panel(spark, small).toPandas()
    last = trading.refreshed_series(spark, small).groupBy("symbol").agg(F.max("date").alias("last")).toPandas()
    panel["date"] = pd.to_datetime(panel["date"])
    cutoff = panel["date"].max() - pd.DateOffset(months=3)
    test = panel.merge(last, on="symbol")
    test = test[(test["date"] > cutoff) & (test["date"] < pd.to_datetime(test["last"]))]
    params = tables.model_params(spark, small).toPandas()
    rows = {r.model_id: r for r in found}
    assert set(rows) == {None, *params["model_id"]} and {r.n_rows for r in found} == {len(test)}
    for model_id, terms in params.groupby("model_id"):
        value = terms["intercept"].iloc[0] + ((test[terms["feature"]].clip(-10, 10).to_numpy() - terms["mean"].to_numpy())
                                              / terms["scale"].to_numpy() * terms["weight"].to_numpy()).sum(1)
        called, true = value > 0, test["target"].to_numpy() == 1
        assert rows[model_id].accuracy == pytest.approx((called == true).mean())
        assert rows[model_id].f1 == pytest.approx(2 * (called & true).sum() / (called.sum() + true.sum()))
    best = min(found, key=lambda r: (-r.accuracy, r.model_id is None, r.model_id))
    assert [r for r in found if r.promoted] == [best]
    assert os.path.exists(tmp_path / "model") == (best.model_id is None)


def test_only_a_better_model_is_saved(spark, small, tmp_path):
    """Made-up prices that mostly turn every day.  A saved model that says so can't be beaten; one that always calls UP can."""
    rng, rows = random.Random(4), []
    for ticker in range(6):
        for i in range(300):
            day, close = datetime.date(2020, 1, 1) + datetime.timedelta(days=i), 100 + 2 * ((i + (rng.random() < 0.1)) % 2) + rng.random() / 9
            rows.append((f"t{ticker}.us.txt", i + 1, "Date,Open,High,Low,Close,Volume", str(day), "100", "104", "99", f"{close:.4f}", str(1000 + rng.randrange(99)), None))
    lines = spark.createDataFrame(rows, tables.price_lines(spark, small).schema)
    turning = F.when(F.col("feature") == "ret", -1.0).otherwise(0.0)
    for name, weight, intercept in (("turning", turning, 0.0), ("always_up", F.lit(0.0), 1.0)):
        root = str(tmp_path / name)
        lines.write.parquet(tables.table_path(root, "price_lines"))
        tables.quote_pulls(spark, small).limit(0).write.parquet(tables.table_path(root, "quote_pulls"))
        tables.model_presets(spark, small).write.parquet(tables.table_path(root, "model_presets"))
        tables.model_params(spark, small).withColumns({"weight": weight, "intercept": F.lit(intercept), "mean": F.lit(0.0)}).write.parquet(
            tables.table_path(root, "model_params"))
        found = decisions.retrain_and_promote(spark, root, path=f"{root}/model").collect()
        new, rival = (next(r for r in found if (r.model_id is None) == is_new) for is_new in (True, False))
        assert new.promoted == (new.accuracy > rival.accuracy) == os.path.exists(f"{root}/model") and new.accuracy > 0.7
    assert new.promoted and len(mp.selected_features(mp.load(f"{root}/model"))) == 15


@pytest.mark.parametrize("block", [500, 7])
def test_pairs_are_found_in_every_two_blocks(spark, block):
    rng = np.random.default_rng(2)
    common = rng.normal(size=(5, 80))
    rows = {f"T{i:02}": common[i % 5] + rng.normal(0, 0.4, 80) for i in range(40)} | {"flat": np.full(80, 0.1)}
    days = {name: np.sort(rng.choice(80, rng.integers(20, 81), replace=False)) for name in rows}
    table = spark.createDataFrame([(n, days[n].tolist(), v[days[n]].tolist()) for n, v in rows.items()], "name string, days array<int>, values array<double>")
    want = {}
    for a in rows:
        for b in rows:
            both = np.intersect1d(days[a], days[b])
            if a < b and len(both) >= 15 and "flat" not in (a, b) and np.corrcoef(rows[a][both], rows[b][both])[0, 1] >= 0.8:
                want[a, b] = (len(both), pytest.approx(np.corrcoef(rows[a][both], rows[b][both])[0, 1]))
    found = correlated_pairs(table, 0.8, 15, block).collect()
    assert {(r.a, r.b): (r.n_days, r.correlation) for r in found} == want and len(found) == len(want) > 20
    assert correlated_pairs(table.limit(0), 0.8, 15).count() == 0
