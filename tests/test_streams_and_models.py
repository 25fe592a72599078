"""Streams equal their batch form across micro-batches and restarts; learners learn a planted signal."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tickframe.ml import pipeline as mp
from tickframe.ml.presets import Preset
from tickframe.operators import panel as pn
from tickframe.operators import selection as sel
from tickframe.operators.linear import load_linear_model
from tickframe.plans import live
from tickframe.plans.scoring import score_requests_frame
from tickframe.schema import FEATURES
from tickframe.sources import quotes as q
from tickframe.sources import tables
from tickframe.streaming import jobs
from tests.conftest import rows_of


def _split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files in storage order, one after another."""
    rows = df.orderBy(*order).collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _source_folder(spark, df, parts, order):
    staging = tempfile.mkdtemp(prefix="run-")
    files = _split_into_files(df, staging, parts, order)
    live_folder = tempfile.mkdtemp(prefix="run-")
    return files, live_folder


def _publish(files, folder, upto):
    """Expose the first ``upto`` staged files to the stream source."""
    for i, staged in enumerate(files[:upto]):
        target = os.path.join(folder, f"batch-{i:03d}")
        if not os.path.exists(target):
            os.symlink(staged, target)


def _stream_folder(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def test_request_stream_survives_a_restart(spark, small):
    model = load_linear_model(tables.model_params(spark, small), 1)
    requests = tables.score_requests(spark, small)
    files, folder = _source_folder(spark, requests, 4, ["received_at", "request_id"])
    sink, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    _publish(files, folder, 2)
    jobs.start_request_scoring(_stream_folder(spark, folder, requests.schema), model, sink, ckpt
                               ).awaitTermination()
    _publish(files, folder, 4)
    jobs.start_request_scoring(_stream_folder(spark, folder, requests.schema), model, sink, ckpt
                               ).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == requests.count() == got.select("request_id").distinct().count()
    assert rows_of(got.collect()) == rows_of(score_requests_frame(requests, model).collect())


def test_quote_merge_and_live_signals_survive_a_restart(spark, small):
    model = load_linear_model(tables.model_params(spark, small), 1)
    pulls = tables.quote_pulls(spark, small)
    files, folder = _source_folder(spark, pulls, 5, ["ingested_at", "pull_id", "bar_date"])
    table, signals = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    ckpt_m, ckpt_s = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for upto in (2, 5):
        _publish(files, folder, upto)
        jobs.start_quote_merge(_stream_folder(spark, folder, pulls.schema), table, ckpt_m).awaitTermination()
        jobs.start_live_signals(_stream_folder(spark, folder, pulls.schema), model, signals, ckpt_s).awaitTermination()
    merged = q.latest_versions(pulls)
    assert rows_of(q.read_live(spark, table).collect()) == rows_of(merged.select(*q.read_live(spark, table).columns).collect())
    batch = jobs.signals_for(merged, model)
    assert rows_of(jobs.read_signals(spark, signals).collect()) == rows_of(batch.collect())


def _pull(pull_id, symbol, closes, first_day=datetime.date(2025, 1, 1)):
    """A made-up download: one bar a day with the given closes (null where the vendor sent none)."""
    at = datetime.datetime(2025, 6, 1) + datetime.timedelta(hours=pull_id)
    return [(pull_id, at, at, symbol, first_day + datetime.timedelta(days=i), 10.0 + i % 3, 20.0, 5.0, c, 1000 + 7 * i % 50) for i, c in enumerate(closes)]


def test_a_batch_of_one_ticker_writes_only_what_it_changes(spark, small, tmp_path):
    model, schema = load_linear_model(tables.model_params(spark, small), 1), tables.quote_pulls(spark, small).schema
    rng = random.Random(3)
    closes = [10 + rng.random() for _ in range(60)]
    revised = [*closes[:50], 11.5, None, *closes[52:], 12.0]
    batches = [
        _pull(1, "AAA", closes) + _pull(2, "BBB", closes) + _pull(3, "CCC", closes[:5]),
        _pull(5, "AAA", revised),  # revised from day 50 on, and a day longer
        _pull(4, "AAA", closes) + _pull(5, "AAA", revised),  # late and repeated: no change
        _pull(6, "BBB", [c / 2 for c in closes]),  # after a split
    ]
    written = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/pulls")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/pulls")
        jobs.start_live_signals(stream, model, f"{tmp_path}/signals", f"{tmp_path}/progress").awaitTermination()
        log = spark.read.parquet(f"{tmp_path}/signals").filter(F.col("batch") == i)
        written.append({(r.symbol, r.bar_date) for r in log.collect()})
        batch = jobs.signals_for(q.latest_versions(spark.read.parquet(f"{tmp_path}/pulls")), model)
        assert rows_of(jobs.read_signals(spark, f"{tmp_path}/signals").collect()) == rows_of(batch.collect())
    changed = {day for symbol, day in written[1] if day}
    assert {symbol for symbol, _ in written[1]} == {"AAA"} and min(changed) >= datetime.date(2025, 1, 1) + datetime.timedelta(days=50)
    assert not written[2] and {symbol for symbol, _ in written[3]} == {"BBB"}


def test_live_table_reads_the_same_through_many_small_upserts(spark, small, tmp_path):
    schema, rows = tables.quote_pulls(spark, small).schema, []
    for i in range(q.WHOLE_EVERY + 3):
        rows.append(_pull(i, f"S{i % 3}", [10.0 + i, 11.0 + i]))
        q.upsert(spark, f"{tmp_path}/live", spark.createDataFrame(rows[-1], schema), version=i)
    # A replayed batch changes nothing.
    table = q.upsert(spark, f"{tmp_path}/live", spark.createDataFrame(rows[-1], schema), version=i)
    want = q.latest_versions(spark.createDataFrame(sum(rows, []), schema))
    assert rows_of(table.collect()) == rows_of(q.read_live(spark, f"{tmp_path}/live").collect()) == rows_of(want.select(*table.columns).collect())
    sizes = {name: spark.read.parquet(f"{tmp_path}/live/{name}").count() for name in os.listdir(f"{tmp_path}/live")}
    assert sum(name.endswith("-whole") for name in sizes) == 1 and sorted(sizes.values())[-2:] == [2, 6]


def _planted(spark, n=1500, seed=1):
    rnd = random.Random(seed)
    rows = []
    start = datetime.date(2015, 1, 1)
    for i in range(n):
        vals = [rnd.gauss(0, 1) for _ in FEATURES]
        target = 1 if vals[FEATURES.index("momentum")] > 0 else 0
        rows.append(("S%02d" % (i % 7), start + datetime.timedelta(days=i // 7), target, *vals))
    schema = "symbol string, date date, target int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


PRESETS = [
    Preset("logistic_regression", 1, "linear", True, True, max_iter=400),
    Preset("decision_tree", 2, "tree", False, False, n_trees=1, max_depth=8),
    Preset("random_forest", 3, "forest", False, True, n_trees=120),
    Preset("gradient_boosting", 4, "boosting", False, False, n_trees=100, max_depth=3, learning_rate=0.1),
    Preset("linear_svm", 5, "linear", True, False),
    Preset("mlp", 6, "neural", True, False, max_iter=200, hidden_layers=(64, 32)),
    Preset("hist_boosting", 7, "boosting", False, False, n_trees=200, max_depth=6, learning_rate=0.05),
    Preset("light_boosting", 8, "boosting", False, False, n_trees=200, learning_rate=0.1),
]


@pytest.fixture(scope="module")
def planted(spark):
    df = pn.holdout_split(_planted(spark)).cache()
    train = df.where(F.col("split") == "train")
    test = df.where(F.col("split") == "test")
    clipped = pn.with_clipped(train)
    names = sel.selected_names(sel.select_k_best(sel.anova_f(clipped), 15))
    prep = mp.Preparation(tuple(names), sel.scaling_stats(clipped, names), sel.class_weights(train))
    return train, test, prep


def test_planted_feature_ranks_first(spark, planted):
    train, _, prep = planted
    scores = sel.anova_f(pn.with_clipped(train)).orderBy(F.col("f_score").desc()).collect()
    assert scores[0]["feature"] == "momentum"
    assert "momentum" in prep.features


@pytest.mark.parametrize("preset", PRESETS, ids=[p.preset for p in PRESETS])
def test_every_preset_beats_the_majority_class(spark, planted, preset):
    train, test, prep = planted
    model = mp.fit_preset(train, preset, prep)
    scored = mp.predict(model, test, keep=("symbol", "date", "target"))
    n = scored.count()
    acc = scored.where(F.col("prediction") == F.col("target")).count() / n
    ones = test.where(F.col("target") == 1).count() / n
    assert scored.where(F.col("prediction").isNull()).count() == 0
    assert acc > max(ones, 1 - ones)
    if hasattr(model.stages[-1], "featureImportances"):
        assert mp.importances(model)[0][0] == "momentum"


def test_model_round_trip_predicts_the_same(spark, planted):
    train, test, prep = planted
    model = mp.fit_preset(train, PRESETS[0], prep)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "model")
    mp.save(model, path)
    again = mp.load(path)
    assert mp.selected_features(again) == list(prep.features)
    a = rows_of(mp.predict(model, test).collect())
    b = rows_of(mp.predict(again, test).collect())
    assert a == b


def test_live_status_normalises_typed_tickers(spark, small):
    # Made-up typed tickers for the test: case, spaces, full-width letters, a suffix, blanks.
    merged = live.merged_bars(spark, small)
    known = merged.select("symbol").first()["symbol"]
    wide = "".join(chr(ord(c) - 0x21 + 0xFF01) if "!" <= c <= "~" else c for c in known)
    typed = [(1, f"  {known.lower()}\n"), (2, wide), (3, f"{known}.US"), (4, "   "), (5, None)]
    watch = spark.createDataFrame([(i, datetime.datetime(2025, 6, 1), t) for i, t in typed],
                                  "request_id bigint, requested_at timestamp, ticker_text string")
    model = load_linear_model(tables.model_params(spark, small), 1)
    calls = live.latest_calls(merged, model)
    got = {r["request_id"]: r for r in live.ticker_status(watch, merged, calls).collect()}
    assert got[1]["symbol"] == known and got[2]["symbol"] == known
    assert got[1]["status"] == got[2]["status"] != "no_data"
    assert got[3]["status"] == "no_data" and got[4]["symbol"] is None and got[5]["status"] == "no_data"
