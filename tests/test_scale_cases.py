"""Cases that small tables don't show: folder tables, long gaps, constant columns, caps."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tickframe import session
from tickframe.operators import selection as sel
from tickframe.operators.indicators import add_ema
from tickframe.operators.requests import parse_feature_bodies
from tickframe.plans import decisions, live, monitoring, panel, scoring, streams, trading, training
from tickframe.sources import tables

GOOD = '{"features": [' + ", ".join(["1.5"] * 15) + "]}"


@pytest.mark.parametrize("tail", [" trailing", "}", "]", '{"a":1}', "," + GOOD, "]["])
def test_text_after_the_body_is_malformed(spark, tail):
    rows = parse_feature_bodies(spark.createDataFrame([(GOOD,), (f" {GOOD}\n",), (GOOD + tail,)], "body string"))
    assert [r.error is None for r in rows.collect()] == [True, True, False]


def test_repeated_keys_of_a_body(spark):
    # Made-up bodies for the test.
    bodies = ['{"x": 1, "x": 2, ' + GOOD[1:], '{"features": 3, ' + GOOD[1:], GOOD[:-1] + ', "features": 3}', GOOD.replace('"', "'")]
    rows = parse_feature_bodies(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert [r.error is None for r in rows.collect()] == [True, True, False, False]


def test_constant_column_has_no_score(spark):
    rows = spark.range(100).select((F.col("id") % 3 == 0).cast("int").alias("target"), F.lit(0.1).alias("flat"),
                                   F.col("id").cast("double").alias("real"))
    scores = {r.feature: r.f_score for r in sel.anova_f(rows, ("flat", "real")).collect()}
    assert scores["flat"] is None and scores["real"] is not None


def test_average_survives_a_long_gap(spark):
    start = datetime.date(2000, 1, 1)
    rows = [("a", start + datetime.timedelta(days=i), 5.0 if i < 100 else None) for i in range(1100)]
    out = add_ema(spark.createDataFrame(rows, "symbol string, date date, close double"))
    assert out.filter("ema12 is null or abs(ema12 - 5) > 1e-9").count() == 0


def test_folds_keep_every_row_and_order_by_date(spark):
    days = [datetime.date(2020, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(f"s{i:03}", d) for i in range(200) for d in days], "symbol string, date date")
    folds = sel.walk_forward_folds(rows).filter("fold = 4").collect()
    assert len(folds) == 600
    order = sorted((r.date, r.symbol) for r in folds)
    assert {(r.date, r.symbol) for r in folds if r.role == "test"} == set(order[500:])


def test_selection_uses_all_training_rows(spark, small):
    marked = panel.split_panel(spark, small).filter("split = 'train'").count()
    assert panel.training_rows(spark, small).count() == marked
    assert panel.training_rows(spark, small, cap=10).count() == 10


def test_streams_read_folder_tables(spark, small, tmp_path):
    for name in ("quote_pulls", "score_requests", "model_params"):
        table = tables.read_table(spark, small, name)
        table.repartition(3).write.parquet(tables.table_path(str(tmp_path), name))
    for stream, batch in ((streams.score_request_stream, scoring.score_api_requests),
                          (streams.quote_merge_stream, live.merge_quote_pulls)):
        got, want = stream(spark, str(tmp_path)), batch(spark, small)
        assert got.count() == want.count()
        assert got.select(*want.columns).exceptAll(want).isEmpty()


def test_large_tables_get_more_and_smaller_tasks(spark, small, monkeypatch):
    before = [sorted(job(spark, small).collect(), key=repr) for job in (monitoring.split_events, trading.grade_live_calls)]
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    assert trading.refreshed_series(spark, small).rdd.getNumPartitions() > session.shuffle_partitions(spark)
    assert before == [sorted(job(spark, small).collect(), key=repr) for job in (monitoring.split_events, trading.grade_live_calls)]


def test_calls_and_what_follows_come_from_one_read(spark, small, monkeypatch):
    calls, bars = [], decisions.bars
    for module in (decisions, panel):
        monkeypatch.setattr(module, "bars", lambda *a: calls.append("bars") or bars(*a))
    decisions.call_confidence(spark, small)
    assert calls == ["bars"]


def test_a_fit_and_its_check_share_the_panel(spark, small, monkeypatch):
    calls, build = [], training.training_panel
    monkeypatch.setattr(training, "training_panel", lambda *a: calls.append("panel") or build(*a))
    training.load_model(spark, small)
    assert calls == ["panel"]


def test_a_task_never_gets_too_many_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    found = session.spread(spark.range(600).coalesce(1), 600, "id")
    sizes = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 200
