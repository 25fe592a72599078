"""Small built inputs whose results follow from the definitions of the indicators and steps."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tickframe.operators import backtest as bt
from tickframe.operators import indicators as ind
from tickframe.operators import panel as pn
from tickframe.operators import selection as sel
from tickframe.functions import columns as C

START = datetime.date(2020, 1, 1)
BAR_SCHEMA = ("symbol string, date date, open double, high double, low double, close double, "
              "volume bigint, open_int bigint, needs_open_int boolean")


def bars(spark, closes, volumes=None, symbol="A"):
    volumes = volumes or [1000] * len(closes)
    rows = [(symbol, START + datetime.timedelta(days=i), c, c, c, c, v, None, False)
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_t(df):
    """Rows keyed by their 0-based day offset."""
    return {(r["date"] - START).days: r for r in df.collect()}


def ramp(n):
    return [float(i) for i in range(1, n + 1)]


def test_ramp_keeps_six_rows_with_labels(spark):
    rows = by_t(pn.labelled_features(bars(spark, ramp(25))))
    assert sorted(rows) == [19, 20, 21, 22, 23, 24]
    assert [rows[t]["target"] for t in sorted(rows)] == [1, 1, 1, 1, 1, 0]


def test_ramp_indicators_at_19(spark):
    r = by_t(pn.labelled_features(bars(spark, ramp(25))))[19]
    expect = {"ret": 0.052632, "ma5": 18, "ma10": 15.5, "momentum": 0.333333,
              "volatility": 0.005550, "ema12": 15.233954, "ema26": 12.963052, "rsi": 100,
              "bb_upper": 22.332160, "bb_lower": -1.332160}
    for name, value in expect.items():
        assert r[name] == pytest.approx(value, abs=1e-6), name


def test_falling_series_has_rsi_zero_and_no_up_labels(spark):
    rows = by_t(pn.labelled_features(bars(spark, ramp(25)[::-1])))
    assert rows and all(r["rsi"] == 0 for r in rows.values())
    assert all(r["target"] == 0 for r in rows.values())


def test_flat_series_keeps_nothing(spark):
    assert pn.labelled_features(bars(spark, [5.0] * 25)).count() == 0


def test_short_series(spark):
    assert pn.labelled_features(bars(spark, ramp(19))).count() == 0
    assert pn.labelled_features(bars(spark, ramp(20))).count() == 1


def test_zero_volume_day(spark):
    vols = [1000] * 25
    vols[21] = 0
    rows = by_t(pn.labelled_features(bars(spark, ramp(25), vols)))
    assert rows[21]["volume_change"] == -1
    assert 22 not in rows


def test_missing_volume_is_not_filled(spark):
    vols = [1000] * 25
    vols[21] = None
    rows = by_t(pn.labelled_features(bars(spark, ramp(25), vols)))
    assert 21 not in rows and 22 not in rows and 23 in rows


def test_missing_close_blanks_the_long_windows(spark):
    closes = ramp(60)
    closes[25] = None
    rows = by_t(pn.labelled_features(bars(spark, closes)))
    assert not any(25 <= t <= 44 for t in rows)
    assert rows[24]["target"] == 0 and 45 in rows


@pytest.mark.parametrize("closes,expected", [
    ([1.0, 2.0, 3.0], [1.0, 5 / 3, 17 / 7]),
    ([1.0, None, 3.0], [1.0, 1.0, 2.6]),
    ([None, 2.0], [None, 2.0]),
])
def test_ema_examples(spark, closes, expected):
    out = by_t(ind.add_ema(bars(spark, closes), spans=(3,)))
    got = [out[t]["ema3"] for t in range(len(closes))]
    for g, e in zip(got, expected):
        assert (g is None and e is None) or g == pytest.approx(e, rel=1e-12)


def test_long_ema_equals_the_recurrence(spark):
    import random
    rnd = random.Random(7)
    closes, price = [], 50.0
    for _ in range(20_000):
        price = max(1.0, price * (1 + rnd.gauss(0, 0.02)))
        closes.append(price)
    closes[1234] = None
    out = by_t(ind.add_ema(bars(spark, closes), spans=(12, 26)))
    for span in (12, 26):
        r = 1 - 2 / (span + 1)
        num = den = 0.0
        worst = 0.0
        for t, x in enumerate(closes):
            num, den = num * r, den * r
            if x is not None:
                num, den = num + x, den + 1
            got = out[t][f"ema{span}"]
            assert got is not None and math.isfinite(got)
            worst = max(worst, abs(got - num / den) / (num / den))
        assert worst < 1e-12, span


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-11.0,), (3.0,), (55.0,), (None,)], "x double")
    assert [r[0] for r in df.select(C.clip("x")).collect()] == [-10.0, 3.0, 10.0, None]


def test_anova_f_and_constant_column(spark):
    df = spark.createDataFrame(
        [(0, 1.0, 7.0), (0, 2.0, 7.0), (0, 3.0, 7.0), (1, 4.0, 7.0), (1, 5.0, 7.0), (1, 6.0, 7.0)],
        "target int, a double, b double")
    scores = {r["feature"]: r["f_score"] for r in sel.anova_f(df, ["a", "b"]).collect()}
    assert scores["a"] == pytest.approx(13.5)
    assert scores["b"] is None
    kept = sel.select_k_best(sel.anova_f(df, ["a", "b"]), 1, ["a", "b"]).collect()
    assert [r["feature"] for r in kept] == ["a"]


def test_anova_tie_goes_to_the_later_feature(spark):
    df = spark.createDataFrame([(0, 1.0, 1.0), (1, 2.0, 2.0), (0, 1.5, 1.5), (1, 2.5, 2.5)],
                               "target int, a double, b double")
    kept = sel.select_k_best(sel.anova_f(df, ["a", "b"]), 1, ["a", "b"]).collect()
    assert [r["feature"] for r in kept] == ["b"]


def test_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    stats = sel.scaling_stats(df, ["x"])
    got = [r[0] for r in df.select(sel.standardized(F.col("x"), *stats["x"])).orderBy(F.col("x")).collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert sel.scaling_stats(const, ["x"])["x"] == (4.0, 1.0)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "target int")
    w = sel.class_weights(df)
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def _panel_rows(spark, n, symbols=("A",)):
    rows = [(s, START + datetime.timedelta(days=i)) for s in symbols for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, date date")


def test_holdout_split_of_eleven_rows(spark):
    split = pn.holdout_split(_panel_rows(spark, 11))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 3}


def test_holdout_split_cuts_by_ticker_order(spark):
    df = _panel_rows(spark, 5, ("B", "A"))
    split = {(r["symbol"], (r["date"] - START).days): r["split"] for r in pn.holdout_split(df).collect()}
    assert all(split[("A", d)] == "train" for d in range(5))
    assert [split[("B", d)] for d in range(5)] == ["train"] * 3 + ["test"] * 2


def test_walk_forward_folds_of_twenty_rows(spark):
    folds = sel.walk_forward_folds(_panel_rows(spark, 20), 5).collect()
    for i, start in enumerate([5, 8, 11, 14, 17]):
        tests = sorted((r["date"] - START).days for r in folds if r["fold"] == i and r["role"] == "test")
        trains = sorted((r["date"] - START).days for r in folds if r["fold"] == i and r["role"] == "train")
        assert tests == list(range(start, start + 3))
        assert trains == list(range(start))


def _strategy(spark, preds, rets, symbols=None):
    symbols = symbols or ["A"] * len(preds)
    rows = [(s, START + datetime.timedelta(days=i), p, r)
            for i, (s, p, r) in enumerate(zip(symbols, preds, rets))]
    df = spark.createDataFrame(rows, "symbol string, date date, prediction int, ret double")
    return bt.strategy_returns(df)


def test_backtest_example(spark):
    strat = _strategy(spark, [1, 0, 1, 1], [-0.1, 0.5, 0.2, -0.05])
    eq = [r["equity"] for r in bt.equity_curve(strat).orderBy("step").collect()]
    assert eq == pytest.approx([-0.1, -0.1, 0.1, 0.05])
    s = bt.full_summary(strat).collect()[0]
    assert s["sharpe"] == pytest.approx(0.109764, abs=1e-6)
    assert s["max_drawdown"] == pytest.approx(-0.05)
    assert s["final_return"] == pytest.approx(0.05)


def test_never_long(spark):
    s = bt.full_summary(_strategy(spark, [0, 0, 0], [0.1, -0.2, 0.3])).collect()[0]
    assert (s["final_return"], s["sharpe"], s["max_drawdown"]) == (0.0, 0.0, 0.0)


def test_panel_wide_equity_and_drawdown_equal_a_plain_running_total(spark):
    import random
    rnd = random.Random(3)
    symbols = sorted(rnd.choice("ABCDEFGHIJ") + rnd.choice("xyz") for _ in range(400))
    preds = [rnd.randint(0, 1) for _ in symbols]
    rets = [rnd.gauss(0, 0.02) for _ in symbols]
    strat = _strategy(spark, preds, rets, symbols)
    ordered = sorted(zip(symbols, range(len(symbols)), preds, rets))
    equity, total, peak, worst = [], 0.0, None, 0.0
    for _, _, p, r in ordered:
        total += p * r
        peak = total if peak is None else max(peak, total)
        worst = min(worst, total - peak)
        equity.append(total)
    got = [r["equity"] for r in bt.equity_curve(strat).orderBy("step").collect()]
    assert got == pytest.approx(equity, abs=1e-12)
    assert bt.max_drawdown(strat).collect()[0][0] == pytest.approx(worst, abs=1e-12)
    by_symbol = {r["symbol"]: r for r in bt.by_symbol(strat).collect()}
    for s in set(symbols):
        mine = [p * r for sym, _, p, r in ordered if sym == s]
        assert by_symbol[s]["final_return"] == pytest.approx(sum(mine), abs=1e-12)


def test_cap_sample_is_exact_distinct_and_repeatable(spark):
    rows = _panel_rows(spark, 400, ("A", "B", "C"))
    first = pn.cap_sample(rows, 150, 42).collect()
    again = pn.cap_sample(rows.repartition(7), 150, 42).collect()
    keys = {(r["symbol"], r["date"]) for r in first}
    assert len(first) == 150 and len(keys) == 150
    assert keys == {(r["symbol"], r["date"]) for r in again}
    other = {(r["symbol"], r["date"]) for r in pn.cap_sample(rows, 150, 7).collect()}
    assert other != keys
    assert pn.cap_sample(rows, 5000, 42).count() == 1200


def test_exclusive_prefix_over_blocks(spark):
    from tickframe.operators.prefix import exclusive_prefix
    import random
    rnd = random.Random(11)
    data = [(f"k{i:04d}", rnd.randint(1, 9), rnd.uniform(-5, 5)) for i in range(300)]
    df = spark.createDataFrame(data, "k string, n int, v double")
    out = {r["k"]: r for r in exclusive_prefix(df, ["k"], {"s": ("n", "sum"), "m": ("v", "max")},
                                               blocks=6).collect()}
    run_s, run_m = 0, None
    for k, n, v in sorted(data):
        assert out[k]["s"] == run_s
        assert (out[k]["m"] is None and run_m is None) or out[k]["m"] == pytest.approx(run_m)
        run_s += n
        run_m = v if run_m is None else max(run_m, v)
