"""Training jobs: the eight presets, their comparison, validation, importances and the full run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.ml import pipeline as mp
from tickframe.ml.presets import Preset, read_presets
from tickframe.operators import backtest as bt
from tickframe.operators import evaluation as ev
from tickframe.operators import indicators as ind
from tickframe.operators import panel as pn
from tickframe.operators import selection as sel
from tickframe.plans.features import bars
from tickframe.plans.panel import training_panel
from tickframe.session import freeze, scratch_path
from tickframe.sources import tables

TRAIN_CAP = 500_000
SEED = 42
# Fits that run at the same time; each is a sequence of small Spark jobs, which alone leave most cores idle.
PARALLEL_FITS = 8


@dataclass
class Setup:
    """The split panel and everything fitted on its training rows.

    ``train`` is the bounded sample that classifiers fit on; all else uses every training row.
    """
    split: DataFrame
    train: DataFrame
    test: DataFrame
    prep: mp.Preparation
    presets: list[Preset]


def prepare(spark: SparkSession, root: str, cap: int | None = TRAIN_CAP, seed: int = SEED,
            k: int = 15) -> Setup:
    """Panel and split; selection, scaling and weights of all training rows; the sample to fit on."""
    split = freeze(pn.holdout_split(training_panel(spark, root)))
    training = split.where(F.col("split") == "train")
    train = freeze(pn.cap_sample(training, cap, seed)) if cap is not None else training
    test = split.where(F.col("split") == "test")
    return Setup(split, train, test, preparation(training, k), read_presets(tables.model_presets(spark, root)))


def preparation(training: DataFrame, k: int = 15) -> mp.Preparation:
    """The ``k`` best features, their scaling and the class weights, from all rows given."""
    clipped = pn.with_clipped(training)
    names = sel.selected_names(sel.select_k_best(sel.anova_f(clipped), k))
    return mp.Preparation(tuple(names), sel.scaling_stats(clipped, names), sel.class_weights(training))


def _preset(setup: Setup, name: str) -> Preset:
    return next(p for p in setup.presets if p.preset == name)


def fit_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Fit one preset on the training rows and predict every test row."""
    setup = prepare(spark, root)
    model = mp.fit_preset(setup.train, _preset(setup, name), setup.prep)
    return mp.predict(model, setup.test)


def fit_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    return fit_named(spark, root, "logistic_regression")


def fit_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    return fit_named(spark, root, "decision_tree")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return fit_named(spark, root, "random_forest")


def fit_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    return fit_named(spark, root, "gradient_boosting")


def fit_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    return fit_named(spark, root, "linear_svm")


def fit_mlp(spark: SparkSession, root: str) -> DataFrame:
    return fit_named(spark, root, "mlp")


def fit_hist_boosting(spark: SparkSession, root: str) -> DataFrame:
    return fit_named(spark, root, "hist_boosting")


def fit_light_boosting(spark: SparkSession, root: str) -> DataFrame:
    return fit_named(spark, root, "light_boosting")


@dataclass
class Benchmark:
    setup: Setup
    models: dict[str, PipelineModel]
    table: DataFrame
    rows: list

    @property
    def best(self) -> str | None:
        """Highest test accuracy, ties to the earlier declared preset; none when all are 0."""
        ranked = sorted(self.rows, key=lambda r: (-r["accuracy"], r["declared"]))
        return ranked[0]["preset"] if ranked and ranked[0]["accuracy"] > 0 else None


def _fit_all(train: DataFrame, presets: list[Preset], prep: mp.Preparation,
             workers: int) -> dict[str, PipelineModel]:
    """Fit several presets; independent fits are submitted as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {p.preset: pool.submit(mp.fit_preset, train, p, prep) for p in presets}
        return {name: f.result() for name, f in futures.items()}


def run_benchmark(spark: SparkSession, root: str, setup: Setup | None = None,
                  workers: int = PARALLEL_FITS) -> Benchmark:
    """Fit every preset on the same split and score the test rows.

    Test labels are joined to each preset's predictions; the per-preset
    metrics are single-row aggregates, collected once (eight rows).
    """
    setup = setup or prepare(spark, root)
    models, parts = {}, []
    labels = setup.test.select("symbol", "date", "target")
    fitted = _fit_all(setup.train, setup.presets, setup.prep, workers)
    for p in setup.presets:
        model = fitted[p.preset]
        models[p.preset] = model
        scored = mp.predict(model, setup.test.select("symbol", "date", *setup.prep.features))
        scored = scored.join(labels, ["symbol", "date"])
        parts.append(ev.metrics(scored).select(
            F.lit(p.preset).alias("preset"), F.lit(p.declared).cast("int").alias("declared"),
            "accuracy", "f1"))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    rows = [r.asDict() for r in table.collect()]
    table = spark.createDataFrame(rows, "preset string, declared int, accuracy double, f1 double")
    return Benchmark(setup, models, table, rows)


def winning_fit(spark: SparkSession, root: str, preset: str | None = None) -> PipelineModel:
    """The fitted pipeline of ``preset``, or of the preset that wins the benchmark."""
    if preset:
        setup = prepare(spark, root)
        return mp.fit_preset(setup.train, _preset(setup, preset), setup.prep)
    bench = run_benchmark(spark, root)
    return bench.models[bench.best or bench.setup.presets[0].preset]


def benchmark_models(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy and F1 of all eight presets on the same split."""
    return run_benchmark(spark, root).table


def walk_forward_scores(bench: Benchmark, n_splits: int = 5, workers: int = PARALLEL_FITS, fit_rows: int = TRAIN_CAP) -> DataFrame:
    """Refit the best preset on each expanding fold; per-fold accuracy and their mean (fold NULL).

    A fit sees at most ``fit_rows`` rows of its fold, drawn at random.
    """
    setup = bench.setup
    spark = setup.train.sparkSession
    name = bench.best or setup.presets[0].preset
    preset = _preset(setup, name)
    training = setup.split.where(F.col("split") == "train")
    folds = freeze(sel.walk_forward_folds(training, n_splits))
    rows = training.select("symbol", "date", "target", *setup.prep.features)

    def one(i: int):
        fold = folds.where(F.col("fold") == i)
        tr = rows.join(fold.where(F.col("role") == "train").select("symbol", "date"), ["symbol", "date"])
        te = rows.join(fold.where(F.col("role") == "test").select("symbol", "date"), ["symbol", "date"])
        prep = mp.Preparation(setup.prep.features, setup.prep.scaling, sel.class_weights(tr))
        model = mp.fit_preset(pn.cap_sample(tr, fit_rows, SEED), preset, prep)
        scored = mp.predict(model, te, keep=("symbol", "date", "target"))
        acc = scored.agg(ev.accuracy()).collect()[0][0]
        return i, float(acc) if acc is not None else None

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        results = list(pool.map(one, range(n_splits)))
    valid = [a for _, a in results if a is not None]
    mean = sum(valid) / len(valid) if valid else None
    return spark.createDataFrame(results + [(None, mean)], "fold int, accuracy double")


def walk_forward_score(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold accuracy of the best preset refitted on expanding time folds, and the mean."""
    return walk_forward_scores(run_benchmark(spark, root))


def walk_forward_backtest(spark: SparkSession, root: str, preset: str = "logistic_regression", n_splits: int = 5,
                          summary_path: str | None = None, fit_rows: int = TRAIN_CAP) -> DataFrame:
    """Calls on each expanding time fold by a model that knew only earlier labels, and what they earn.

    A fold's model, with its selection and scaling, is fitted on the rows whose next bar was out by
    the fold's first day, at most ``fit_rows`` of them.  A call earns the return of the next bar.  Total return, Sharpe ratio and
    drawdown go to ``summary_path``, or a fresh folder under the checkpoint folder.
    """
    chosen = next(p for p in read_presets(tables.model_presets(spark, root)) if p.preset == preset)
    series = ind.series_window()
    following = bars(spark, root).select(
        "symbol", "date", F.lead("date").over(series).alias("next_date"),
        (F.try_divide(F.lead("close").over(series), F.col("close")) - 1).alias("next_ret"))
    panel = freeze(training_panel(spark, root).join(following, ["symbol", "date"]))
    tested = freeze(sel.walk_forward_folds(panel, n_splits).where("role = 'test'").drop("role"))
    starts = {r["fold"]: r["first"] for r in tested.groupBy("fold").agg(F.min("date").alias("first")).collect()}

    def calls(fold: int) -> DataFrame:
        known = panel.where(F.col("next_date") <= F.lit(starts[fold]))
        rows = panel.join(tested.where(F.col("fold") == fold), ["symbol", "date"])
        if known.select("target").distinct().count() < 2:  # nothing to learn yet: stay out
            return rows.select("fold", "symbol", "date", "next_ret", F.lit(0).alias("prediction"))
        model = mp.fit_preset(pn.cap_sample(known, fit_rows, SEED), chosen, preparation(known))
        return mp.predict(model, rows, keep=("fold", "symbol", "date", "next_ret"))

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        parts = list(pool.map(calls, sorted(starts)))
    found = parts[0] if parts else tested.join(panel, ["symbol", "date"]).withColumn("prediction", F.lit(0))
    for part in parts[1:]:
        found = found.unionByName(part)
    earned = F.coalesce(F.col("prediction") * F.col("next_ret"), F.lit(0.0))
    found = freeze(found.select("fold", "symbol", "date", "prediction", "next_ret", earned.alias("strategy_ret")))
    bt.full_summary(found).write.parquet(summary_path or scratch_path(spark, "walk_forward_summary"))
    return found


def model_importance(spark: SparkSession, root: str) -> DataFrame:
    """The best preset's own feature importances, largest first (empty for linear and neural)."""
    bench = run_benchmark(spark, root)
    pairs = mp.importances(bench.models[bench.best]) if bench.best else []
    return spark.createDataFrame(pairs, "feature string, importance double")


def save_model(spark: SparkSession, root: str, preset: str = "logistic_regression",
               path: str | None = None) -> DataFrame:
    """Fit a preset and persist the whole pipeline (selection, scaling, classifier) to ``path``."""
    setup = prepare(spark, root)
    model = mp.fit_preset(setup.train, _preset(setup, preset), setup.prep)
    path = path or scratch_path(spark, "direction_model")
    mp.save(model, path)
    return spark.createDataFrame(
        [(path, preset, list(setup.prep.features), [type(s).__name__ for s in model.stages])],
        "path string, preset string, features array<string>, stages array<string>")


def load_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Restore a persisted pipeline and score the test rows with it.

    Without ``path`` a model is first fitted and saved, so the job checks a
    full round trip.
    """
    if path is None:
        setup = prepare(spark, root)
        path, test = scratch_path(spark, "direction_model"), setup.test
        mp.save(mp.fit_preset(setup.train, _preset(setup, "logistic_regression"), setup.prep), path)
    else:
        test = pn.holdout_split(training_panel(spark, root)).where(F.col("split") == "test")
    model = mp.load(path)
    scored = mp.predict(model, test)
    return scored.withColumn("features", F.lit(",".join(mp.selected_features(model))))


def train_direction_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The whole training run, reported as ``section, name, value`` rows.

    Panel, split, sample, selection, scaling, eight fits and their comparison,
    walk-forward validation of the winner, a same-bar backtest of the winner's
    test calls, and the saved winner.  The backtest and the saved model are
    the benchmark's winning fit (not a fold refit).
    """
    bench = run_benchmark(spark, root)
    report = [("benchmark", r["preset"] + ".accuracy", r["accuracy"]) for r in bench.rows]
    report += [("benchmark", r["preset"] + ".f1", r["f1"]) for r in bench.rows]
    best = bench.best or bench.setup.presets[0].preset
    report.append(("best", best, next(r["accuracy"] for r in bench.rows if r["preset"] == best)))
    for r in walk_forward_scores(bench).collect():
        report.append(("validation", "mean" if r["fold"] is None else f"fold{r['fold']}", r["accuracy"]))
    model = bench.models[best]
    test = bench.setup.test
    scored = mp.predict(model, test, keep=("symbol", "date", "ret"))
    strat = freeze(bt.strategy_returns(scored))
    s = bt.full_summary(strat).collect()[0]
    report += [("backtest", k, float(s[k])) for k in ("final_return", "sharpe", "max_drawdown")]
    report.append(("backtest", "n_rows", float(s["n_rows"])))
    path = model_path or scratch_path(spark, "direction_model")
    mp.save(model, path)
    report.append(("model", path, float(len(bench.setup.prep.features))))
    return spark.createDataFrame(report, "section string, name string, value double")
