"""The eight classifier presets compared in training, as MLlib estimators.

A preset row (``model_presets``) names the learner and its settings.  Each
maps onto a distributed MLlib estimator; where MLlib lacks the exact learner
the nearest one is used and the difference is stated here:

* ``logistic_regression``: L2 logistic loss with inverse strength 1 is
  MLlib's ``regParam = 1 / n`` on already standardised input.
* ``linear_svm``: MLlib's ``LinearSVC`` has the plain hinge loss only; the squared
  one is in :mod:`tickframe.ml.svm`.
* ``random_forest``: unlimited depth is capped at ``MAX_FOREST_DEPTH``, the
  deepest MLlib tree that stays fast; ``sqrt`` features per split.
* ``mlp``: MLlib's perceptron has sigmoid hidden units; :mod:`tickframe.ml.perceptron` finds
  its weights by L-BFGS, as MLlib does.
* ``hist_boosting`` and ``light_boosting`` need no stand-in: second-order boosting
  on histograms is in :mod:`tickframe.ml.boosting`.  The first grows whole levels,
  the second leaf by leaf to 31 leaves with at least 20 rows each.
* ``gradient_boosting`` uses the same trees without a penalty: a leaf's value is its gradient
  over its curvature, as in the original.  Its cuts come from 256 bins, not from all values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.sql import DataFrame

from tickframe.ml.boosting import Boosting
from tickframe.ml.perceptron import Perceptron
from tickframe.ml.svm import SquaredHinge

MAX_FOREST_DEPTH = 12
NO_LIMIT = 1_000  # depth of trees that only their number of leaves bounds
SEED = 42


@dataclass(frozen=True)
class Preset:
    preset: str
    declared: int
    family: str
    scaled: bool
    balanced: bool
    n_trees: int | None = None
    max_depth: int | None = None
    max_iter: int | None = None
    learning_rate: float | None = None
    hidden_layers: tuple[int, ...] | None = None


def read_presets(presets: DataFrame) -> list[Preset]:
    """All preset rows (a fixed, small table), in declared order."""
    out = []
    for r in presets.orderBy("declared").collect():
        hl = r["hidden_layers"]
        out.append(Preset(
            r["preset"], int(r["declared"]), r["family"], bool(r["scaled"]), bool(r["balanced"]),
            r["n_trees"], r["max_depth"], r["max_iter"], r["learning_rate"],
            tuple(int(x) for x in hl) if hl is not None else None))
    return out


def estimator(p: Preset, n_features: int, n_rows: int, features_col: str = "features",
              label_col: str = "target", weight_col: str = "weight", seed: int = SEED):
    """The MLlib estimator for a preset on ``n_rows`` training rows of ``n_features`` inputs."""
    common = dict(featuresCol=features_col, labelCol=label_col, predictionCol="prediction")
    weights = dict(weightCol=weight_col) if p.balanced else {}
    name = p.preset
    if name == "logistic_regression" or (p.family == "linear" and name != "linear_svm"):
        return LogisticRegression(maxIter=p.max_iter or 100, regParam=1.0 / max(n_rows, 1),
                                  elasticNetParam=0.0, standardization=False, **common, **weights)
    if name == "linear_svm":
        return SquaredHinge(steps=p.max_iter or 100, label=label_col)
    if p.family == "tree":
        return DecisionTreeClassifier(maxDepth=p.max_depth or 5, impurity="gini", seed=seed,
                                      **common, **weights)
    if p.family == "forest":
        return RandomForestClassifier(numTrees=p.n_trees or 100, maxDepth=p.max_depth or MAX_FOREST_DEPTH,
                                      featureSubsetStrategy="sqrt", impurity="gini", seed=seed, cacheNodeIds=True,
                                      **common, **weights)
    if p.family == "neural":
        hidden = list(p.hidden_layers or (100,))
        return Perceptron(layers=(n_features, *hidden, 2), steps=p.max_iter or 200, seed=seed, label=label_col)
    if p.family == "boosting":
        settings = dict(trees=p.n_trees or 100, rate=p.learning_rate or 0.1, label=label_col, weight=weight_col if p.balanced else None)
        if name == "light_boosting":
            return Boosting(leaves=31, depth=p.max_depth or NO_LIMIT, penalty=0.0, least_rows=20, least_curvature=1e-3, **settings)
        if name == "hist_boosting":
            depth = p.max_depth or 6
            return Boosting(leaves=2 ** depth, depth=depth, **settings)
        depth = p.max_depth or 3
        return Boosting(leaves=2 ** depth, depth=depth, penalty=0.0, least_curvature=1e-3, **settings)
    raise ValueError(f"unknown preset {p.preset!r} of family {p.family!r}")
