"""Gradient boosting on histograms with first and second derivatives of the log loss.

Every feature is cut into bins once.  A tree grows leaf by leaf, always the leaf whose best
split gains most, up to a number of leaves and a depth; with ``2 ** depth`` leaves that is
growth by levels.  For leaves with many rows a Spark job sums gradients and curvatures of all
rows per leaf, feature and bin, for several leaves at a time: both halves of every split that may
come next.  The sums of a feature meet in one task, which looks for its best splits.  Once a leaf
has few enough rows for a task, they meet in one, which grows all that may follow below the leaf.
So a tree takes few jobs, and the driver sees a few numbers per split, neither rows nor histograms.
A table that has few enough rows as a whole gets all its trees in one job.

Sums are taken in whole numbers, so a fit does not depend on the order in which tasks end.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import checkpoint_root

_UNIT = 1 << 30  # gradients and curvatures in whole numbers of this part
_TREES_A_CHECKPOINT = 10
_PARTITION_ROWS = 250_000  # rows of a task; every task sends one histogram per leaf and feature, so tasks are few and large

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # bins, labels, weights, margins


@dataclass
class Tree:
    """Nodes by number: a split (``x <= threshold`` goes left), or a leaf with feature -1 and a value."""
    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])

    def split(self, node: int, feature: int, cut: int) -> None:
        """Give ``node`` two leaves, the next two numbers."""
        self.feature[node], self.cut[node], self.left[node] = feature, cut, len(self.feature)
        for column, start in ((self.feature, -1), (self.cut, 0), (self.left, 0), (self.value, 0.0)):
            column += [start, start]

    def leaves(self, rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The leaf of every row; ``cuts`` are the nodes' thresholds on the scale of ``rows``."""
        feature, left = np.array(self.feature), np.array(self.left)
        node = np.zeros(len(rows), np.int64)
        while True:
            at = np.flatnonzero(feature[node] >= 0)
            if not len(at):
                return node
            here = node[at]
            node[at] = left[here] + ~(rows[at, feature[here]] <= cuts[here])


@dataclass(frozen=True)
class Split:
    """The best split of a leaf: up to bin ``cut`` of ``feature`` rows go left.

    ``sums`` holds gradient, curvature and rows of the left half and of the whole leaf.  Without a
    split that gains, ``gain`` is 0.
    """
    gain: float
    feature: int
    cut: int
    sums: np.ndarray


@dataclass(frozen=True)
class Boosting:
    """Settings of a fit.  ``penalty`` is added to every leaf's curvature."""
    trees: int
    rate: float
    leaves: int
    depth: int
    bins: int = 256
    penalty: float = 1.0
    least_rows: int = 1
    least_curvature: float = 1.0
    edge_rows: int = 100_000
    label: str = "target"
    weight: str | None = None

    def fit(self, data: DataFrame) -> BoostedTrees:
        """Fit on ``features`` (a vector) and a 0/1 ``label``; bin edges come from ``edge_rows`` rows at most."""
        values = data.select(vector_to_array("features").alias("x"), F.col(self.label).cast("double").alias("y"),
                             (F.col(self.weight) if self.weight else F.lit(1.0)).cast("double").alias("w"))
        rows, edges = values.count(), self._edges(values)
        blocks = _blocks(values.coalesce(rows // _PARTITION_ROWS + 1), edges)
        total, ones = blocks.map(lambda b: np.array([b[2].sum(), (b[1] * b[2]).sum()])).reduce(np.add) if rows else (1.0, 0.5)
        share = float(np.clip(ones / total, 1e-6, 1 - 1e-6))
        start, trees = float(np.log(share / (1 - share))), []
        gains = np.zeros(len(edges))
        blocks = blocks.map(lambda b: (*b[:3], b[3] + start))
        alone = 0 < rows < _PARTITION_ROWS
        if alone:
            (trees, gains), = blocks.mapPartitions(self._grow_all).collect()
        for number in range(self.trees if rows and not alone else 0):
            held, blocks = blocks, _with_margins(blocks, trees[-1:]).persist(StorageLevel.MEMORY_AND_DISK)
            if number % _TREES_A_CHECKPOINT == 0:
                blocks.checkpoint()
                blocks.count()
            tree = self._grow(blocks, rows, len(edges), gains)
            held.unpersist()
            if tree is None:
                break
            trees.append(tree)
        blocks.unpersist()
        plain = [{"feature": t.feature, "left": t.left, "value": t.value,
                  "cut": [float(edges[f][c]) if f >= 0 else 0.0 for f, c in zip(t.feature, t.cut)]} for t in trees]
        return BoostedTrees()._set(trees=json.dumps({"start": start, "gains": gains.tolist(), "trees": plain}))

    def _edges(self, values: DataFrame) -> list[np.ndarray]:
        """Per feature the values that end a bin: all distinct ones if there are few, else quantiles."""
        shares = np.linspace(0, 1, self.bins + 1)[1:-1]

        def ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = [np.stack(frame["x"].to_numpy()) for frame in frames if len(frame)]
            for i, c in enumerate(np.concatenate(rows).T if rows else []):
                found = np.unique(c)[:-1] if len(np.unique(c)) <= self.bins else np.unique(np.quantile(c, shares, method="lower"))
                yield pd.DataFrame({"feature": [i], "ends": [found.tolist()]})

        # The first rows meet in a task; collecting them would send that many of every partition to the driver.
        sample = values.orderBy(F.xxhash64("x"), "x").limit(self.edge_rows).select("x")
        return [np.array(r["ends"]) for r in sorted(sample.mapInPandas(ends, "feature int, ends array<double>").collect())]

    def _grow(self, blocks: RDD, rows: int, features: int, gains: np.ndarray) -> Tree | None:
        """Grow one tree.  ``wide`` may have more splits than the tree will use: each job works out
        all splits that would be taken if the leaves below them gained nothing."""
        wide, splits, small, wanted = Tree(), {}, [], [0]
        depth, totals = {0: 0}, {0: np.array([0, 0, rows])}

        def halve(node: int) -> list[int]:
            """Split ``node`` in ``wide`` and return the halves that may be split again."""
            wide.split(node, splits[node].feature, splits[node].cut)
            left, (half, whole) = wide.left[node], splits[node].sums
            for child, total in ((left, half), (left + 1, whole - half)):
                totals[child], depth[child] = total, depth[node] + 1
            return [c for c in (left, left + 1) if self._may_split(depth[c], totals[c][2])]

        while True:
            large = [node for node in wanted if totals[node][2] > _PARTITION_ROWS]
            small += [node for node in wanted if totals[node][2] <= _PARTITION_ROWS]
            if large:
                splits |= zip(large, self._splits(blocks, wide, large, features))
            elif small:
                for node, below in self._subtrees(blocks, wide, {n: depth[n] for n in small}):
                    places = [node]
                    for at, split in below:
                        splits[places[at]] = split
                        halve(places[at])
                        places += [wide.left[places[at]], wide.left[places[at]] + 1]
                small = []
            taken, unknown = self._taken(wide, splits)
            if not unknown and not small:
                break
            wanted = [child for node in unknown for child in halve(node)]
        place, chosen = {0: 0}, []
        for node in taken:
            chosen.append((place[node], splits[node]))
            place |= {wide.left[node]: 2 * len(chosen) - 1, wide.left[node] + 1: 2 * len(chosen)}
        return self._tree(chosen, gains)

    def _tree(self, chosen: list[tuple[int, Split]], gains: np.ndarray) -> Tree | None:
        """The tree of splits in order of choice, numbered as in ``_below``; what they gain is added to ``gains``."""
        if not chosen:
            return None
        tree, totals = Tree(), {}
        for node, split in chosen:
            gains[split.feature] += split.gain
            tree.split(node, split.feature, split.cut)
            half, whole = split.sums
            totals |= {tree.left[node]: half, tree.left[node] + 1: whole - half}
        for node, total in totals.items():
            if tree.feature[node] < 0:
                gradient, curvature = total[:2] / _UNIT
                tree.value[node] = float(-gradient / (curvature + self.penalty) * self.rate)
        return tree

    def _grow_all(self, part: Iterator[Block]) -> Iterator[tuple[list[Tree], np.ndarray]]:
        """All trees, and the gains per feature, of a table whose rows fit one task."""
        rows, labels, weights, margins = map(np.concatenate, zip(*part))
        trees, gains = [], np.zeros(rows.shape[1])
        while len(trees) < self.trees:
            tree = self._tree(self._below(rows, *_slopes(labels, weights, margins), 0), gains)
            if tree is None:
                break
            trees.append(tree)
            margins = margins + np.array(tree.value)[tree.leaves(rows, np.array(tree.cut))]
        yield trees, gains

    def _may_split(self, depth: int, rows: int) -> bool:
        return depth < self.depth and rows >= 2 * self.least_rows

    def _taken(self, wide: Tree, splits: dict) -> tuple[list[int], list[int]]:
        """The splits in order of choice, the best open one first, and those whose halves aren't known yet."""
        open_nodes, taken, unknown = {0}, [], []
        while len(taken) < self.leaves - 1:
            node = max((n for n in open_nodes if n in splits and splits[n].gain), key=lambda n: (splits[n].gain, -n), default=None)
            if node is None:
                break
            open_nodes.remove(node)
            taken.append(node)
            if wide.feature[node] >= 0:
                open_nodes |= {wide.left[node], wide.left[node] + 1}
            else:
                unknown.append(node)
        return taken, unknown

    def _splits(self, blocks: RDD, tree: Tree, leaves: list[int], features: int) -> list[Split]:
        """The best split of each of ``leaves``; ties go to the first feature and bin."""
        sums = _histograms(blocks, tree, leaves, features, self.bins)
        found = sums.mapValues(lambda held: self._best(held.reshape(len(leaves), self.bins, 3))).collect()
        best = [max((splits[i][0], -feature, *splits[i][1:]) for feature, splits in found) for i in range(len(leaves))]
        return [Split(gain, -feature, cut, np.array(both)) for gain, feature, cut, both in best]

    def _subtrees(self, blocks: RDD, tree: Tree, leaves: dict[int, int]) -> list[tuple[int, list[tuple[int, Split]]]]:
        """What may grow below each of ``leaves`` (with their depths); the rows of a leaf meet in one task."""
        def deal(part: Iterator[Block]) -> Iterator[tuple[int, tuple]]:
            for rows, labels, weights, margins in part:
                at, slopes = tree.leaves(rows, np.array(tree.cut)), _slopes(labels, weights, margins)
                for leaf in leaves:
                    mine = at == leaf
                    if mine.any():
                        yield leaf, (rows[mine], *(v[mine] for v in slopes))

        def gather(part: Iterator[tuple[int, tuple]]) -> Iterator[tuple[int, list]]:
            held = {}
            for leaf, rows in part:
                held.setdefault(leaf, []).append(rows)
            yield from held.items()

        dealt, tasks = blocks.mapPartitions(deal), blocks.getNumPartitions()
        met = dealt.groupByKey(min(len(leaves), tasks)) if tasks > 1 else dealt.mapPartitions(gather)
        return met.map(lambda found: (found[0], self._below(*map(np.concatenate, zip(*found[1])), leaves[found[0]]))).collect()

    def _below(self, rows: np.ndarray, gradients: np.ndarray, curvatures: np.ndarray, depth: int) -> list[tuple[int, Split]]:
        """The splits below a leaf in order of choice.  The leaf is node 0; the halves of a split are the next two numbers."""
        features = rows.shape[1]
        places = rows + np.arange(features) * self.bins

        def histogram(mine: np.ndarray) -> np.ndarray:
            index = places[mine].ravel()
            sums = [np.bincount(index, v, features * self.bins) for v in (
                np.repeat(gradients[mine], features), np.repeat(curvatures[mine], features), None)]
            return np.stack(sums, -1).astype(np.int64).reshape(features, self.bins, 3)

        def opened(mine: np.ndarray, depth: int, held: np.ndarray) -> tuple:
            splits = self._best(held)
            feature = max(range(features), key=lambda f: (splits[f][0], -f))
            gain, cut, sums = splits[feature]
            return Split(gain, feature, cut, np.array(sums)), mine, depth, held

        everything = np.arange(len(rows))
        leaves, taken, number = {0: opened(everything, depth, histogram(everything))}, [], 1
        while leaves and len(taken) < self.leaves - 1:
            node = max(leaves, key=lambda n: (leaves[n][0].gain, -n))
            split, mine, depth, held = leaves.pop(node)
            if not split.gain:
                break
            taken.append((node, split))
            goes_left = rows[mine, split.feature] <= split.cut
            halves = [mine[goes_left], mine[~goes_left]]
            if any(self._may_split(depth + 1, len(half)) for half in halves):
                less = int(len(halves[1]) < len(halves[0]))
                part = histogram(halves[less])
                for side, half in enumerate(halves):
                    if self._may_split(depth + 1, len(half)):
                        leaves[number + side] = opened(half, depth + 1, part if side == less else held - part)
            number += 2
        return taken

    def _best(self, held: np.ndarray) -> list[tuple[float, int, list]]:
        """Per histogram the gain and last bin on the left of the best split, with the sums of the left half and the whole."""
        whole, left = held.sum(1), held.cumsum(1)[:, :-1]
        (g1, h1, n1), (g2, h2, n2) = (np.moveaxis(side / (_UNIT, _UNIT, 1), -1, 0) for side in (left, whole[:, None] - left))
        g, h = whole[:, :2].T[..., None] / _UNIT
        fits = (np.minimum(n1, n2) >= self.least_rows) & (np.minimum(h1, h2) >= self.least_curvature)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = np.where(fits, g1 ** 2 / (h1 + self.penalty) + g2 ** 2 / (h2 + self.penalty) - g ** 2 / (h + self.penalty), 0.0)
        cuts = gains.argmax(1)
        return [(float(gain[cut]) if gain[cut] > 1e-9 else 0.0, int(cut), [sums[cut].tolist(), total.tolist()])
                for gain, cut, sums, total in zip(gains, cuts, left, whole)]


def _blocks(values: DataFrame, edges: list[np.ndarray]) -> RDD:
    """The rows as blocks of bin numbers."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                rows = np.stack(frame["x"].to_numpy())
                bins = np.column_stack([np.searchsorted(e, rows[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)
                yield pd.DataFrame({"bins": [bins.tobytes()], "y": [frame["y"].to_numpy().tobytes()], "w": [frame["w"].to_numpy().tobytes()]})

    def unpack(row) -> Block:
        y = np.frombuffer(row["y"])
        return np.frombuffer(row["bins"], np.uint8).reshape(len(y), -1), y, np.frombuffer(row["w"]), np.zeros(len(y))

    checkpoint_root(values.sparkSession)
    return values.mapInPandas(pack, "bins binary, y binary, w binary").rdd.map(unpack)


def _with_margins(blocks: RDD, trees: list[Tree]) -> RDD:
    return blocks.map(lambda b: (*b[:3], b[3] + sum(np.array(t.value)[t.leaves(b[0], np.array(t.cut))] for t in trees)))


def _slopes(labels: np.ndarray, weights: np.ndarray, margins: np.ndarray) -> list[np.ndarray]:
    """Gradient and curvature of every row's loss, in whole numbers."""
    chance = 1 / (1 + np.exp(-margins))
    return [np.rint(v * _UNIT) for v in (weights * (chance - labels), weights * chance * (1 - chance))]


def _histograms(blocks: RDD, tree: Tree, leaves: list[int], features: int, bins: int) -> RDD:
    """Per feature the gradient, curvature and rows of each leaf and bin, summed over all rows."""
    place = np.full(len(tree.feature), -1)
    place[leaves] = np.arange(len(leaves))

    def sums(part: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        total = np.zeros((features, len(leaves) * bins, 3), np.int64)
        for rows, labels, weights, margins in part:
            at = place[tree.leaves(rows, np.array(tree.cut))]
            mine = np.flatnonzero(at >= 0)
            first, parts = at[mine] * bins, _slopes(labels[mine], weights[mine], margins[mine])
            for i, column in enumerate(rows[mine].T):
                index = first + column
                for k, v in enumerate([*parts, None]):
                    total[i, :, k] += np.bincount(index, v, len(leaves) * bins).astype(np.int64)
        yield from enumerate(total)

    parts, tasks = blocks.mapPartitions(sums), blocks.getNumPartitions()
    return parts.reduceByKey(np.add, min(features, tasks)) if tasks > 1 else parts


class BoostedTrees(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model as a pipeline stage: adds ``margin`` (log-odds of a 1) and ``prediction``."""

    trees = Param(Params._dummy(), "trees", "start, gains per feature and trees, as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction")

    def _content(self) -> dict:
        return json.loads(self.getOrDefault(self.trees))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of what all splits gained."""
        gains = np.array(self._content()["gains"])
        return Vectors.dense(gains / gains.sum() if gains.sum() else gains)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = self.getOrDefault(self.trees)

        @F.pandas_udf("double")
        def margin(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
            content = json.loads(text)
            trees = [(Tree(t["feature"], [], t["left"]), np.array(t["cut"]), np.array(t["value"])) for t in content["trees"]]
            for vectors in frames:
                rows = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))
                yield pd.Series(content["start"] + sum((value[tree.leaves(rows, cuts)] for tree, cuts, value in trees), np.zeros(len(rows))))

        found = dataset.withColumn("margin", margin(vector_to_array(self.getFeaturesCol())))
        return found.withColumn(self.getPredictionCol(), (F.col("margin") > 0).cast("double"))
