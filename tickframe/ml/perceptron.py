"""A perceptron with sigmoid hidden layers, fitted by L-BFGS and kept as MLlib's own model.

The loss is the mean cross-entropy.  A pass over the rows sums its value and slopes, a few thousand
numbers per task.  Hundreds of passes follow each other, so a table whose rows fit one task has
them all in that task, in one job; a larger one has a job for each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_ROWS = 100_000
_BLOCK_ROWS = 1_000  # what a processor's cache holds with all layers
_PAIRS = 10  # moves from which the curvature is estimated

Block = tuple[np.ndarray, np.ndarray]  # inputs, labels


@dataclass(frozen=True)
class Perceptron:
    """Settings of a fit on ``features`` (a vector) and a 0/1 ``label``.

    ``layers`` holds the number of inputs, of units in each hidden layer, and 2.
    """
    layers: tuple[int, ...]
    steps: int = 200
    seed: int = 42
    label: str = "target"

    def fit(self, data: DataFrame) -> MultilayerPerceptronClassificationModel:
        def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    yield pd.DataFrame({"x": [np.stack(frame["x"].to_numpy()).tobytes()], "y": [frame["y"].to_numpy().tobytes()]})

        def unpack(row) -> Iterator[Block]:
            y = np.frombuffer(row["y"], np.int32)
            x = np.frombuffer(row["x"]).reshape(len(y), -1)
            return ((x[at:at + _BLOCK_ROWS], y[at:at + _BLOCK_ROWS]) for at in range(0, len(y), _BLOCK_ROWS))

        rows = data.select(vector_to_array("features").alias("x"), F.col(self.label).cast("int").alias("y"))
        count = rows.count()
        packed = rows.coalesce(count // _PARTITION_ROWS + 1).mapInPandas(pack, "x binary, y binary")
        blocks = packed.rdd.flatMap(unpack).persist(StorageLevel.MEMORY_AND_DISK)
        if count < _PARTITION_ROWS:
            found = blocks.mapPartitions(lambda part: [self._weights(list(part), count)]).collect()
            weights = found[0] if found else self._start()
        else:
            weights = lowest(lambda w: sum(blocks.mapPartitions(lambda part: [self._slopes(part, w)]).collect()) / count, self._start(), self.steps)
        blocks.unpersist()
        # Without a step, MLlib's learner returns the weights that it starts from.
        return MultilayerPerceptronClassifier(labelCol=self.label, layers=list(self.layers), maxIter=0,
                                              initialWeights=Vectors.dense(weights)).fit(data)

    def _start(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return np.concatenate([rng.uniform(-2.4, 2.4, (a + 1) * b) / a for a, b in zip(self.layers, self.layers[1:])])

    def _weights(self, blocks: list[Block], count: int) -> np.ndarray:
        return lowest(lambda w: self._slopes(blocks, w) / max(count, 1), self._start(), self.steps)

    def _slopes(self, blocks: Iterator[Block], weights: np.ndarray) -> np.ndarray:
        """The loss summed over all rows, then its slope by each weight."""
        total, sizes, at = np.zeros(len(weights) + 1), list(zip(self.layers, self.layers[1:])), 0
        planes = []
        for a, b in sizes:
            planes.append((weights[at:at + a * b].reshape(a, b), weights[at + a * b:at + a * b + b]))
            at += a * b + b
        for x, y in blocks:
            reached = [x]
            for plane, shift in planes[:-1]:
                reached.append(0.5 + 0.5 * np.tanh(0.5 * (reached[-1] @ plane + shift)))
            found = reached[-1] @ planes[-1][0] + planes[-1][1]
            chances = found - np.logaddexp(found[:, :1], found[:, 1:])
            total[0] -= chances[np.arange(len(y)), y].sum()
            error, parts = np.exp(chances), []
            error[np.arange(len(y)), y] -= 1
            for (plane, _), inputs in zip(planes[::-1], reached[::-1]):
                parts += [error.sum(0), (inputs.T @ error).ravel()]
                if inputs is not x:
                    error = error @ plane.T * (inputs * (1 - inputs))
            total[1:] += np.concatenate(parts[::-1])
        return total


def lowest(slopes: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, steps: int, tolerance: float = 1e-6) -> np.ndarray:
    """Weights with a low loss after ``steps`` of L-BFGS; ``slopes`` gives the loss and its slope by each weight."""
    here, pairs = slopes(weights), deque(maxlen=_PAIRS)
    for _ in range(steps):
        if np.linalg.norm(here[1:]) <= tolerance:
            break
        step, shares = -here[1:], []
        for move, change in reversed(pairs):
            shares.append(move @ step / (move @ change))
            step = step - shares[-1] * change
        step = step * (pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1]) if pairs else 1 / np.linalg.norm(step))
        for (move, change), share in zip(pairs, reversed(shares)):
            step = step + (share - change @ step / (move @ change)) * move
        fall = step @ here[1:]
        for size in 0.5 ** np.arange(30):
            there = slopes(weights + size * step)
            if there[0] <= here[0] + 1e-4 * size * fall:
                break
        else:
            break
        move, change = size * step, there[1:] - here[1:]
        if move @ change > 1e-12 * (change @ change):
            pairs.append((move, change))
        weights, here = weights + move, there
    return weights
