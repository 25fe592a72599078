"""Cross-polytope hashing: a vector's bucket is the signed axis nearest to it after a turn.

A turn is three rounds of random signs and a fast Hadamard transform, which costs
``d log d`` steps instead of the ``d * d`` of a full rotation.
"""

from __future__ import annotations

import numpy as np


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row; the width is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, width)
        half *= 2
    return rows


def nearest_axes(rows: np.ndarray, turn: int, probes: int, seed: int = 11) -> np.ndarray:
    """The ``probes`` signed axes nearest to each row after turn number ``turn``, nearest first.

    Rows are padded with zeros to a power of two, ``w``; axis ``i`` is ``i``, its opposite ``i + w``.
    """
    width = 1 << max(1, (rows.shape[1] - 1).bit_length())
    turned = np.zeros((len(rows), width))
    turned[:, :rows.shape[1]] = rows
    signs = np.random.default_rng([seed, turn]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned = hadamard(turned * flips)
    both = np.concatenate([-turned, turned], 1)
    probes = min(probes, 2 * width)
    best = np.argpartition(both, probes - 1, 1)[:, :probes]
    return np.take_along_axis(best, np.argsort(np.take_along_axis(both, best, 1), 1, kind="stable"), 1)


def usable(vector) -> bool:
    """Whether a vector has a direction: not null, not zero, every component finite."""
    if vector is None or not len(vector):
        return False
    numbers = np.asarray(vector, dtype=float)
    return bool(np.isfinite(numbers).all() and numbers.any())
