"""Pairs of series that move together, over the days that both have.

Series are dealt to blocks, and every two blocks meet in one task, where the sums of all
pairs are a few matrix products.  Only pairs that pass leave the task, so a table of
``n`` series costs ``n / BLOCK`` copies of itself and no join on days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 500


def _matrix(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values around each series' own mean, one row per series, and where it has any."""
    values, present = np.zeros((len(series), len(days))), np.zeros((len(series), len(days)))
    for i, (at, found) in enumerate(zip(series["days"], series["values"])):
        place = np.searchsorted(days, at)
        values[i, place], present[i, place] = np.asarray(found) - np.mean(found), 1.0
    return values, present


def correlated_pairs(series: DataFrame, least: float, least_days: int, block: int = BLOCK) -> DataFrame:
    """``a, b, n_days, correlation`` for pairs of ``name, days, values`` with enough common days.

    ``days`` are whole numbers without repeats, ``values`` has no nulls.  Pairs in which one
    series is constant on the common days have no correlation and are left out.
    """
    blocks = series.count() // block + 1
    own = F.pmod(F.xxhash64("name"), F.lit(blocks))
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "name", "days", "values", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        days = np.unique(np.concatenate(rows["days"].to_numpy()))
        left, right = rows[rows["own"] == low], rows[rows["own"] == high]
        (x, in_x), (y, in_y) = _matrix(left, days), _matrix(right, days)
        n, sx, sy = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
        xx, yy = (x ** 2) @ in_y.T, in_x @ (y ** 2).T
        spread_x, spread_y = n * xx - sx ** 2, n * yy - sy ** 2
        varies = (spread_x > 1e-12 * n * xx) & (spread_y > 1e-12 * n * yy)
        with np.errstate(divide="ignore", invalid="ignore"):
            found = np.where(varies & (n >= least_days), (n * (x @ y.T) - sx * sy) / np.sqrt(spread_x * spread_y), -2)
        i, j = np.nonzero(found >= least)
        a, b = left["name"].to_numpy()[i], right["name"].to_numpy()[j]
        once = a < b if low == high else a != b
        a, b, n, found = a[once], b[once], n[i, j][once], found[i, j][once]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "n_days": n.astype(np.int64), "correlation": found})

    return dealt.groupBy("low", "high").applyInPandas(meet, "a string, b string, n_days bigint, correlation double")
