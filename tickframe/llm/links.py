"""Compare the rows of a bucket with bounded tasks, and join links to groups.

A bucket may hold a large part of all rows, such as thousands of near copies.  It is dealt
to cells of bounded size in which every two of its rows still meet, and a cell gives back
at most one link per row (a spanning forest), never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import freeze

CELL_ROWS = 2048


def meeting_cells(rows: DataFrame, bucket: str, row_id: str, size: int = CELL_ROWS) -> DataFrame:
    """Add ``_cell``, ``_share`` and ``_mixed`` so that any two rows of a bucket share a cell.

    Buckets of up to ``size`` rows are one cell.  A larger one is cut into shares, with a
    cell for every two shares: a row is then repeated once per share.  In a ``_mixed`` cell
    only rows of different ``_share`` are new to each other.
    """
    large = (rows.groupBy(F.col(bucket).alias("_large")).agg(F.count("*").alias("_n"))
             .filter(F.col("_n") > size).select("_large", F.ceil(F.col("_n") / size).cast("int").alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    dealt = (rows.join(large, F.col(bucket) == F.col("_large"), "left")
             .withColumn("_share", F.pmod(F.xxhash64(row_id), shares).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), shares - 1))))
    return dealt.withColumns({
        "_cell": F.xxhash64(bucket, F.least("_share", "_other"), F.greatest("_share", "_other")),
        "_mixed": F.col("_share") != F.col("_other"),
    }).withColumn("_mixed", F.coalesce(F.col("_shares") > 1, F.lit(False)) & F.col("_mixed")).drop(
        "_large", "_shares", "_other")


def whole_runs(frames: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``column`` so that no run of equal values is cut."""
    held = None
    for frame in frames:
        if not len(frame):
            continue
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        values = held[column].to_numpy()
        cut = int(np.searchsorted(values, values[-1], "left"))
        if cut:
            yield held.iloc[:cut].reset_index(drop=True)
            held = held.iloc[cut:].reset_index(drop=True)
    if held is not None:
        yield held


def pairs_in_runs(runs: np.ndarray, first: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all two equal values in a sorted array, nearest first.

    ``first`` limits the earlier position of a pair to those where it is true.
    """
    left = np.arange(len(runs)) if first is None else np.flatnonzero(first)
    step = 1
    while len(left):
        left = left[left + step < len(runs)]
        left = left[runs[left + step] == runs[left]]
        if len(left):
            yield left, left + step
        step += 1


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups with one link per node: each node and the smallest of its group."""
    nodes, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = flat[:len(left)], flat[len(left):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def groups(links: DataFrame) -> DataFrame:
    """Connected groups of links ``a, b``: ``node, smallest`` for every node with a link.

    Turns of a large and a small star: each node hands its larger neighbours, then its
    smaller ones, to the smallest, until every link leads to the smallest of its group.
    Each turn is two grouped minima with joins; its links are stored, so that a lost
    executor costs one turn at most.
    """
    now = freeze(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not seen[0] or tuple(seen) == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        mark = tuple(seen)
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
        large = both.join(lowest, F.col("a") == F.col("n")).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(lowest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = freeze(small.union(lowest).filter("a != b").distinct())
