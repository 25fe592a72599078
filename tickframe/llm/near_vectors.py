"""Embedding near-duplicates by cross-polytope hashing.

Equal vectors are merged first and count by their number.  In every table, a vector goes to
the buckets of its nearest and second-nearest axes of two turns; vectors of one label that
share a bucket are compared in full.  A pair may meet in several buckets; it counts in the
lowest bucket number that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.cross_polytope import nearest_axes, usable
from tickframe.llm.links import groups, meeting_cells, pairs_in_runs, spanning_links, whole_runs
from tickframe.session import freeze, shuffle_partitions
from tickframe.sources.tables import read_table

LEAST_COSINE = 0.93
TABLES = 6
_PAIRS = 200_000


def bucket_numbers(rows: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """The four buckets of each row in each table, as numbers that differ between tables."""
    numbers = []
    for table in range(tables):
        first, second = (nearest_axes(rows, 2 * table + i, 2) for i in (0, 1))
        axes = 4 * rows.shape[1]
        numbers += [(table * axes + first[:, i]) * axes + second[:, j] for i in (0, 1) for j in (0, 1)]
    return np.column_stack(numbers).astype(np.int64)


def _first_meeting(left: np.ndarray, right: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether ``bucket`` is the lowest number that two rows of bucket numbers share."""
    common = (left[:, :, None] == right[:, None, :]).any(2)
    return np.where(common, left, np.iinfo(np.int64).max).min(1) == bucket


def linked_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tables: int = TABLES) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors link if their labels are equal and their cosine is at least ``least_cosine``.
    Vectors without a label or a direction (null, zero, or with null or infinite components)
    and of different lengths link with nothing.  Repeated rows are vectors of their own.
    """
    @F.pandas_udf("array<bigint>")
    def buckets(vector: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vector), dtype=object)
        fine = np.array([usable(v) for v in vector], bool)
        lengths = np.array([len(v) if ok else 0 for v, ok in zip(vector, fine)])
        for length in np.unique(lengths[fine]):
            at = np.flatnonzero(lengths == length)
            rows = np.stack([np.asarray(vector.iloc[i], float) for i in at])
            for i, numbers in zip(at, bucket_numbers(rows / np.abs(rows).max(1)[:, None], tables)):
                out.iloc[i] = numbers
        return out

    # Two 64-bit hashes name a vector with its label.
    name = [F.xxhash64("label", "embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding", "label").alias("h2")]
    rows = vectors.select("vec_id", "embedding", "label", *name)
    distinct = (rows.filter("label is not null and embedding is not null and vec_id is not null").groupBy("h1", "h2")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                     F.first("embedding").alias("vector"), F.first("label").alias("label")))
    distinct = freeze(distinct.withColumn("buckets", buckets("vector")).filter("buckets is not null"))
    filed = distinct.select("id", "copies", "label", "vector", "buckets", F.explode("buckets").alias("bucket")).withColumn(
        "place", F.xxhash64("label", F.size("vector"), "bucket"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in whole_runs(frames, "_cell"):
            runs = cell["_cell"].to_numpy()
            alone = np.ones(len(runs), bool)
            same = runs[1:] == runs[:-1]
            alone[1:] &= ~same
            alone[:-1] &= ~same
            sizes = cell["vector"].map(len)
            for size in sizes[~alone].unique():
                part = cell[~alone & (sizes == size)]
                rows = np.stack(part["vector"].to_numpy()).astype(float)
                rows /= np.linalg.norm(rows, axis=1)[:, None]
                numbers = np.stack(part["buckets"].to_numpy())
                ids, copies, bucket, share = (part[c].to_numpy() for c in ("id", "copies", "bucket", "_share"))
                mixed, counts, left, right = part["_mixed"].to_numpy(), np.zeros(len(part), np.int64), [], []
                for i, j in pairs_in_runs(part["_cell"].to_numpy()):
                    for at in range(0, len(i), _PAIRS):
                        a, b = i[at:at + _PAIRS], j[at:at + _PAIRS]
                        near = (np.einsum("ij,ij->i", rows[a], rows[b]) >= least_cosine) & (~mixed[a] | (share[a] != share[b]))
                        a, b = a[near], b[near]
                        new = _first_meeting(numbers[a], numbers[b], bucket[a])
                        a, b = a[new], b[new]
                        np.add.at(counts, a, copies[b])
                        np.add.at(counts, b, copies[a])
                        left.append(ids[a])
                        right.append(ids[b])
                if counts.any():
                    seen = counts > 0
                    yield pd.DataFrame({"a": ids[seen], "b": ids[seen], "links": counts[seen]})
                    a, b = spanning_links(np.concatenate(left), np.concatenate(right))
                    yield pd.DataFrame({"a": a, "b": b, "links": 0})

    cells = meeting_cells(filed, "place", "id").select(
        "_cell", "_share", "_mixed", "id", "copies", "vector", "buckets", "bucket")
    found = freeze(cells.repartition(shuffle_partitions(vectors.sparkSession), "_cell").sortWithinPartitions("_cell")
                   .mapInPandas(compare, "a bigint, b bigint, links bigint"))
    counts = found.filter("a = b").groupBy(F.col("a").alias("_counted")).agg(F.sum("links").alias("links"))
    joined = groups(found.filter("a != b").select("a", "b"))
    classes = (distinct.select("h1", "h2", "id", "copies").join(counts, F.col("id") == F.col("_counted"), "left")
               .join(joined, F.col("id") == F.col("node"), "left")
               .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("smallest", "id").alias("component_id")))
    return rows.select("vec_id", "h1", "h2").join(classes, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding: ``vec_id, n_links, component_id, kept``."""
    found = linked_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
