"""Centroid clustering against a plain version in whole numbers, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from tickframe.llm import centroids


def plain_clusters(rows: dict[int, np.ndarray], clusters: int, rounds: int):
    """Lloyd's rounds with Python's own whole numbers: cluster and distance of every id, and the centroids."""
    rows = {i: [int(np.floor(x * 64)) for x in v] for i, v in rows.items()}
    order = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [rows[i] for i in order[:clusters]]

    def nearest():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for i, v in rows.items()}

    for _ in range(rounds):
        found = nearest()
        for k in range(len(centres)):
            mine = [rows[i] for i in rows if found[i][1] == k]
            if mine:
                centres[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return nearest(), centres


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    found = {i: np.round(rng.normal(i % 5, 0.7, 12), 1) for i in range(400)}
    found |= {500: found[3], 501: found[3], 502: -found[4], 503: np.full(12, 1e5), 504: np.full(12, -0.001)}
    return found


@pytest.mark.parametrize("clusters, block", [(7, 5), (3, 12), (1, 64)])
def test_clusters_equal_a_plain_version(spark, rows, clusters, block):
    # Vectors that take no part: none, too short, null, infinite or huge components.
    odd = [(900, None), (901, [1.0] * 11), (902, [None] + [1.0] * 11), (903, [float("inf")] * 12), (904, [float("nan")] * 12), (905, [1e30] * 12)]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in rows.items()] + [(i, v, "x") for i, v in odd],
                                  "vec_id long, embedding array<double>, cluster string")
    members, centres = centroids.cluster_vectors(table, clusters, rounds=3, dimensions=12, block=block)
    want, last = plain_clusters(rows, clusters, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in members.collect()} == want
    assert [r.centroid for r in centres.orderBy("cluster").collect()] == last


def test_few_vectors_repeated_ones_and_none(spark, rows):
    table = spark.createDataFrame([(1, rows[1].tolist())] * 3 + [(2, rows[2].tolist())], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, 16, dimensions=12)[0].collect()
    assert sorted(r.vec_id for r in found) == [1, 1, 1, 2] and {r.distance for r in found} == {0}
    members, centres = centroids.cluster_vectors(table.limit(0), 16, dimensions=12)
    assert members.count() == centres.count() == 0


def test_inertia_and_hashes_of_a_whole_table(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = {i: rng.normal(size=64) for i in range(300)}
    table = pd.DataFrame({"vec_id": list(rows), "embedding": [v.tolist() for v in rows.values()], "label": 0})
    spark.createDataFrame(table).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in centroids.embedding_clusters(spark, str(tmp_path)).collect()}
    want, last = plain_clusters(rows, 16, 3)
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in last]
    sums = [sum(d for d, k in want.values() if k == c) for c in range(16)]
    assert {i: tuple(r) for i, r in found.items()} == {
        i: (i, k, d, sums[k], sum(sums), hashes[k]) for i, (d, k) in want.items()}
