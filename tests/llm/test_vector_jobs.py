"""Vector jobs against brute force, on small made-up vectors with odd ones among them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tickframe.llm import links, near_vectors, nearest


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(0, 0.08, 16)).tolist(), i % 3) for i in range(300)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 1),
             (304, rows[0][1], None), (305, rows[0][1], 0), (306, rows[0][1], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_links_equal_brute_force(vectors):
    rows, table = vectors
    fine = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i not in (300, 301, 302, 303, 304)}
    linked = {i: [j for j, (w, m) in fine.items() if j != i and label == m and v @ w >= 0.93] for i, (v, label) in fine.items()}
    found = {r.vec_id: r for r in near_vectors.linked_vectors(table).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(linked.get(i, [])) for i, *_ in rows}
    assert all(found[i].component_id == found[j].component_id for i in linked for j in linked[i])


def test_pairs_at_the_least_cosine_share_a_bucket():
    rng = np.random.default_rng(6)
    left, other = np.linalg.qr(rng.normal(size=(20_000, 64, 2)))[0].transpose(2, 0, 1)
    right = 0.93 * left + np.sqrt(1 - 0.93 ** 2) * other
    a, b = near_vectors.bucket_numbers(left), near_vectors.bucket_numbers(right)
    assert (~(a[:, :, None] == b[:, None, :]).any((1, 2))).sum() <= 10


def test_large_buckets_are_cut_without_losing_a_pair(spark):
    rows = spark.range(100).selectExpr("id", "id div 70 as bucket")
    cells = links.meeting_cells(rows, "bucket", "id", size=10).collect()
    met = {(a.id, b.id) for a in cells for b in cells if a._cell == b._cell and a.id < b.id}
    assert met == {(a, b) for a in range(100) for b in range(a + 1, 100) if a // 70 == b // 70}
    assert max(sum(c._cell == d._cell for d in cells) for c in cells) < 50


def test_groups_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, j) for j in range(101, 120)] + [(7, 7)]
    found = {r.node: r.smallest for r in links.groups(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {j: 100 for j in range(101, 120)}


def test_neighbours_reach_their_recall(vectors):
    rows, table = vectors
    fine = {i: np.array(v) for i, v, _ in rows if i not in (300, 301, 302, 303)}
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), neighbours=10).collect()
    hits = total = 0
    for q in [i for i in fine if i % 20 == 0]:
        want = sorted((i for i in fine if i != q), key=lambda i: (-(fine[q] @ fine[i]), i))[:10]
        got = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q]
        assert len(got) == 10
        hits, total = hits + len(set(want) & set(got)), total + 10
    assert hits >= 0.9 * total


@pytest.mark.parametrize("lengths", ["one long", "spread"])
def test_neighbours_of_unequal_lengths_reach_their_recall(spark, lengths):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(10_000, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    rows *= np.where(np.arange(10_000) == 7, 10.0, 1.0)[:, None] if lengths == "one long" else rng.lognormal(0, 0.6, (10_000, 1))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(10_000), "embedding": rows.tolist()}))
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 100 = 0")).toPandas().groupby("query_id")["vec_id"].agg(set)
    scores = rows[::100] @ rows.T
    scores[np.arange(100), np.arange(0, 10_000, 100)] = -np.inf
    hits = sum(len(found[100 * i] & set(best)) for i, best in enumerate(np.argsort(-scores, 1)[:, :20].tolist()))
    assert hits >= 0.9 * 2000, hits


def test_few_vectors_and_none(vectors):
    few = vectors[1].filter("vec_id < 5")
    assert nearest.nearest_neighbours(few, few.filter("vec_id = 0")).count() == 4
    assert nearest.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
    assert near_vectors.linked_vectors(few.limit(0)).count() == 0
