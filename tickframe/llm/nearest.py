"""Approximate nearest neighbours by inner product, with cross-polytope tables.

Every vector is filed once per table under its nearest signed axis; a query looks under its
``probes`` nearest axes of each table and ranks whom it meets by exact inner product.  The
hash sees directions only, so vectors are filed by bands of similar length and get one more
component that brings all of a band to its upper length: the largest inner product is then
the smallest angle.  A query looks in every band, but only where its table has vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.cross_polytope import nearest_axes, usable
from tickframe.llm.links import CELL_ROWS, whole_runs
from tickframe.session import freeze, shuffle_partitions
from tickframe.sources.tables import read_table

TABLES, PROBES = 12, 20
NEIGHBOURS = 20
#: Upper over lower length of a band.
BAND = 1.2
_AXIS_BITS = 40  # a bucket number keeps the axis in these low bits, the band above them


def _axes_udf(tables: int, probes: int):
    """Axes of vectors as numbers that differ between tables; null for unusable vectors.

    ``share`` is a vector's length over the one it is raised to; without it there are no axes.
    """
    @F.pandas_udf("array<bigint>")
    def axes(vector: pd.Series, share: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vector), dtype=object)
        lengths = np.array([len(v) if s > 0 and usable(v) else 0 for v, s in zip(vector, share)], int)
        for length in np.unique(lengths[lengths > 0]):
            at = np.flatnonzero(lengths == length)
            rows = np.stack([np.asarray(vector.iloc[i], float) for i in at])
            rows /= np.abs(rows).max(1)[:, None]
            part = np.minimum(1, share.to_numpy(float)[at])
            rows = np.column_stack([rows * (part / np.linalg.norm(rows, axis=1))[:, None], np.sqrt(1 - part ** 2)])
            found = np.column_stack([nearest_axes(rows, t, probes) + t * 8 * int(length + 1) for t in range(tables)])
            for i, numbers in zip(at, found):
                out.iloc[i] = numbers
        return out

    return axes


def _in_full(held: DataFrame, asking: DataFrame, count: int) -> DataFrame:
    """``count`` vectors dealt to blocks, and every query in each block.  Block numbers are negative."""
    blocks = count // CELL_ROWS + 1
    block = {False: -1 - F.pmod(F.xxhash64("id"), F.lit(blocks)), True: F.explode(F.sequence(F.lit(-blocks), F.lit(-1)))}
    filed = [table.select("id", F.lit(asks).alias("asks"), block[asks].alias("bucket"))
             for table, asks in ((held, False), (asking, True))]
    return filed[0].union(filed[1])


def _ranked(filed: DataFrame, known: DataFrame, neighbours: int) -> DataFrame:
    """Each query's best among the vectors in its buckets: ``query_id, rank, vec_id, score``.

    ``filed`` has ``bucket, id, asks``, and ``known`` the ``vector`` of each ``id, asks``.  A bucket with many vectors or queries is
    dealt to cells, with every share of its vectors against every share of its queries.
    """
    shares = [F.greatest(F.lit(1), F.ceil(F.count_if(side) / CELL_ROWS)).cast("int") for side in (F.col("asks"), ~F.col("asks"))]
    large = (filed.groupBy(F.col("bucket").alias("_large")).agg(shares[0].alias("_asking"), shares[1].alias("_held"))
             .filter("_asking > 1 or _held > 1"))
    own = F.when(F.col("asks"), F.col("_asking")).otherwise(F.col("_held"))
    other = F.when(F.col("asks"), F.col("_held")).otherwise(F.col("_asking"))
    dealt = (filed.join(large, F.col("bucket") == F.col("_large"), "left")
             .withColumns({"_asking": F.coalesce("_asking", F.lit(1)), "_held": F.coalesce("_held", F.lit(1))})
             .withColumn("_own", F.pmod(F.xxhash64("id"), own)).withColumn("_other", F.explode(F.sequence(F.lit(0), other - 1))))
    cell = F.when(F.col("asks"), F.xxhash64("bucket", "_own", F.col("_other").cast("bigint"))).otherwise(
        F.xxhash64("bucket", F.col("_other").cast("bigint"), "_own"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in whole_runs(frames, "_cell"):
            found = []
            for _, cell in chunk.groupby("_cell", sort=False):
                asks = cell["asks"].to_numpy()
                if asks.all() or not asks.any():
                    continue
                queries, held = cell[asks], cell[~asks].sort_values("id")
                scores = np.einsum("id,jd->ij", np.stack(queries["vector"].to_numpy()).astype(float),
                                   np.stack(held["vector"].to_numpy()).astype(float))
                asking, ids = queries["id"].to_numpy(), held["id"].to_numpy()
                scores[asking[:, None] == ids] = -np.inf
                best = np.argsort(-scores, 1, kind="stable")[:, :neighbours]
                found.append((np.repeat(asking, best.shape[1]), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
            if found:
                query, vector, score = (np.concatenate(x) for x in zip(*found))
                real = score > -np.inf
                yield pd.DataFrame({"query_id": query[real], "vec_id": vector[real], "score": score[real]})

    met = (dealt.select(cell.alias("_cell"), "asks", "id").join(known, ["id", "asks"])
           .repartition(shuffle_partitions(filed.sparkSession), "_cell").sortWithinPartitions("_cell")
           .mapInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    return _first(met, neighbours)


def _first(met: DataFrame, neighbours: int) -> DataFrame:
    once = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                       tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score`` for every usable query, both given as ``vec_id, embedding``.

    A query never finds its own id.  Equal scores rank by ``vec_id``.  Vectors that are null,
    zero or have null or infinite components take no part; all others must have one length.
    Queries that met fewer than ``neighbours`` vectors are compared with all of them.
    """
    @F.pandas_udf("double")
    def length(vector: pd.Series) -> pd.Series:
        rows = [np.asarray(v, float) if usable(v) else None for v in vector]
        tops = [None if v is None else np.abs(v).max() for v in rows]
        return pd.Series([None if v is None else float(top * np.linalg.norm(v / top)) for v, top in zip(rows, tops)], dtype="float64")

    held, asking = (table.filter("vec_id is not null").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), length("embedding").alias("_length"))
        for table in (vectors, queries))
    longest = held.agg(F.max("_length")).first()[0] or 1.0
    depth = (F.ln(F.lit(longest)) - F.ln("_length")) / math.log(BAND)
    held = held.withColumn("_depth", depth).withColumn("_band", F.floor("_depth"))
    # One row per band: even the longest and shortest doubles are a few thousand bands apart.
    sizes = {r["_band"]: r["count"] for r in held.filter("_band is not null").groupBy("_band").count().collect()}
    count = sum(sizes.values())
    fine, asked = held.filter("_band is not null"), asking.filter("_length is not null").select("id", "vector")
    place = F.shiftleft(F.col("_band"), _AXIS_BITS) + F.col("_axis")
    share = F.pow(F.lit(BAND), F.col("_band") - F.col("_depth"))
    # Stored by id, so that every vector is hashed once.
    own = freeze(fine.select("id", "_band", F.explode(_axes_udf(tables, 1)("vector", share)).alias("_axis"))
                 .select("id", F.lit(False).alias("asks"), place.alias("bucket")))
    looks = (asked.select("id", F.explode(_axes_udf(tables, probes)("vector", F.lit(1.0))).alias("_axis"))
             .withColumn("_band", F.explode(F.array(*map(F.lit, sizes)).cast("array<bigint>")))
             .select("id", F.lit(True).alias("asks"), place.alias("bucket"))
             .join(own.select("bucket").distinct(), "bucket", "left_semi").select(*own.columns))
    known = fine.select("id", F.lit(False).alias("asks"), "vector").union(asked.select("id", F.lit(True).alias("asks"), "vector"))
    found = freeze(_ranked(own.union(freeze(looks)), known, neighbours))
    full = found.groupBy("query_id").agg(F.count("*").alias("n")).filter(F.col("n") >= min(neighbours, count - 1))
    short = freeze(asked.join(full, F.col("id") == F.col("query_id"), "left_anti"))
    if short.isEmpty():
        return found
    rest = _ranked(_in_full(fine, short, count), known, neighbours)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").select(*rest.columns).union(rest)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of every 20th embedding, among all others: ``query_id, rank, vec_id, score``."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
