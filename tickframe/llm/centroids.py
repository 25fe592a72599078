"""Centroid clustering by Lloyd's rounds, with the dimensions of the vectors dealt to shards.

Vectors are whole numbers (components times ``scale``, rounded down), so all sums and distances
are exact and do not depend on the order of the work.  They are stored as tiles: some rows
of one column block.  A tile meets only the slice of the centroids that belongs to its block
and gives the partial distances of its rows; the parts of all blocks add up to the distances,
whose least names the cluster.  Each block then averages its own slice.  Centroids stay
tables of one row per block; no task and no driver needs all columns of all centroids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tickframe.session import freeze
from tickframe.sources.tables import read_table

CLUSTERS, ROUNDS, SCALE, DIMENSIONS = 16, 3, 64, 64
BLOCK = 32
#: Components from here on (after scaling) would not leave room for exact 64-bit distances.
LARGEST = 1 << 27
_TILE_DISTANCES = 1 << 17


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, components`` of the vectors with ``dimensions`` finite components below ``LARGEST``."""
    fine = F.forall("embedding", lambda x: F.abs(x.cast("double")) < LARGEST / scale)
    return vectors.filter((F.size("embedding") == dimensions) & fine).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("components"))


def _tiles(rows: DataFrame, clusters: int, block: int) -> DataFrame:
    """``tile, block, ids, data``: up to some thousand rows, one record per column block."""
    size = max(64, _TILE_DISTANCES // clusters)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), size):
                part = frame.iloc[at:at + size]
                values = np.stack(part["components"].to_numpy()).astype("<i4")
                data = [values[:, i:i + block].tobytes() for i in range(0, values.shape[1], block)]
                ids = [part["vec_id"].tolist()] + [None] * (len(data) - 1)
                yield pd.DataFrame({"tile": uuid.uuid4().hex, "block": range(len(data)), "ids": ids, "data": data})

    return freeze(rows.mapInPandas(cut, "tile string, block int, ids array<bigint>, data binary"))


def _first_slices(rows: DataFrame, clusters: int, block: int, dimensions: int) -> DataFrame:
    """``block, centroids``: the rows with the smallest hashes of their ids, cut into column blocks."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    chosen = rows.select(order.alias("_hash"), "components").orderBy(F.asc_nulls_last("_hash"), "components").limit(clusters)
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("_hash"), "components"))  # of `clusters` rows
    starts = F.explode(F.sequence(F.lit(0), F.lit((dimensions - 1) // block))).alias("block")
    return (chosen.select(place.alias("cluster"), "components", starts)
            .groupBy("block").agg(F.array_sort(F.collect_list(F.struct(
                "cluster", F.slice("components", F.col("block") * block + 1, block).cast("array<bigint>").alias("part")))).alias("c"))
            .select("block", F.col("c.part").alias("centroids")))


@F.pandas_udf(BinaryType())
def _partial_distances(data: pd.Series, centroids: pd.Series) -> pd.Series:
    """Squared distances of a tile's rows to each centroid, over the columns of its block."""
    found = []
    for raw, held in zip(data, centroids):
        centres = np.stack(held)
        rows = np.frombuffer(raw, "<i4").reshape(-1, centres.shape[1])
        # Doubles multiply faster, and are exact while every sum stays below 2 ** 53.
        small = max(np.abs(rows).max(), np.abs(centres).max()) ** 2 * 4.0 * centres.shape[1] < 2 ** 53
        rows, centres = (x.astype(float if small else np.int64) for x in (rows, centres))
        parts = (rows ** 2).sum(1)[:, None] - 2 * (rows @ centres.T) + (centres ** 2).sum(1)
        found.append(parts.astype("<i8").tobytes())
    return pd.Series(found)


def _nearest(clusters: int):
    @F.pandas_udf("cluster array<int>, distance array<bigint>")
    def nearest(parts: pd.Series) -> pd.DataFrame:
        out = []
        for blocks in parts:
            total = sum(np.frombuffer(b, "<i8") for b in blocks).reshape(-1, clusters)
            best = total.argmin(1)
            out.append((best.astype(np.int32), total[np.arange(len(best)), best]))
        return pd.DataFrame(out, columns=["cluster", "distance"])

    return nearest


def _assigned(tiles: DataFrame, slices: DataFrame, clusters: int) -> DataFrame:
    """``tile, cluster, distance``, both arrays in the order of the tile's rows."""
    # The slices hold clusters x dimensions numbers together, whatever the number of rows.
    parts = tiles.join(F.broadcast(slices), "block").select("tile", _partial_distances("data", "centroids").alias("part"))
    found = parts.groupBy("tile").agg(F.collect_list("part").alias("parts")).select("tile", _nearest(clusters)("parts").alias("n"))
    return found.select("tile", "n.*")


def _moved(tiles: DataFrame, assigned: DataFrame, slices: DataFrame) -> DataFrame:
    """The slices with every centroid at the mean of its rows, rounded down; empty ones stay."""
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for frame in frames:
            for block, raw, cluster in zip(frame["block"], frame["data"], frame["cluster"]):
                rows = np.frombuffer(raw, "<i4").reshape(len(cluster), -1)
                for c in np.unique(cluster):
                    mine = rows[cluster == c]
                    n, s = total.get((block, c), (0, 0))
                    total[block, c] = n + len(mine), s + mine.sum(0, dtype=np.int64)
        yield pd.DataFrame([(b, c, n, s) for (b, c), (n, s) in total.items()], columns=["block", "cluster", "n", "s"])

    means = (tiles.join(assigned, "tile").select("block", "data", "cluster")
             .mapInPandas(sums, "block int, cluster int, n bigint, s array<bigint>")
             .select("block", "cluster", "n", F.posexplode("s").alias("at", "total"))
             .groupBy("block", "cluster", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .selectExpr("block", "cluster", "at", "(total - pmod(total, n)) div n as mean"))
    old = (slices.select("block", F.posexplode("centroids").alias("cluster", "c"))
           .select("block", "cluster", F.posexplode("c").alias("at", "value")))
    new = (old.join(means, ["block", "cluster", "at"], "left")
           .groupBy("block", "cluster").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("mean", "value").alias("v")))).alias("c"))
           .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("cluster", F.col("c.v").alias("v")))).alias("c")))
    return new.select("block", F.col("c.v").alias("centroids"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    dimensions: int = DIMENSIONS, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vec_id, embedding``: the rows as ``vec_id, cluster, distance`` and the final centroids.

    Distances are squared and in scaled whole numbers; a tie goes to the smaller cluster number.
    Vectors that are null, of another length, or hold null, infinite or huge components (see
    ``LARGEST``) take no part.  Repeated rows count as often as they occur.  Fewer vectors than
    ``clusters`` make as many clusters as there are vectors.  Centroids are ``cluster, centroid``.
    """
    rows = whole_vectors(vectors, dimensions, scale)
    slices = freeze(_first_slices(rows, clusters, block, dimensions))
    clusters = slices.agg(F.max(F.size("centroids"))).first()[0] or clusters
    tiles = _tiles(rows, clusters, block)
    for _ in range(rounds):
        slices = freeze(_moved(tiles, _assigned(tiles, slices, clusters), slices))
    members = (tiles.filter("block = 0").join(_assigned(tiles, slices, clusters), "tile")
               .select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance"))))
    centroids = (slices.select("block", F.posexplode("centroids").alias("cluster", "c"))
                 .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("block", "c"))).alias("parts"))
                 .select("cluster", F.flatten("parts.c").alias("centroid")))
    return freeze(members), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster with its distance, the inertia of the cluster and of all, and the centroid's hash."""
    members, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    # One row per cluster, so the window and the broadcast are small.
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    hashes = centroids.select("cluster", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(sums.join(hashes, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
