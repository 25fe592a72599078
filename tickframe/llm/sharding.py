"""Shards along a Hilbert curve, so that files can be skipped by several columns at once.

Each metadata column is quantised to equally filled steps; the steps are coordinates, and
the curve visits neighbouring cells one after the other.  Rows sorted by their place on the
curve and cut into equal runs give shards that each cover a small range of every column, so
the minima and maxima that Parquet keeps let a reader skip most of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.positions import in_order
from tickframe.operators.prefix import exclusive_prefix
from tickframe.session import scratch_path
from tickframe.sources.tables import read_table

DIMENSIONS = ("source", "lang", "n_chars")
BITS = 6
SHARDS = 40


def hilbert_index(coordinates: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates under ``2**bits``.

    From the coarsest bit down, each coordinate turns or mirrors the cell that the finer
    bits lie in; a Gray code of what is left gives the place.
    """
    x = [c.astype(np.int64) for c in coordinates]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & finer)
            x[0] = np.where(upper, x[0] ^ finer, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            place = place << 1 | ((c ^ flips) >> bit) & 1
    return place


def _text_edges(df: DataFrame, name: str, steps: int) -> list[str]:
    """Whole strings that cut a column into ``steps`` equally filled steps, in order."""
    values = df.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("_value")).agg(F.count("*").alias("_n"))
    counted = exclusive_prefix(values, ["_value"], {"_before": ("_n", "sum")})
    rows = df.agg(F.count(name)).first()[0]
    crossed = F.expr(f"least((_before + _n) * {steps} div {max(rows, 1)}, {steps - 1}) > _before * {steps} div {max(rows, 1)}")
    return sorted(r["_value"] for r in counted.filter(crossed).select("_value").collect())


def curve_place(df: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> Column:
    """Place of each row on the curve through ``dimensions``.  Nulls share the lowest step."""
    texts = {name for name, kind in df.dtypes if name in dimensions and kind == "string"}
    columns = [F.col(n) if n in texts else F.col(n).cast("double") for n in dimensions]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [n for n in dimensions if n not in texts]
    found = df.agg(*[F.percentile_approx(F.col(n).cast("double"), shares).alias(n) for n in numbers]).first() if numbers else {}
    edges = [np.array(_text_edges(df, n, 1 << bits), object) if n in texts else np.unique(np.array(found[n] or [], float))
             for n in dimensions]

    @F.pandas_udf("bigint")
    def place(*columns: pd.Series) -> pd.Series:
        steps = []
        for values, e in zip(columns, edges):
            known = values.notna().to_numpy()
            step = np.zeros(len(values), np.int64)
            step[known] = np.searchsorted(e, values[known].to_numpy(e.dtype), "right")
            steps.append(step)
        return pd.Series(hilbert_index(steps, bits))

    return place(*columns)


def hilbert_shards(docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The rows of ``docs`` with ``shard`` and ``slot`` (place in the shard, from 0).

    Row counts of shards differ by one at most; a small table leaves some shards empty.
    Rows at one place on the curve are ordered by text and id, so equal texts with equal
    metadata lie side by side.  Columns named ``shard`` or ``slot`` are replaced.
    """
    path = scratch_path(docs.sparkSession, "curve")
    placed = docs.withColumns({"_curve": curve_place(docs, dimensions), "_text": F.xxhash64("text")})
    in_order(placed, ["_curve", "_text", "doc_id"]).drop("_text").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    # One row per part: the number of rows in all parts before it.
    parts = rows.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         F.sum("_n").over(every).alias("_all"))
    place = F.col("_before") + F.col("_row")
    shard = F.expr(f"(_before + _row) * {shards} div _all")
    start = F.expr(f"(_shard * _all + {shards - 1}) div {shards}")
    return (rows.join(F.broadcast(parts), "_part").withColumn("_shard", shard)
            .withColumns({"shard": F.col("_shard").cast("int"), "slot": (place - start).cast("bigint")})
            .drop("_part", "_row", "_before", "_all", "_shard", "_curve"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to its own folder; rows already lie in order, so nothing is shuffled."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards and read back the shard of each:
    ``doc_id, size, text_crc32, law, shard, slot, grown_shard`` (null: shards are cut anew if there are more)."""
    placed, path = hilbert_shards(read_table(spark, folder, "documents")), scratch_path(spark, "shards")
    write_shards(placed, path)
    sharded = spark.read.schema(placed.schema).parquet(path)
    text = F.coalesce("text", F.lit(""))
    return sharded.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
