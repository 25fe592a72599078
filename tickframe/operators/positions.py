"""Exact positions of rows in a total order, without a window over all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import freeze, shuffle_partitions

_SLOT_BITS = 33  # monotonically_increasing_id keeps the row number of a partition in its low bits


def in_order(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding ``_part`` and ``_row`` (0-based within the part).

    The two columns hold for this evaluation only: store the result before using them
    twice, because a repeated range exchange may cut the parts elsewhere.
    """
    ranged = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_id", F.monotonically_increasing_id())
    return numbered.withColumns({
        "_part": F.shiftright("_id", _SLOT_BITS).cast("int"),
        "_row": F.col("_id").bitwiseAND((1 << _SLOT_BITS) - 1),
    }).drop("_id")


def ordered_positions(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """``df`` with the 0-based place of each row in ``order``; the result is stored."""
    placed = freeze(in_order(df, order))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, so a single task and a broadcast suffice.
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(parts), "_part").withColumn(
        name, F.col("_before") + F.col("_row")).drop("_part", "_row", "_before")
