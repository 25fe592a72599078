"""Panel-wide running totals without funnelling rows through one task.

A window with no partition puts every row on one task.  Running totals over
a stacked panel (positions, equity, running peaks) are instead computed in
three levels: within each group (a ticker or a date) by a partitioned
window; across groups by a prefix over a one-row-per-group summary; and that
summary's prefix in turn in two levels, over range-partitioned blocks of
groups.  The summary's block ids come from a range exchange and are frozen
with a checkpoint, so a recomputed stage cannot move a group to another
block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import freeze

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def exclusive_prefix(groups: DataFrame, order: list[str], specs: dict[str, tuple[str, str]],
                     blocks: int | None = None) -> DataFrame:
    """Add exclusive prefix aggregates over the rows of ``groups`` in ``order``.

    ``specs`` maps an output column to ``(input column, "sum" | "max" | "min")``;
    the output holds the aggregate over all rows strictly before the row
    (NULL for the first row of a ``max``/``min``, 0 for a ``sum``).
    ``groups`` should hold one row per group: a summary, not the data.
    """
    spark = groups.sparkSession
    n_blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = groups.repartitionByRange(n_blocks, *order).withColumn(
        "_blk", F.spark_partition_id())
    ranged = freeze(ranged)
    in_block = Window.partitionBy("_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    cols = {}
    for out, (src, how) in specs.items():
        cols[f"_in_{out}"] = _AGG[how](src).over(in_block)
    ranged = ranged.withColumns(cols)
    totals = ranged.groupBy("_blk").agg(
        *[_AGG[how](src).alias(f"_tot_{out}") for out, (src, how) in specs.items()])
    # One row per block: the prefix over blocks is bounded by the block count.
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "_blk", *[_AGG[how](f"_tot_{out}").over(earlier).alias(f"_pre_{out}")
                  for out, (src, how) in specs.items()])
    joined = ranged.join(F.broadcast(totals), "_blk", "left")
    result = {}
    for out, (src, how) in specs.items():
        inner, outer = F.col(f"_in_{out}"), F.col(f"_pre_{out}")
        if how == "sum":
            result[out] = F.coalesce(inner, F.lit(0)) + F.coalesce(outer, F.lit(0))
        elif how == "max":
            result[out] = F.greatest(inner, outer)
        else:
            result[out] = F.least(inner, outer)
    joined = joined.withColumns(result)
    drop = [c for c in joined.columns if c.startswith(("_in_", "_pre_", "_tot_"))] + ["_blk"]
    return joined.drop(*drop)


def stacked_position(df: DataFrame, group: str, order: str, name: str = "step") -> DataFrame:
    """0-based position of every row when rows are stacked in ``(group, order)`` order.

    Within-group positions come from a window partitioned by ``group``;
    group offsets from :func:`exclusive_prefix` over per-group counts.
    """
    local = df.withColumn("_pos", F.row_number().over(
        Window.partitionBy(group).orderBy(order)) - 1)
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix(counts, [group], {"_off": ("_n", "sum")}).select(group, "_off")
    out = local.join(offsets, group, "left")
    return out.withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint")).drop("_off", "_pos")
