"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's target over
its source's size.  Laid end to end in one order, the expected copies of a source form a
running total; one random offset shifts it, and a document is taken once for each whole
number that its stretch crosses.  As the copies are equal, the running total before the
document at position ``p`` is ``p`` times the copies, so it needs no summing, and a
repeated run finds the same result whatever the partitioning.  The order is by size:
neighbours then make up for each other's rounding, and the words taken from a source miss
its target by little more than its longest document.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.positions import in_order
from tickframe.session import freeze, scratch_path
from tickframe.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all sizes, and the most that a source may grow.
TOTAL_SHARE, MOST_COPIES = 1.5, 2


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Targets are in proportion to the weights, but never above ``most`` times the source's
    size; what a full source leaves goes to the others by weight.  With sources sorted by
    the weight at which they fill up, the full ones come first, so one pass of running
    sums finds the common level of the rest.  The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_level", "_place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.orderBy("_level", "_place").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_place", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.get(cycle, F.col("_place") % len(weights)))
        .withColumn("_most", F.col("source_size") * float(most))
        .withColumn("_level", F.col("_most") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everyone) * min(total_share, float(most))
                    - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        .withColumn("_rate", F.col("_left") / F.sum("_weight").over(onwards))
        .withColumn("_common", F.first(F.when(F.col("_rate") <= F.col("_level"), F.col("_rate")),
                                       ignorenulls=True).over(everyone))
    )
    target = F.least(F.col("_most"), F.coalesce(F.col("_common") * F.col("_weight"), F.col("_most")))
    return sources.select("source", "source_size", target.alias("target"))


def mix_copies(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS,
               total_share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    Null texts and texts without words have size 0 and add no words, however often they are
    taken.  Documents without a source form a source of their own, the last.  Repeated rows
    are documents of their own.  An empty table gives an empty result.
    """
    return _with_copies(freeze(_placed(docs, seed)), seed, weights, total_share, most).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def _placed(docs: DataFrame, seed: int, *carried: Column) -> DataFrame:
    """``doc_id, source, size`` of all documents in the order of the running total, and what is ``carried``."""
    tie = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select("doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *carried)
    return in_order(sized.withColumn("_tie", tie), ["source", "size", "_tie", "doc_id"]).drop("_tie")


def _with_copies(placed: DataFrame, seed: int, weights: tuple[int, ...], total_share: float, most: int) -> DataFrame:
    """Stored rows of ``_placed`` with ``source_size``, ``target`` and ``copies``."""
    # A source may span several parts: its position starts after its rows in earlier parts.
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (placed.groupBy("source", "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
             .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")))
    # One offset per source; twenty bits keep its sum with a position exact in a double.
    offset = F.xxhash64(F.lit(seed), F.col("s.source")).bitwiseAND((1 << 20) - 1) / float(1 << 20)
    targets = source_targets(placed, weights, total_share, most)
    rates = (spans.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
             .select(F.col("s.source").alias("_source"), F.col("_part").alias("_in"), "_start",
                     "source_size", "target", offset.alias("_offset")))
    joined = placed.join(rates, (F.col("_part") == F.col("_in")) & F.col("source").eqNullSafe(F.col("_source")))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("_start") + F.col("_row")
    copies = F.floor(F.col("_offset") + (place + 1) * each) - F.floor(F.col("_offset") + place * each)
    return joined.withColumn("copies", copies.cast("long"))


def mix_documents(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS,
                  total_share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    Whole rows are numbered, so those that share a ``doc_id`` or have none get copies of their own.
    """
    path = scratch_path(docs.sparkSession, "mix")
    _placed(docs, seed, F.struct(*[docs[c] for c in docs.columns]).alias("_document")).write.parquet(path)
    taken = _with_copies(docs.sparkSession.read.parquet(path), seed, weights, total_share, most).filter("copies > 0")
    return taken.select("_document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("_document.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all documents takes from each: ``doc_id, size, source_size, target, taken``."""
    mix = mix_copies(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
