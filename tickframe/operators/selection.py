"""Feature selection and scaling fitted on training rows.

Every statistic is one grouped aggregate over the training rows (a map-side
combine per class), so its cost is one pass whatever the row count; the
results are a handful of numbers per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.positions import ordered_positions
from tickframe.schema import FEATURES


def anova_f(train: DataFrame, features=FEATURES, label: str = "target") -> DataFrame:
    """One-way ANOVA F score of each feature against the label: ``feature, f_score``.

    ``F = (SSB / (c - 1)) / (SSW / (n - c))`` for ``c`` label values present;
    NULL for a constant column or fewer than two classes, +inf when only the
    within-class spread is 0.
    """
    aggs = []
    for f in features:
        aggs += [F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__m"), F.var_pop(f).alias(f"{f}__v"),
                 F.min(f).alias(f"{f}__lo"), F.max(f).alias(f"{f}__hi")]
    per_class = train.groupBy(label).agg(*aggs)
    long = per_class.select(label, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("idx"), F.col(f"{f}__n").alias("n"),
                 F.col(f"{f}__m").alias("m"), F.col(f"{f}__v").alias("v"),
                 F.col(f"{f}__lo").alias("lo"), F.col(f"{f}__hi").alias("hi"))
        for i, f in enumerate(features)]))).where(F.col("n") > 0)
    w = Window.partitionBy("feature")
    long = long.withColumn("gm", F.sum(F.col("n") * F.col("m")).over(w) / F.sum("n").over(w))
    stats = long.groupBy("feature", "idx").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("c"),
        F.sum(F.col("n") * (F.col("m") - F.col("gm")) ** 2).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"),
        (F.min("lo") == F.max("hi")).alias("constant"), F.bool_and(F.col("lo") == F.col("hi")).alias("pure"))
    between = F.col("ssb") / (F.col("c") - 1)
    within = F.col("ssw") / (F.col("n") - F.col("c"))
    score = (F.when((F.col("c") < 2) | F.col("constant"), F.lit(None))
             .when(F.col("pure"), F.lit(float("inf")))
             .otherwise(between / within)).cast("double")
    names = train.sparkSession.createDataFrame(list(enumerate(features)), "idx int, feature string")
    return names.join(stats.select("feature", score.alias("f_score")), "feature", "left").select(
        "feature", "f_score")


def select_k_best(scores: DataFrame, k: int = 15, features=FEATURES) -> DataFrame:
    """The ``k`` best features by F score (NULL last; ties to the later feature).

    Returns ``feature, index, position`` in standard order.
    """
    names = scores.sparkSession.createDataFrame(list(enumerate(features)), "index int, feature string")
    ranked = names.join(scores, "feature").withColumn("_rk", F.row_number().over(
        Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("index").desc())))
    kept = ranked.where(F.col("_rk") <= k)
    return kept.select("feature", "index", (F.row_number().over(Window.orderBy("index")) - 1)
                       .cast("int").alias("position"))


def selected_names(chosen: DataFrame) -> list[str]:
    """Selected feature names in standard order (a few rows to the driver)."""
    return [r["feature"] for r in chosen.orderBy("index").collect()]


def scaling_stats(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """``feature -> (mean, sd)`` over the training rows, population sd, 0 replaced by 1."""
    row = train.agg(*[c for f in features for c in
                      (F.avg(f).alias(f"{f}__m"), F.stddev_pop(f).alias(f"{f}__s"))]).collect()[0]
    out = {}
    for f in features:
        m, s = row[f"{f}__m"], row[f"{f}__s"]
        out[f] = (float(m) if m is not None else 0.0, float(s) if s else 1.0)
    return out


def standardized(col: Column, mean: float, sd: float) -> Column:
    return (col - F.lit(mean)) / F.lit(sd)


def class_weights(train: DataFrame, label: str = "target") -> dict[int, float]:
    """``label -> n / (c * n_label)`` from the class counts (one tiny aggregate)."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, c = sum(counts.values()), len(counts)
    return {y: total / (c * n) for y, n in counts.items()}


def weight_column(weights: dict[int, float], label: str = "target") -> Column:
    out = None
    for y, w in sorted(weights.items()):
        out = (F.when(F.col(label) == y, F.lit(w)) if out is None
               else out.when(F.col(label) == y, F.lit(w)))
    return out


def walk_forward_folds(rows: DataFrame, n_splits: int = 5) -> DataFrame:
    """Expanding time folds over ``rows`` ordered by ``(date, symbol)``.

    With ``s = n div (n_splits + 1)``, fold ``i`` tests positions
    ``[n - (n_splits - i) s, n - (n_splits - 1 - i) s)`` and trains on every
    earlier position.  Returns ``fold, symbol, date, role`` (later rows absent).
    Positions come from a range exchange on both columns, so neither a task nor a
    date has to hold more than its share of the rows.
    """
    pos = ordered_positions(rows.select("symbol", "date"), ["date", "symbol"], "_p")
    n = pos.count()
    s = n // (n_splits + 1)
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.lit(n) - (F.lit(n_splits) - F.col("fold")) * F.lit(s)
    end = start + F.lit(s)
    return (folds.where(F.col("_p") < end)
            .select(F.col("fold").cast("int").alias("fold"), "symbol", "date",
                    F.when(F.col("_p") >= start, F.lit("test")).otherwise(F.lit("train")).alias("role")))
