"""The labelled indicator panel and the row-level steps that prepare it for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import columns as C
from tickframe.operators import indicators as ind
from tickframe.operators.prefix import stacked_position
from tickframe.schema import BAR_COLUMNS, FEATURES, PANEL_COLUMNS


def build_features(bars: DataFrame) -> DataFrame:
    """Bars with all 18 indicators, keeping only complete rows; no label.

    A ticker with no gaps or flat stretches loses exactly its first 19 bars.
    """
    df = ind.add_indicators(bars)
    df = df.where(ind.complete_rows(df))
    return df.select(*BAR_COLUMNS, *FEATURES)


def labelled_features(bars: DataFrame) -> DataFrame:
    """Label first (on the full series), then the 18 indicators, then complete rows only."""
    df = ind.add_label(bars)
    df = ind.add_indicators(df)
    df = df.where(ind.complete_rows(df))
    return df.select(*PANEL_COLUMNS)


def tail_per_symbol(df: DataFrame, n: int = 600, key: str = "symbol", order: str = "date") -> DataFrame:
    """Each ticker's ``n`` latest rows (all if fewer).

    Spark turns the ``row_number() <= n`` filter into a per-partition group
    limit, so rows beyond the tail are discarded before the window is built.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= n).drop("_rk")


def build_panel(bars: DataFrame, tail: int | None = 600) -> DataFrame:
    """The training panel: label, indicators, complete rows, then each ticker's last ``tail`` rows.

    ``tail=None`` gives the analytics page's panel (no tail).
    """
    panel = labelled_features(bars)
    if tail is not None:
        panel = tail_per_symbol(panel, tail)
    return panel


def select_features(panel: DataFrame) -> DataFrame:
    """Key, the 18 features in standard order, then the label."""
    return panel.select("symbol", "date", *FEATURES, "target")


def clip_features(panel: DataFrame, lo: float = -10.0, hi: float = 10.0) -> DataFrame:
    """Every feature clamped to ``[lo, hi]``; NULL stays NULL; key and label kept."""
    return panel.select("symbol", "date", *[C.clip(f, lo, hi).alias(f) for f in FEATURES], "target")


def with_clipped(panel: DataFrame, lo: float = -10.0, hi: float = 10.0, suffix: str = "") -> DataFrame:
    """The panel with each feature replaced (or, with ``suffix``, joined) by its clipped value."""
    if suffix:
        return panel.withColumns({f + suffix: C.clip(f, lo, hi) for f in FEATURES})
    return panel.withColumns({f: C.clip(f, lo, hi) for f in FEATURES})


def panel_ordinal(panel: DataFrame) -> DataFrame:
    """``step``: 0-based position in ``(symbol, date)`` order across the stacked panel."""
    return stacked_position(panel, "symbol", "date", "step")


def holdout_split(panel: DataFrame, frac: float = 0.8) -> DataFrame:
    """Mark the first ``floor(frac * N)`` stacked rows ``train`` and the rest ``test``.

    Rows are stacked in ``(symbol, date)`` order, so the cut separates
    tickers, not dates.  Adds ``step`` and ``split``.
    """
    stacked = panel_ordinal(panel)
    n = panel.count()
    cut = int(frac * n)
    return stacked.withColumn(
        "split", F.when(F.col("step") < cut, F.lit("train")).otherwise(F.lit("test")))


def sample_key(seed: int, *cols: str):
    """A 64-bit hash of the seed and the row key: a random but repeatable order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def cap_sample(train: DataFrame, n: int = 500_000, seed: int = 42,
               key=("symbol", "date"), bucket_bits: int = 16) -> DataFrame:
    """Exactly ``n`` distinct rows of ``train`` (all when there are no more than ``n``).

    Each row gets a repeatable hash of ``(seed, key)``; the ``n`` smallest
    hashes win, so every row is equally likely and the draw does not depend
    on partitioning.  The cut-off is found from counts per hash bucket (top
    ``bucket_bits`` bits), so only the one bucket that straddles the cut is
    ordered; no task sees all rows.
    """
    total = train.count()
    if total <= n:
        return train
    hashed = train.withColumn("_h", sample_key(seed, *key))
    hashed = hashed.withColumn("_b", F.shiftrightunsigned("_h", 64 - bucket_bits))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("c")).orderBy("_b").collect()
    taken, cut_bucket, need = 0, None, 0
    for row in counts:
        if taken + row["c"] >= n:
            cut_bucket, need = row["_b"], n - taken
            break
        taken += row["c"]
    # The straddling bucket holds about rows / 2**bucket_bits rows.
    edge = (hashed.where(F.col("_b") == cut_bucket)
            .orderBy(F.col("_h").bitwiseXOR(F.lit(-(1 << 63))), *key).limit(need))
    below = hashed.where(F.col("_b") < cut_bucket)
    return below.unionByName(edge).drop("_h", "_b")


def narrow_types(panel: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """The narrowest type for each numeric panel column (one aggregation pass).

    A double column becomes ``float`` when rounding every value to single
    precision moves none by more than ``tolerance``; an integer column the
    smallest of ``tinyint``, ``smallint``, ``int``, ``bigint`` that holds its
    range.  NULLs are ignored; an all-NULL column keeps its type.
    """
    numeric = [(f.name, f.dataType.simpleString()) for f in panel.schema.fields
               if f.dataType.simpleString() in ("double", "float", "bigint", "int", "smallint", "tinyint")]
    aggs = []
    for name, typ in numeric:
        c = F.col(name)
        if typ in ("double", "float"):
            aggs.append(F.max(F.abs(c - c.cast("float").cast("double"))).alias(f"{name}__err"))
            aggs.append(F.count(c).alias(f"{name}__n"))
        else:
            aggs.append(F.min(c).alias(f"{name}__min"))
            aggs.append(F.max(c).alias(f"{name}__max"))
    stats = panel.agg(*aggs)
    rows = []
    for name, typ in numeric:
        if typ in ("double", "float"):
            err, cnt = F.col(f"{name}__err"), F.col(f"{name}__n")
            t = (F.when(cnt == 0, F.lit(typ)).when(err <= tolerance, F.lit("float"))
                 .otherwise(F.lit("double")))
        else:
            lo, hi = F.col(f"{name}__min"), F.col(f"{name}__max")
            t = F.lit(typ)
            for cand, bound in (("bigint", 63), ("int", 31), ("smallint", 15), ("tinyint", 7)):
                t = F.when((lo >= -(1 << bound)) & (hi <= (1 << bound) - 1), F.lit(cand)).otherwise(t)
            t = F.when(lo.isNull(), F.lit(typ)).otherwise(t)
        rows.append(F.struct(F.lit(name).alias("column"), t.alias("type")))
    return stats.select(F.inline(F.array(*rows)))


def apply_narrow_types(panel: DataFrame, types: DataFrame) -> DataFrame:
    """Cast the panel's columns to the types chosen by :func:`narrow_types`."""
    chosen = {r["column"]: r["type"] for r in types.collect()}
    return panel.withColumns({c: F.col(c).cast(t) for c, t in chosen.items()})
