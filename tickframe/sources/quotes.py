"""Vendor bar downloads and the live bars table.

Every download (a *pull*) returns about six months of daily bars for one
ticker; the same bar arrives again in later pulls, revised when the day was
unfinished or a split adjusted history.  The live bars table keeps one row
per ``(symbol, bar_date)``: the version from the latest pull, ties to the
larger ``pull_id``.

Merging is a grouped ``max_by`` on ``(symbol, bar_date)``.  It aggregates
partially before the shuffle, so a ticker that dominates the pulls costs a
few rows per trading day rather than a hot partition, and it is idempotent:
merging a table with any subset of pulls it already holds changes nothing.
An upsert adds only its own bars to the live table, as a numbered version.
Readers merge the versions, and every ``WHOLE_EVERY``-th one holds all bars, so
a small upsert stays cheap and a read never merges many.  No version is
overwritten while it may be read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import columns as C
from tickframe.schema import LIVE_BAR_COLUMNS

PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def latest_versions(pulls: DataFrame) -> DataFrame:
    """One row per ``(symbol, bar_date)``: the whole row of the latest ``(fetched_at, pull_id)``."""
    order = F.struct("fetched_at", "pull_id")
    row = F.struct(*[F.col(c) for c in VALUE_COLUMNS + ["fetched_at", "pull_id"]])
    merged = pulls.groupBy("symbol", "bar_date").agg(F.max_by(row, order).alias("_w"))
    return merged.select("symbol", "bar_date", *[F.col(f"_w.{c}").alias(c)
                                                 for c in VALUE_COLUMNS + ["fetched_at", "pull_id"]])


def inf_to_null(pulls: DataFrame) -> DataFrame:
    """Prices that are infinite or NaN become NULL; nothing is dropped."""
    return pulls.withColumns({c: C.finite(c) for c in PRICE_COLUMNS})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN or infinite double."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = cond & c.isNotNull()
        if f.dataType.simpleString() in ("double", "float"):
            cond = cond & C.finite(c).isNotNull()
    return df.where(cond)


def trailing_period(live: DataFrame, symbols=None, months: int = 6, as_of=None) -> DataFrame:
    """Bars of the chosen tickers dated after ``as_of`` minus ``months`` and not after ``as_of``.

    ``as_of`` defaults to the latest ``bar_date`` in ``live`` (one aggregate).
    Month arithmetic clamps the day to the month's end.
    """
    if as_of is None:
        as_of = live.agg(F.max("bar_date")).collect()[0][0]
        if as_of is None:
            return live.limit(0)
    out = live.where((F.col("bar_date") > F.add_months(F.lit(as_of), -months))
                     & (F.col("bar_date") <= F.lit(as_of)))
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out


# --- versioned live table -------------------------------------------------

WHOLE_EVERY = 16
_VERSION = re.compile(r"^v=(\d+)(-whole)?$")


def _versions(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """Folder names of the newest version that holds all bars and of those after it, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(path)
                   if _VERSION.match(st.getPath().getName())
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    names = [n for n in names if before is None or _number(n) < before]
    whole = [i for i, n in enumerate(names) if n.endswith("-whole")]
    return names[whole[-1]:] if whole else names


def _number(name: str) -> int:
    return int(_VERSION.match(name).group(1))


def _merged(spark: SparkSession, table: str, names: list[str]) -> DataFrame | None:
    if not names:
        return None
    rows = spark.read.parquet(*[f"{table}/{n}" for n in names])
    return rows if len(names) == 1 else latest_versions(rows)


def read_live(spark: SparkSession, table: str) -> DataFrame | None:
    """The current bars of the live table; ``None`` if nothing was written yet."""
    return _merged(spark, table, _versions(spark, table))


def upsert(spark: SparkSession, table: str, pulls: DataFrame, version: int | None = None) -> DataFrame:
    """Add the latest bars of ``pulls`` to the live table and return the merged table.

    ``version`` names the version to write: a stream passes its batch id, so a
    replayed batch writes the same version again.
    """
    earlier = _versions(spark, table, version)
    if version is None:
        version = _number(earlier[-1]) + 1 if earlier else 0
    incoming, name = latest_versions(pulls.select(*LIVE_BAR_COLUMNS)), f"v={version:012d}"
    if len(earlier) >= WHOLE_EVERY:
        base = _merged(spark, table, earlier).select(*LIVE_BAR_COLUMNS)
        incoming, name, earlier = latest_versions(base.unionByName(incoming.select(*LIVE_BAR_COLUMNS))), f"{name}-whole", []
    incoming.write.mode("overwrite").parquet(f"{table}/{name}")
    return _merged(spark, table, [*earlier, name])
