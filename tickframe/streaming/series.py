"""Keyed state: every ticker's merged bar series, kept current by the pulls of each micro-batch."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickframe.sources.quotes import VALUE_COLUMNS

_ORDER = ["fetched", "pull_id"]
_COLUMNS = ["bar_date", *_ORDER, *VALUE_COLUMNS]
_TYPES = "bar_date date, fetched bigint, pull_id bigint, " + ", ".join(f"{c} double" for c in VALUE_COLUMNS)
_STORE = "spark.sql.streaming.stateStore.providerClass"
_KEYED_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries inside with the state store that keyed state needs."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _KEYED_STORE)
    try:
        yield
    finally:
        spark.conf.set(_STORE, before) if before else spark.conf.unset(_STORE)


def _latest(bars: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """One row per key: the bar of the latest pull."""
    return bars.sort_values([*keys, *_ORDER], kind="stable").drop_duplicates(keys, keep="last")


class MergedSeries(StatefulProcessor):
    """Hold one ticker's current bars.  Of a ticker whose bars changed, the whole series comes out,
    with the first day that changed (``since``)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = [field.split() for field in _TYPES.split(", ")]
        self.series = handle.getValueState("series", ", ".join(f"{name} array<{kind}>" for name, kind in fields))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self.series.get()
        old = pd.DataFrame(dict(zip(_COLUMNS, held)) if held else {c: [] for c in _COLUMNS})
        now = old
        for frame in rows:  # one after the other, as a popular ticker may have many pulls
            now = _latest(pd.concat([now, frame[_COLUMNS]]) if len(now) else frame[_COLUMNS], ["bar_date"])
        before = old.set_index("bar_date")[VALUE_COLUMNS].reindex(now["bar_date"]).to_numpy(float)
        values = now[VALUE_COLUMNS].to_numpy(float)
        same = ((before == values) | (np.isnan(before) & np.isnan(values))).all(1) & now["bar_date"].isin(old["bar_date"]).to_numpy()
        self.series.update(tuple(now[c].tolist() for c in _COLUMNS))
        if not same.all():
            days = now["bar_date"]
            yield now[["bar_date", *VALUE_COLUMNS]].assign(symbol=key[0], since=days[~same].min(), first=days == days.min())

    def close(self) -> None:
        pass


def changed_series(pulls: DataFrame) -> DataFrame:
    """A stream of the tickers whose bars changed: ``symbol, bar_date``, the bar, ``since`` and ``first``."""
    def newest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _latest(frame, ["symbol", "bar_date"])

    bars = pulls.select("symbol", "bar_date", F.unix_micros("fetched_at").alias("fetched"), "pull_id",
                        *[F.col(c).cast("double").alias(c) for c in VALUE_COLUMNS])
    # Most bars come again in later pulls, so few are left to send to their ticker's task.
    fewer = bars.mapInPandas(newest, bars.schema)
    values = ", ".join(f"{c} double" for c in VALUE_COLUMNS)
    series = fewer.groupBy("symbol").transformWithStateInPandas(
        MergedSeries(), f"symbol string, bar_date date, {values}, since date, first boolean", "Update", "None")
    return series.withColumn("volume", F.col("volume").cast("bigint"))
