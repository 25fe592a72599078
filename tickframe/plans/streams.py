"""Streaming jobs run over a data folder until every available row is processed.

Each job reads its table as a stream, processes everything available, and
returns the final sink table.  Sinks and checkpoints go to fresh folders
under the session's checkpoint folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.linear import load_linear_model
from tickframe.plans import live, scoring
from tickframe.session import scratch_path
from tickframe.sources import quotes as q
from tickframe.sources import tables
from tickframe.streaming import jobs


def source_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger=None) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of files.

    A stream's plain path must be a folder; a pattern (here of one name) may match a file too.
    """
    schema = tables.read_table(spark, root, name).schema
    path = tables.table_path(root, name)
    return jobs.read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema,
                            max_files_per_trigger=max_files_per_trigger)


def score_request_stream(spark: SparkSession, root: str, model_id: int = 1,
                         sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Score prediction-service bodies as a stream; the sink equals the batch scoring."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    sink = sink or scratch_path(spark, "scored_requests")
    checkpoint = checkpoint or scratch_path(spark, "scored_requests_checkpoint")
    query = jobs.start_request_scoring(source_stream(spark, root, "score_requests"), model, sink, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(sink)


def quote_merge_stream(spark: SparkSession, root: str, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Upsert vendor pulls into the live bars table as they stream in."""
    table = table or scratch_path(spark, "live_bars")
    checkpoint = checkpoint or scratch_path(spark, "live_bars_checkpoint")
    query = jobs.start_quote_merge(source_stream(spark, root, "quote_pulls"), table, checkpoint)
    query.awaitTermination()
    out = q.read_live(spark, table)
    return out if out is not None else live.merged_bars(spark, root).limit(0)


def live_signal_stream(spark: SparkSession, root: str, model_id: int = 1,
                       signals_table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Per-ticker indicators and a signal for every complete live bar, kept current by a stream."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    signals_table = signals_table or scratch_path(spark, "live_signals")
    checkpoint = checkpoint or scratch_path(spark, "live_signals_checkpoint")
    query = jobs.start_live_signals(source_stream(spark, root, "quote_pulls"), model, signals_table, checkpoint)
    query.awaitTermination()
    if tables.quote_pulls(spark, root).isEmpty():
        return jobs.signals_for(live.merged_bars(spark, root), model).limit(0)
    return jobs.read_signals(spark, signals_table)


def live_signal_batch(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """The batch result the live signal stream must equal."""
    model = load_linear_model(tables.model_params(spark, root), model_id)
    return jobs.signals_for(live.merged_bars(spark, root), model)


SCORED_REQUESTS_SQL = scoring.SCORED_REQUESTS_SQL
MERGED_BARS_SQL = live.MERGED_BARS_SQL

LIVE_SIGNALS_SQL = "WITH " + live._MERGED_CTE + """,
whole AS (
  SELECT symbol, bar_date AS date, open, high, low, close, volume, CAST(NULL AS BIGINT) AS open_int,
         false AS needs_open_int FROM merged
),""" + live.oracle.indicator_ctes("whole") + f""",
kept AS (SELECT * FROM f_all WHERE {live.oracle.COMPLETE_ROWS}),
called AS (
  SELECT u.symbol, u.date, any_value(u.close) AS close, any_value(u.rsi_raw) AS rsi,
         CASE WHEN any_value(mp.intercept) + sum(mp.weight * (u.x - mp.mean) / mp.scale) > 0 THEN 1 ELSE 0 END AS prediction
  FROM (UNPIVOT (SELECT symbol, date, close, rsi AS rsi_raw, {live.oracle.FEATURE_LIST} FROM kept)
        ON {live.oracle.FEATURE_LIST} INTO NAME feature VALUE x) u
  JOIN (SELECT DISTINCT * FROM model_params WHERE model_id = 1) mp ON mp.feature = u.feature
  GROUP BY u.symbol, u.date
)
SELECT symbol, date AS bar_date, close, rsi, CAST(prediction AS INTEGER) AS prediction,
       CASE WHEN prediction = 1 THEN 'UP' ELSE 'DOWN' END AS signal FROM called"""
