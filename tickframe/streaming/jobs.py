"""Structured Streaming jobs: request scoring, live bars upserts and live signals.

Sources are folders of Parquet files read with ``readStream`` (in file and
row order).  Progress lives in each query's checkpoint folder, so a stopped
query restarts where it left off:

* request scoring is stateless and appends to a Parquet sink, whose commit
  log makes each micro-batch land exactly once;
* the live bars table is upserted from ``foreachBatch``: batch ``b`` adds its
  own bars as version ``b``, so a replayed batch writes the same version again;
* live signals keep each ticker's merged bars in keyed state.  A batch touches
  only its own tickers: it recomputes their indicators and adds the signals
  from the first changed bar on to a log, in which they replace earlier ones.
  So revised bars (unfinished days, split adjustments) are honoured.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.ml.serving import answer_requests
from tickframe.operators import indicators as ind
from tickframe.operators.linear import LinearModel, score_rows
from tickframe.plans.scoring import score_requests_frame
from tickframe.sources import quotes as q
from tickframe.streaming.series import changed_series, keyed_state

SIGNAL_COLUMNS = ["symbol", "bar_date", "close", "rsi", "prediction", "signal"]


def read_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``folder`` (optionally filtered by ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_request_scoring(requests: DataFrame, model: LinearModel | PipelineModel, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Score request bodies as they arrive and append the answers to a Parquet sink.

    ``model`` is a saved linear model or any fitted pipeline.
    """
    answer = answer_requests if isinstance(model, PipelineModel) else score_requests_frame
    scored = answer(requests, model)
    writer = (scored.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_quote_merge(pulls: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of vendor pulls into the versioned live bars table."""
    spark = pulls.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        q.upsert(spark, table, batch, version=int(batch_id))

    writer = pulls.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _called(live: DataFrame, model: LinearModel) -> DataFrame:
    """Indicators over each ticker's whole series, the model's call, and whether the row is complete."""
    feats = ind.add_indicators(live.withColumnRenamed("bar_date", "date"))
    return score_rows(feats.withColumn("_complete", ind.complete_rows(feats)), model).withColumnRenamed("date", "bar_date")


def signals_for(live: DataFrame, model: LinearModel) -> DataFrame:
    """The model's call on every bar whose indicators over the ticker's whole merged series are complete."""
    return _called(live, model).where("_complete").select(*SIGNAL_COLUMNS)


def start_live_signals(pulls: DataFrame, model: LinearModel, signals_table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep per-ticker signals current as vendor pulls stream in; read them with ``read_signals``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        called = _called(batch, model)
        # A ticker's first bar is never complete; its row tells from which day on the batch counts.
        rows = called.where("first or (_complete and bar_date >= since)")
        values = [F.when(~F.col("first"), F.col(c)).alias(c) for c in SIGNAL_COLUMNS if c != "symbol"]
        rows = rows.select("symbol", *values, F.when(F.col("first"), F.col("since")).alias("since"))
        rows.write.mode("overwrite").parquet(f"{signals_table}/batch={int(batch_id)}")

    writer = changed_series(pulls).writeStream.outputMode("update").foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with keyed_state(pulls.sparkSession):
        return writer.start()


def read_signals(spark: SparkSession, signals_table: str) -> DataFrame:
    """The current signals: of every batch the rows that no later batch replaced."""
    log = spark.read.parquet(signals_table)
    later = Window.partitionBy("symbol").orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    # One row per ticker and batch.
    marks = log.where("bar_date is null").select("symbol", "batch", F.min("since").over(later).alias("replaced"))
    rows = log.where("bar_date is not null").drop("since").join(marks, ["symbol", "batch"])
    return rows.where("replaced is null or bar_date < replaced").select(*SIGNAL_COLUMNS)
