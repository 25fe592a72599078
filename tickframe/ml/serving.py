"""Answers of any fitted pipeline to prediction-service requests, in batch or as a stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import signal_label
from tickframe.ml.pipeline import for_raw_values, selected_features
from tickframe.operators.requests import parse_feature_bodies, unpack


def answer_requests(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """``request_id, prediction, signal, error`` for every row of ``request_id, body``.

    The body lists the raw values of the model's selected features, in their order.  A body
    that does not keeps its row, with an ``error`` and no prediction.  All of it is one
    projection, so requests never influence each other and a stream gives the same answers.
    """
    names = selected_features(model)
    parsed = parse_feature_bodies(requests.select("request_id", "body"), "body", len(names))
    # A malformed body is scored as zeros, and its answer is dropped.
    values = [F.coalesce(value, F.lit(0.0)).alias(name) for name, value in unpack("features", names).items()]
    scored = for_raw_values(model).transform(parsed.select("request_id", "error", *values))
    answered = scored.select("request_id", F.when(F.col("error").isNull(), F.col("prediction")).cast("int").alias("prediction"), "error")
    return answered.select("request_id", "prediction",
                           F.when(F.col("error").isNull(), signal_label("prediction")).alias("signal"), "error")
