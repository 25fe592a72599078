"""Prediction-service request bodies: validation and unpacking.

A valid body is a JSON object whose key ``features`` (exact case) holds a
flat array of exactly ``k`` JSON numbers; other keys are ignored, repeated ones
too, and of a repeated ``features`` the last counts.  Spark's ``from_json`` reads
that one key as a VARIANT, so validation is a JVM-side projection; a malformed
body keeps its row and gets an ``error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error text of a body that is not a valid feature request.
MALFORMED = "malformed request"

# Spark's JSON reader takes single quotes and NaN unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def parse_feature_bodies(df: DataFrame, body: str = "body", k: int = 15) -> DataFrame:
    """Add ``features`` (``array<double>`` of length ``k``, NULL when invalid) and ``error``."""
    # The parser stops after the first value.  Only a lone value is also valid both as the
    # single item of a list and as the value of a key.
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<struct<features:variant>>", STRICT)
    keyed = F.from_json(F.concat(F.lit('{"b":'), F.col(body), F.lit("}")), "struct<b:struct<features:variant>>", STRICT)
    parsed = df.withColumn("_v", F.when(F.size(listed) == 1, keyed["b"]["features"]))
    parsed = parsed.withColumn("_arr", F.try_variant_get("_v", "$", "array<variant>"))
    elem_types = F.transform("_arr", lambda e: F.schema_of_variant(e))
    values = F.transform("_arr", lambda e: F.try_variant_get(e, "$", "double"))
    all_numbers = F.forall(elem_types, lambda t: t.rlike(NUMERIC_VARIANT))
    all_finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                          & (F.abs(x) != F.lit(float("inf"))))
    valid = F.col("_arr").isNotNull() & (F.size("_arr") == k) & all_numbers & all_finite
    error = F.when(~F.coalesce(valid, F.lit(False)), F.lit(MALFORMED))
    parsed = parsed.withColumn("error", error)
    parsed = parsed.withColumn("features", F.when(F.col("error").isNull(), values))
    return parsed.drop("_v", "_arr")


def unpack(features: str, names: list[str]) -> dict[str, Column]:
    """Map each name to the element of ``features`` at its position."""
    return {n: F.col(features)[i] for i, n in enumerate(names)}
