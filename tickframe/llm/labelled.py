"""Labelled rows for fitting a text model: a bounded, repeatable share of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitting_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Documents with a label, about ``most`` at the most: the columns of ``docs`` and ``_label``.

    Above ``most`` labelled ids, those with the smallest hashes are taken, so the choice
    depends on the ids alone.  Null labels don't count.  Only the fit sees this sample.
    """
    marked = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("_label"))
    share = min(1.0, most / max(1, marked.count()))
    if share < 1:
        marked = marked.filter(F.pmod(F.xxhash64("_labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(marked, F.col("doc_id") == F.col("_labelled")).drop("_labelled")


def flat_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A column of lists as one flat array and the length of each list."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
