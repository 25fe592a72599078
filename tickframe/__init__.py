"""tickframe: next-day direction analytics for daily price series on Apache Spark.

The package turns raw per-ticker price files into a labelled indicator panel,
selects and scales features, trains and compares MLlib classifiers, validates
them on expanding time folds, backtests their signals and scores new data in
batch or with Structured Streaming.  Every job is a function from DataFrames
to DataFrames; the heavy lifting is done by Spark SQL and MLlib.
"""

from tickframe.schema import FEATURES

__all__ = ["FEATURES"]
