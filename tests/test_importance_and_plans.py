"""Permutation importance against brute force, and the shape of the main physical plans."""

from __future__ import annotations

import random

import pytest
from tickframe.plans import features
from tickframe.sources import price_lines as pl
from tickframe.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_panel_shuffles_lines_once_and_runs_no_python(spark, small):
    # The lines cross one exchange, on symbol, shared by every indicator
    # window; the other exchanges build the one-row-per-file verdict table,
    # which reaches the lines as a broadcast.
    plan = _plan(features.build_features(spark, small))
    lines_side, verdict_side = plan.split("BroadcastExchange", 1)
    assert lines_side.count("Exchange") == 1
    assert lines_side.count("Exchange hashpartitioning(symbol") == 1
    # Lines are combined before they leave their task, and no exchange is keyed by their dates.
    assert "partial_bitmap_construct_agg" in verdict_side
    exchanges = [line for line in verdict_side.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("date" in line for line in exchanges)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_prunes_columns(spark, small):
    lines = tables.price_lines(spark, small)
    plan = _plan(pl.count_price_files(lines))
    assert "ReadSchema: struct<file_path:string>" in plan or "struct<file_path:string>" in plan
