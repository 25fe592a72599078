"""Column names and fixed vocabularies shared by every job."""

from __future__ import annotations

# The 18 indicator features in their standard order.  The order decides ties
# in feature selection and the layout of request vectors.
FEATURES = [
    "ret", "ma5", "ma10", "ma_ratio", "volatility", "momentum", "price_range",
    "volume_change", "lag1", "lag2", "ema12", "ema26", "macd", "rsi",
    "bb_upper", "bb_lower", "oc_spread", "hl_spread",
]

# Typed bar columns of a price series.
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "open_int"]

# Bar columns, label and features of the analytics panel.
PANEL_COLUMNS = BAR_COLUMNS + ["target"] + FEATURES

# Header names every price file must carry (exact case).
REQUIRED_HEADER_FIELDS = ["Date", "Open", "High", "Low", "Close", "Volume"]

# Field texts that a price file uses for a missing value (besides an empty field).
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# Suffix removed from a price file's name to give its ticker.
SYMBOL_SUFFIX = ".us.txt"

# Extension that marks a price file.
PRICE_FILE_EXTENSION = ".txt"

# Columns of the live (vendor) bars table.
LIVE_BAR_COLUMNS = [
    "symbol", "bar_date", "open", "high", "low", "close", "volume", "fetched_at", "pull_id",
]


def feature_index(name: str) -> int:
    """0-based standard index of a feature name."""
    return FEATURES.index(name)
