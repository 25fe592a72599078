"""Column expressions used across the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.  Division goes through ``try_divide`` because
Spark's ANSI mode raises on a zero divisor, and every derived value goes
through :func:`finite` because the jobs treat NaN and infinity as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.schema import MISSING_TOKENS

# Text forms accepted as numbers in a price file: optional sign, digits with an
# optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

POS_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """``c`` where it is a finite number, else NULL."""
    c = col(c)
    # NaN compares above every number and infinity is not below itself.
    return F.when(F.abs(c) < F.lit(POS_INF), c)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL for a NULL side, a zero divisor or a non-finite result."""
    return finite(F.try_divide(col(num).cast("double"), col(den).cast("double")))


def relative_change(cur: str | Column, prev: str | Column) -> Column:
    """``cur / prev - 1``; NULL when either is NULL or ``prev`` is 0."""
    return finite(ratio(cur, prev) - F.lit(1.0))


def clip(c: str | Column, lo: float = -10.0, hi: float = 10.0) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (``greatest``/``least`` would not)."""
    c = col(c)
    return F.when(c > lo, F.when(c < hi, c).otherwise(F.lit(hi))).otherwise(
        F.when(c.isNotNull(), F.lit(lo)))


def signal_label(prediction: str | Column) -> Column:
    """1 becomes ``UP``, 0 becomes ``DOWN``; NULL stays NULL."""
    p = col(prediction)
    return F.when(p == 1, F.lit("UP")).when(p.isNotNull(), F.lit("DOWN"))


def is_missing_text(c: str | Column) -> Column:
    """True for a NULL or empty field or one of the missing-value tokens."""
    c = col(c)
    return c.isNull() | (c == "") | c.isin(MISSING_TOKENS)


def parse_decimal(c: str | Column) -> Column:
    """Double value of a decimal field; NULL when missing or not a decimal number."""
    c = col(c)
    return F.when(~is_missing_text(c) & c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_integer(c: str | Column) -> Column:
    """Bigint value of an integer field; NULL when missing or not an integer."""
    c = col(c)
    return F.when(~is_missing_text(c) & c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_iso_date(c: str | Column) -> Column:
    """Date of a ``yyyy-MM-dd`` field; NULL when missing or not a valid date."""
    c = col(c)
    return F.when(~is_missing_text(c) & c.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(c, "yyyy-MM-dd"))


def bad_decimal(c: str | Column) -> Column:
    """True when a present field is not a decimal number."""
    c = col(c)
    return ~is_missing_text(c) & ~c.rlike(DECIMAL_PATTERN)


def bad_integer(c: str | Column) -> Column:
    """True when a present field is not an integer."""
    c = col(c)
    return ~is_missing_text(c) & ~c.rlike(INTEGER_PATTERN)


def bad_iso_date(c: str | Column) -> Column:
    """True when a present field is not a valid ``yyyy-MM-dd`` date."""
    c = col(c)
    return ~is_missing_text(c) & parse_iso_date(c).isNull()


def any_true(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def all_true(cols: list[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c
    return out
