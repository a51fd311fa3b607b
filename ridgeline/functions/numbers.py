"""Numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  "4.8E-01" and "2001.0" match; "NA",
# "NaN", "Infinity" and "" do not.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_decimal(text: Column) -> Column:
    """The double value of decimal text trimmed of spaces, or NULL.

    NULL also when the value overflows to infinity.
    """
    t = F.trim(text)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(v) < F.lit(float("inf"))), v)
