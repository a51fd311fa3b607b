"""Row-wise vector arithmetic on ``array<double>`` columns.

``zip_with`` pads the shorter array with NULL, so every two-array operation
first checks widths and fails the job on a mismatch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_array(values: Sequence[float] | Column) -> Column:
    """A literal ``array<double>`` from Python numbers, or the column as is."""
    if isinstance(values, Column):
        return values
    return F.array(*[F.lit(float(v)) for v in values])


def require_same_width(a: Column, b: Column, what: str = "vectors") -> Column:
    """NULL when widths agree; raises an error in the task otherwise."""
    return F.when(F.size(a) != F.size(b),
                  F.raise_error(F.concat(F.lit(f"{what} differ in width: "),
                                         F.size(a).cast("string"), F.lit(" vs "),
                                         F.size(b).cast("string"))))


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products; fails on unequal widths."""
    checked = F.coalesce(require_same_width(a, b).cast("double"), F.lit(0.0))
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), checked, lambda acc, x: acc + x)


def scale(a: Column, s: float | Column) -> Column:
    """Every element times ``s``."""
    s = s if isinstance(s, Column) else F.lit(float(s))
    return F.transform(a, lambda x: x * s)


def add(a: Column, b: Column) -> Column:
    """Element-wise sum; fails on unequal widths."""
    checked = require_same_width(a, b)
    return F.when(checked.isNull(), F.zip_with(a, b, lambda x, y: x + y))


def fill(a: Column, s: float | Column) -> Column:
    """An array as wide as ``a`` with every value ``s``."""
    s = s if isinstance(s, Column) else F.lit(float(s))
    return F.array_repeat(s, F.size(a))
