"""Array expressions for class scores and images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_first(scores: Column) -> Column:
    """Zero-based position of the largest value; ties go to the lowest position."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def one_hot(label: Column, classes: int = 10) -> Column:
    """``array<float>`` with 1.0 at ``label`` and 0.0 elsewhere."""
    return F.transform(F.sequence(F.lit(0), F.lit(classes - 1)),
                       lambda c: F.when(c == label, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))


def decode_one_hot(v: Column) -> Column:
    return (F.array_position(v, F.lit(1.0).cast("float")) - 1).cast("int")


def to_grid(flat: Column, rows: int = 28, cols: int = 28) -> Column:
    """Row-major ``rows x cols`` grid: ``grid[r][c] = flat[cols * r + c]``."""
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda r: F.slice(flat, r * cols + 1, cols))


def segment_sums(values: Column, segments: int = 10, width: int = 78) -> Column:
    """``array<double>``: sum of each run of ``width`` values, ``segments`` runs."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(segments - 1)),
        lambda c: F.aggregate(F.slice(values, c * width + 1, width), F.lit(0.0),
                              lambda acc, x: acc + x.cast("double")))


def log_sum_exp(z: Column) -> Column:
    """``ln(sum(exp(z)))`` computed after subtracting the maximum, so large
    scores do not overflow."""
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
