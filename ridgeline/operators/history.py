"""Learning-curve tables: (step, split, accuracy, loss)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def history_summary(history: DataFrame) -> DataFrame:
    """Best and final test accuracy, lowest and final test loss (one row)."""
    test = history.where(F.col("split") == "test")
    return test.agg(
        F.max("accuracy").alias("best_accuracy"),
        F.min("loss").alias("lowest_loss"),
        F.max_by("accuracy", "step").alias("final_accuracy"),
        F.max_by("loss", "step").alias("final_loss"),
    )


def history_tail(history: DataFrame, skip: int = 50, every: int = 100) -> DataFrame:
    """Rows from checkpoint ``skip`` on (step >= skip * every), by step then split."""
    return history.where(F.col("step") >= skip * every).orderBy("step", "split")
