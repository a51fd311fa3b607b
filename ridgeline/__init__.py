"""ridgeline: Spark-native analytics for road-sensor time series, song-year
regression, image classification and text shingling.

Every job is a DataFrame-to-DataFrame function or a ``pyspark.ml`` stage, so
Catalyst plans it and the cluster runs it; only model-sized values ever reach
the Spark driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "models"]
