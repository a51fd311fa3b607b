"""``pyspark.ml`` stages and distributed model fitting."""
