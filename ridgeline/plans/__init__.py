"""Jobs: each loads the tables it needs from a tables folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)``; the
folder holds one Parquet table per name (``readings.parquet`` and so on).
"""
