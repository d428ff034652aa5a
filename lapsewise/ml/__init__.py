"""Feature preparation, resampling, training, tuning and evaluation, built on ``pyspark.ml`` and DataFrames."""
