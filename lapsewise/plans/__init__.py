"""Named queries over a directory of Parquet exports. Each query is a function that takes ``(spark, data_dir)``.

Queries only connect input tables to the library's features, reports and jobs. Intermediate output is written to a new
directory under ``spark.checkpoint.dir``. If a query can be expressed in plain SQL, the adjacent ``_sql`` module
contains the equivalent DuckDB SQL, and the tests compare the two results.
"""
