"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory holds the tables described in ``inputs`` and is never modified. A query that runs a job writes the job's
tables to a new directory under ``spark.checkpoint.dir`` and reads them back. Where a result can be expressed in plain
SQL, a constant next to the query holds the DuckDB equivalent, and the tests compare the two results.
"""
