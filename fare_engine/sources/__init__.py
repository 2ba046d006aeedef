"""Data sources and sinks: the CSV feed, Parquet directories and relational databases."""
