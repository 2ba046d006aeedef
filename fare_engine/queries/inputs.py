"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fare_engine.scaling.spreading import rebalance_if_needed
from fare_engine.sources.tables import Store, Table
from fare_engine.sources.warehouse import fact_table


def raw_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed as string columns, plus line_id, run_date and received_at."""
    return _read(spark, data_dir, "raw_fares")


def fare_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per CSV file sent by a sales desk: file_id, file_name, run_date and header_text."""
    return _read(spark, data_dir, "fare_files")


def fare_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV records: file_id, line_no and line_text."""
    return _read(spark, data_dir, "fare_file_lines")


def staged_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table, which spans multiple runs and has a unique record_id."""
    return _read(spark, data_dir, "staged_fares")


def fare_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical fact table, including retried loads and invalid records. Each row is a booking."""
    return _read(spark, data_dir, "fare_facts")


def copy_fact_history(data_dir: str, store: Store) -> Table:
    """Seed the store's fact table from fare_facts and return it, for jobs that need a writable copy."""
    facts = fact_table(store)
    facts.replace(rebalance_if_needed(fare_facts(store.spark, data_dir), "run_date"))
    return facts


def fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the total fare prediction requests: quote_id, requested_at and the model's input features."""
    return _read(spark, data_dir, "fare_quotes")


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
