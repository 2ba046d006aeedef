"""Standard table names and partitioning for the daily load."""

from pyspark.sql import SparkSession

from fare_engine.session import new_work_folder
from fare_engine.sources.jdbc import Database
from fare_engine.sources.parquet import ParquetFolder
from fare_engine.sources.tables import BY_RUN_DATE, Store, Table

# Dashboards and other downstream consumers depend on these table names.
STAGING_TABLE = "flight_data_staging"
FACT_TABLE = "flight_data"


def open_store(
    spark: SparkSession,
    location: str,
    user: str | None = None,
    password: str | None = None,
) -> Store:
    """Return a database store if ``location`` is a JDBC URL, otherwise a Parquet store."""
    if location.startswith("jdbc:"):
        return Database(spark, location, user, password)
    return ParquetFolder(spark, location)


def create_work_store(spark: SparkSession, prefix: str) -> ParquetFolder:
    """Create an empty store in the cluster's shared directory."""
    return ParquetFolder(spark, new_work_folder(spark, prefix))


def staging_table(store: Store, name: str = STAGING_TABLE) -> Table:
    """Return the table of the current load's cleaned records. Unpartitioned, as it is overwritten and read in full."""
    return store.table(name)


def fact_table(store: Store, name: str = FACT_TABLE) -> Table:
    """Return the bookings table, partitioned by run date so reloads and date filters touch only the relevant days."""
    return store.table(name, BY_RUN_DATE)
