"""Common interfaces for tables stored in files or in a database."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fare_engine.scaling.spreading import WriteLayout, rebalance_by

# Identifies the load that wrote each row, so that a load can be rerun without creating duplicates.
LOAD_ID = "load_id"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and its type. Each task writes one file per partition value in its data."""

    column: str
    data_type: str


BY_RUN_DATE = Partitioning("run_date", "date")
BY_MONTH = Partitioning("month", "date")
BY_LOAD = Partitioning(LOAD_ID, "string")


class Table(ABC):
    """A stored table. Every write creates the table if needed and returns the number of rows written.

    Writes may add new columns (schema evolution), which read as null for existing rows.
    """

    spark: SparkSession

    @abstractmethod
    def read_if_present(self) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may derive from it. If computing them fails, old data is kept."""

    @abstractmethod
    def append(self, rows: DataFrame) -> int:
        """Append ``rows``, leaving existing rows unchanged."""

    @abstractmethod
    def replace_slices(self, rows: DataFrame, column: str, values: Sequence) -> int:
        """Idempotently overwrite all existing rows whose ``column`` is in the non-null ``values`` with ``rows``.

        Matching rows are deleted even if their value has no new rows. ``rows`` must not contain other values.
        """

    def read(self) -> DataFrame:
        """Read the table. Raise ``LookupError`` if it does not exist."""
        rows = self.read_if_present()
        if rows is None:
            raise LookupError(f"{self} does not exist")
        return rows

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows that ``put_load`` wrote under ``load_id``. The result may be empty."""
        rows = self.read()
        return rows.where(
            col(LOAD_ID) == load_id if LOAD_ID in rows.columns else lit(False)
        )

    def put_load(
        self,
        rows: DataFrame,
        load_id: str,
        maybe_stored: bool = True,
        group_by: str | None = None,
        layout: WriteLayout | None = None,
    ) -> int:
        """Append ``rows`` under ``load_id``, replacing any rows from a previous attempt at the same load.

        Pass ``maybe_stored=False`` to skip the scan for existing rows if there was definitely no previous attempt.

        ``group_by`` rebalances by a column for the write only. Rebalancing beforehand would repeat the shuffle
        for every action the table runs on ``rows``.

        Pass the ``inspect_write_layout`` result as ``layout``, if available, to skip scanning for partition values.
        """
        load_df = (rebalance_by(rows, group_by) if group_by else rows).withColumn(
            LOAD_ID, lit(load_id)
        )
        return (
            self.replace_slices(load_df, LOAD_ID, [load_id])
            if maybe_stored
            else self.append(load_df)
        )

    def revision(self) -> str | None:
        """Return the current revision ID, which changes on every write, or None if revisions are not tracked."""
        return None

    def has_only_gained(self, load_id: str, since: str) -> bool:
        """Return whether adding this load's rows is known to be the only change after revision ``since``."""
        return False


class Store(ABC):
    """A collection of tables accessed by name."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return the named table, which may not exist yet. Databases ignore ``partitioning``."""
