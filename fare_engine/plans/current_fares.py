"""Jobs that maintain a table of the latest fare for each flight."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, month, year

from fare_engine.columns import DEPARTURE_COLUMN
from fare_engine.operators.flight_fares import (
    INSERTED,
    KEPT,
    get_latest_fares,
    merge_fares,
)
from fare_engine.scaling.materialize import checkpoint, partition_values
from fare_engine.scaling.spreading import rebalance_by
from fare_engine.sources.tables import Partitioning, Store, Table

log = logging.getLogger(__name__)

# Partition column: departure year and month, e.g. 202504. It is fixed per flight, and loads don't touch past months.
_MONTH = "departure_month"


def read_current_fares(store: Store) -> DataFrame:
    """Return each flight's latest run_date, record_id and total_fare, and the outcome of its last change."""
    return _table(store).read().drop(_MONTH)


def rebuild_current_fares(facts: DataFrame, store: Store) -> int:
    """Rebuild the table from the fact history and return the number of flights."""
    latest_fares = _with_month(get_latest_fares(facts).withColumn("outcome", lit(KEPT)))
    return _table(store).replace(rebalance_by(latest_fares, _MONTH))


def upsert_current_fares(staged: DataFrame, store: Store) -> int:
    """Upsert staged flights, overwriting only their departure month partitions. Return the number of rows written."""
    table = _table(store)
    incoming_fares = checkpoint(_with_month(get_latest_fares(staged)))
    affected_months = partition_values(incoming_fares, _MONTH)
    current_fares = table.read_if_present()
    if current_fares is None:
        merged_fares = incoming_fares.withColumn("outcome", lit(INSERTED))
    else:
        merged_fares = _with_month(
            merge_fares(
                current_fares.where(col(_MONTH).isin(affected_months)), incoming_fares
            )
        )
    rows_written = table.replace_slices(
        rebalance_by(merged_fares, _MONTH), _MONTH, affected_months
    )
    log.info(
        "merged the staged fares into %d departure months of %s",
        len(affected_months),
        table,
    )
    return rows_written


def _table(store: Store) -> Table:
    return store.table("current_fares", Partitioning(_MONTH, "int"))


def _with_month(flights: DataFrame) -> DataFrame:
    return flights.withColumn(
        _MONTH, year(DEPARTURE_COLUMN) * 100 + month(DEPARTURE_COLUMN)
    )
