"""Current fares and fare history for individual flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from fare_engine.columns import FLIGHT_KEY
from fare_engine.functions.numbers import is_non_negative
from fare_engine.operators.facts import filter_loadable
from fare_engine.operators.selection import filter_not_null

# Latest merge outcome of a row in the current-fares table. 'kept' rows still come from the fact history.
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
_FARE_RECORD_COLUMNS = ("run_date", "record_id", "total_fare")


def get_latest_fares(rows: DataFrame) -> DataFrame:
    """Return the latest loadable fare record per flight, ordered by run_date, record_id, then total_fare."""
    latest = (
        filter_not_null(filter_loadable(rows), *FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY)
        .agg(F.max(struct(*_FARE_RECORD_COLUMNS)).alias("fare"))
    )
    return latest.select(*FLIGHT_KEY, "fare.*")


def merge_fares(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a staged load's ``get_latest_fares`` output into the current fares, which have an outcome column.

    The later run date takes precedence, so a late-arriving run never overwrites newer data. On the same date,
    staged rows override the fact history. A record equal to the stored one is a no-op, so the merge is idempotent.
    Both sides have one row per flight, so the join has no hot keys.
    """

    def precedence_key(side: str, is_staged: Column) -> Column:
        return struct(
            f"{side}.run_date",
            is_staged.alias("is_staged"),
            f"{side}.record_id",
            f"{side}.total_fare",
        )

    def tag_incoming(outcome: str) -> Column:
        return col("offer").withField("outcome", lit(outcome))

    should_update = precedence_key("offer", lit(True)) > precedence_key(
        "stored", col("stored.outcome") != KEPT
    )
    merged_record = (
        when(isnull("stored"), tag_incoming(INSERTED))
        .when(isnotnull("offer") & should_update, tag_incoming(UPDATED))
        .otherwise(col("stored"))
    )
    return (
        current.select(
            *FLIGHT_KEY, struct(*_FARE_RECORD_COLUMNS, "outcome").alias("stored")
        )
        .join(
            incoming.select(*FLIGHT_KEY, struct(*_FARE_RECORD_COLUMNS).alias("offer")),
            list(FLIGHT_KEY),
            "full",
        )
        .select(*FLIGHT_KEY, merged_record.alias("winner"))
        .select(*FLIGHT_KEY, "winner.*")
    )


def build_fare_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per flight and period of unchanged lowest daily fare.

    Bookings are pre-aggregated to one row per flight and day, which bounds the size of each window partition.
    """
    daily_fares = (
        filter_not_null(facts, *FLIGHT_KEY)
        .where(is_non_negative("total_fare"))
        .groupBy(*FLIGHT_KEY, col("run_date").alias("valid_from"))
        .agg(F.min("total_fare").alias("fare"))
    )
    window = Window.partitionBy(*FLIGHT_KEY).orderBy("valid_from")
    return (
        daily_fares.withColumn("previous_fare", lag("fare").over(window))
        .where(~equal_null("fare", "previous_fare"))
        .select(
            *FLIGHT_KEY,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            "fare",
            "previous_fare",
        )
    )
