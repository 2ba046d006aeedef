"""Airline reports by season and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    grouping_id,
    lead,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from fare_engine.functions.numbers import nan_to_null
from fare_engine.operators.selection import filter_not_null
from fare_engine.scaling.materialize import checkpoint

# Grain labels for the airline/season cube, indexed by grouping ID.
_GRAINS = ("airline_season", "airline", "season", "total")


def season_totals(facts: DataFrame) -> DataFrame:
    """Aggregate bookings, fares and tax by airline and season, with subtotals for each and a grand total.

    Bookings are pre-aggregated because the cube expands each input row into four.
    """
    fare = nan_to_null("total_fare")
    tax = nan_to_null("tax_and_surcharge")
    pre_aggregated = (
        filter_not_null(facts, "airline", "season")
        .groupBy("airline", "season")
        .agg(
            count("*").alias("bookings"),
            F.sum(fare).alias("fares"),
            count(fare).alias("fare_count"),
            F.sum(tax).alias("taxes"),
            count(tax).alias("tax_count"),
        )
    )
    totals = pre_aggregated.cube("airline", "season").agg(
        get(lit(list(_GRAINS)), grouping_id().cast("int")).alias("grain"),
        F.sum("bookings").alias("booking_count"),
        F.sum("fares").alias("fare_sum"),
        try_divide(F.sum("fares"), F.sum("fare_count")).alias("avg_fare"),
        try_divide(F.sum("taxes"), F.sum("tax_count")).alias("avg_tax"),
    )
    return totals.select(
        "grain", "airline", "season", "booking_count", "fare_sum", "avg_fare", "avg_tax"
    )


def kpi_history(facts: DataFrame) -> DataFrame:
    """Return the cumulative airline KPI as of each run date, starting from each airline's first booking.

    Running totals are computed over one row per airline and day, then forward-filled across run dates until the
    airline's next booking. This avoids generating rows that are not part of the result.
    """
    base = nan_to_null("base_fare")
    fare = nan_to_null("total_fare")
    daily_totals = checkpoint(
        facts.groupBy("run_date", "airline").agg(
            count("*").alias("bookings"),
            F.sum(base).alias("base_sum"),
            count(base).alias("base_count"),
            F.sum(fare).alias("fare_sum"),
            count(fare).alias("fare_count"),
        )
    )
    # The array holds at most one element per calendar day, regardless of booking volume.
    run_dates = (
        daily_totals.select("run_date")
        .distinct()
        .agg(sort_array(collect_list("run_date")))
        .scalar()
    )
    window = Window.partitionBy("airline").orderBy("run_date")
    start_pos = array_position(run_dates, col("run_date"))
    stop_pos = coalesce(
        array_position(run_dates, col("next_booking")), size(run_dates) + 1
    )
    cumulative_kpis = filter_not_null(daily_totals, "airline").select(
        "run_date",
        "airline",
        "bookings",
        lead("run_date").over(window).alias("next_booking"),
        F.sum("bookings").over(window).alias("booking_count"),
        try_divide(
            F.sum("base_sum").over(window), F.sum("base_count").over(window)
        ).alias("avg_base_fare"),
        try_divide(
            F.sum("fare_sum").over(window), F.sum("fare_count").over(window)
        ).alias("avg_total_fare"),
    )
    as_of_dates = F.slice(
        run_dates, start_pos.cast("int"), (stop_pos - start_pos).cast("int")
    )
    return cumulative_kpis.withColumn("as_of", explode(as_of_dates)).select(
        col("as_of").alias("run_date"),
        "airline",
        when(col("as_of") == col("run_date"), col("bookings"))
        .otherwise(0)
        .alias("new_bookings"),
        "booking_count",
        "avg_base_fare",
        "avg_total_fare",
    )
