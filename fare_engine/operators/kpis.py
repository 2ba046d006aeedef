"""Airline, season and route KPIs.

KPIs are derived from *totals*: counts and sums per group. Unlike means, totals are additive across loads, so
full refreshes, incremental merges and streaming queries all share the same definitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, try_divide, when

from fare_engine.columns import ROUTE_COLUMNS
from fare_engine.functions.calendar import NON_PEAK_SEASONS, is_peak
from fare_engine.functions.logic import alias_columns
from fare_engine.functions.numbers import nan_to_null, percent_change
from fare_engine.operators.selection import filter_not_null
from fare_engine.scaling.ranking import with_min_rank, with_global_row_number

# KPI table names and their grouping columns.
AIRLINE_KPI = "kpi_avg_fare_by_airline"
SEASON_KPI = "kpi_seasonal_variation"
ROUTE_KPI = "kpi_popular_routes"
KPI_GROUPS = {
    AIRLINE_KPI: ("airline",),
    SEASON_KPI: ("season", "is_peak_season"),
    ROUTE_KPI: ROUTE_COLUMNS,
}


def kpi_totals(facts: DataFrame, kpis: Sequence[str] = tuple(KPI_GROUPS)) -> DataFrame:
    """Compute totals for the given KPIs with one scan and one small shuffle. Also supports streaming input.

    Each row populates the grouping columns of its own KPI and leaves the other grouping columns null.
    """
    groups = [KPI_GROUPS[kpi] for kpi in kpis]
    grouped = (
        facts.groupBy(*groups[0])
        if len(groups) == 1
        else facts.groupingSets(groups, *sum(groups, ()))
    )
    return grouped.agg(*alias_columns(_total_aggregates()))


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine the ``kpi_totals`` of several loads into one row per group."""
    return totals.groupBy(*sum(KPI_GROUPS.values(), ())).agg(
        *(F.sum(name).alias(name) for name in _total_aggregates())
    )


def airline_kpi(totals: DataFrame) -> DataFrame:
    """Return avg_base_fare, avg_total_fare and booking_count per airline."""
    return filter_not_null(totals, "airline").select(
        "airline",
        _mean("base").alias("avg_base_fare"),
        _mean("fare").alias("avg_total_fare"),
        "booking_count",
    )


def season_kpi(totals: DataFrame) -> DataFrame:
    """Return avg_fare and booking_count per season and peak flag."""
    keys = KPI_GROUPS[SEASON_KPI]
    return filter_not_null(totals, *keys).select(
        *keys, _mean("fare").alias("avg_fare"), "booking_count"
    )


def route_kpi(totals: DataFrame) -> DataFrame:
    """Return booking_count and avg_fare per directed route."""
    return filter_not_null(totals, *ROUTE_COLUMNS).select(
        *ROUTE_COLUMNS, "booking_count", _mean("fare").alias("avg_fare")
    )


def popularity_order() -> list[Column]:
    """Return the route sort order: booking count descending, with ties broken by source, then destination."""
    return [desc("booking_count"), *map(col, ROUTE_COLUMNS)]


def with_route_rank(routes: DataFrame) -> DataFrame:
    """Add route_rank, the 1-based row number in ``popularity_order``."""
    ranked = with_global_row_number(routes, popularity_order(), "route_rank")
    return ranked.withColumn("route_rank", col("route_rank").cast("int"))


def with_shared_rank(ranked_routes: DataFrame) -> DataFrame:
    """Add shared_rank: one plus the number of routes with more bookings, as in SQL RANK."""
    return with_min_rank(ranked_routes, ["booking_count"], "route_rank", "shared_rank")


def season_kpi_against_non_peak(totals: DataFrame) -> DataFrame:
    """Return ``season_kpi`` with variation_pct comparing each peak season's mean fare to the overall non-peak mean."""
    variation = percent_change(col("avg_fare"), _mean_fare_subquery(totals, peak=False))
    return season_kpi(totals).withColumn(
        "variation_pct", when(col("is_peak_season"), variation)
    )


def season_kpi_with_overall_variation(totals: DataFrame) -> DataFrame:
    """Return ``season_kpi`` with the same variation_pct on every row: overall peak versus non-peak mean fare."""
    variation = percent_change(
        _mean_fare_subquery(totals, peak=True), _mean_fare_subquery(totals, peak=False)
    )
    return season_kpi(totals).withColumn("variation_pct", variation)


def peak_variation(
    facts: DataFrame, non_peak: Sequence[str] = NON_PEAK_SEASONS
) -> DataFrame:
    """Return one row of ``peak_split_aggregates`` and variation_pct, splitting on season rather than the stored flag."""
    peak_stats = facts.agg(*peak_split_aggregates(is_peak(col("season"), non_peak)))
    return peak_stats.withColumn(
        "variation_pct", percent_change(col("avg_peak_fare"), col("avg_non_peak_fare"))
    )


def peak_split_aggregates(peak: Column) -> list[Column]:
    """Return aggregate expressions for the count and mean of total fares, split by the ``peak`` condition."""
    peak_fare, non_peak_fare = (
        when(cond, nan_to_null("total_fare")) for cond in (peak, ~peak)
    )
    return [
        count(peak_fare).alias("peak_count"),
        count(non_peak_fare).alias("non_peak_count"),
        avg(peak_fare).alias("avg_peak_fare"),
        avg(non_peak_fare).alias("avg_non_peak_fare"),
    ]


def union_kpis(airlines: DataFrame, seasons: DataFrame, routes: DataFrame) -> DataFrame:
    """Union the three KPI tables, keyed by kpi_table, group_1 and group_2. Measures missing from a table are null."""

    def with_kpi_keys(kpi: str, rows: DataFrame) -> DataFrame:
        first_key, second_key, *_ = [
            col(name).cast("string") for name in KPI_GROUPS[kpi]
        ] + [lit("")]
        return rows.withColumns(
            {"kpi_table": lit(kpi), "group_1": first_key, "group_2": second_key}
        )

    combined = (
        with_kpi_keys(
            AIRLINE_KPI, airlines.withColumnRenamed("avg_total_fare", "avg_fare")
        )
        .unionByName(with_kpi_keys(SEASON_KPI, seasons), allowMissingColumns=True)
        .unionByName(with_kpi_keys(ROUTE_KPI, routes), allowMissingColumns=True)
    )
    optional_columns = [
        name for name in ("route_rank", "variation_pct") if name in combined.columns
    ]
    return combined.select(
        "kpi_table",
        "group_1",
        "group_2",
        "booking_count",
        "avg_fare",
        "avg_base_fare",
        *optional_columns,
    )


def _total_aggregates() -> dict[str, Column]:
    fare = nan_to_null("total_fare")
    base = nan_to_null("base_fare")
    return {
        "booking_count": count("*"),
        "fare_sum": F.sum(fare),
        "fare_count": count(fare),
        "base_sum": F.sum(base),
        "base_count": count(base),
    }


def _mean(measure: str) -> Column:
    return try_divide(f"{measure}_sum", f"{measure}_count")


def _mean_fare_subquery(totals: DataFrame, peak: bool) -> Column:
    """Return the peak or non-peak mean fare as a scalar subquery, splitting on season as ``peak_variation`` does."""
    filtered_totals = totals.where(is_peak(col("season")) == peak)
    return filtered_totals.agg(
        try_divide(F.sum("fare_sum"), F.sum("fare_count"))
    ).scalar()
