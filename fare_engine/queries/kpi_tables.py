"""Queries that compute and store the airline, season and route KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fare_engine.operators import kpis
from fare_engine.operators.facts import to_facts
from fare_engine.plans.kpi_refresh import (
    load_and_refresh,
    merge_load,
    read_kpis,
    refresh_kpis,
)
from fare_engine.queries import sql_parts as sql
from fare_engine.queries.inputs import fare_facts, staged_fares
from fare_engine.scaling.materialize import checkpoint
from fare_engine.sources.warehouse import create_work_store


def _refresh_single_kpi(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = create_work_store(spark, "kpi")
    refresh_kpis(fare_facts(spark, data_dir), store, [name], detailed=True)
    return store.table(name).read().drop("calculated_at")


def refresh_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three KPI tables from the full fact table and return their union."""
    store = create_work_store(spark, "kpis")
    refresh_kpis(fare_facts(spark, data_dir), store)
    return read_kpis(store)


REFRESH_KPI_TABLES_SQL = sql.stacked_kpis(sql.FACTS)


def transform_and_compute_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged records as facts and write the KPI tables with route ranks and peak variation."""
    store = create_work_store(spark, "load-and-kpis")
    load_and_refresh(staged_fares(spark, data_dir), store)
    return read_kpis(store)


TRANSFORM_AND_COMPUTE_KPIS_SQL = sql.detailed_kpis(sql.NEW_FACTS)


def kpi_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the KPI tables from the fact history and merge the staged runs, replaying the latest to test idempotency."""
    store = create_work_store(spark, "kpi-merge")
    staged_df = staged_fares(spark, data_dir)
    is_latest = col("run_date") == staged_df.agg(F.max("run_date")).first()[0]
    merge_load(fare_facts(spark, data_dir), "history", store)
    merge_load(to_facts(staged_df.where(~is_latest)), "earlier-runs", store)
    for _ in range(2):
        merge_load(to_facts(staged_df.where(is_latest)), "latest-run", store)
    return read_kpis(store)


KPI_INCREMENTAL_MERGE_SQL = sql.stacked_kpis(
    f"(FROM {sql.FACTS} UNION ALL BY NAME FROM {sql.NEW_FACTS})"
)


def kpi_avg_fare_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each airline's mean base fare, mean total fare and booking count, with a calculation timestamp."""
    return _refresh_single_kpi(spark, data_dir, kpis.AIRLINE_KPI)


KPI_AVG_FARE_BY_AIRLINE_SQL = f"""
SELECT airline, avg(base_fare) AS avg_base_fare, avg(total_fare) AS avg_total_fare, count(*) AS booking_count
FROM {sql.FACTS} WHERE airline IS NOT NULL GROUP BY airline
"""


def kpi_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all routes ranked by booking count, with their mean fare and a calculation timestamp."""
    return _refresh_single_kpi(spark, data_dir, kpis.ROUTE_KPI)


KPI_POPULAR_ROUTES_SQL = f"""
SELECT source, destination, count(*) AS booking_count, avg(total_fare) AS avg_fare,
    row_number() OVER (ORDER BY count(*) DESC, source, destination)::INT AS route_rank,
    rank() OVER (ORDER BY count(*) DESC)::INT AS shared_rank
FROM {sql.FACTS} WHERE {sql.HAS_ROUTE} GROUP BY source, destination
"""


def kpi_seasonal_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute staged bookings and mean fare per season, with each peak season's premium over non-peak."""
    totals_df = kpis.kpi_totals(
        to_facts(staged_fares(spark, data_dir)), [kpis.SEASON_KPI]
    )
    return kpis.season_kpi_against_non_peak(checkpoint(totals_df))


KPI_SEASONAL_VARIATION_SQL = f"""
WITH booking AS (FROM {sql.NEW_FACTS})
SELECT season, is_peak_season, avg(total_fare) AS avg_fare, count(*) AS booking_count,
    CASE WHEN is_peak_season
        THEN (avg(total_fare) / (SELECT nullif(avg(total_fare), 0) FROM booking WHERE NOT is_peak_season) - 1) * 100
    END AS variation_pct
FROM booking GROUP BY season, is_peak_season
"""


def kpi_peak_variation_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage premium of peak over non-peak mean fares across the full fact table."""
    return kpis.peak_variation(fare_facts(spark, data_dir))


KPI_PEAK_VARIATION_PCT_SQL = f"""
SELECT count(*) FILTER (is_peak) AS peak_count, count(*) FILTER (NOT is_peak) AS non_peak_count,
    avg(total_fare) FILTER (is_peak) AS avg_peak_fare, avg(total_fare) FILTER (NOT is_peak) AS avg_non_peak_fare,
    (avg_peak_fare - avg_non_peak_fare) / nullif(avg_non_peak_fare, 0) * 100 AS variation_pct
FROM (SELECT *, season NOT IN ('Regular', 'Unknown', 'Off-Peak') AS is_peak FROM {sql.FACTS})
WHERE season IS NOT NULL AND total_fare IS NOT NULL
"""
