"""Queries on airlines."""

from pyspark.sql import DataFrame, SparkSession

from fare_engine.operators import airline_reports, price_index
from fare_engine.queries import sql_parts as sql
from fare_engine.queries.inputs import fare_facts


def airline_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings and fares by airline and season, with subtotals and a grand total."""
    return airline_reports.season_totals(fare_facts(spark, data_dir))


AIRLINE_SEASON_TOTALS_SQL = f"""
SELECT CASE WHEN airline IS NULL AND season IS NULL THEN 'total' WHEN airline IS NULL THEN 'season'
        WHEN season IS NULL THEN 'airline' ELSE 'airline_season' END AS grain,
    airline, season, count(*) AS booking_count, sum(total_fare) AS fare_sum, avg(total_fare) AS avg_fare,
    avg(tax_and_surcharge) AS avg_tax
FROM {sql.FACTS} WHERE airline IS NOT NULL AND season IS NOT NULL GROUP BY CUBE (airline, season) HAVING count(*) > 0
"""


def airline_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the airline KPI as of each past run date, since the daily refresh overwrites it."""
    return airline_reports.kpi_history(fare_facts(spark, data_dir))


AIRLINE_KPI_HISTORY_SQL = f"""
SELECT run.run_date, airline, count(*) FILTER (booking.run_date = run.run_date) AS new_bookings,
    count(*) AS booking_count, avg(base_fare) AS avg_base_fare, avg(total_fare) AS avg_total_fare
FROM (SELECT DISTINCT run_date FROM fare_facts) AS run JOIN {sql.FACTS} AS booking ON booking.run_date <= run.run_date
WHERE airline IS NOT NULL GROUP BY run.run_date, airline
"""


def airline_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's price index, adjusting its mean fare for route mix."""
    return price_index.airline_price_index(fare_facts(spark, data_dir))
