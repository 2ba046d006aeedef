"""Route-level fare and booking queries."""

from pyspark.sql import DataFrame, SparkSession

from fare_engine.operators import route_reports
from fare_engine.operators.connections import (
    find_cheapest_connections,
    build_route_legs,
)
from fare_engine.queries import sql_parts as sql
from fare_engine.queries.inputs import fare_facts, staged_fares


def peak_premium_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak and non-peak fares per route, so that the route mix doesn't distort the premium."""
    return route_reports.peak_premium(fare_facts(spark, data_dir))


PEAK_PREMIUM_BY_ROUTE_SQL = f"""
SELECT source, destination, count(*) FILTER (is_peak_season) AS peak_count,
    count(*) FILTER (NOT is_peak_season) AS non_peak_count, avg(total_fare) FILTER (is_peak_season) AS avg_peak_fare,
    avg(total_fare) FILTER (NOT is_peak_season) AS avg_non_peak_fare,
    avg_peak_fare / nullif(avg_non_peak_fare, 0) AS peak_ratio
FROM {sql.FACTS} WHERE {sql.HAS_ROUTE} AND is_peak_season IS NOT NULL AND total_fare IS NOT NULL
GROUP BY source, destination
"""


def top_routes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most booked routes per season, with their share of the season's bookings."""
    return route_reports.top_per_season(fare_facts(spark, data_dir))


TOP_ROUTES_PER_SEASON_SQL = f"""
SELECT season, row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, source, destination)::INT AS route_rank,
    source, destination, count(*) AS booking_count,
    count(*) / sum(count(*)) OVER (PARTITION BY season) * 100 AS share_pct, avg(total_fare) AS avg_fare
FROM {sql.FACTS} WHERE season IS NOT NULL AND {sql.HAS_ROUTE} GROUP BY season, source, destination
QUALIFY route_rank <= 10
"""


def route_airline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the airlines on each route by booking share, mean fare and lowest fare."""
    return route_reports.compare_airlines(fare_facts(spark, data_dir))


ROUTE_AIRLINE_COMPARISON_SQL = f"""
WITH booking AS (FROM fare_facts WHERE {sql.HAS_KEYS} AND {sql.IS_PRICED}),
route AS (SELECT source, destination, count(*) AS route_count, avg(total_fare) AS route_fare FROM booking GROUP BY ALL)
SELECT source, destination, airline, count(*) AS booking_count, count(*) / route_count * 100 AS share_pct,
    avg(total_fare) AS avg_fare, min(total_fare) AS lowest_fare, avg(total_fare) / route_fare AS fare_ratio,
    rank() OVER (PARTITION BY source, destination ORDER BY min(total_fare))::INT AS price_rank
FROM booking JOIN route USING (source, destination) GROUP BY source, destination, airline, route_count, route_fare
"""


def monthly_route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's mean fare and popularity rank by departure month, with the previous month's values."""
    return route_reports.monthly_trend(fare_facts(spark, data_dir))


MONTHLY_ROUTE_TREND_SQL = f"""
WITH monthly AS (
    SELECT source, destination, date_trunc('month', departure_date_and_time)::DATE AS departure_month,
        count(*) AS booking_count, avg(total_fare) AS avg_fare,
        row_number() OVER (PARTITION BY departure_month ORDER BY count(*) DESC, source, destination)::INT AS route_rank
    FROM {sql.FACTS} WHERE {sql.HAS_ROUTE} AND departure_date_and_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT monthly.*, earlier.avg_fare AS previous_avg_fare, earlier.route_rank AS previous_rank
FROM monthly LEFT JOIN monthly AS earlier ON earlier.source = monthly.source
    AND earlier.destination = monthly.destination
    AND earlier.departure_month + INTERVAL 1 MONTH = monthly.departure_month
"""


def route_fare_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of total fares per route, with exact quartiles."""
    return route_reports.fare_distribution(fare_facts(spark, data_dir))


ROUTE_FARE_DISTRIBUTION_SQL = f"""
SELECT source, destination, count(*) AS fare_count, min(total_fare) AS min_fare, quantile_cont(total_fare, 0.25) AS p25,
    quantile_cont(total_fare, 0.5) AS p50, quantile_cont(total_fare, 0.75) AS p75, max(total_fare) AS max_fare,
    stddev_samp(total_fare) AS std_fare
FROM fare_facts WHERE {sql.HAS_ROUTE} AND isfinite(total_fare) GROUP BY source, destination
"""


def approx_route_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quartiles per route and season, with a rank error of at most 1%."""
    return route_reports.approximate_fare_bands(fare_facts(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged fares that are IQR outliers for their route and cabin, which validation does not catch."""
    return route_reports.find_fare_outliers(staged_fares(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
SELECT *, CASE WHEN total_fare < p25 - 1.5 * (p75 - p25) - 0.001 THEN 'low'
    WHEN total_fare > p75 + 1.5 * (p75 - p25) + 0.001 THEN 'high' END AS side
FROM (
    SELECT record_id, source, destination, cabin, total_fare,
        quantile_cont(total_fare, 0.25) OVER alike AS p25, quantile_cont(total_fare, 0.75) OVER alike AS p75
    FROM staged_fares WHERE {sql.HAS_ROUTE} AND cabin IS NOT NULL AND isfinite(total_fare) AND total_fare >= 0
    WINDOW alike AS (PARTITION BY source, destination, cabin))
WHERE side IS NOT NULL
"""


def fare_by_weeks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by weeks until departure, separately for peak and non-peak seasons."""
    return route_reports.fares_by_weeks_ahead(fare_facts(spark, data_dir))


FARE_BY_WEEKS_AHEAD_SQL = f"""
SELECT is_peak_season, floor((departure_date_and_time::DATE - run_date) / 7)::INT AS weeks_ahead,
    count(*) AS booking_count, avg(total_fare) AS avg_fare, avg(total_fare / route_fare) AS fare_index
FROM (
    SELECT *, avg(total_fare) OVER (PARTITION BY source, destination) AS route_fare FROM fare_facts
    WHERE {sql.HAS_ROUTE} AND departure_date_and_time IS NOT NULL AND is_peak_season IS NOT NULL AND {sql.IS_PRICED})
GROUP BY 1, 2
"""


def approx_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.5% of all bookings."""
    return route_reports.find_frequent_routes(fare_facts(spark, data_dir))


APPROX_POPULAR_ROUTES_SQL = f"""
SELECT source, destination, count(*) AS booking_estimate, sum(count(*)) OVER ()::BIGINT AS total_bookings
FROM fare_facts WHERE {sql.HAS_ROUTE} GROUP BY source, destination QUALIFY booking_estimate * 200 >= total_bookings
"""


def cheapest_connecting_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest itinerary and the direct fare for each airport pair, based on mean route fares."""
    return find_cheapest_connections(build_route_legs(fare_facts(spark, data_dir)))
