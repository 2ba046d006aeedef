"""Queries that validate and profile the staging table."""

from pyspark.sql import DataFrame, SparkSession

from fare_engine.columns import (
    DEPARTURE_COLUMN,
    FARE_COLUMNS,
    KEY_COLUMNS,
    ROUTE_COLUMNS,
    TIME_COLUMNS,
)
from fare_engine.operators import duplicates, plausibility, profiling, quality
from fare_engine.plans.validate import deduplicate, validate_staged, quarantine_rows
from fare_engine.queries import sql_parts as sql
from fare_engine.queries.inputs import staged_fares
from fare_engine.sources.warehouse import create_work_store

_CHECKED = sql.with_issues(sql.STAGED)


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, negative, inconsistent and duplicate records, and report whether the quality gate passes."""
    return validate_staged(staged_fares(spark, data_dir)).report


VALIDATE_STAGING_SQL = f"""
SELECT count(*) AS total_rows,
    count(*) FILTER ('null_airlines' IN issues) AS null_airlines,
    count(*) FILTER ('null_source' IN issues) AS null_source,
    count(*) FILTER ('null_destination' IN issues) AS null_destination,
    count(*) FILTER ('null_base_fare' IN issues) AS null_base_fare,
    count(*) FILTER ('null_total_fare' IN issues) AS null_total_fare,
    count(*) FILTER ('negative_base_fare' IN issues) AS negative_base_fare,
    count(*) FILTER ('negative_tax' IN issues) AS negative_tax,
    count(*) FILTER ('negative_total_fare' IN issues) AS negative_total_fare,
    count(*) FILTER ('inconsistent_totals' IN issues) AS inconsistent_totals,
    count(*) - count(DISTINCT (airline, source, destination, base_fare, total_fare)) AS duplicates,
    (count(*) - sum(len(issues)))::BIGINT AS valid_rows, {sql.SCORE} AS quality_score, quality_score >= 90 AS passed
FROM {_CHECKED}
"""


def preview_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records ordered by record_id."""
    return profiling.preview(
        staged_fares(spark, data_dir).select(
            "record_id", "run_date", *KEY_COLUMNS, *TIME_COLUMNS, *FARE_COLUMNS
        )
    )


PREVIEW_STAGING_SQL = f"SELECT * EXCLUDE (cabin, remarks, created_at) FROM {sql.STAGED} ORDER BY record_id LIMIT 5"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and 'Unknown' placeholders in each critical column."""
    return profiling.count_missing_values(staged_fares(spark, data_dir))


MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows,
        count(*) FILTER (coalesce({name}::VARCHAR, '') = '') AS missing_rows,
        missing_rows / nullif(total_rows, 0) * 100 AS missing_pct,
        count(*) FILTER ({name}::VARCHAR = 'Unknown') AS unknown_rows
    FROM {sql.STAGED}"""
    for name in ("airline", "source", "destination", "base_fare", "total_fare")
)


def fare_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the three fare columns."""
    return profiling.fare_statistics(staged_fares(spark, data_dir))


FARE_SUMMARY_STATISTICS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean_value,
        stddev_samp({name}) AS std_value, min({name}) AS min_value, quantile_cont({name}, 0.25) AS p25,
        quantile_cont({name}, 0.5) AS p50, quantile_cont({name}, 0.75) AS p75, max({name}) AS max_value
    FROM {sql.STAGED}""" for name in FARE_COLUMNS)


def approx_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics in a single pass, with a quartile rank error of at most 0.1%."""
    return profiling.approximate_fare_statistics(staged_fares(spark, data_dir))


def top_airlines_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airlines by record count."""
    return profiling.most_frequent_values(
        staged_fares(spark, data_dir), ["airline"], "airline_rank"
    )


TOP_AIRLINES_BY_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, airline)::INT AS airline_rank, airline, count(*) AS record_count
FROM staged_fares WHERE airline IS NOT NULL GROUP BY airline QUALIFY airline_rank <= 10
"""


def top_routes_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directed routes by record count."""
    return profiling.most_frequent_values(
        staged_fares(spark, data_dir), ROUTE_COLUMNS, "route_rank"
    )


TOP_ROUTES_BY_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, source, destination)::INT AS route_rank, source, destination,
    count(*) AS record_count
FROM staged_fares WHERE {sql.HAS_ROUTE} GROUP BY source, destination QUALIFY route_rank <= 10
"""


def quarantine_faulty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staging into clean and quarantine tables, and return the quarantined records with their issues."""
    store = create_work_store(spark, "quarantine")
    quarantine_table = store.table("quarantined_records")
    quarantine_rows(
        staged_fares(spark, data_dir), store.table("clean_records"), quarantine_table
    )
    return quarantine_table.read().select(
        "record_id", "run_date", "issues", "issue_count"
    )


QUARANTINE_FAULTY_ROWS_SQL = f"""
SELECT record_id, run_date, array_to_string(checked.issues, ',') AS issues, len(checked.issues)::INT AS issue_count
FROM {_CHECKED} AS checked WHERE len(checked.issues) > 0
"""


def potential_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of duplicates counted by validation, with their distinct run and departure counts."""
    return duplicates.find_duplicate_groups(staged_fares(spark, data_dir))


POTENTIAL_DUPLICATE_GROUPS_SQL = f"""
SELECT min(record_id) AS first_record_id, airline, source, destination, base_fare, total_fare, count(*) AS record_count,
    count(DISTINCT run_date) AS run_count, count(DISTINCT departure_date_and_time) AS departure_count
FROM {sql.STAGED} GROUP BY ALL HAVING count(*) > 1
"""


def drop_potential_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated staging table, keeping the first record in each group of potential duplicates."""
    deduplicated_table = create_work_store(spark, "deduplicated").table(
        "deduplicated_staging"
    )
    deduplicate(staged_fares(spark, data_dir), deduplicated_table)
    return deduplicated_table.read().select(
        "record_id", "run_date", *KEY_COLUMNS, DEPARTURE_COLUMN, *FARE_COLUMNS
    )


DROP_POTENTIAL_DUPLICATES_SQL = f"""
SELECT * EXCLUDE (arrival_date_and_time, cabin, remarks, created_at) FROM {sql.STAGED}
QUALIFY row_number() OVER (PARTITION BY airline, source, destination, base_fare, total_fare ORDER BY record_id) = 1
"""


def quality_trend_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's quality score with the previous run's score and a rolling seven-day score."""
    return quality.trend_by_run(staged_fares(spark, data_dir))


QUALITY_TREND_BY_RUN_SQL = f"""
WITH checked AS (FROM {_CHECKED}),
run AS (
    SELECT run_date, count(*) AS total_rows, sum(len(issues))::BIGINT AS issue_count,
        count(*) FILTER (len(issues) > 0) AS rows_with_issue,
        {sql.SCORE} AS quality_score, quality_score >= 90 AS passed
    FROM checked GROUP BY run_date)
SELECT *, lag(quality_score) OVER (ORDER BY run_date) AS previous_score,
    (SELECT {sql.SCORE} FROM checked WHERE checked.run_date BETWEEN run.run_date - 6 AND run.run_date) AS week_score
FROM run
"""


def quality_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's quality score and the summed mismatch of its inconsistent fare totals."""
    return quality.score_by_airline(staged_fares(spark, data_dir))


QUALITY_BY_AIRLINE_SQL = f"""
SELECT coalesce(airline, '') AS airline, count(*) AS total_rows, sum(len(issues))::BIGINT AS issue_count,
    count(*) FILTER (len(issues) > 0) AS rows_with_issue, {sql.SCORE} AS quality_score,
    count(*) FILTER ('inconsistent_totals' IN issues) AS inconsistent_totals,
    coalesce(sum(mismatch) FILTER ('inconsistent_totals' IN issues), 0) AS mismatch_amount
FROM {_CHECKED} GROUP BY 1
"""


def fact_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact load per run: rejected rows by reason, loadable rows, and loadable rows with issues."""
    return quality.reconcile_load(staged_fares(spark, data_dir))


FACT_LOAD_RECONCILIATION_SQL = f"""
SELECT run_date, count(*) AS staged_rows, count(*) FILTER (fate = 'key') AS rejected_key,
    count(*) FILTER (fate = 'base') AS rejected_base_fare, count(*) FILTER (fate = 'total') AS rejected_total_fare,
    count(*) FILTER (fate = 'load') AS loadable_rows,
    count(*) FILTER (fate = 'load' AND len(issues) > 0) AS loadable_with_issue
FROM (
    SELECT *, CASE WHEN NOT ({sql.HAS_KEYS}) THEN 'key' WHEN base_fare IS NULL OR base_fare < 0 THEN 'base'
        WHEN total_fare IS NULL OR total_fare < 0 THEN 'total' ELSE 'load' END AS fate
    FROM {_CHECKED})
GROUP BY run_date
"""


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of airline and airport names that would be counted as distinct values."""
    return plausibility.find_spelling_variants(staged_fares(spark, data_dir))


NAME_SPELLING_VARIANTS_SQL = f"""
SELECT *, first(spelling) OVER same_name AS usual_spelling, first(row_count) OVER same_name AS usual_row_count
FROM (
    SELECT column_name, spelling, count(*) AS row_count
    FROM staged_fares UNPIVOT (spelling FOR column_name IN (airline, source, destination)) GROUP BY ALL)
WINDOW same_name AS (
    PARTITION BY column_name, lower(nfc_normalize({sql.stripped("spelling")})) ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
"""


def implausible_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose flight duration is non-positive, or under half or over twice the route's median."""
    return plausibility.find_implausible_durations(staged_fares(spark, data_dir))


IMPLAUSIBLE_FLIGHT_TIMES_SQL = f"""
SELECT *, CASE WHEN minutes <= 0 THEN 'not_after_departure' WHEN minutes < usual_minutes / 2 THEN 'too_short'
    WHEN minutes > usual_minutes * 2 THEN 'too_long' END AS problem
FROM (
    SELECT *, median(minutes) FILTER (minutes > 0) OVER (PARTITION BY source, destination) AS usual_minutes
    FROM (
        SELECT record_id, source, destination,
            date_sub('second', departure_date_and_time, arrival_date_and_time) / 60 AS minutes
        FROM staged_fares WHERE {sql.HAS_ROUTE}))
WHERE problem IS NOT NULL
"""
