"""Queries on the raw feed and its cleaning."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from fare_engine.columns import FARE_COLUMNS, KEY_COLUMNS
from fare_engine.operators import cleaning
from fare_engine.operators.cleaning_audit import audit_by_run, unreadable_values
from fare_engine.operators.facts import run_totals
from fare_engine.plans.fact_load import load_passing_runs
from fare_engine.plans.ingest import stage_feed
from fare_engine.plans.late_lines import reload_late_runs, split_late_records
from fare_engine.queries import sql_parts as sql
from fare_engine.queries.inputs import raw_fares
from fare_engine.scaling.materialize import checkpoint
from fare_engine.scaling.spreading import repartition_if_small
from fare_engine.sources.warehouse import fact_table, staging_table, create_work_store

log = logging.getLogger(__name__)

_CELLS = f"""(
SELECT *, NOT is_missing AND CASE kind
        WHEN 'fare' THEN {sql.amount("raw_value")} IS NULL
        WHEN 'time' THEN {sql.moment("raw_value")} IS NULL
        ELSE false END AS is_unreadable
FROM (
    SELECT *, {sql.null_if_missing("raw_value")} IS NULL AS is_missing,
        CASE WHEN column_name IN ('airline', 'source', 'destination') THEN 'name'
            WHEN column_name LIKE '%time' THEN 'time' ELSE 'fare' END AS kind
    FROM (
        SELECT *, coalesce({sql.amount("total_fare")}, 0) = 0
            AND {sql.amount("base_fare")} + {sql.amount("tax_and_surcharge")} IS NOT NULL AS is_repaired
        FROM raw_fares
    ) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (airline, source, destination, departure_date_and_time,
        arrival_date_and_time, base_fare, tax_and_surcharge, total_fare))))"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, altered and repaired values per run and column."""
    return audit_by_run(raw_fares(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
SELECT run_date, column_name, count(*) AS rows_read,
    count(*) FILTER (is_missing) AS missing_cells,
    count(*) FILTER (is_unreadable) AS unreadable_cells,
    count(*) FILTER (NOT is_missing AND NOT is_unreadable AND CASE kind
        WHEN 'name' THEN raw_value <> {sql.stripped("raw_value")}
        WHEN 'fare' THEN NOT regexp_full_match(raw_value, '[0-9.]+') END) AS altered_cells,
    count(*) FILTER (column_name = 'total_fare' AND is_repaired) AS repaired_cells
FROM {_CELLS} GROUP BY ALL
"""


def unreadable_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw fares and timestamps that fail to parse and become null, so they can be fixed upstream."""
    return unreadable_values(raw_fares(spark, data_dir))


UNREADABLE_CELL_VALUES_SQL = f"""
SELECT column_name, raw_value, count(*) AS cell_count, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM {_CELLS} WHERE is_unreadable GROUP BY ALL
"""


def clean_fares_keeping_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each record's fares, preserving negative signs so that refunds can be identified."""
    cleaned_df = cleaning.clean_feed(
        raw_fares(spark, data_dir).select("line_id", *FARE_COLUMNS), keep_sign=True
    )
    return cleaning.with_negative_flag(cleaned_df)


_SIGNED_FARES = ", ".join(
    f"{sql.amount(fare)} * CASE WHEN regexp_matches({fare}, '^[^0-9]*-') THEN -1 ELSE 1 END AS {fare}"
    for fare in FARE_COLUMNS
)
CLEAN_FARES_KEEPING_SIGN_SQL = f"""
WITH signed AS (SELECT line_id, {_SIGNED_FARES} FROM raw_fares),
repaired AS (
    SELECT * REPLACE (coalesce(nullif(total_fare, 0), base_fare + tax_and_surcharge) AS total_fare) FROM signed)
SELECT *, coalesce(base_fare < 0 OR tax_and_surcharge < 0 OR total_fare < 0, false) AS has_negative FROM repaired
"""


def drop_rows_without_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose airline, source and destination are all missing, before nulls are filled with 'Unknown'."""
    keys_df = cleaning.null_missing_cells(
        raw_fares(spark, data_dir).select("line_id", *KEY_COLUMNS)
    )
    log.info(
        "dropping lines without keys: %s",
        cleaning.count_null_key_rows(keys_df).first().asDict(),
    )
    return cleaning.drop_null_key_rows(keys_df)


DROP_ROWS_WITHOUT_KEYS_SQL = f"""
SELECT * FROM (
    SELECT line_id, {sql.null_if_missing("airline")} AS airline, {sql.null_if_missing("source")} AS source,
        {sql.null_if_missing("destination")} AS destination
    FROM raw_fares)
WHERE coalesce(airline, source, destination) IS NOT NULL
"""


def gated_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a multi-day feed, applying the quality gate to each day, and return one result per run date."""
    store = create_work_store(spark, "gated-runs")
    staging = staging_table(store)
    stage_feed(repartition_if_small(raw_fares(spark, data_dir)), staging)
    results_df = load_passing_runs(staging.read(), fact_table(store)).withColumnRenamed(
        "total_rows", "staged_rows"
    )
    return results_df.select(
        "run_date",
        "staged_rows",
        "issue_count",
        "quality_score",
        "passed",
        "loaded_rows",
    )


GATED_DAILY_RUNS_SQL = f"""
SELECT run_date, count(*) AS staged_rows, sum(len(issues))::BIGINT AS issue_count, {sql.SCORE} AS quality_score,
    quality_score >= 90 AS passed, CASE WHEN passed THEN count(base_fare + total_fare) ELSE 0 END AS loaded_rows
FROM {sql.with_issues(sql.CLEANED_FEED)} GROUP BY run_date
"""


def reload_runs_with_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time records, then revalidate runs with late-arriving records and reload those that pass."""
    store = create_work_store(spark, "late-runs")
    on_time = store.table("on_time_records")
    late = store.table("late_records")
    facts = fact_table(store)
    split_late_records(repartition_if_small(raw_fares(spark, data_dir)), on_time, late)
    initial_results_df = load_passing_runs(on_time.read(), facts).selectExpr(
        "run_date", "quality_score AS first_score", "loaded_rows AS rows_before"
    )
    reload_results_df = reload_late_runs(on_time.read(), late.read(), facts)
    final_totals_df = checkpoint(run_totals(facts.read())).withColumnRenamed(
        "row_count", "rows_after"
    )
    outcome = (
        when(isnull("passed"), "untouched")
        .when(col("passed"), "reloaded")
        .otherwise("refused")
    )
    return (
        initial_results_df.join(reload_results_df, "run_date", "full")
        .join(final_totals_df, "run_date", "left")
        .fillna(0, ["late_rows", "rows_before", "rows_after", "peak_rows"])
        .select(
            "run_date",
            "late_rows",
            "first_score",
            coalesce("quality_score", "first_score").alias("quality_score"),
            outcome.alias("outcome"),
            "rows_before",
            "rows_after",
            "peak_rows",
            "fare_sum",
        )
    )


RELOAD_RUNS_WITH_LATE_LINES_SQL = f"""
WITH line AS (
    SELECT *, received_at::DATE > run_date AS is_late, base_fare + total_fare IS NOT NULL AS is_loadable
    FROM {sql.with_seasons(sql.with_issues(sql.CLEANED_FEED))}),
judged AS (
    FROM (SELECT run_date, count(*) FILTER (is_late) AS late_rows, {sql.SCORE} AS quality_score FROM line GROUP BY 1)
    LEFT JOIN (SELECT run_date, {sql.SCORE} AS first_score FROM line WHERE NOT is_late GROUP BY 1) USING (run_date)),
placed AS (
    SELECT *, CASE WHEN late_rows = 0 THEN 'untouched' WHEN quality_score >= 90 THEN 'reloaded' ELSE 'refused' END
            AS outcome,
        is_loadable AND NOT is_late AND first_score >= 90 AS was_stored,
        CASE WHEN outcome = 'reloaded' THEN is_loadable ELSE was_stored END AS is_stored
    FROM line JOIN judged USING (run_date))
SELECT run_date, late_rows, first_score, quality_score, outcome, count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (is_stored) AS rows_after, count(*) FILTER (is_stored AND is_peak_season) AS peak_rows,
    sum(total_fare) FILTER (is_stored) AS fare_sum
FROM placed GROUP BY ALL
"""
