"""Queries on the mixed-layout CSV files delivered by sales desks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fare_engine.errors import EmptyInputError, QualityGateError
from fare_engine.operators import layouts
from fare_engine.operators.wide_cells import profile_columns
from fare_engine.plans.daily_run import DailyRun
from fare_engine.plans.ingest import (
    Delivery,
    archive_cells,
    ingest_files,
    quarantine_lines,
)
from fare_engine.plans.kpi_refresh import read_kpis
from fare_engine.queries import sql_parts as sql
from fare_engine.queries.inputs import copy_fact_history, fare_file_lines, fare_files
from fare_engine.session import create_small_df
from fare_engine.sources.warehouse import staging_table, create_work_store

_DETAILED_KPIS = (
    "kpi_table string, group_1 string, group_2 string, booking_count bigint, avg_fare double, avg_base_fare double, "
    "route_rank int, variation_pct double"
)


def _split_cells_sql(record: str) -> str:
    """Build SQL that splits a CSV record into unquoted cells, or yields null if it is blank or has invalid quoting."""
    cell_pattern = """("(?:[^"]|"")*"|[^",]*),"""
    return f"""CASE WHEN trim({record}, ' ') <> '' AND regexp_full_match({record} || ',', '(?:{cell_pattern})+')
        THEN list_transform(regexp_extract_all({record} || ',', '{cell_pattern}', 1),
            lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END) END"""


_PARSED = rf"""
WITH header AS (
    SELECT file_id, run_date, {_split_cells_sql("record")} AS raw_names,
        list_transform(raw_names, lambda raw: replace(replace(lower(
            {sql.stripped(r"regexp_replace(raw, '[\pZ\t-\r\x85]*\([^)]*\)', '', 'g')")}), ' ', '_'), '&', 'and')
        ) AS names,
        list_unique(names) < len(names) AS has_clash
    FROM (SELECT *, regexp_replace(header_text, '^\x{{FEFF}}', '') AS record FROM fare_files)),
line AS (SELECT *, {_split_cells_sql("line_text")} AS cells FROM fare_file_lines WHERE trim(line_text, ' ') <> ''),
accepted AS (FROM line JOIN header USING (file_id) WHERE NOT has_clash AND len(cells) <= len(names))
"""


def normalize_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's header cells to normalized column names and flag name collisions."""
    return layouts.header_columns(fare_files(spark, data_dir))


NORMALIZE_FILE_HEADERS_SQL = f"""{_PARSED}
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS clashes
FROM (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(raw_names) AS raw_name,
        unnest(names) AS column_name
    FROM header)
"""


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's schema status: valid, empty, no header, missing required columns or duplicate names."""
    return layouts.validate_schemas(
        fare_files(spark, data_dir), fare_file_lines(spark, data_dir)
    )


CHECK_FILE_SCHEMAS_SQL = f"""{_PARSED}
SELECT *, CASE WHEN column_count = 0 THEN 'no_header'
    WHEN file_id IN (SELECT file_id FROM header WHERE has_clash) THEN 'name_clash'
    WHEN record_count = 0 THEN 'empty' WHEN missing_columns <> '' THEN 'missing_columns' ELSE 'ok' END AS status
FROM (
    SELECT file_id, coalesce(len(names), 0)::INT AS column_count,
        (SELECT count(*) FROM line WHERE line.file_id = header.file_id) AS record_count,
        coalesce(array_to_string(list_filter(
            ['airline', 'source', 'destination', 'base_fare', 'tax_and_surcharge', 'total_fare'],
            lambda needed: NOT list_contains(coalesce(names, []), needed)), ','), '') AS missing_columns
    FROM header)
"""


def quarantine_malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that can't be parsed against their file's header, with the reason for each."""
    quarantine = create_work_store(spark, "malformed-lines").table("malformed_lines")
    quarantine_lines(
        fare_files(spark, data_dir), fare_file_lines(spark, data_dir), quarantine
    )
    return quarantine.read()


QUARANTINE_MALFORMED_CSV_LINES_SQL = f"""{_PARSED}
SELECT file_id, line_no, CASE WHEN names IS NULL THEN 'no_header' WHEN cells IS NULL THEN 'bad_quoting'
    WHEN len(cells) > len(names) THEN 'too_many_cells' END AS reason, line_text
FROM line LEFT JOIN header USING (file_id) WHERE reason IS NOT NULL
"""


def ingest_mixed_layout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the parseable lines of all files, regardless of layout, and load them into one staging table."""
    store = create_work_store(spark, "mixed-layouts")
    staging = staging_table(store)
    ingest_files(
        fare_files(spark, data_dir),
        fare_file_lines(spark, data_dir),
        staging,
        store.table("refused_files"),
    )
    return staging.read().drop("record_id", "created_at")


def _column_sql(name: str, clean_fn) -> str:
    cell_expr = f"cells[list_position(names, '{name}')]"
    return f"CASE WHEN list_contains(names, '{name}') THEN {clean_fn(cell_expr)} END"


INGEST_MIXED_LAYOUT_FILES_SQL = f"""{_PARSED}
SELECT file_id, line_no, run_date,
    {_column_sql("airline", sql.name)} AS airline,
    {_column_sql("source", sql.name)} AS source,
    {_column_sql("destination", sql.name)} AS destination,
    {_column_sql("departure_date_and_time", sql.moment)} AS departure_date_and_time,
    {_column_sql("arrival_date_and_time", sql.moment)} AS arrival_date_and_time,
    {_column_sql("base_fare", sql.amount)} AS base_fare,
    {_column_sql("tax_and_surcharge", sql.amount)} AS tax_and_surcharge,
    CASE WHEN list_has_all(names, ['base_fare', 'tax_and_surcharge', 'total_fare'])
            AND coalesce({_column_sql("total_fare", sql.amount)}, 0) = 0
        THEN base_fare + tax_and_surcharge ELSE {_column_sql("total_fare", sql.amount)} END AS total_fare
FROM accepted
"""


def load_files_with_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the first run's files, then the rest, with schema evolution. Returns one profile row per column."""
    files = fare_files(spark, data_dir)
    lines = fare_file_lines(spark, data_dir)
    archive = create_work_store(spark, "cell-archive").table("cell_archive")
    is_first_run = col("run_date") == files.agg(F.min("run_date")).first()[0]
    for batch in (files.where(is_first_run), files.where(~is_first_run)):
        archive_cells(batch, lines, archive)
    return profile_columns(archive.read(), files)


LOAD_FILES_WITH_EVOLVING_SCHEMA_SQL = f"""{_PARSED}
SELECT column_name, count(DISTINCT file_id) AS file_count, min(run_date) AS first_run_date,
    count({sql.null_if_missing("text")}) AS filled_rows, (SELECT count(*) FROM accepted) - filled_rows AS null_rows
FROM (SELECT file_id, run_date, unnest(names) AS column_name, unnest(cells) AS text FROM accepted)
GROUP BY column_name
"""


def season_by_available_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's season from its file's first available column: departure time, booking or departure date."""
    return layouts.label_line_seasons(
        fare_files(spark, data_dir), fare_file_lines(spark, data_dir)
    )


SEASON_BY_AVAILABLE_DATE_COLUMN_SQL = f"""{_PARSED},
chosen AS (
    SELECT *, coalesce(list_filter(['departure_date_and_time', 'booking_date', 'departure_date'],
        lambda candidate: list_contains(names, candidate))[1], 'none') AS date_column
    FROM accepted),
dated AS (SELECT *, {sql.moment("cells[list_position(names, date_column)]")} AS travel_time FROM chosen)
SELECT file_id, line_no, date_column, {sql.season("travel_time")} AS season,
    season NOT IN ('Regular', 'Unknown') AS is_peak_season
FROM dated
"""


def daily_run_from_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid files to the fact history. Returns detailed KPIs, or no rows on empty input or a failed quality gate."""
    store = create_work_store(spark, "delivered-run")
    copy_fact_history(data_dir, store)
    daily_run = DailyRun(
        load_id="delivered-files",
        source=Delivery(fare_files(spark, data_dir), fare_file_lines(spark, data_dir)),
        staging_store=store,
        analytics_store=store,
        retry_delay=timedelta(seconds=1),
        detailed=True,
        date_columns=layouts.DATE_COLUMNS,
    )
    try:
        daily_run.run()
    except (EmptyInputError, QualityGateError):
        return create_small_df(spark, [], _DETAILED_KPIS)
    return read_kpis(store)


DAILY_RUN_FROM_DELIVERED_FILES_SQL = f"""
WITH staged AS (
    FROM ({INGEST_MIXED_LAYOUT_FILES_SQL}) JOIN ({SEASON_BY_AVAILABLE_DATE_COLUMN_SQL}) USING (file_id, line_no)
    WHERE file_id IN (SELECT file_id FROM ({CHECK_FILE_SCHEMAS_SQL}) WHERE status = 'ok')),
extended AS (FROM {sql.FACTS} UNION ALL BY NAME FROM staged WHERE base_fare >= 0 AND total_fare >= 0)
FROM ({sql.detailed_kpis("extended")}) WHERE (SELECT {sql.SCORE} FROM {sql.with_issues("staged")}) >= 90
"""
