"""DuckDB SQL fragments for the shared business rules, implemented independently to cross-check the Spark code."""


def null_if_missing(text: str) -> str:
    """Return SQL that converts missing-value markers to null."""
    return f"""CASE WHEN {text} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN {text} END"""


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def name(text: str) -> str:
    """Return SQL that trims an airline or airport name, defaulting to 'Unknown' if it is missing."""
    return f"coalesce({stripped(null_if_missing(text))}, 'Unknown')"


def amount(text: str) -> str:
    """Return SQL that parses a fare as a double, discarding its sign."""
    return f"TRY_CAST(regexp_replace({null_if_missing(text)}, '[^0-9.]', '', 'g') AS DOUBLE)"


def moment(text: str) -> str:
    """Return SQL that parses a timestamp, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?')
            AND {text} NOT LIKE '0000%'
        THEN try_strptime(replace({text}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END"""


def season(timestamp: str) -> str:
    """Return SQL that maps a timestamp to its travel season."""
    return f"""CASE WHEN {timestamp} IS NULL THEN 'Unknown'
        WHEN month({timestamp}) = 4 THEN 'Eid_ul_Fitr'
        WHEN month({timestamp}) IN (6, 7) THEN 'Eid_ul_Adha_Summer'
        WHEN strftime({timestamp}, '%m-%d') NOT BETWEEN '01-16' AND '12-14' THEN 'Winter_Holiday'
        ELSE 'Regular' END"""


def nan_to_null(table: str) -> str:
    """Return a subquery that replaces NaN with null in the fare columns."""
    return f"""(SELECT * REPLACE (
        CASE WHEN NOT isnan(base_fare) THEN base_fare END AS base_fare,
        CASE WHEN NOT isnan(tax_and_surcharge) THEN tax_and_surcharge END AS tax_and_surcharge,
        CASE WHEN NOT isnan(total_fare) THEN total_fare END AS total_fare) FROM {table})"""


def with_seasons(table: str) -> str:
    """Return a subquery that adds the season and peak flag of each departure."""
    return f"""(SELECT *, season NOT IN ('Regular', 'Unknown') AS is_peak_season
    FROM (SELECT *, {season("departure_date_and_time")} AS season FROM {table}))"""


def as_facts(staging_table: str) -> str:
    """Return a subquery that selects the loadable rows of a NaN-free staging table and adds season columns."""
    return f"(FROM {with_seasons(staging_table)} WHERE {HAS_KEYS} AND base_fare >= 0 AND total_fare >= 0)"


def with_issues(staging_table: str) -> str:
    """Return a subquery that adds each row's fare mismatch and quality issues to a NaN-free staging table."""
    return f"""(SELECT *, list_filter([
        CASE WHEN airline IS NULL OR airline = '' THEN 'null_airlines' END,
        CASE WHEN source IS NULL OR source = '' THEN 'null_source' END,
        CASE WHEN destination IS NULL OR destination = '' THEN 'null_destination' END,
        CASE WHEN base_fare IS NULL THEN 'null_base_fare' END,
        CASE WHEN total_fare IS NULL THEN 'null_total_fare' END,
        CASE WHEN base_fare < 0 THEN 'negative_base_fare' END,
        CASE WHEN tax_and_surcharge < 0 THEN 'negative_tax' END,
        CASE WHEN total_fare < 0 THEN 'negative_total_fare' END,
        CASE WHEN mismatch > 0.01 AND NOT isnan(mismatch) THEN 'inconsistent_totals' END
    ], lambda issue: issue IS NOT NULL) AS issues
    FROM (SELECT *, abs(total_fare - (base_fare + tax_and_surcharge)) AS mismatch FROM {staging_table}))"""


def stacked_kpis(fact_table: str) -> str:
    """Return a query for the union of the three KPI tables, computed from a NaN-free fact table."""
    return f"""
WITH booking AS (FROM {fact_table})
SELECT 'kpi_avg_fare_by_airline' AS kpi_table, airline AS group_1, '' AS group_2, count(*) AS booking_count,
    avg(total_fare) AS avg_fare, avg(base_fare) AS avg_base_fare
FROM booking WHERE airline IS NOT NULL GROUP BY airline
UNION ALL
SELECT 'kpi_seasonal_variation', season, is_peak_season::VARCHAR, count(*), avg(total_fare), NULL
FROM booking WHERE season IS NOT NULL AND is_peak_season IS NOT NULL GROUP BY season, is_peak_season
UNION ALL
SELECT 'kpi_popular_routes', source, destination, count(*), avg(total_fare), NULL
FROM booking WHERE {HAS_ROUTE} GROUP BY source, destination
"""


def detailed_kpis(fact_table: str) -> str:
    """Return the ``stacked_kpis`` query extended with route ranks and the overall peak variation."""
    is_peak = "(season NOT IN ('Regular', 'Unknown', 'Off-Peak'))"
    return f"""
SELECT *,
    CASE WHEN kpi_table = 'kpi_popular_routes'
        THEN row_number() OVER (PARTITION BY kpi_table ORDER BY booking_count DESC, group_1, group_2)::INT
    END AS route_rank,
    CASE WHEN kpi_table = 'kpi_seasonal_variation' THEN (
        SELECT (avg(total_fare) FILTER ({is_peak}) / nullif(avg(total_fare) FILTER (NOT {is_peak}), 0) - 1) * 100
        FROM {fact_table})
    END AS variation_pct
FROM ({stacked_kpis(fact_table)})
"""


HAS_ROUTE = "source IS NOT NULL AND destination IS NOT NULL"
HAS_KEYS = f"airline IS NOT NULL AND {HAS_ROUTE}"
HAS_FLIGHT = f"{HAS_KEYS} AND departure_date_and_time IS NOT NULL AND cabin IS NOT NULL"
IS_PRICED = "isfinite(total_fare) AND total_fare > 0"
SCORE = "(count(*) - sum(len(issues))) / count(*) * 100"

STAGED = nan_to_null("staged_fares")
FACTS = nan_to_null("fare_facts")
NEW_FACTS = as_facts(STAGED)

CLEANED_FEED = f"""(
SELECT * REPLACE (
    CASE WHEN total_fare IS NULL OR total_fare = 0 THEN base_fare + tax_and_surcharge ELSE total_fare END AS total_fare)
FROM (
    SELECT line_id, run_date, received_at,
        {name("airline")} AS airline,
        {name("source")} AS source,
        {name("destination")} AS destination,
        {moment("departure_date_and_time")} AS departure_date_and_time,
        {moment("arrival_date_and_time")} AS arrival_date_and_time,
        {null_if_missing("cabin")} AS cabin,
        {amount("base_fare")} AS base_fare,
        {amount("tax_and_surcharge")} AS tax_and_surcharge,
        {amount("total_fare")} AS total_fare,
        {null_if_missing("remarks")} AS remarks
    FROM raw_fares))"""
