"""Jobs that validate the staging table and stop bad data from propagating downstream."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fare_engine.columns import ROUTE_COLUMNS
from fare_engine.errors import EmptyInputError, QualityGateError
from fare_engine.functions.issues import MIN_QUALITY_SCORE
from fare_engine.operators import duplicates, profiling, quality
from fare_engine.session import run_concurrently, create_small_df
from fare_engine.sources.tables import Table

log = logging.getLogger(__name__)

_MISSING_VALUE_COUNTERS = (
    "null_airlines",
    "null_source",
    "null_destination",
    "null_base_fare",
    "null_total_fare",
)


@dataclass(frozen=True)
class ValidationResult:
    """Data quality metrics and profiling results for staged records.

    ``report`` is the materialized ``quality.validation_report``, and ``counters`` is its single row plus a percentage
    for each missing-value count. ``profile`` holds the rows of fare_statistics, top_airlines and top_routes.
    """

    report: DataFrame
    counters: dict
    profile: dict[str, list[dict]]


def validate_staged(
    staged: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> ValidationResult:
    """Score and profile staged records and log the results. Raises on empty input or missing required columns."""
    if staged.isEmpty():
        raise EmptyInputError("the staging table is empty")
    quality.require_columns(staged)
    spark = staged.sparkSession
    report = quality.validation_report(staged, min_score)
    checks = {
        "counters": report.collect,
        "fare_statistics": lambda: profiling.fare_statistics(staged).collect(),
        "top_airlines": lambda: profiling.most_frequent_values(
            staged, ["airline"], "airline_rank"
        ).collect(),
        "top_routes": lambda: profiling.most_frequent_values(
            staged, ROUTE_COLUMNS, "route_rank"
        ).collect(),
    }
    results = {
        name: [row.asDict() for row in rows]
        for name, rows in zip(checks, run_concurrently(spark, checks.values()))
    }
    for name, records in results.items():
        log.info("%s: %s", name.replace("_", " "), records)
    (counters,) = results.pop("counters")
    missing_pcts = {
        f"{name}_pct": 100 * counters[name] / counters["total_rows"]
        for name in _MISSING_VALUE_COUNTERS
    }
    log.info("missing values: %s", missing_pcts)
    return ValidationResult(
        create_small_df(spark, [counters], report.schema),
        counters | missing_pcts,
        results,
    )


def validate(
    staged: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> ValidationResult:
    """Run ``validate_staged`` and raise ``QualityGateError`` with all counters if the quality score is too low."""
    validation = validate_staged(staged, min_score)
    if not validation.counters["passed"]:
        raise QualityGateError(validation.counters, min_score)
    return validation


def quarantine_rows(
    staged: DataFrame, clean_table: Table, quarantine: Table
) -> dict[str, int]:
    """Route each full staged record to the clean or quarantine table; quarantined rows include their issues."""
    writes = map(
        partial,
        (clean_table.replace, quarantine.replace),
        quality.split_by_issues(staged),
    )
    counts = dict(
        zip(
            ("clean_rows", "quarantined_rows"),
            run_concurrently(staged.sparkSession, writes),
        )
    )
    log.info(
        "split the staged records into %s and %s: %s", clean_table, quarantine, counts
    )
    return counts


def deduplicate(staged: DataFrame, target: Table) -> int:
    """Overwrite ``target``, keeping the first record of each group of potential duplicates. Returns the row count."""
    rows_kept = target.replace(duplicates.drop_duplicates(staged))
    log.info("kept %d records in %s", rows_kept, target)
    return rows_kept
