"""Data quality issue counts and scores for staged records: overall, per run, per airline and per row.

Each report computes all its counts in a single aggregation, which Spark partially aggregates before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    unix_date,
    when,
)

from fare_engine.columns import DUPLICATE_KEY, REQUIRED_COLUMNS
from fare_engine.errors import MissingColumnsError
from fare_engine.functions.issues import (
    MIN_QUALITY_SCORE,
    issue_flags,
    load_conditions,
    quality_score,
    total_mismatch,
)
from fare_engine.functions.logic import alias_columns, any_of, sum_columns
from fare_engine.operators.cleaning import replace_nans_with_null


def require_columns(
    df: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(missing_columns)


def score_quality_by(
    staged: DataFrame,
    keys: Sequence[Column | str],
    min_score: float = MIN_QUALITY_SCORE,
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's total_rows, count per issue, rows_with_issue, mismatch_amount and validation result.

    The result is issue_count, quality_score and passed. ``flags`` may extend ``issue_flags``. Supports streaming.
    """
    flags = flags or issue_flags()
    issue_counts = staged.groupBy(*keys).agg(
        *_issue_counters(flags),
        count_if(any_of(flags.values())).alias("rows_with_issue"),
        F.sum(
            when(flags["inconsistent_totals"], total_mismatch()).otherwise(0.0)
        ).alias("mismatch_amount"),
    )
    return _with_verdict(issue_counts, list(flags), min_score)


def validation_report(
    staged: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return a single row with total_rows, a count per issue, duplicates, valid_rows, quality_score and passed.

    A row is subtracted from valid_rows once per issue. Duplicates are reported but don't affect the score. Issues
    are counted in the same aggregation that detects duplicates, so the table is scanned once.
    """
    flags = issue_flags()
    totals = (
        replace_nans_with_null(staged.select(*REQUIRED_COLUMNS))
        .groupBy(*DUPLICATE_KEY)
        .agg(*_issue_counters(flags))
        .agg(
            count("*").alias("distinct_records"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("total_rows", *flags)
            ),
        )
    )
    return _with_verdict(totals, list(flags), min_score).select(
        "total_rows",
        *flags,
        (col("total_rows") - col("distinct_records")).alias("duplicates"),
        (col("total_rows") - col("issue_count")).alias("valid_rows"),
        "quality_score",
        "passed",
    )


def split_by_issues(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid), adding issues (comma-separated names) and issue_count to the invalid rows."""
    flags = issue_flags()
    has_issue = any_of(flags.values())
    invalid_rows = staged.where(has_issue).withColumns(
        {
            "issues": concat_ws(
                ",", *(when(flag, name) for name, flag in flags.items())
            ),
            "issue_count": sum(flag.cast("int") for flag in flags.values()),
        }
    )
    return staged.where(~has_issue), invalid_rows


def trend_by_run(
    staged: DataFrame, min_score: float = MIN_QUALITY_SCORE, window_days: int = 7
) -> DataFrame:
    """Return each run's score, the previous run's score and a rolling score over all rows in ``window_days`` days."""
    # These unpartitioned windows process only one row per calendar day, regardless of run size.
    date_window = Window.orderBy(unix_date("run_date"))
    rolling_window = date_window.rangeBetween(1 - window_days, Window.currentRow)
    return score_quality_by(staged, ["run_date"], min_score).select(
        "run_date",
        "total_rows",
        "issue_count",
        "rows_with_issue",
        "quality_score",
        "passed",
        lag("quality_score").over(date_window).alias("previous_score"),
        quality_score(
            F.sum("total_rows").over(rolling_window),
            F.sum("issue_count").over(rolling_window),
        ).alias("week_score"),
    )


def score_by_airline(staged: DataFrame) -> DataFrame:
    """Return each airline's quality score and total fare mismatch amount. Null airlines are grouped under ''."""
    return score_quality_by(staged.fillna({"airline": ""}), ["airline"]).select(
        "airline",
        "total_rows",
        "issue_count",
        "rows_with_issue",
        "quality_score",
        "inconsistent_totals",
        "mismatch_amount",
    )


def reconcile_load(staged: DataFrame) -> DataFrame:
    """Count each run's loadable and rejected rows, attributing rejections to the first failed fact load condition.

    loadable_with_issue counts rows that have validation issues but still meet the load conditions.
    """
    rejection_counts = {}
    is_loadable = lit(True)
    for name, condition in load_conditions().items():
        is_met = coalesce(condition, lit(False))
        rejection_counts[f"rejected_{name}"] = count_if(is_loadable & ~is_met)
        is_loadable &= is_met
    return staged.groupBy("run_date").agg(
        count("*").alias("staged_rows"),
        *alias_columns(rejection_counts),
        count_if(is_loadable).alias("loadable_rows"),
        count_if(is_loadable & any_of(issue_flags().values())).alias(
            "loadable_with_issue"
        ),
    )


def _issue_counters(flags: Mapping[str, Column]) -> list[Column]:
    return [
        count("*").alias("total_rows"),
        *(count_if(flag).alias(name) for name, flag in flags.items()),
    ]


def _with_verdict(
    issue_counts: DataFrame, issue_columns: Sequence[str], min_score: float
) -> DataFrame:
    return (
        issue_counts.withColumn("issue_count", sum_columns(issue_columns))
        .withColumn(
            "quality_score", quality_score(col("total_rows"), col("issue_count"))
        )
        .withColumn("passed", coalesce(col("quality_score") >= min_score, lit(False)))
    )
