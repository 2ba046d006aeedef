"""Audit a fact table for missing runs and stale labels from older season rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    equal_null,
    explode,
    sequence,
    to_date,
    when,
)

from fare_engine.columns import DEPARTURE_COLUMN
from fare_engine.functions.calendar import is_peak, season_of
from fare_engine.operators.facts import label_seasons, load_key


def build_load_calendar(facts: DataFrame) -> DataFrame:
    """Return row_count, attempts, days_late and status for every day from the first run date to the last.

    The status is 'missing', 'repeated', 'late' or 'ok'. Missed runs have no automatic catch-up, so missing days
    need a backfill. attempts is the maximum for any single load; additional loads do not count as retries.
    """
    run_stats = (
        facts.groupBy("run_date", load_key(facts).alias("load"), "processed_at")
        .count()
        .groupBy("run_date", "load")
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("attempts"),
            F.min("processed_at").alias("first_at"),
        )
        .groupBy("run_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.max("attempts").alias("attempts"),
            datediff(to_date(F.min("first_at")), "run_date").alias("days_late"),
        )
    )
    date_spine = facts.agg(
        explode(sequence(F.min("run_date"), F.max("run_date"))).alias("run_date")
    )
    status = (
        when(col("attempts") == 0, "missing")
        .when(col("attempts") > 1, "repeated")
        .when(col("days_late") > 0, "late")
        .otherwise("ok")
    )
    return (
        date_spine.join(run_stats, "run_date", "left")
        .fillna(0, ["row_count", "attempts"])
        .withColumn("status", status)
    )


def has_stale_label() -> Column:
    """Return whether the stored season or peak flag differs from the one recomputed from departure. Never null."""
    season = season_of(col(DEPARTURE_COLUMN))
    return ~(
        equal_null("season", season) & equal_null("is_peak_season", is_peak(season))
    )


def find_stale_labels(facts: DataFrame) -> DataFrame:
    """Return each stale season and peak flag with its recomputed values, row count and run date range."""
    renames = {"season": "stored_season", "is_peak_season": "stored_is_peak"}
    return (
        label_seasons(facts.where(has_stale_label()).withColumnsRenamed(renames))
        .groupBy(*renames.values(), *renames)
        .agg(
            count("*").alias("row_count"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )
