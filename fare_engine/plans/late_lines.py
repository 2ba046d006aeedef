"""Jobs for late-arriving feed records, which land after their run date when the run may already be loaded."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from fare_engine.functions.calendar import is_late
from fare_engine.functions.issues import MIN_QUALITY_SCORE
from fare_engine.plans.fact_load import load_passing_runs
from fare_engine.plans.ingest import stage_feed
from fare_engine.scaling.materialize import checkpoint, partition_values
from fare_engine.session import run_concurrently
from fare_engine.sources.tables import Table

log = logging.getLogger(__name__)


def split_late_records(
    feed: DataFrame, on_time_table: Table, late_table: Table
) -> None:
    """Overwrite both tables with cleaned records, split by whether they arrived by the end of their run date."""
    splits = (
        (feed.where(~is_late()), on_time_table),
        (feed.where(is_late()), late_table),
    )
    run_concurrently(
        feed.sparkSession, [partial(stage_feed, *split) for split in splits]
    )


def reload_late_runs(
    on_time_df: DataFrame,
    late_df: DataFrame,
    facts: Table,
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Revalidate each run that has late records against all its cleaned records, and reload it if it passes.

    Failing runs keep their existing fact rows, other runs are unaffected, and the operation is idempotent.
    Returns the validation results of ``load_passing_runs`` with each run's late_rows.
    """
    late_counts = checkpoint(
        late_df.groupBy("run_date").agg(count("*").alias("late_rows"))
    )
    run_dates = partition_values(late_counts, "run_date")
    log.info("judging %d runs with late lines again", len(run_dates))
    combined_df = on_time_df.where(col("run_date").isin(run_dates)).unionByName(late_df)
    return load_passing_runs(combined_df, facts, min_score).join(
        late_counts, "run_date"
    )
