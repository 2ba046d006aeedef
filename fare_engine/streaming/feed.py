"""Streaming queries over the fare feed."""

import numpy
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fare_engine.functions.calendar import days_late, is_late
from fare_engine.functions.issues import MIN_QUALITY_SCORE
from fare_engine.functions.logic import sum_columns
from fare_engine.operators.cleaning import clean_feed, with_staging_metadata
from fare_engine.operators.facts import to_facts
from fare_engine.operators.quality import score_quality_by
from fare_engine.scaling.materialize import cached, checkpoint
from fare_engine.session import run_concurrently
from fare_engine.sources.csv_feed import MALFORMED_LINE, with_source_file
from fare_engine.sources.tables import BY_LOAD, Store, Table
from fare_engine.sources.warehouse import fact_table
from fare_engine.streaming.sinks import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    MicroBatch,
    StreamConfig,
    start_foreach_batch,
)


def start_fact_ingest(
    feed: DataFrame, store: Store, run: StreamConfig
) -> StreamingQuery:
    """Clean, filter and label a ``stream_feed`` into the fact table (no quality gate). Quarantine malformed lines."""

    def load_batch(batch: MicroBatch) -> None:
        # Cache after cleaning to avoid parsing fares twice: once to record the run dates and again for the write.
        with cached(clean_feed(batch.rows)) as cleaned_df:
            # This write has no shuffle, so it populates the cache without needing a separate stage.
            batch.append(malformed_lines_table(store), malformed_lines(cleaned_df))
            facts_df = batch_to_facts(
                filter_well_formed_lines(cleaned_df).drop("source_file")
            )
            batch.append(fact_table(store), facts_df, group_by="run_date")

    file_if_malformed = when(isnotnull(MALFORMED_LINE), col("source_file"))
    return start_foreach_batch(
        with_source_file(feed).withColumn("source_file", file_if_malformed),
        load_batch,
        run,
    )


def filter_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Return the ``stream_feed`` lines that were parsed successfully."""
    return lines.where(isnull(MALFORMED_LINE)).drop(MALFORMED_LINE)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the source_file, reason and line_text of each malformed line."""
    malformed_df = lines.where(isnotnull(MALFORMED_LINE))
    reason = lit("too_many_cells").alias("reason")
    return malformed_df.select(
        "source_file", reason, col(MALFORMED_LINE).alias("line_text")
    )


def malformed_lines_table(store: Store) -> Table:
    """Return the quarantine table where streams write the output of ``malformed_lines``."""
    return store.table("feed_malformed_lines", BY_LOAD)


def batch_to_facts(cleaned_df: DataFrame) -> DataFrame:
    """Convert cleaned lines to fact rows. Every file has late lines, so prefer rebalancing by run date on write."""
    return to_facts(with_staging_metadata(cleaned_df))


def start_hourly_quality(
    feed: DataFrame,
    table: Table,
    run: StreamConfig,
    min_score: float = MIN_QUALITY_SCORE,
) -> StreamingQuery:
    """Maintain a quality score for each clock hour of received_at, with an alert for scores below ``min_score``.

    There is no watermark: late data is always counted, and the state is only one row per hour.
    """
    day = to_date("received_at").cast("timestamp_ntz")
    hour = F.hour("received_at")
    cleaned_df = clean_feed(feed).withColumn(
        "hour_start", day + make_dt_interval(hours=hour)
    )
    scores_df = score_quality_by(
        cleaned_df.where(isnotnull("hour_start")), ["hour_start"], min_score
    ).select(
        "hour_start",
        "total_rows",
        sum_columns(["null_airlines", "null_source", "null_destination"]).alias(
            "empty_keys"
        ),
        sum_columns(["null_base_fare", "null_total_fare"]).alias("null_fares"),
        "inconsistent_totals",
        "quality_score",
        (~col("passed")).alias("alert"),
    )
    # Materialise the batch first, so that the table is unavailable only while its few rows are written.
    return start_foreach_batch(
        scores_df,
        lambda batch: table.replace(checkpoint(batch.rows)),
        run,
        "complete",
        SMALL_STATE_SETTINGS,
    )


def start_first_deliveries(
    feed: DataFrame, lines: Table, run: StreamConfig
) -> StreamingQuery:
    """Deduplicate the feed by line_id and append it to ``lines``, however often or late duplicates arrive.

    Every ID stays in state indefinitely, so the state is stored on disk rather than on the heap.
    """
    deduped_df = _deduplicate_within_batches(feed, "line_id").dropDuplicates(
        ["line_id"]
    )
    return start_foreach_batch(
        deduped_df,
        lambda batch: batch.append(lines, batch.rows),
        run,
        settings=LARGE_STATE_SETTINGS,
    )


def start_late_routing(
    feed: DataFrame, on_time: Table, late: Table, run: StreamConfig
) -> StreamingQuery:
    """Append lines that arrive after their run date to ``late``, and all others to ``on_time``."""

    def route_batch(batch: MicroBatch) -> None:
        writes = (
            lambda: batch.append(on_time, batch.rows.where(~is_late())),
            lambda: batch.append(late, batch.rows.where(is_late())),
        )
        run_concurrently(on_time.spark, writes)

    return start_foreach_batch(feed, route_batch, run)


def find_runs_to_reload(on_time: DataFrame, late: DataFrame) -> DataFrame:
    """Count on-time and late lines from ``start_late_routing`` per run_date, flagging runs with late data."""
    combined_df = on_time.withColumn("is_late", lit(False)).unionByName(
        late.withColumn("is_late", lit(True))
    )
    return combined_df.groupBy("run_date").agg(
        count_if(~col("is_late")).alias("on_time_rows"),
        count_if("is_late").alias("late_rows"),
        greatest(F.max(days_late()), lit(0)).alias("max_days_late"),
        F.max("received_at").alias("last_received_at"),
        bool_or("is_late").alias("needs_reload"),
    )


def _deduplicate_within_batches(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch.

    Streaming deduplication shuffles every row without map-side aggregation, so a line that a faulty producer
    keeps resending would otherwise cause severe skew on one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = numpy.unique(
                batch[key].dictionary_encode(null_encoding="encode").indices,
                return_index=True,
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
