"""Data quality gate for a streaming feed: load passing deliveries as facts and quarantine failing ones for review.

Quality is scored per delivery (a file or a folder of files), not per micro-batch. The result is therefore independent
of other data in the same micro-batch, and good deliveries cannot mask a bad one.
"""

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, regexp_replace
from pyspark.sql.streaming import StreamingQuery

from fare_engine.functions.issues import MIN_QUALITY_SCORE, issue_flags
from fare_engine.operators.cleaning import clean_feed
from fare_engine.operators.quality import score_quality_by
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.materialize import cached
from fare_engine.session import run_concurrently
from fare_engine.sources.csv_feed import MALFORMED_LINE, with_source_file
from fare_engine.sources.tables import BY_LOAD, LOAD_ID, Store, Table
from fare_engine.sources.warehouse import fact_table
from fare_engine.streaming.feed import (
    batch_to_facts,
    malformed_lines,
    malformed_lines_table,
    filter_well_formed_lines,
)
from fare_engine.streaming.sinks import MicroBatch, StreamConfig, start_foreach_batch

log = logging.getLogger(__name__)


def start_gated_ingest(
    feed: DataFrame,
    store: Store,
    run: StreamConfig,
    min_score: float = MIN_QUALITY_SCORE,
    by_folder: bool = False,
) -> StreamingQuery:
    """Score each delivery of a ``stream_feed``, record the verdict, and load or quarantine the whole delivery.

    A delivery is one file or, with ``by_folder``, all files in a folder. A folder must arrive in one atomic move,
    and the stream must not limit files per batch. Each malformed line is stored separately and counts as one issue.
    """
    delivery = (
        regexp_replace("source_file", "/[^/]*$", "")
        if by_folder
        else col("source_file")
    )

    def apply_quality_gate(batch: MicroBatch) -> None:
        with cached(batch.rows) as lines_df:
            scores_df = score_quality_by(
                clean_feed(lines_df), ["delivery"], min_score, _line_issue_flags()
            )
            verdicts = Lookup(scores_df, ["delivery"], failed=count_if(~col("passed")))
            passed_df = verdicts.where(col("passed")).attach_to(
                filter_well_formed_lines(lines_df), "left_semi"
            )
            failed_df = verdicts.where(~col("passed")).attach_to(
                filter_well_formed_lines(lines_df), "left_semi"
            )
            writes = (
                lambda: batch.append(
                    fact_table(store),
                    batch_to_facts(clean_feed(passed_df)),
                    group_by="run_date",
                ),
                lambda: batch.append(quarantined_lines_table(store), failed_df),
                lambda: batch.append(
                    malformed_lines_table(store), malformed_lines(lines_df)
                ),
                lambda: batch.append(verdicts_table(store), verdicts.rows),
            )
            run_concurrently(store.spark, writes)
        if verdicts.measures["failed"]:
            log.warning(
                "%s: %d deliveries scored below %g",
                batch.load_id,
                verdicts.measures["failed"],
                min_score,
            )

    return start_foreach_batch(
        with_source_file(feed).withColumn("delivery", delivery), apply_quality_gate, run
    )


def release_delivery(store: Store, delivery: str) -> int:
    """Load a quarantined delivery into the fact table after manual approval. This operation is idempotent."""
    lines_df = (
        quarantined_lines_table(store)
        .read()
        .where(col("delivery") == delivery)
        .drop(LOAD_ID)
    )
    load_id = f"release-{uuid.uuid5(uuid.NAMESPACE_URL, delivery)}"
    row_count = fact_table(store).put_load(
        batch_to_facts(clean_feed(lines_df)), load_id, group_by="run_date"
    )
    log.info("released %d rows of %s", row_count, delivery)
    return row_count


def verdicts_table(store: Store) -> Table:
    """Return the table holding the ``score_quality_by`` row of every scored delivery."""
    return store.table("feed_verdicts", BY_LOAD)


def quarantined_lines_table(store: Store) -> Table:
    """Return the table of well-formed lines from failed deliveries, stored raw so their issues can be inspected."""
    return store.table("feed_held_lines", BY_LOAD)


def read_gate_report(store: Store) -> DataFrame:
    """Return each delivery's verdict, with loaded_rows and held_rows counted from the fact and quarantine tables."""
    loaded_df = (
        fact_table(store)
        .read()
        .groupBy("delivery")
        .agg(count("*").alias("loaded_rows"))
    )
    quarantined_df = (
        quarantined_lines_table(store)
        .read()
        .groupBy("delivery")
        .agg(count("*").alias("held_rows"))
    )
    return (
        verdicts_table(store)
        .read()
        .select(
            "delivery",
            "total_rows",
            "malformed_lines",
            "issue_count",
            "quality_score",
            "passed",
        )
        .join(loaded_df, "delivery", "left")
        .join(quarantined_df, "delivery", "left")
        .fillna(0, ["loaded_rows", "held_rows"])
    )


def _line_issue_flags() -> dict[str, Column]:
    is_malformed = isnotnull(MALFORMED_LINE)
    return {name: flag & ~is_malformed for name, flag in issue_flags().items()} | {
        "malformed_lines": is_malformed
    }
