"""Build fact rows from staged records and deduplicate them across loads and retries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from fare_engine.columns import CONTENT_COLUMNS, DEPARTURE_COLUMN, UNKNOWN
from fare_engine.functions.calendar import (
    NON_PEAK_SEASONS,
    is_peak,
    season_of,
    timestamp_literal,
)
from fare_engine.functions.issues import load_conditions
from fare_engine.functions.logic import all_of
from fare_engine.functions.numbers import mean, nan_to_null, percent_change
from fare_engine.operators.cleaning import replace_nans_with_null, parse_times
from fare_engine.operators.duplicates import fingerprint, deduplicate_by_keys
from fare_engine.operators.selection import filter_not_null
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.sieve import BloomFilter
from fare_engine.sources.tables import LOAD_ID


def filter_loadable(staged: DataFrame) -> DataFrame:
    """Keep records that have an airline, both airports, and non-negative base and total fares."""
    return staged.where(all_of(load_conditions().values()))


def label_seasons(
    rows: DataFrame,
    date_columns: Sequence[str] = (DEPARTURE_COLUMN,),
    non_peak: Sequence[str] = NON_PEAK_SEASONS,
) -> DataFrame:
    """Add season and is_peak_season from the first of ``date_columns`` present; season is 'Unknown' if none is."""
    date_column = next((name for name in date_columns if name in rows.columns), None)
    if date_column:
        labelled = parse_times(rows, [date_column]).withColumn(
            "season", season_of(col(date_column))
        )
    else:
        labelled = rows.withColumn("season", lit(UNKNOWN))
    return labelled.withColumn("is_peak_season", is_peak(col("season"), non_peak))


def to_facts(
    staged: DataFrame,
    date_columns: Sequence[str] = (DEPARTURE_COLUMN,),
    processed_at: datetime | None = None,
) -> DataFrame:
    """Return loadable records with NaN as null, season labels and a shared processed_at. Does not shuffle."""
    labelled = label_seasons(
        replace_nans_with_null(filter_loadable(staged)), date_columns
    )
    return labelled.withColumn("processed_at", timestamp_literal(processed_at))


def find_new_records(
    candidates: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str] = CONTENT_COLUMNS,
) -> DataFrame:
    """Return the earliest candidate for each key not in ``stored``. Comparison is null-safe and treats NaN as null.

    Only fingerprints are shuffled for the full dataset. Rows with a duplicate fingerprint are then compared
    exactly, in a single aggregation where stored rows take precedence.
    """
    keys = [name for name in keys if name in candidates.columns]
    incoming = combined = replace_nans_with_null(candidates).withColumn(
        "_is_new", lit(True)
    )
    if stored is not None:
        existing = replace_nans_with_null(stored.select(*keys)).withColumn(
            "_is_new", lit(False)
        )
        combined = incoming.unionByName(existing, allowMissingColumns=True)
    row_hash = fingerprint(keys)
    needs_dedup = (count("*") > 1) & bool_or("_is_new")
    hash_flags = combined.groupBy(row_hash).agg(needs_dedup.alias("is_contested"))
    bloom_filter = BloomFilter(hash_flags.where("is_contested").drop("is_contested"))
    deduplicated = deduplicate_by_keys(
        bloom_filter.possible(combined, row_hash),
        keys,
        ["_is_new", "run_date", "record_id"],
    )
    return (
        bloom_filter.impossible(incoming, row_hash)
        .unionByName(deduplicated.where("_is_new"))
        .drop("_is_new")
    )


def load_key(facts: DataFrame) -> Column:
    """Return the ID of the load that wrote each row. All rows without a load ID count as one load."""
    return coalesce(LOAD_ID, lit("")) if LOAD_ID in facts.columns else lit("")


def keep_latest_attempts(facts: DataFrame) -> DataFrame:
    """Keep the distinct rows of the latest attempt per run date and load, dropping earlier attempts entirely.

    Several loads can append to one run date (e.g. micro-batches or late-arriving data), so attempts are compared
    within each ``load_key``. Only rows with a duplicate fingerprint are shuffled in full.
    """
    attempt_keys = ["run_date", "_load", "processed_at"]
    keyed_facts = facts.withColumn("_load", load_key(facts))
    latest_ts = F.max("processed_at").over(Window.partitionBy("run_date", "_load"))
    superseded = (
        keyed_facts.select(attempt_keys)
        .distinct()
        .withColumn("latest", latest_ts)
        .where("processed_at < latest")
    )
    rows = (
        Lookup(superseded.drop("latest"), attempt_keys)
        .attach_to(keyed_facts, "left_anti")
        .drop("_load")
    )
    row_hash = fingerprint(
        [
            name
            for name in ("record_id", "run_date", *CONTENT_COLUMNS)
            if name in facts.columns
        ]
    )
    bloom_filter = BloomFilter(
        rows.groupBy(row_hash).count().where(col("count") > 1).drop("count")
    )
    return bloom_filter.impossible(rows, row_hash).unionByName(
        bloom_filter.possible(rows, row_hash).distinct()
    )


def measure_retry_inflation(facts: DataFrame) -> DataFrame:
    """Compare bookings and mean fare per airline before and after ``keep_latest_attempts``, with percent overcount."""

    def aggregate_by_airline(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("airline").agg(
            count("*").alias(f"{prefix}_count"),
            mean("total_fare").alias(f"{prefix}_avg_fare"),
        )

    return (
        aggregate_by_airline(filter_not_null(facts, "airline"), "stored")
        .join(
            aggregate_by_airline(keep_latest_attempts(facts), "kept"), "airline", "left"
        )
        .fillna({"kept_count": 0})
        .withColumn(
            "inflation_pct", percent_change(col("stored_count"), col("kept_count"))
        )
    )


def run_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per run_date: row_count, peak_rows and fare_sum."""
    return facts.groupBy("run_date").agg(
        count("*").alias("row_count"),
        count_if("is_peak_season").alias("peak_rows"),
        F.sum(nan_to_null("total_fare")).alias("fare_sum"),
    )


def run_season_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per run_date and season: row_count, airline_count and fare_sum."""
    return facts.groupBy("run_date", "season").agg(
        count("*").alias("row_count"),
        count_distinct("airline").alias("airline_count"),
        F.sum(nan_to_null("total_fare")).alias("fare_sum"),
    )
