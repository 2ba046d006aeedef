"""Detect and remove potential duplicates: records matching on airline, route, base and total fare (NaN as null).

Records are grouped with aggregates rather than windows, so heavily duplicated keys are reduced map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    min_by,
    struct,
    xxhash64,
)

from fare_engine.columns import DEPARTURE_COLUMN, DUPLICATE_KEY
from fare_engine.functions.cells import named
from fare_engine.operators.cleaning import replace_nans_with_null
from fare_engine.scaling.lookup import Lookup

# 2 ** 16 registers give a standard error of 0.4% and use 64 KB per run date.
_SKETCH_BITS = 16


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Null flags are included because Spark's hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def deduplicate_by_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the entire first row by ``order_by`` for each combination of ``keys``. Key comparison is null-safe."""
    value_columns = [name for name in rows.columns if name not in keys]
    first_rows = rows.groupBy(*keys).agg(
        min_by(struct(*map(named, value_columns)), struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*map(named, rows.columns))


def drop_duplicates(
    staged: DataFrame, keys: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Keep the record with the smallest record_id in each group of potential duplicates."""
    return deduplicate_by_keys(replace_nans_with_null(staged), keys, ["record_id"])


def find_duplicate_groups(
    staged: DataFrame, keys: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Return each group of potential duplicates with its distinct run and departure counts.

    Multiple departures in a group indicate different flights at the same price rather than a resent record.
    The distinct counts expand each input row into three, so records with a unique fingerprint are dropped first.
    """
    records = replace_nans_with_null(staged).withColumn("_print", fingerprint(keys))
    duplicate_hashes = (
        records.groupBy("_print").count().where(col("count") > 1).drop("count")
    )
    return (
        Lookup(duplicate_hashes, ["_print"])
        .attach_to(records, "left_semi")
        .groupBy(*keys)
        .agg(
            F.min("record_id").alias("first_record_id"),
            count("*").alias("record_count"),
            count_distinct("run_date").alias("run_count"),
            count_distinct(DEPARTURE_COLUMN).alias("departure_count"),
        )
        .where(col("record_count") > 1)
        .select(
            "first_record_id", *keys, "record_count", "run_count", "departure_count"
        )
    )


def estimate_duplicates_over_time(
    facts: DataFrame, keys: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Return cumulative total_rows and approximate distinct and duplicate counts as of each run_date.

    Only one HyperLogLog sketch per run date is shuffled, whereas an exact count would shuffle every record.
    """
    run_sketches = (
        replace_nans_with_null(facts)
        .groupBy("run_date")
        .agg(
            count("*").alias("run_rows"),
            hll_sketch_agg(fingerprint(keys), _SKETCH_BITS).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here: the input has at most one row per calendar day.
    window = Window.orderBy("run_date")
    total_rows = F.sum("run_rows").over(window)
    distinct_estimate = least(
        hll_sketch_estimate(hll_union_agg("sketch").over(window)), total_rows
    )
    running_counts = run_sketches.select(
        "run_date",
        total_rows.alias("total_rows"),
        distinct_estimate.alias("distinct_estimate"),
    )
    return running_counts.withColumn(
        "duplicate_estimate", col("total_rows") - col("distinct_estimate")
    )
