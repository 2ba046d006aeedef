"""Hash-based dataset splits that keep duplicate records together and are stable across task retries.

``randomSplit`` guarantees neither: it samples per row and depends on row order within a partition. Instead, a
seeded hash of the record ID maps each record to one of a fixed number of buckets, and each bucket goes to one split.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

from fare_engine.columns import CONTENT_COLUMNS

SEED = 42
TEST_FRACTION = 0.2
NUM_HASH_BUCKETS = 10_000


def record_hash_bucket(df: DataFrame, seed: int = SEED) -> Column:
    """Return each record's hash bucket, based on record_id or on the content columns if there is no ID column."""
    hash_cols = (
        ["record_id"]
        if "record_id" in df.columns
        else [name for name in CONTENT_COLUMNS if name in df.columns]
    )
    return pmod(xxhash64(lit(seed), *hash_cols), lit(NUM_HASH_BUCKETS)).cast("int")


def with_test_flag(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add is_test, true for about ``test_fraction`` of the records. Assignments are stable as the table grows."""
    return df.withColumn(
        "is_test", record_hash_bucket(df, seed) < test_fraction * NUM_HASH_BUCKETS
    )


def with_holdout_flag(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add is_test, targeting ``test_fraction`` of the rows even when duplicates of one record skew the data."""
    return df.withColumn("is_test", _split_index(df, [test_fraction], seed) == 0)


def with_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based fold column with roughly equal row counts per fold."""
    return df.withColumn(
        "fold", _split_index(df, [1 / num_folds] * (num_folds - 1), seed)
    )


def _assign_buckets_to_splits(
    bucket_sizes: Mapping[int, int], fractions: Sequence[float]
) -> dict[int, int]:
    """Greedily assign buckets in order until each split has its fraction of rows. The remainder forms a final split.

    Skip a bucket if it would overshoot the split's target by more than sampling noise could explain.
    """
    total_rows = sum(bucket_sizes.values())
    last_split = len(fractions)
    assignments = dict.fromkeys(sorted(bucket_sizes), last_split)
    for split, fraction in enumerate(fractions):
        rows_needed = fraction * total_rows
        for bucket in assignments:
            if assignments[bucket] == last_split and bucket_sizes[
                bucket
            ] - rows_needed < min(rows_needed, 2 * math.sqrt(total_rows)):
                assignments[bucket] = split
                rows_needed -= bucket_sizes[bucket]
    return assignments


def _split_index(df: DataFrame, fractions: Sequence[float], seed: int) -> Column:
    bucket = record_hash_bucket(df, seed)
    assignments = _assign_buckets_to_splits(
        dict(df.groupBy(bucket).count().collect()), fractions
    )
    # Adjacent buckets usually belong to the same split, so a few range checks cover them all.
    cases = [
        when(bucket <= max(buckets), split)
        for split, buckets in groupby(assignments, key=assignments.get)
    ]
    return coalesce(*cases, lit(len(fractions)))
