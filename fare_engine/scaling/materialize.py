"""Materialize DataFrames with reliable checkpoints, caching or size-limited collects."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Row

from fare_engine.errors import TooManyValuesError
from fare_engine.functions.logic import alias_columns
from fare_engine.session import shared_folder

# Sanity limit on a table's partition count, equivalent to about 270 years of daily runs.
MAX_PARTITION_VALUES = 100_000


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so it survives executor loss, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyValuesError`` rather than truncating if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooManyValuesError(f"more than {limit:,} {description}")
    return collected


def partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, such as the run date."""
    values = collect_bounded(
        rows.select(column).distinct(), MAX_PARTITION_VALUES, f"values of {column}"
    )
    return [value for (value,) in values]
