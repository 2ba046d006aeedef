"""Materialization, row key and sampling helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from fare_engine.session import new_work_folder
from fare_engine.sources.files import hadoop_path

# Upstream shuffle files are no longer needed once a table is written.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_LOTS = 2**52

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, where they survive executor loss, and read them back.

    This gives downstream joins size statistics: Spark broadcasts the table only if it is within the broadcast
    threshold, and otherwise shuffles both sides and splits skewed partitions.
    """
    spark = rows.sparkSession
    path = path or new_work_folder(spark, "corpus")
    with settings(spark, RELEASE_SHUFFLES):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it on exit."""
    scratch_dir = new_work_folder(spark, "scratch")
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted on exit."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows: stored(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


def document_key() -> Column:
    """Build a composite key of doc_id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def join_derived_columns(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    derive_columns: Callable[[Column], dict],
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` and add columns derived from the matching row.

    The ``key`` expression is matched against the ``key`` column of ``lookup``, which must be unique.
    ``derive_columns`` receives a struct of the other lookup columns, which is null for unmatched rows.
    """
    key_column = temp_column_name("key")
    match_column = temp_column_name("finding")
    packed = lookup.select(
        col("key").alias(key_column),
        struct(*lookup.drop("key").columns).alias(match_column),
    )
    joined = rows.withColumn(key_column, key).join(packed, key_column, "left")
    return joined.withColumns(derive_columns(col(match_column))).drop(
        key_column, match_column
    )


def lot(salt: str, *columns: Column | str) -> Column:
    """Hash the salt and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(lit(salt), *columns), lit(_LOTS)) / _LOTS


def bottom_k_sample(rows: DataFrame, sample_key: Column, count: int) -> DataFrame:
    """Sample at most ``count`` rows with the smallest ``sample_key``.

    Prefiltering keeps the total task output to little more than ``count`` rows, regardless of the number of tasks.
    """
    threshold = (count + 5 * count**0.5) / max(rows.count(), 1)
    return rows.where(sample_key <= threshold).orderBy(sample_key).limit(count)
