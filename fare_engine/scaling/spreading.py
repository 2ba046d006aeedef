"""Conditional repartitioning: inspect the data distribution and shuffle only when it is worth the cost.

The inspection counts rows per task, which is cheap for a stored table. A DataFrame with expensive
transformations would be computed twice.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_set,
    count,
    spark_partition_id,
    struct,
)

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 1024**2
# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 64 * 1024
# Files averaging at least this many rows are not considered small.
MIN_FILE_ROWS = 200_000
# A shuffle must increase parallelism or reduce the file count by this factor to justify its cost.
_MIN_GAIN = 4


@dataclass(frozen=True)
class WriteLayout:
    """Expected output of a write partitioned by ``column``: one directory per value, written by ``tasks`` tasks."""

    column: str
    values: list
    tasks: int
    file_count: int
    rows_per_file: float | None
    cores: int


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input that would leave most cores idle. Use before expensive per-row work.

    Inputs larger than one row group are returned unchanged.
    """
    size_bytes = _input_bytes(rows)
    target_partitions = min(_cores(rows), size_bytes // MIN_TASK_BYTES)
    if size_bytes > ROW_GROUP_BYTES or target_partitions < _MIN_GAIN:
        return rows
    non_empty_partitions = len(rows.select(spark_partition_id()).distinct().collect())
    return (
        rows.repartition(target_partitions)
        if non_empty_partitions * _MIN_GAIN <= target_partitions
        else rows
    )


def repartition_if_unsplittable(rows: DataFrame) -> DataFrame:
    """Repartition input from unsplittable files if it has too few partitions for its size or the core count."""
    size_bytes = _input_bytes(rows)
    target_partitions = max(
        min(_cores(rows), size_bytes // MIN_TASK_BYTES), size_bytes // ROW_GROUP_BYTES
    )
    input_partitions = rows._jdf.queryExecution().toRdd().getNumPartitions()
    return (
        rows.repartition(target_partitions)
        if max(input_partitions, 1) * _MIN_GAIN <= target_partitions
        else rows
    )


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` so that a partitioned write doesn't produce one file per task and value.

    Unlike ``repartition``, rebalancing splits skewed values across multiple tasks.
    """
    return rows.hint("rebalance", column)


def rebalance_if_needed(
    rows: DataFrame, column: str, source: DataFrame | None = None
) -> DataFrame:
    """Apply ``rebalance_by`` only if the write would produce many small files or leave most cores idle.

    If ``rows`` has the same distribution as a stored table, pass that table as ``source`` to inspect it instead.
    """
    layout = inspect_write_layout(rows if source is None else source, column)
    return rebalance_by(rows, column) if needs_rebalance(layout) else rows


def inspect_write_layout(stored_df: DataFrame, column: str) -> WriteLayout:
    """Estimate the file layout of a write partitioned by ``column``. Null counts as a partition value."""
    files_df = stored_df.groupBy(
        spark_partition_id().alias("task"), col(column).alias("value")
    ).count()
    stats_df = files_df.agg(
        collect_set(struct("value")),
        approx_count_distinct("task"),
        count("*"),
        avg("count"),
    )
    ((values, tasks, file_count, rows_per_file),) = stats_df.toLocalIterator()
    return WriteLayout(
        column,
        [value for (value,) in values],
        tasks,
        file_count,
        rows_per_file,
        _cores(stored_df),
    )


def needs_rebalance(layout: WriteLayout) -> bool:
    """Return whether the write would produce many small files or leave most cores idle."""
    num_tasks = layout.tasks
    num_values = len(layout.values)
    is_fragmented = (
        layout.file_count > _MIN_GAIN * max(num_tasks, num_values)
        and layout.rows_per_file < MIN_FILE_ROWS
    )
    leaves_cores_idle = num_tasks * _MIN_GAIN <= min(layout.cores, num_values)
    return is_fragmented or leaves_cores_idle


def _input_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
