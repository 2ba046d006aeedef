"""Training data for the forest: every booking with its original amounts, without sampling or aggregation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from fare_engine.columns import KEY_COLUMNS
from fare_engine.errors import EmptyInputError
from fare_engine.model.features import PEAK_INPUT, TARGET
from fare_engine.scaling.materialize import checkpoint

# Each training task builds and shuffles histograms for all trees, which is not worth the overhead below the minimum.
# The maximum keeps a task's cached rows (about 1 KB each) within executor memory.
_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with their count and mean total fare."""

    rows: DataFrame
    row_count: int
    mean_fare: float

    @classmethod
    def of(cls, trainable_df: DataFrame, amounts: Sequence[str]) -> "TrainingSet":
        """Build a training set from the input and target columns. Raise ``EmptyInputError`` if there are no rows."""
        df = trainable_df.select(*amounts, *KEY_COLUMNS, PEAK_INPUT, TARGET)
        row_count, mean_fare = df.agg(count("*"), avg(TARGET)).first()
        if not row_count:
            raise EmptyInputError("there are no usable rows to train on")
        return cls(df, row_count, mean_fare)

    @cached_property
    def ordered_rows(self) -> DataFrame:
        """The rows checkpointed in a fixed order, so MLlib task retries draw the same bootstrap samples.

        Sorting by amounts first improves cache locality, since adjacent rows update the same nodes' histograms.
        """
        df, row_count = self.rows, self.row_count
        parallelism = min(
            math.ceil(row_count / _MIN_ROWS_PER_TASK),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        num_partitions = max(parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK))
        return checkpoint(
            df.repartition(num_partitions).sortWithinPartitions(*df.columns)
        )
