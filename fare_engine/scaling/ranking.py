"""Row numbering and ranking that avoid moving the full dataset into a single window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from fare_engine.functions.numbers import number_array
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.materialize import checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number ordered by ``order_by``, which must not produce ties.

    Rows are sorted into range partitions, and each partition is offset by the row count of the preceding ones.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    row_index = col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn(
        output_col, get(number_array(offsets, "bigint"), partition_id) + row_index
    )


def with_min_rank(
    df: DataFrame, keys: Sequence[str], row_number_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``row_number_col`` per group, so that ties share a rank. ``keys`` must be non-null."""
    min_ranks_df = df.groupBy(*keys).agg(F.min(row_number_col).alias(output_col))
    return Lookup(min_ranks_df, keys).attach_to(df).select(*df.columns, output_col)


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group of non-null ``keys``. A group may span multiple tasks."""
    ranked_df = with_min_rank(
        with_global_row_number(df, [*keys, *order_by], output_col),
        keys,
        output_col,
        "_group_start",
    )
    return ranked_df.withColumn(
        output_col, col(output_col) - col("_group_start") + 1
    ).drop("_group_start")


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered. Each task keeps a local top N, avoiding a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )
