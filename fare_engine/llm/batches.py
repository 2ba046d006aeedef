"""Helpers for running vectorized Python over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fare_engine.llm.shipping import ship_library

# The working set is tens of times the slice size, and processing is fastest when it roughly fits in the CPU cache.
SLICE_SIZE = 512 * 1024


def make_sliced_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF applying ``func`` to slices of about ``slice_size`` bytes or items, keeping values intact."""
    ship_library(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))

    return arrow_udf(apply, return_type)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array. Only a slice's last value can push it past ``slice_size``."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // slice_size, prepend=-1)
    )
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=np.int64
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )
