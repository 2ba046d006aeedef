"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fare_engine.llm.batches import lengths_to_offsets, concat_ranges
from fare_engine.llm.spans import (
    WHITESPACE,
    byte_class,
    to_binary_array,
    hash_spans,
    look_up,
    splitmix64_mix,
    find_runs,
    flatten_text_bytes,
)

BYTES_PER_SHINGLE = 8
_IS_WORD_BYTE = ~byte_class(WHITESPACE)


class ShingleSets(NamedTuple):
    """Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``: distinct 64-bit hashes in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build a shingle set for each text, splitting on ASCII whitespace and lowercasing A-Z.

        A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
        """
        data, text_offsets = flatten_text_bytes(pc.ascii_lower(texts))
        spans = find_runs(look_up(_IS_WORD_BYTE, data), text_offsets)
        # Zero-pad each text so that short texts still fill one shingle.
        padded = np.insert(
            hash_spans(data, spans), np.repeat(spans.offsets[1:], shingle_size - 1), 0
        )
        shingle_hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
        for position in range(shingle_size):
            shingle_hashes = splitmix64_mix(
                shingle_hashes + padded[position : position + len(shingle_hashes)]
            )
        word_counts = np.diff(spans.offsets)
        shingle_counts = np.maximum(
            word_counts - shingle_size + 1, np.minimum(word_counts, 1)
        )
        starts = spans.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
        return cls._distinct(
            shingle_hashes[concat_ranges(starts, shingle_counts)],
            lengths_to_offsets(shingle_counts),
        )

    @classmethod
    def from_arrow(cls, serialized: pa.ChunkedArray) -> "ShingleSets":
        """Deserialize sets produced by ``to_arrow``."""
        data, offsets = flatten_text_bytes(serialized.combine_chunks())
        return cls(data.view(np.uint64), offsets // BYTES_PER_SHINGLE)

    def to_arrow(self) -> pa.BinaryArray:
        """Serialize each set as a single binary value that is opaque to Spark."""
        return to_binary_array(
            self.values.view(np.uint8), self.offsets * BYTES_PER_SHINGLE
        ).cast(pa.binary())

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    @classmethod
    def _distinct(cls, values: np.ndarray, offsets: np.ndarray) -> "ShingleSets":
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return cls(values[unique_indices], np.searchsorted(unique_indices, offsets))
