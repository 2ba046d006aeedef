"""Feature binning: store training rows compactly as one bin index per input column, regardless of one-hot width."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from fare_engine.columns import KEY_COLUMNS
from fare_engine.model.encoding import Encoding
from fare_engine.model.features import PEAK_INPUT, TARGET
from fare_engine.model.training import TrainingSet

# Three default-sized Arrow batches still fit in a CPU core's cache.
_BATCHES_PER_BLOCK = 3
_MIN_ROWS_FOR_EDGES = 10_000


@dataclass(frozen=True)
class Bins:
    """Bin definitions for the input columns, indexed in feature vector order with categorical columns first.

    A categorical column has one bin per category. A numeric column has one bin ending at each of its ``edges``,
    plus one above the last edge.
    """

    feature_counts: Mapping[str, int]
    edges: Mapping[str, numpy.ndarray]

    @classmethod
    def of(
        cls, training_set: TrainingSet, encoding: Encoding, max_bins: int, seed: int
    ) -> "Bins":
        """Fit approximate quantile bins. As in MLlib, edges are estimated from a sample of ``max_bins`` squared rows."""
        fraction = min(
            1.0, max(max_bins**2, _MIN_ROWS_FOR_EDGES) / training_set.row_count
        )
        sample = (
            training_set.rows.select(*encoding.amounts, PEAK_INPUT)
            .sample(fraction, seed)
            .toArrow()
        )
        edges = {
            name: _compute_bin_edges(sample[name].to_numpy(), max_bins)
            for name in encoding.amounts
        }
        return cls(encoding.feature_counts, edges | {PEAK_INPUT: numpy.array([0.5])})

    @property
    def widths(self) -> list[int]:
        """The number of bins in each column."""
        return [
            1 + (count if name in KEY_COLUMNS else len(self.edges[name]))
            for name, count in self.feature_counts.items()
        ]

    def feature_and_threshold(
        self, column_index: int, bin_index: int
    ) -> tuple[int, float]:
        """Return the feature index and threshold that split off a category's bin, or a numeric bin and all above it."""
        name = list(self.feature_counts)[column_index]
        feature_offset = sum(list(self.feature_counts.values())[:column_index])
        if name in KEY_COLUMNS:
            return feature_offset + bin_index - 1, 0.5
        return feature_offset, float(self.edges[name][bin_index - 1])

    def blocks(self, training_set: TrainingSet, encoding: Encoding) -> DataFrame:
        """Pack all training rows into blocks, each with a block_id, bin indices and mean-centered targets."""
        encoded_df = encoding.encoder.transform(training_set.rows).select(
            *(encoding.category_index(name).alias(name) for name in KEY_COLUMNS),
            *(col(name).cast("double") for name in self.edges),
            (col(TARGET) - training_set.mean_fare).cast("double").alias(TARGET),
        )
        packed_df = encoded_df.mapInArrow(self._pack, "bins binary, totals binary")
        return packed_df.withColumn("block_id", monotonically_increasing_id())

    def unpack(self, block: Mapping) -> tuple[int, numpy.ndarray, numpy.ndarray]:
        """Deserialize a block into its id, bin indices of shape (columns, rows) and mean-centered targets."""
        bin_indices = numpy.frombuffer(block["bins"], self._number_type).reshape(
            len(self.widths), -1
        )
        return block["block_id"], bin_indices, numpy.frombuffer(block["totals"])

    @property
    def _number_type(self) -> numpy.dtype:
        return numpy.min_scalar_type(max(self.widths) - 1)

    def _pack(
        self, batches: Iterator[pyarrow.RecordBatch]
    ) -> Iterator[pyarrow.RecordBatch]:
        for block_batches in batched(batches, _BATCHES_PER_BLOCK):
            table = pyarrow.Table.from_batches(block_batches)
            columns = [table[name].to_numpy() for name in KEY_COLUMNS]
            columns += [
                edges.searchsorted(table[name].to_numpy())
                for name, edges in self.edges.items()
            ]
            bin_indices = numpy.stack(columns).astype(self._number_type)
            yield pyarrow.record_batch(
                {
                    "bins": [bin_indices.tobytes()],
                    "totals": [table[TARGET].to_numpy().tobytes()],
                }
            )


def _compute_bin_edges(samples: numpy.ndarray, max_bins: int) -> numpy.ndarray:
    values, counts = numpy.unique(samples.astype(float), return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    ranks = numpy.arange(1, max_bins) * len(samples) / max_bins
    return numpy.unique(
        midpoints.take(counts.cumsum().searchsorted(ranks), mode="clip")
    )
