"""Histogram-based regression tree training, with one Spark aggregation per tree level.

A row has at most one active one-hot feature per categorical column, so per-category sums are enough to evaluate all
of that column's splits. The cost per row therefore scales with input columns, whereas MLlib's scales with one-hot
features. Only the smaller child of each split is aggregated; its sibling is derived by histogram subtraction.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy
import pyarrow
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, try_divide, when

from fare_engine.columns import KEY_COLUMNS
from fare_engine.llm.shipping import ship_library
from fare_engine.model.binning import Bins
from fare_engine.model.encoding import Encoding
from fare_engine.model.training import TrainingSet
from fare_engine.scaling.materialize import cached, checkpoint
from fare_engine.session import create_small_df

# Histogram memory budget per task. A level that exceeds it is processed in multiple passes.
HISTOGRAM_MEGABYTES = 48
# A task keeps its binned rows (typically 14 bytes each) in memory while iterating over the trees.
_MAX_ROWS_PER_TASK = 2_000_000
# Upper levels have few nodes, so one vectorized comparison per node is faster than looking up each row's split.
_UPPER_LEVELS = 6
_BIN_KEY = ("tree", "node", "column", "bin")
_HISTOGRAM_SCHEMA = (
    "tree long, node long, column long, bin long, weight double, total double"
)
# Lookup table mapping 16 random bits to a Poisson(1) weight: the number of times a row is in a bootstrap sample.
_POISSON_WEIGHT_TABLE = numpy.searchsorted(
    numpy.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (numpy.arange(2**16) + 0.5) / 2**16,
).astype(numpy.uint8)
_IN_BAG_THRESHOLD = int(_POISSON_WEIGHT_TABLE.searchsorted(1))


@dataclass
class TreeNode:
    """A node with the weighted count and target sum of its in-bag rows. A tree is a list of nodes in level order.

    A split routes rows in ``bin`` of ``column`` (or a higher bin, for amounts) to the right child at ``left + 1``.
    """

    depth: int = 0
    weight: float = 0.0
    total: float = 0.0
    left: int | None = None
    column: int = 0
    bin: int = 0
    gain: float = 0.0


def grow_trees(
    training: TrainingSet,
    encoding: Encoding,
    bins: Bins,
    tree_count: int,
    max_depth: int,
    seed: int,
) -> list[list[TreeNode]]:
    """Grow each tree on its own bootstrap sample of the full dataset, evaluating every feature at every node."""
    spark = training.rows.sparkSession
    ship_library(spark)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        training.row_count / (parallelism * _MAX_ROWS_PER_TASK)
    )
    trees = [[TreeNode()] for _ in range(tree_count)]
    histograms = create_small_df(spark, [], _HISTOGRAM_SCHEMA)
    # Sampling depends on block ID and row position. Checkpoint the blocks so task retries draw the same samples.
    with cached(
        checkpoint(bins.blocks(training, encoding)).repartition(num_partitions)
    ) as blocks:
        for depth in range(max(max_depth, 1)):
            if all(tree[-1].depth < depth for tree in trees):
                break
            partial_histograms = blocks.mapInArrow(
                partial(_compute_partial_histograms, bins, trees, depth, seed),
                _HISTOGRAM_SCHEMA,
            )
            histograms = checkpoint(
                _compute_level_histograms(
                    partial_histograms.union(histograms), trees, depth
                )
            )
            for split in sorted(_find_best_splits(histograms).collect()):
                tree = trees[split.tree]
                node = tree[split.node]
                if not depth:
                    node.weight, node.total = split.weight, split.total
                if split.gain:
                    node.left, node.column, node.bin, node.gain = (
                        len(tree),
                        split.column,
                        split.bin,
                        split.gain,
                    )
                    tree.append(
                        TreeNode(
                            depth + 1,
                            split.weight - split.right_weight,
                            split.total - split.right_total,
                        )
                    )
                    tree.append(
                        TreeNode(depth + 1, split.right_weight, split.right_total)
                    )
    return trees


def _get_parent_child_triples(
    tree: Sequence[TreeNode], depth: int
) -> list[tuple[int, int, int]]:
    """Return (parent, smaller child, larger child) IDs for the children at ``depth``, compared by weight."""
    return [
        (
            parent,
            *sorted((node.left, node.left + 1), key=lambda child: tree[child].weight),
        )
        for parent, node in enumerate(tree)
        if node.depth == depth - 1 and node.left is not None
    ]


def _compute_level_histograms(
    histograms: DataFrame, trees: Sequence[Sequence[TreeNode]], depth: int
) -> DataFrame:
    """Compute all histograms at ``depth`` from the parents' histograms and the smaller children's partial ones."""
    spark = histograms.sparkSession
    if depth:
        terms = [
            {"tree": tree_id, "node": node, "child": child, "sign": sign}
            for tree_id, tree in enumerate(trees)
            for parent, smaller, larger in _get_parent_child_triples(tree, depth)
            for node, child, sign in (
                (smaller, smaller, 1),
                (parent, larger, 1),
                (smaller, larger, -1),
            )
        ]
        signs = broadcast(
            create_small_df(spark, terms, "tree long, node long, child long, sign long")
        )
        histograms = histograms.join(signs, ["tree", "node"]).withColumns(
            {
                "node": col("child"),
                "weight": col("sign") * col("weight"),
                "total": col("sign") * col("total"),
            }
        )
    return (
        histograms.repartition(spark.sparkContext.defaultParallelism, "tree", "node")
        .groupBy(*_BIN_KEY)
        .agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
        .where(col("weight") > 0)
    )


def _find_best_splits(histograms: DataFrame) -> DataFrame:
    """Return the split with the largest variance reduction per tree and node. Gain is null if no split reduces it."""
    bin_window = Window.partitionBy("tree", "node", "column").orderBy("bin")
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_categorical = col("column") < len(KEY_COLUMNS)
    node_sums = {name: F.sum(name).over(full_window) for name in ("weight", "total")}
    right_sums = {
        f"right_{name}": when(is_categorical, col(name)).otherwise(
            node_sum - F.sum(name).over(bin_window)
        )
        for name, node_sum in node_sums.items()
    }
    candidates = histograms.repartition(
        histograms.sparkSession.sparkContext.defaultParallelism, "tree", "node"
    ).withColumns(
        {
            **node_sums,
            **right_sums,
            "bin": when(is_categorical, col("bin")).otherwise(col("bin") + 1),
        }
    )
    right_share = col("right_weight") / col("weight")
    right_mean = try_divide("right_total", "right_weight")
    left_mean = try_divide(
        col("total") - col("right_total"), col("weight") - col("right_weight")
    )
    mean_diff = F.abs(right_mean - left_mean)
    # Exclude each column's first category, which has no one-hot feature, and differences within rounding error.
    is_valid_split = (col("bin") > 0) & (mean_diff > 1e-9 * F.abs(right_mean))
    rank_window = Window.partitionBy("tree", "node").orderBy(
        desc("gain"), "column", "bin"
    )
    return (
        candidates.withColumn(
            "gain",
            when(
                is_valid_split, right_share * (1 - right_share) * mean_diff * mean_diff
            ),
        )
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") == 1)
    )


def _compute_partial_histograms(
    bins: Bins,
    trees: Sequence[Sequence[TreeNode]],
    depth: int,
    seed: int,
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    """Yield a partition's in-bag weights and target sums per bin, for the roots or smaller children at ``depth``."""
    blocks = [bins.unpack(block) for batch in batches for block in batch.to_pylist()]
    *column_offsets, total_bins = numpy.cumsum([0, *bins.widths])
    column_ids = numpy.repeat(numpy.arange(len(column_offsets)), bins.widths)
    bin_ids = numpy.arange(total_bins) - numpy.take(column_offsets, column_ids)
    nodes_per_pass = max(1, HISTOGRAM_MEGABYTES * 1024**2 // (16 * total_bins))
    for tree_id, tree in enumerate(trees):
        router = _TreeRouter(tree)
        for node_batch in batched(
            (
                [smaller for _, smaller, _ in _get_parent_child_triples(tree, depth)]
                if depth
                else [0]
            ),
            nodes_per_pass,
        ):
            node_offsets = numpy.full(len(tree), -1)
            node_offsets[list(node_batch)] = numpy.arange(len(node_batch)) * total_bins
            # Use complex numbers to accumulate the weight (real) and target sum (imaginary) in one operation.
            histogram = numpy.zeros(len(node_batch) * total_bins, complex)
            for block_id, binned_inputs, targets in blocks:
                node_ids = router.nodes_of(binned_inputs)
                bits = _random_bits(seed, tree_id, block_id, len(targets))
                rows = numpy.flatnonzero(
                    _take_unchecked(node_offsets >= 0, node_ids)
                    & (bits >= _IN_BAG_THRESHOLD)
                )
                row_offsets = _take_unchecked(
                    node_offsets, _take_unchecked(node_ids, rows)
                )
                updates = numpy.empty(len(rows), complex)
                updates.real = _take_unchecked(
                    _POISSON_WEIGHT_TABLE, _take_unchecked(bits, rows)
                )
                numpy.multiply(
                    updates.real, _take_unchecked(targets, rows), out=updates.imag
                )
                for column_offset, column in zip(column_offsets, binned_inputs):
                    numpy.add.at(
                        histogram[column_offset:],
                        row_offsets + _take_unchecked(column, rows),
                        updates,
                    )
            nonzero = numpy.flatnonzero(histogram.real)
            node_pos, bin_pos = numpy.divmod(nonzero, total_bins)
            keys = [
                numpy.full_like(nonzero, tree_id),
                numpy.take(node_batch, node_pos),
                column_ids[bin_pos],
                bin_ids[bin_pos],
            ]
            sums = [histogram.real[nonzero], histogram.imag[nonzero]]
            yield pyarrow.record_batch([*keys, *sums], [*_BIN_KEY, "weight", "total"])


def _random_bits(seed: int, tree: int, block_id: int, row_count: int) -> numpy.ndarray:
    words = numpy.random.PCG64([seed % 2**64, tree, block_id]).random_raw(
        math.ceil(row_count / 4)
    )
    return words.view(numpy.uint16)[:row_count]


def _take_unchecked(values: numpy.ndarray, indices: numpy.ndarray) -> numpy.ndarray:
    """Return the values at ``indices``, which must be in range. Wrap mode has the cheapest bounds handling."""
    return values.take(indices, mode="wrap")


class _TreeRouter:
    """Routes rows to their current leaf nodes in a partially grown tree."""

    def __init__(self, tree: Sequence[TreeNode]):
        self.upper = [
            (node_id, node)
            for node_id, node in enumerate(tree)
            if node.left and node.depth < _UPPER_LEVELS
        ]
        self.lower_levels = range(_UPPER_LEVELS, tree[-1].depth)
        # Bins in [lowest, highest] go right. A leaf has an empty range and is its own left child.
        split_rules = [
            (
                (
                    node.left,
                    node.column,
                    node.bin,
                    node.bin if node.column < len(KEY_COLUMNS) else sys.maxsize,
                )
                if node.left
                else (node_id, 0, 1, 0)
            )
            for node_id, node in enumerate(tree)
        ]
        self.left, self.column, self.lowest, self.highest = map(
            numpy.array, zip(*split_rules)
        )

    def nodes_of(self, binned_inputs: numpy.ndarray) -> numpy.ndarray:
        row_count = binned_inputs.shape[1]
        node_ids = numpy.zeros(row_count, numpy.uint8)
        for node_id, node in self.upper:
            bin_ids = binned_inputs[node.column]
            goes_right = (
                bin_ids == node.bin
                if node.column < len(KEY_COLUMNS)
                else bin_ids >= node.bin
            )
            node_ids += (node_ids == node_id).view(numpy.uint8) * (
                goes_right.view(numpy.uint8) + (node.left - node_id)
            )
        for _ in self.lower_levels:
            bin_ids = _take_unchecked(
                binned_inputs,
                _take_unchecked(self.column, node_ids) * row_count
                + numpy.arange(row_count),
            )
            goes_right = (bin_ids >= _take_unchecked(self.lowest, node_ids)) & (
                bin_ids <= _take_unchecked(self.highest, node_ids)
            )
            node_ids = _take_unchecked(self.left, node_ids) + goes_right
        return node_ids
