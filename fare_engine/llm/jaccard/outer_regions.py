"""Top-level partitioning for the similarity join: assign each document to its candidate pivots.

The Jaccard distance between unrelated texts is close to 1. Pivots sampled from the whole corpus would therefore be
equidistant from nearly all documents, and every window would contain them all. Instead, the initial pivots come
from an inverted index with no false negatives:

* Shingles are hash-partitioned into classes, and the contents of each class are hashed to a signature. Two similar
  sets differ in few shingles, so at most that many of their signatures differ.
* Each set emits enough signatures, largest class first, to share a minimum number (the quorum) with any similar set.
* Among its signatures that other sets also emit, each set drops the ``quorum - 1`` most frequent. This discards
  common boilerplate, while both sets of a similar pair keep their rarest shared signature.
* The smallest node with each remaining signature is a pivot, and the set is assigned to that pivot's region.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fare_engine.llm.batches import lengths_to_offsets, concat_ranges, to_list_array
from fare_engine.llm.frames import Materializer
from fare_engine.llm.jaccard.shingles import ShingleSets
from fare_engine.llm.spans import splitmix64_mix
from fare_engine.scaling.sieve import BloomFilter

# A set at level L has 2**L classes. The level is encoded in the low bits of each signature.
_LEVEL_MASK = 31
_CLASSES_PER_LEVEL = 2 ** np.arange(_LEVEL_MASK + 1)
_MIN_MATCHING_CLASSES = np.minimum(_CLASSES_PER_LEVEL // 8 + 2, _CLASSES_PER_LEVEL)


def compute_signatures(shingle_sets: ShingleSets, similarity: Fraction) -> pa.ListArray:
    """Compute the signatures to index for each set. A pair is matched at the level of its smaller set."""
    sizes = shingle_sets.sizes
    min_partner_sizes = -(-sizes * similarity.numerator // similarity.denominator)
    max_differences = _max_symmetric_difference(sizes, similarity)
    min_levels = _min_signature_level(
        _max_symmetric_difference(min_partner_sizes, similarity)
    )
    max_levels = _min_signature_level(max_differences)
    set_indices, signatures = [], []
    for level in range(max_levels.max(initial=0) + 1):
        rows = np.flatnonzero(
            (min_levels <= level) & (level <= max_levels) & (sizes > 0)
        )
        in_prefix = (
            np.arange(_CLASSES_PER_LEVEL[level])
            < max_differences[rows, None] + _MIN_MATCHING_CLASSES[level]
        )
        set_indices.append(np.repeat(rows, in_prefix.sum(axis=1)))
        signatures.append(
            _signatures_by_class_size(shingle_sets, rows, level)[in_prefix]
        )
    set_indices = np.concatenate(set_indices)
    signatures = np.concatenate(signatures)
    return to_list_array(
        signatures[np.argsort(set_indices, kind="stable")],
        lengths_to_offsets(np.bincount(set_indices, minlength=len(sizes))),
    )


def assign_outer_regions(texts: DataFrame, materialize: Materializer) -> DataFrame:
    """Given (node, signatures) rows, return the ``regions`` of each candidate node. Similar nodes share a region."""
    postings = texts.select("node", explode("signatures").alias("signature"))
    signature_counts = postings.groupBy("signature").agg(
        count("*").alias("holders"), F.min("node").alias("pivot")
    )
    shared_signatures = materialize(signature_counts.where(col("holders") > 1))
    bloom_filter = BloomFilter(shared_signatures.select(xxhash64("signature")))
    level = col("signature").bitwiseAND(_LEVEL_MASK).cast("int")
    candidates = (
        bloom_filter.possible(postings, xxhash64("signature"))
        .join(shared_signatures, "signature")
        .groupBy("node", lit(_MIN_MATCHING_CLASSES.tolist())[level].alias("quorum"))
        .agg(sort_array(collect_list(struct("holders", "pivot"))).alias("rarest_first"))
        .where(size("rarest_first") >= col("quorum"))
    )
    prefix_pivots = F.slice(
        "rarest_first.pivot", 1, size("rarest_first") - col("quorum") + 1
    )
    node_pivots = materialize(
        candidates.select("node", explode(array_distinct(prefix_pivots)).alias("pivot"))
    )
    # Near duplicates share many pivots, so merge each pivot's region into that of its own smallest pivot.
    pivot_regions = materialize(
        node_pivots.groupBy("node").agg(F.min("pivot")).toDF("pivot", "region")
    )
    assignments = node_pivots.join(pivot_regions, "pivot", "left")
    return assignments.groupBy("node").agg(
        collect_set(coalesce("region", "pivot")).alias("regions")
    )


def _max_symmetric_difference(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return an upper bound on the symmetric difference size of two similar sets, given the size of either."""
    return (
        sizes * (similarity.denominator - similarity.numerator) // similarity.numerator
    )


def _min_signature_level(max_differences: np.ndarray) -> np.ndarray:
    """Return the lowest level at which a quorum of classes still match despite ``max_differences`` differing shingles."""
    return np.searchsorted(_CLASSES_PER_LEVEL - _MIN_MATCHING_CLASSES, max_differences)


def _signatures_by_class_size(
    shingle_sets: ShingleSets, rows: np.ndarray, level: int
) -> np.ndarray:
    num_classes = 2**level
    sizes = shingle_sets.sizes[rows]
    hashes = shingle_sets.values[concat_ranges(shingle_sets.offsets[rows], sizes)]
    class_indices = np.repeat(np.arange(len(rows)) * num_classes, sizes) + (
        hashes.view(np.int64) & (num_classes - 1)
    )
    hash_sums = np.tile(np.arange(1, num_classes + 1, dtype=np.uint64), len(rows))
    np.add.at(hash_sums, class_indices, hashes)
    class_sizes = np.bincount(class_indices, minlength=len(hash_sums)).reshape(
        -1, num_classes
    )
    signatures = (
        splitmix64_mix(hash_sums).view(np.int64) & ~_LEVEL_MASK | level
    ).reshape(-1, num_classes)
    return np.take_along_axis(
        signatures, np.argsort(-class_sizes, axis=1, kind="stable"), axis=1
    )
