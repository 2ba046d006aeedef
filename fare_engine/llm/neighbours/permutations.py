"""Encoding vectors as pivot permutations, and searching a single tile of a posting list."""

import numpy as np
import pyarrow as pa

from fare_engine.llm.batches import flatten_list_array, to_list_array

# Number of nearest pivots used to represent a vector. Their ranks must fit in a byte.
PREFIX_LENGTH = 96
_MAX_BLOCK_ELEMENTS = 2_000_000


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return flatten_list_array(lists)[0].reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. The inverse of ``to_matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return the vectors scaled to unit L2 norm, as float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest pivots for each vector, by descending cosine similarity."""
    k, rankings = min(k, len(pivots)), []
    for block in _block_slices(len(vectors), len(pivots)):
        distances = -normalize_vectors(vectors[block]) @ pivots.T
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        rankings.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(rankings).astype(np.int32)


def footrule_distances(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule distance between each query prefix and each entry prefix.

    A pivot missing from a prefix is ranked just after it. With the pivots of a length-n prefix weighted n down
    to 1, the distance is n (n + 1) minus twice the sum of the smaller weights of the shared pivots.
    """
    prefix_length = queries.shape[1]
    weights = np.arange(prefix_length, 0, -1, dtype=np.uint8)
    query_weights = np.zeros(
        (max(queries.max(), entries.max()) + 1, len(queries)), np.uint8
    )
    query_weights[queries, np.arange(len(queries))[:, None]] = weights
    overlap = np.zeros((len(entries), len(queries)), np.uint16)
    for rank, weight in enumerate(weights):
        overlap += np.minimum(
            query_weights[entries[:, rank]], np.full(len(queries), weight)
        )
    return prefix_length * (prefix_length + 1) - 2 * np.ascontiguousarray(
        overlap.T, np.int32
    )


def search_tile(
    queries: pa.Table, entries: pa.Table, num_neighbours: int, rerank_fraction: float
) -> pa.Table:
    """Return each query's nearest entries, ranking by footrule and reranking the top fraction by inner product."""
    entries = entries.sort_by("vec_id")
    vectors, query_vectors = (
        to_matrix(table["embedding"]).astype(np.float64) for table in (entries, queries)
    )
    prefixes = to_matrix(entries["prefix"])
    similarity = prefixes.shape[1] * (prefixes.shape[1] + 1) - footrule_distances(
        to_matrix(queries["prefix"]), prefixes
    )
    # A permutation only captures direction, but the inner product also scales with the entry's norm.
    norms = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1)
    approx_scores = np.rint(similarity * (norms / norms.max())).astype(np.int16)
    num_candidates = max(
        int(np.ceil(rerank_fraction * len(entries))), num_neighbours + 1
    )
    candidates = np.argsort(-approx_scores, axis=1, kind="stable")[:, :num_candidates]
    scores = [
        (vectors[candidates[block]] * query_vectors[block, None]).sum(axis=2)
        for block in _block_slices(len(queries), candidates.shape[1] * vectors.shape[1])
    ]
    ids = entries["vec_id"].to_numpy()[candidates]
    return _select_top_k(
        queries["vec_id"].to_numpy(), ids, np.concatenate(scores), num_neighbours
    )


def search_brute_force(
    queries: pa.Table, entries: pa.RecordBatch, num_neighbours: int
) -> pa.Table:
    """Score every entry and return the exact nearest neighbours, in the same format as ``search_tile``."""
    scores = (
        to_matrix(queries["embedding"]).astype(np.float64)
        @ to_matrix(entries["embedding"]).astype(np.float64).T
    )
    ids = np.broadcast_to(entries["vec_id"].to_numpy(), scores.shape)
    return _select_top_k(queries["vec_id"].to_numpy(), ids, scores, num_neighbours)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return one row per query with its top ``k`` matches in ``found``, excluding its own id.

    Scores are negated so that an ascending sort orders by highest score, then by smallest id.
    """
    kth = min(k, scores.shape[1] - 1)
    cutoffs = -np.partition(-scores, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero((scores >= cutoffs) & (ids != query_ids[:, None]))
    order = np.lexsort((ids[rows, columns], -scores[rows, columns], rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    rows = rows[top_indices]
    columns = columns[top_indices]
    matches = pa.StructArray.from_arrays(
        [-scores[rows, columns], ids[rows, columns]], ["negated_score", "vec_id"]
    )
    offsets = np.searchsorted(rows, np.arange(len(scores) + 1))
    return pa.table({"query_id": query_ids, "found": to_list_array(matches, offsets)})


def _block_slices(num_rows: int, elements_per_row: int) -> list[slice]:
    block_size = max(_MAX_BLOCK_ELEMENTS // elements_per_row, 1)
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]
