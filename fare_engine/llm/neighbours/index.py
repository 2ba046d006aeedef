"""Building, tuning and searching a permutation index.

Similar vectors rank a set of pivots in nearly the same order. Each vector is therefore represented by the ranking
of its nearest pivots, and added to the inverted files (posting lists) of the first few. A query probes the lists
of its own nearest pivots, sorts their entries by the footrule distance between the two rankings, and reranks only
the top candidates using the original vectors.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from fare_engine.llm.batches import (
    make_sliced_arrow_udf,
    lengths_to_offsets,
    to_list_array,
)
from fare_engine.llm.frames import lot, get_shuffle_partitions, bottom_k_sample, stored
from fare_engine.llm.neighbours import permutations
from fare_engine.llm.neighbours.permutations import (
    PREFIX_LENGTH,
    from_matrix,
    find_nearest_pivots,
    to_matrix,
)
from fare_engine.session import create_small_df

log = logging.getLogger(__name__)

NUM_NEIGHBOURS = 20
TARGET_RECALL = 0.95
NUM_TUNING_QUERIES = 256
# The pivots are sampled from the vectors and broadcast, so cap them at this many elements (32 MB).
MAX_PIVOT_ELEMENTS = 2**23
POSTINGS_PER_VECTOR = 6
TILE_ENTRIES, TILE_QUERIES = 4096, 512
_INITIAL_RERANK_FRACTION = 0.25
_CANDIDATE_SCHEMA = (
    "query_id long, found array<struct<negated_score: double, vec_id: long>>"
)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class SearchParams(NamedTuple):
    """The number of posting lists to probe, the fraction of their entries to rerank, and the measured recall."""

    probes: int
    rerank_share: float
    recall: float | None = None


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the vec_id and embedding of valid rows, deduplicated by id.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite value.
    If an id has several vectors, the lexicographically smallest is kept.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.where(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized ``entries`` (vec_id, embedding, prefix), the ``pivots``, and each pivot's posting list size."""

    entries: DataFrame | None
    pivots: Broadcast | None
    file_sizes: np.ndarray
    neighbours: int

    @classmethod
    def build(
        cls, vectors: DataFrame, num_neighbours: int = NUM_NEIGHBOURS
    ) -> "PermutationIndex":
        """Index the valid vectors of the most common dimension, for searches of up to ``num_neighbours`` results.

        See ``filter_valid_vectors`` for the validity rules. About 4 * sqrt(n) vectors are sampled by hash as pivots.
        Identical vectors tie in every search, so only their ``num_neighbours + 1`` smallest ids can ever be returned
        and need an entry. Empty input gives an index that returns no results.
        """
        valid_vectors = stored(filter_valid_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("length")
        ).count()
        most_common = dimension_counts.orderBy(desc("count"), "length").first()
        if most_common is None:
            return cls(None, None, np.zeros(0, int), num_neighbours)
        dimensions, num_vectors = most_common
        valid_vectors = valid_vectors.where(size("embedding") == dimensions)
        num_pivots = min(
            max(int(4 * num_vectors**0.5), 2 * PREFIX_LENGTH),
            max(MAX_PIVOT_ELEMENTS // dimensions, 1),
        )
        sample = bottom_k_sample(
            valid_vectors, lot("pivot", "vec_id"), num_pivots
        ).toArrow()
        pivots = np.unique(
            permutations.normalize_vectors(to_matrix(sample["embedding"])), axis=0
        )
        broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
        prefix_udf = make_sliced_arrow_udf(
            lambda batch: from_matrix(
                find_nearest_pivots(
                    to_matrix(batch), broadcast_pivots.value, PREFIX_LENGTH
                )
            ),
            "array<int>",
        )
        duplicate_rank = row_number().over(
            Window.partitionBy(xxhash64("embedding"), "embedding").orderBy("vec_id")
        )
        retrievable = valid_vectors.withColumn("copy", duplicate_rank).where(
            col("copy") <= num_neighbours + 1
        )
        entries = stored(
            retrievable.select(
                "vec_id", "embedding", prefix_udf(col("embedding")).alias("prefix")
            )
        )
        counts = _build_postings(entries).groupBy("pivot").count().toArrow()
        list_sizes = np.bincount(
            counts["pivot"].to_numpy(), counts["count"].to_numpy(), len(pivots)
        ).astype(np.int64)
        return cls(entries, broadcast_pivots, list_sizes, num_neighbours)

    def search(self, queries: DataFrame, params: SearchParams) -> DataFrame:
        """Return each valid query's nearest neighbours, excluding its own id, as (query_id, rank, vec_id, score).

        The score is the inner product of the original vectors in double precision, and ties go to the smaller id.
        A query probes more than ``params.probes`` posting lists if needed to get its full number of results.
        """
        if self.entries is None:
            return create_small_df(queries.sparkSession, [], _RESULT_SCHEMA)
        spark = queries.sparkSession
        num_neighbours = self.neighbours
        probe_plans = stored(
            self._with_visits(self._comparable(queries), params.probes)
        )
        query_probes = probe_plans.select(
            "vec_id", "embedding", "prefix", explode("visited").alias("pivot")
        )
        num_entry_shards = -(-self.file_sizes // TILE_ENTRIES)
        shard_counts = pa.table(
            {
                "pivot": np.arange(len(num_entry_shards)),
                "entry_shares": num_entry_shards,
            }
        )
        grids = query_probes.groupBy("pivot").agg(
            ceil(count("*") / TILE_QUERIES).alias("query_shares")
        )
        # Safe to broadcast: with at most one row per pivot, this is smaller than the pivots themselves.
        grids = broadcast(
            grids.join(spark.createDataFrame(shard_counts), "pivot").where(
                col("entry_shares") > 0
            )
        )
        tiles = _assign_tiles(
            query_probes.join(grids, "pivot"), "query", "entry"
        ).unionByName(
            _assign_tiles(
                _build_postings(self.entries).join(grids, "pivot"), "entry", "query"
            )
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            sides = tile.filter(tile["is_query"]), tile.filter(
                pc.invert(tile["is_query"])
            )
            return (
                permutations.search_tile(*sides, num_neighbours, params.rerank_share)
                if all(sides)
                else pa.table({})
            )

        # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
        tile_keys = ["pivot", "query_share", "entry_share"]
        grouped_tiles = tiles.repartition(
            get_shuffle_partitions(spark), *tile_keys
        ).groupBy(*tile_keys)
        return self._merged(grouped_tiles.applyInArrow(search_tile, _CANDIDATE_SCHEMA))

    def search_to_recall(
        self,
        queries: DataFrame,
        target_recall: float = TARGET_RECALL,
        sample_size: int = NUM_TUNING_QUERIES,
    ) -> tuple[DataFrame, SearchParams]:
        """Run ``search`` with low-cost parameters tuned to ``target_recall``, and also return them for reuse.

        Ground-truth neighbours of up to ``sample_size`` queries are found by brute force, and determine how many
        posting lists to probe. The rerank fraction is then doubled until the target is met or the fraction reaches 1.
        """
        params = SearchParams(1, 1.0)
        if self.entries is None:
            return self.search(queries, params), params
        sample = stored(
            bottom_k_sample(
                self._comparable(queries), lot("tuning", "vec_id"), sample_size
            )
        )
        ground_truth = stored(self._search_exactly(sample.toArrow()))
        required_probes = self._probes_to_meet(sample, ground_truth)
        if not required_probes:
            return self.search(queries, params), params
        params = SearchParams(
            int(np.quantile(required_probes, (1 + target_recall) / 2, method="higher")),
            _INITIAL_RERANK_FRACTION,
        )
        while True:
            results = stored(self.search(queries, params))
            recall = results.join(
                broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
            ).count() / len(required_probes)
            if recall >= target_recall or params.rerank_share >= 1:
                log.info(
                    "%d of %d inverted files gave a recall of %.3f",
                    params.probes,
                    len(self.file_sizes),
                    recall,
                )
                return results, params._replace(recall=recall)
            params = params._replace(rerank_share=2 * params.rerank_share)

    def _comparable(self, queries: DataFrame) -> DataFrame:
        valid_queries = filter_valid_vectors(queries)
        return valid_queries.where(size("embedding") == self.pivots.value.shape[1])

    def _with_visits(self, queries: DataFrame, num_probes: int) -> DataFrame:
        pivots, list_sizes = self.pivots, self.file_sizes
        min_entries = (self.neighbours + 1) * POSTINGS_PER_VECTOR
        max_probes = max(
            num_probes, PREFIX_LENGTH, min_entries + np.count_nonzero(list_sizes == 0)
        )

        def plan_probes(vectors: pa.Array) -> pa.StructArray:
            order = find_nearest_pivots(to_matrix(vectors), pivots.value, max_probes)
            preceding_entries = np.cumsum(list_sizes[order], axis=1) - list_sizes[order]
            is_probed = (np.arange(order.shape[1]) < num_probes) | (
                preceding_entries < min_entries
            )
            probed = to_list_array(
                order[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
            )
            return pa.StructArray.from_arrays(
                [from_matrix(order[:, :PREFIX_LENGTH]), probed], ["prefix", "visited"]
            )

        probe_plan = make_sliced_arrow_udf(
            plan_probes, "prefix array<int>, visited array<int>"
        )(col("embedding"))
        return queries.withColumn("plan", probe_plan).select(
            "vec_id", "embedding", "plan.*"
        )

    def _search_exactly(self, sample: pa.Table) -> DataFrame:
        num_neighbours = self.neighbours

        def search_partition(batches):
            for batch in batches:
                if len(sample) and len(batch):
                    yield from permutations.search_brute_force(
                        sample, batch, num_neighbours
                    ).to_batches()

        return self._merged(
            self.entries.select("vec_id", "embedding").mapInArrow(
                search_partition, _CANDIDATE_SCHEMA
            )
        )

    def _probes_to_meet(self, sample: DataFrame, ground_truth: DataFrame) -> list[int]:
        """For each true neighbour, return how many probes its query needs to reach a posting list containing it."""
        postings = self.entries.select(
            "vec_id", F.slice("prefix", 1, POSTINGS_PER_VECTOR).alias("files")
        )
        true_neighbours = postings.join(broadcast(ground_truth), "vec_id")
        lists_by_query = true_neighbours.groupBy("query_id").agg(
            collect_list("files").alias("files")
        )
        pivots, required_probes = self.pivots.value, []
        for query in sample.join(
            lists_by_query, col("vec_id") == col("query_id")
        ).collect():
            pivot_ranks = find_nearest_pivots(
                np.array([query.embedding]), pivots, len(pivots)
            )[0].argsort()
            required_probes += (pivot_ranks[query.files].min(axis=1) + 1).tolist()
        return required_probes

    def _merged(self, candidates: DataFrame) -> DataFrame:
        """Merge candidate lists into a deduplicated, ranked top k for each query.

        An entry appears at most once per posting list, which bounds how many candidates need deduplicating.
        """
        nearest_first = sort_array(flatten(collect_list("found")))
        top_candidates = F.slice(
            nearest_first, 1, self.neighbours * POSTINGS_PER_VECTOR
        )
        top_k = F.slice(array_distinct(top_candidates), 1, self.neighbours)
        ranked = (
            candidates.groupBy("query_id")
            .agg(top_k.alias("best"))
            .select("query_id", posexplode("best"))
        )
        return ranked.select(
            "query_id",
            (col("pos") + 1).alias("rank"),
            "col.vec_id",
            (-col("col.negated_score")).alias("score"),
        )


def _build_postings(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "pivot", explode(F.slice("prefix", 1, POSTINGS_PER_VECTOR))
    )


def _assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Split large or heavily probed posting lists into tiles.

    Each row is hashed to one shard of its own side and replicated across all shards of the other side.
    """
    return df.select(
        "pivot",
        "vec_id",
        "embedding",
        "prefix",
        lit(side == "query").alias("is_query"),
        pmod(xxhash64("vec_id"), col(f"{side}_shares")).alias(f"{side}_share"),
        explode(sequence(lit(0), col(f"{other_side}_shares") - 1)).alias(
            f"{other_side}_share"
        ),
    )
