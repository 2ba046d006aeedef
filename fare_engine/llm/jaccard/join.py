"""Find, group and drop near-duplicate documents by the exact Jaccard similarity of their word shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of ``words``-word shingles,
compared by 64-bit hash; a shorter text yields a single shingle. Long texts are not truncated.
Null and blank texts have an empty set and match nothing. Identical texts are deduplicated before the join.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from fare_engine.llm.batches import make_sliced_arrow_udf
from fare_engine.llm.frames import (
    Materializer,
    join_derived_columns,
    scratch_tables,
    temp_column_name,
    stored,
)
from fare_engine.llm.jaccard.components import find_component_roots
from fare_engine.llm.jaccard.outer_regions import (
    assign_outer_regions,
    compute_signatures,
)
from fare_engine.llm.jaccard.region_join import SHINGLES_PER_TASK, RegionJoin
from fare_engine.llm.jaccard.shingles import ShingleSets
from fare_engine.scaling.sieve import BloomFilter

SHINGLE_SIZE = 5
MIN_SIMILARITY = 0.8


def find_near_duplicate_groups(
    documents: DataFrame,
    words: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return each row's doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id in its connected component.

    Matching uses only the text, so rows with a null or duplicate id are each returned with their text's group.
    A group with only null ids has a null component_id. Other columns are ignored; empty input gives empty output.
    """
    texts = _assign_components(
        documents, words, RegionJoin(_to_fraction(min_similarity), False, task_shingles)
    )
    joined = documents.select("doc_id", _text_digest().alias("digest")).join(
        texts, "digest"
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return joined.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest doc_id (nulls last) and preserving all columns.

    Null and blank texts are all kept, except that rows with the same id and text are deduplicated. Empty input
    gives empty output. Documents with no exact or near duplicate generally skip the shuffle.
    """
    texts = _assign_components(
        documents, words, RegionJoin(_to_fraction(min_similarity), False, task_shingles)
    )
    duplicate_texts = texts.where(
        (col("rows") > 1) | ~col("is_first")
    ).withColumnRenamed("digest", "key")
    bloom_filter = BloomFilter(duplicate_texts.select(xxhash64("key")))
    digest_hash = xxhash64(_text_digest())
    digest_column = temp_column_name("digest")
    keep_column = temp_column_name("stays")

    def build_keep_flag(match: Column) -> dict[str, Column]:
        is_representative = match.is_first & col("doc_id").eqNullSafe(match.first_id)
        return {
            keep_column: match.isNull() | (match.n_shingles == 0) | is_representative
        }

    candidates = (
        bloom_filter.possible(documents, digest_hash)
        .withColumn(digest_column, _text_digest())
        .dropDuplicates([digest_column, "doc_id"])
    )
    deduplicated = (
        join_derived_columns(
            candidates, col(digest_column), duplicate_texts, build_keep_flag
        )
        .where(col(keep_column))
        .drop(digest_column, keep_column)
    )
    return bloom_filter.impossible(documents, digest_hash).union(deduplicated)


def find_similar_pairs(
    documents: DataFrame,
    words: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return doc_id, other_id and similarity for all similar pairs of distinct texts, using each text's smallest doc_id.

    The output is quadratic in group size, so prefer ``find_near_duplicate_groups`` when groups are sufficient.
    """
    region_join = RegionJoin(_to_fraction(min_similarity), True, task_shingles)
    with scratch_tables(documents.sparkSession) as materialize:
        texts = materialize(
            _deduplicate_texts(documents, words, region_join.similarity)
        )
        endpoints = [
            least("node", "partner").alias("node"),
            greatest("node", "partner").alias("partner"),
        ]
        links = materialize(
            _links(documents, texts, words, region_join, materialize)
            .select(*endpoints, "similarity")
            .distinct()
        )
        doc_ids = texts.select("node", "first_id")
        links_with_ids = links.join(doc_ids, "node").join(
            doc_ids.toDF("partner", "partner_id"), "partner"
        )
        sorted_ids = array_sort(array("first_id", "partner_id"))
        return stored(
            links_with_ids.select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_id"),
                "similarity",
            )
        )


def _assign_components(
    documents: DataFrame, words: int, region_join: RegionJoin
) -> DataFrame:
    """Return digest, rows, first_id, n_shingles, component_id and is_first (group representative) per distinct text."""
    with scratch_tables(documents.sparkSession) as materialize:
        texts = materialize(
            _deduplicate_texts(documents, words, region_join.similarity)
        )
        roots = find_component_roots(
            _links(documents, texts, words, region_join, materialize), materialize
        )
        members = roots.union(roots.select("root", "root").distinct())
        texts_with_roots = materialize(
            texts.drop("signatures").join(members, "node", "left")
        )
        sort_key = struct(col("first_id").isNull(), "first_id", "digest")
        representatives = materialize(
            texts_with_roots.where(col("root").isNotNull())
            .groupBy("root")
            .agg(F.min(sort_key).alias("first"))
        )
        grouped = texts_with_roots.withColumn("root", coalesce("root", "node")).join(
            representatives, "root", "left"
        )
        component_id = coalesce("first.first_id", "first_id").alias("component_id")
        is_representative = (coalesce("first.digest", "digest") == col("digest")).alias(
            "is_first"
        )
        return stored(
            grouped.select(
                "digest",
                "rows",
                "first_id",
                "n_shingles",
                component_id,
                is_representative,
            )
        )


def _deduplicate_texts(
    documents: DataFrame, words: int, similarity: Fraction
) -> DataFrame:
    """Return node, digest, rows, first_id, n_shingles and signatures for each distinct text.

    The ``node`` id is only stable once the result is materialized.
    """

    def compute_features(texts: pa.Array) -> pa.StructArray:
        shingle_sets = ShingleSets.of_texts(texts, words)
        return pa.StructArray.from_arrays(
            [shingle_sets.sizes, compute_signatures(shingle_sets, similarity)],
            ["n_shingles", "signatures"],
        )

    features = make_sliced_arrow_udf(
        compute_features, "n_shingles long, signatures array<long>"
    )(col("text"))
    return (
        documents.select(
            _text_digest().alias("digest"), "doc_id", features.alias("description")
        )
        .groupBy("digest")
        .agg(
            count("*").alias("rows"),
            F.min("doc_id").alias("first_id"),
            first("description").alias("description"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "rows",
            "first_id",
            "description.*",
        )
    )


def _links(
    documents: DataFrame,
    texts: DataFrame,
    words: int,
    region_join: RegionJoin,
    materialize: Materializer,
) -> DataFrame:
    texts_with_regions = assign_outer_regions(texts, materialize).join(texts, "node")
    candidate_keys = materialize(
        texts_with_regions.select(
            _row_key(col("digest"), "first_id").alias("key"), "node", "regions"
        )
    )
    bloom_filter = BloomFilter(candidate_keys.select(xxhash64("key.doc_id")))
    prefiltered = bloom_filter.possible(
        documents.select("doc_id", "text"), xxhash64("doc_id")
    )
    candidate_texts = prefiltered.select(
        _row_key(_text_digest(), "doc_id").alias("key"), "text"
    ).join(candidate_keys, "key")
    shingles_udf = make_sliced_arrow_udf(
        lambda batch: ShingleSets.of_texts(batch, words).to_arrow(), "binary"
    )
    members = candidate_texts.dropDuplicates(["node"]).withColumn(
        "shingles", shingles_udf(col("text"))
    )
    return region_join.links(
        members.select(explode("regions").alias("region"), "node", "shingles"),
        materialize,
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _row_key(digest: Column, id_column: str) -> Column:
    return struct(digest.alias("digest"), col(id_column).alias("doc_id"))


def _to_fraction(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(1_000_000)
