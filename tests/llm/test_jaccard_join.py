"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fare_engine.llm.frames import stored
from fare_engine.llm.jaccard.components import find_component_roots
from fare_engine.llm.jaccard.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from fare_engine.llm.jaccard.outer_regions import compute_signatures
from fare_engine.llm.jaccard.region_join import RegionJoin
from fare_engine.llm.jaccard.shingles import ShingleSets
from fare_engine.llm.jaccard.voronoi import NUM_PIVOTS, Region, JaccardSpace
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    apply_random_edits,
    random_prose,
    table,
    with_extra_columns,
)


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_links(
    texts: list, shingle_size: int, min_similarity: Fraction
) -> dict[tuple[int, int], float]:
    links = {}
    for (left_id, left), (right_id, right) in combinations(
        enumerate(shingles(text, shingle_size) for text in texts), 2
    ):
        overlap = len(left & right)
        if (
            overlap
            and (similarity := Fraction(overlap, len(left) + len(right) - overlap))
            >= min_similarity
        ):
            links[left_id, right_id] = float(similarity)
    return links


def connected_components(num_nodes: int, links) -> list[int]:
    labels = list(range(num_nodes))
    for link in links:
        low, high = sorted(labels[node] for node in link)
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_near_duplicates(seed: int, cluster_size: int = 25) -> list[str]:
    """Generate texts by repeatedly making small edits to a few originals, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    passage = random_prose(rng, 60)
    for original in (
        *(random_prose(rng, num_words) for num_words in (7, 25, 200)),
        passage,
        f"{passage} {random_prose(rng, 30)}",
    ):
        cluster = [original]
        while len(cluster) < cluster_size:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(1, 2))
            )
        texts += cluster
    texts = list(
        dict.fromkeys([*texts, *(random_prose(rng, 40) for _ in range(cluster_size))])
    )
    rng.shuffle(texts)
    return texts


def whole_region(num_nodes: int) -> Region:
    return Region(
        np.arange(num_nodes), np.ones(num_nodes, bool), np.ones(num_nodes, bool)
    )


def links_of(space: JaccardSpace) -> set[tuple[int, int]]:
    return {tuple(sorted(link)) for link in zip(*space.links()[:2])}


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_sets_contain_distinct_shingles_of_full_text(size):
    texts = [*EDGE_CASE_TEXTS, "a b", "A  B\n", "a b a b a b a b", "É é"]
    shingle_sets = ShingleSets.of_texts(pa.array(texts), size)
    assert shingle_sets.sizes.tolist() == [len(shingles(text, size)) for text in texts]
    assert len(set(shingle_sets.values)) == len(
        set().union(*(shingles(text, size) for text in texts))
    )


@pytest.mark.parametrize(
    "similarity", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_share_a_signature(similarity):
    texts = [*make_near_duplicates(1), "solo", "SOLO"]
    signatures = [
        set(row)
        for row in compute_signatures(
            ShingleSets.of_texts(pa.array(texts), 2), similarity
        ).to_pylist()
    ]
    links = brute_force_links(texts, 2, similarity)
    assert links and all(
        signatures[left_id] & signatures[right_id] for left_id, right_id in links
    )


@pytest.mark.parametrize(
    "similarity", [Fraction(3, 5), Fraction(4, 5), Fraction(9, 10), Fraction(19, 20)]
)
@pytest.mark.parametrize("seed", range(3))
def test_recursive_voronoi_partitioning_finds_all_links(seed, similarity):
    texts = make_near_duplicates(seed, 50)
    shingle_sets = ShingleSets.of_texts(pa.array(texts), 2)
    expected = brute_force_links(texts, 2, similarity)
    complete = JaccardSpace(shingle_sets, similarity, every_link=True)
    spanning = JaccardSpace(shingle_sets, similarity, every_link=False)
    for space in (complete, spanning):
        space.join(whole_region(len(texts)))
    assert links_of(complete) == expected.keys()
    assert links_of(spanning) <= expected.keys()
    assert connected_components(len(texts), links_of(spanning)) == connected_components(
        len(texts), expected
    )


def test_large_near_duplicate_group_is_resolved_by_first_split():
    original = " ".join(WORDS[:300])
    texts = [f"{original} ending{i}" for i in range(2_000)]
    space = JaccardSpace(
        ShingleSets.of_texts(pa.array(texts), 5), Fraction(4, 5), every_link=False
    )
    assert not any(
        subregion.pairs
        for subregion in space.split(whole_region(len(texts)), np.arange(NUM_PIVOTS))
    )
    assert len(links_of(space)) == len(texts) - 1


@pytest.mark.parametrize("every_link", [True, False])
def test_oversized_region_is_partitioned_and_tiled_without_losing_links(
    spark, every_link
):
    texts = make_near_duplicates(4, 40)
    similarity = Fraction(4, 5)
    serialized_sets = ShingleSets.of_texts(pa.array(texts), 3).to_arrow().to_pylist()
    members_df = table(
        spark,
        ((0, *member) for member in enumerate(serialized_sets)),
        "region long, node long, shingles binary",
    )
    link_rows = (
        RegionJoin(similarity, every_link, task_shingles=3_000)
        .links(members_df, stored)
        .collect()
    )
    links = {tuple(sorted(link[:2])) for link in link_rows}
    expected = brute_force_links(texts, 3, similarity)
    assert links == expected.keys() if every_link else links <= expected.keys()
    assert connected_components(len(texts), links) == connected_components(
        len(texts), expected
    )


def test_near_duplicate_groups_match_brute_force(spark):
    long_text = random_prose(random.Random(0), 120_000)
    threshold_text = " ".join(WORDS[:12])
    texts = [
        *make_near_duplicates(5),
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text.upper()[:-9],
        long_text[9:],
    ]
    texts += [threshold_text, threshold_text.rpartition(" ")[0], *[texts[0]] * 80]
    expected = connected_components(
        len(texts), brute_force_links(texts, 3, Fraction(9, 10))
    )
    docs_df = with_extra_columns(
        documents(spark, enumerate(texts)),
        "node",
        "digest",
        "n_shingles",
        "component_id",
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df, words=3, min_similarity=0.9),
        [
            (doc_id, len(shingles(text, 3)), expected[doc_id])
            for doc_id, text in enumerate(texts)
        ],
    )


def test_similar_pairs_include_exact_similarity(spark):
    texts = make_near_duplicates(6)
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_links(texts, 5, Fraction(4, 5)).items()
    ]
    assert_same_rows(
        find_similar_pairs(documents(spark, enumerate([*texts, *texts]))), expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (
        random_prose(random.Random(seed), 100) for seed in range(3)
    )
    expected_rows = [
        (4, text_a),
        (4, text_c),
        (None, text_b),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    duplicate_rows = [
        (4, text_a),
        (7, f"{text_a} more"),
        (None, f"{text_a} other"),
        (None, text_b),
        (9, ""),
    ]
    extra_columns = ("key", "stays", "is_first")
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(
            documents(spark, duplicate_rows + expected_rows), *extra_columns
        )
    )
    assert_same_rows(
        deduplicated_df,
        with_extra_columns(documents(spark, expected_rows), *extra_columns),
    )


def test_empty_corpus_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_component_root_is_smallest_node_in_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(12), 12)
    links = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 60)), (70, 70)]
    roots_df = find_component_roots(
        table(spark, links, "node long, partner long"), stored
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(51, 60), 99], 50
    )
