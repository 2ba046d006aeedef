"""Tests for benchmark decontamination against brute-force sliding-window fingerprints and similarities."""

import random
import re

import pytest
from pyspark.sql.functions import col, explode, lit

from fare_engine.llm import decontamination, frames, simhash
from fare_engine.llm.decontamination import BenchmarkDecontaminator
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    physical_plan,
    random_prose,
    table,
    with_extra_columns,
)


def benchmark(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def best_similarity(text: str | None, item: str | None) -> float:
    def to_shingles(words: list[str]) -> set[str]:
        return {" ".join(words[start : start + 5]) for start in range(len(words) - 4)}

    words, item_words = (
        re.findall(r"[^\W_]+", (content or "").lower()) for content in (text, item)
    )
    item_shingles = to_shingles(item_words)
    if not item_shingles & to_shingles(words):
        return 0.0
    windows = (
        to_shingles(words[max(end - len(item_words), 0) : end])
        for end in range(len(words) + len(item_words))
    )
    return max(
        sum(map(len, item_shingles & window)) / sum(map(len, item_shingles | window))
        for window in windows
    )


def assert_matches_brute_force(
    spark, items: list[str], cases: list[tuple[int, str]]
) -> None:
    """Assert that matches equal the brute-force result. Each case is (item index, text containing part of the item)."""
    similarities = [
        (doc_id, item_id, best_similarity(text, items[item_id]))
        for doc_id, (item_id, text) in enumerate(cases)
    ]
    expected = [match for match in similarities if match[2] >= 0.8]
    docs_df = documents(spark, enumerate(text for _, text in cases))
    matches_df = BenchmarkDecontaminator().matches(
        docs_df, benchmark(spark, enumerate(items))
    )
    assert matches_df.count() == len(expected) > 0
    assert_same_rows(matches_df.drop("first_word"), expected)


@pytest.mark.parametrize("stride", [1, 4])
def test_fingerprint_is_bitwise_majority_of_window_hashes(spark, stride):
    def bitwise_majority(window: list[int]) -> int:
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > len(window)
        )

    rng = random.Random(0)
    hashes = [*(rng.randrange(-(2**63), 2**63) for _ in range(61)), *[-1] * 110]
    hashes_df = table(spark, [(hashes,), ([],), ([1],)], "hashes array<bigint>")
    widths = [num_strides * stride for num_strides in simhash.WINDOW_STRIDES]
    expected = {
        (start, width): bitwise_majority(hashes[start : start + width])
        for width in widths
        for start in range(0, len(hashes) - width + 1, stride)
    }
    actual = (
        simhash.with_fingerprints(hashes_df, stride, widths).drop("hashes").collect()
    )
    assert {
        (row.start, row.width): row.fingerprint % 2**64 for row in actual
    } == expected


@pytest.mark.parametrize("radius", [3, 7])
def test_fingerprints_match_in_exactly_one_block_iff_within_hamming_radius(
    spark, radius
):
    rng = random.Random(radius)
    flipped_bits = [
        rng.sample(range(64), distance)
        for distance in range(radius + 3)
        for _ in range(40)
    ]
    differences = [
        int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)
        for bits in flipped_bits
    ]
    differences_df = table(spark, enumerate(differences), "number int, difference long")
    block = col("block")
    difference = col("difference")
    key_delta = simhash.block_key(lit(8), block, difference) - simhash.block_key(
        lit(8), block, 0 * difference
    )
    matches_df = differences_df.withColumn(
        "block", explode(lit(list(range(simhash.BLOCKS))))
    ).where(
        key_delta.isin(simhash.block_probe_masks(radius))
        & simhash.is_match(difference, block, radius)
    )
    assert_same_rows(
        matches_df.select("number"),
        [(i,) for i, bits in enumerate(flipped_bits) if len(bits) <= radius],
    )


def test_matches_equal_brute_force_window_comparison(spark):
    rng = random.Random(2)
    items = [
        " ".join(rng.sample(WORDS, length))
        for length in (5, 10, 11, 14, 23, 38, 59, 150)
    ]
    texts = [
        f"{random_prose(rng, prefix_len)} {item} {random_prose(rng, prefix_len % 2 * 30)}"
        for item in items
        for prefix_len in range(5)
    ]
    texts += [item.upper().replace(" ", ",\n ") for item in items]
    texts += [
        f"{random_prose(rng, 20)} {item[: len(item) // 2]} {random_prose(rng, 90)}"
        for item in items
    ]
    for item in items[3:]:
        for position in (0, len(item.split()) // 2, -1):
            edited_words = item.split()
            edited_words[position] = "changed"
            texts.append(
                f"{random_prose(rng, 13)} {' '.join(edited_words)} {random_prose(rng, 9)}"
            )
    texts += [
        *EDGE_CASE_TEXTS,
        f"{items[1]} and {items[4]} and {items[1]}",
        "too short",
    ]
    items += [None, "", "too short"]
    expected = [
        (doc_id, item_id, similarity)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (similarity := best_similarity(text, item)) >= 0.8
    ]
    matches_df = BenchmarkDecontaminator().matches(
        documents(spark, enumerate(texts)), benchmark(spark, [*enumerate(items)] * 2)
    )
    assert any(similarity < 1 for *_, similarity in expected)
    assert_same_rows(matches_df.drop("first_word"), expected)


def test_detects_long_item_with_both_ends_trimmed(spark):
    rng = random.Random(6)
    items = [rng.choices(WORDS, k=length) for length in (1_000, 500)]
    cases = [
        (
            item_id,
            f"{random_prose(rng, prefix_len)} {' '.join(item[trim_len:-trim_len])} {random_prose(rng, suffix_len)}",
        )
        for item_id, item in enumerate(items)
        for trim_len in (20, 30, 95)
        for prefix_len, suffix_len in ((0, 0), (1, 150), (62, 0), (47, 60))
    ]
    assert_matches_brute_force(spark, [" ".join(item) for item in items], cases)


def test_detects_item_truncated_at_document_boundary(spark):
    rng = random.Random(7)
    items = [rng.choices(WORDS, k=length) for length in (9, 12, 13, 16, 20, 28, 36, 52)]
    items.append([*(word * 30 for word in WORDS[200:206]), *WORDS[:24]])
    cases = [
        (item_id, text)
        for item_id, item in enumerate(items)
        for excerpt_len in range(5, len(item))
        for offset in range(4)
        for text in (
            f"{random_prose(rng, offset)} {' '.join(item[:excerpt_len])}",
            " ".join(item[-excerpt_len:][: excerpt_len - offset]),
        )
    ]
    assert_matches_brute_force(spark, [" ".join(item) for item in items], cases)


def test_detects_item_with_single_word_edit_at_any_position(spark):
    rng = random.Random(8)
    items = [random_prose(rng, length).split() for length in (16, 24, 36, 44, 52)]
    cases = [
        (
            item_id,
            " ".join(
                [
                    random_prose(rng, position % 5),
                    *item[:position],
                    *edit,
                    *item[position + 1 :],
                ]
            ),
        )
        for item_id, item in enumerate(items)
        for position, word in enumerate(item)
        for edit in (["changed"], ["added", word], [])
    ]
    assert_matches_brute_force(spark, [" ".join(item) for item in items], cases)


def test_flags_each_row_by_its_full_text_with_sharded_benchmark(spark):
    rng = random.Random(3)
    items = [random_prose(rng, 30) for _ in range(3)]
    contaminated_rows = [
        (1, f"{random_prose(rng, 100_000)} {items[0]}"),
        (None, items[1]),
        *[(2, f"{items[2]} {items[0]}")] * 2,
    ]
    clean_rows = [(1, random_prose(rng, 50)), (None, None)]
    docs_df = with_extra_columns(
        documents(spark, contaminated_rows + clean_rows), "words", "key", "similarity"
    )
    flagged_df = BenchmarkDecontaminator(index_bytes=14_000).flag(
        docs_df, benchmark(spark, enumerate(items))
    )
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "item_ids", "similarity", "words"),
        [
            (doc_id, bool(item_ids), item_ids, 1.0 if item_ids else None, "words")
            for (doc_id, _), item_ids in zip(
                contaminated_rows + clean_rows, [[0], [1], [0, 2], [0, 2], [], []]
            )
        ],
    )


def test_reports_match_offset_regardless_of_section_boundaries(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SECTION_WORDS", 16)
    item, truncated_item = (" ".join(WORDS[100:end]) for end in (140, 135))
    full_rows = [(offset, f"{'filler ' * offset}{item}") for offset in range(70)]
    partial_rows = [
        (-1 - offset, f"{'filler ' * offset}{truncated_item}{' filler' * 9}")
        for offset in range(70)
    ]
    partial_matches = [
        (doc_id, 0, similarity, 0)
        for doc_id, text in partial_rows
        if (similarity := best_similarity(text, item)) >= 0.8
    ]
    matches_df = BenchmarkDecontaminator().matches(
        documents(spark, full_rows + partial_rows), benchmark(spark, [(0, item)])
    )
    assert_same_rows(
        matches_df,
        [*((offset, 0, 1.0, offset) for offset in range(70)), *partial_matches],
    )


def test_drop_contaminated_preserves_clean_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: plans.append(physical_plan(df)) or original_stored(df),
    )
    monkeypatch.setattr(
        frames,
        "stored",
        lambda df, path: plans.append(physical_plan(df)) or original_stored(df, path),
    )
    item = random_prose(random.Random(4), 20)
    clean_df = with_extra_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2), "key"
    )
    docs_df = clean_df.union(with_extra_columns(documents(spark, [(0, item)]), "key"))
    assert_same_rows(
        BenchmarkDecontaminator().drop_contaminated(
            docs_df, benchmark(spark, [(None, item)])
        ),
        clean_df,
    )
    assert plans and not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", "".join(plans)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, random_prose(random.Random(5), 20))]
    assert (
        not BenchmarkDecontaminator()
        .flag(documents(spark, rows), benchmark(spark, []))
        .first()
        .contaminated
    )
    assert (
        BenchmarkDecontaminator()
        .flag(documents(spark, []), benchmark(spark, rows))
        .collect()
        == []
    )
