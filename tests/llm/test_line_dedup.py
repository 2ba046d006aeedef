import random
from collections import defaultdict

import pytest

from fare_engine.llm.line_dedup import MAX_BROADCAST_LINES, LineDeduplicator
from fare_engine.llm.line_index import LineIndex
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    table,
    with_extra_columns,
)

FOOTER = "All rights reserved by the made-up owners of this page"


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_keep(doc_id, line: str) -> bool:
        return (
            len(normalize(line)) < 40
            or len(doc_ids_by_line[normalize(line)]) < 5
            or doc_id == max(doc_ids_by_line[normalize(line)])
        )

    doc_ids_by_line, expected = defaultdict(set), []
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    for doc_id, lines in doc_lines:
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def hashed_lines(spark, *rows):
    return table(spark, rows, "line_hash binary, doc_id bigint")


@pytest.mark.parametrize(
    ("batches", "max_broadcast_lines"), [(1, 0), (4, 0), (4, MAX_BROADCAST_LINES)]
)
def test_matches_brute_force_across_batch_counts_and_join_strategies(
    spark, batches, max_broadcast_lines
):
    rng = random.Random(1)
    line_pool = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f"\xa0{FOOTER}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "short",
    ]
    line_pool += [f"{FOOTER} {i}" for i in range(40)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=4)))
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *[(200, "y" * 50)] * 6,
        (None, FOOTER),
        (-99, "short\n" * 100_000 + FOOTER),
    ]
    rows += [(2**62 + i, f"{FOOTER}\n{FOOTER}") for i in range(30)]
    deduplicator = LineDeduplicator(
        batches=batches, max_broadcast_lines=max_broadcast_lines
    )
    actual_df = deduplicator.rewrite(
        with_extra_columns(documents(spark, rows), "key", "lines", "n_lines")
    )
    assert_same_rows(
        actual_df.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows),
    )
    assert actual_df.select("key", "lines").distinct().collect() == [("key", "lines")]


def test_drops_boilerplate_only_documents_and_preserves_columns(spark):
    docs_df = with_extra_columns(
        documents(spark, [(1, FOOTER), (2, f"own\n{FOOTER}"), (3, FOOTER), (4, "")]),
        "n_lines",
    )
    expected_df = with_extra_columns(
        documents(spark, [(2, "own"), (3, FOOTER), (4, "")]), "n_lines"
    )
    assert_same_rows(
        LineDeduplicator(min_documents=3).drop_boilerplate(docs_df), expected_df
    )


def test_empty_corpus_produces_no_rows(spark):
    assert LineDeduplicator().rewrite(documents(spark, [])).collect() == []


def test_deduplicates_against_earlier_batches_idempotently(spark, tmp_path):
    def deduplicate_batch(batch_id: str, *rows) -> list:
        index = LineIndex(spark, str(tmp_path / "it's an index"), buckets=2)
        rewritten_df = LineDeduplicator(min_documents=2).rewrite_batch(
            documents(spark, rows), index, batch_id
        )
        return rewritten_df.select("text").collect()

    assert deduplicate_batch("monday", (1, FOOTER)) == [(FOOTER,)]
    for _ in range(2):
        assert deduplicate_batch("tuesday", (2, f"{FOOTER}\n{FOOTER}, too")) == [
            (f"{FOOTER}, too",)
        ]


def test_compacts_full_levels_and_merges_runs_without_shuffle(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path / "index"), runs_per_level=2)
    level_sizes = []
    plans = []
    original_write = index._write
    monkeypatch.setattr(
        index,
        "_write",
        lambda df: plans.append(physical_plan(df)) or original_write(df),
    )
    for i in range(4):
        index.add(
            hashed_lines(spark, (b"shared", i), (b"shared", i), (bytes([i]), i)), str(i)
        )
        level_sizes.append([len(level) for level in index.levels])
        assert (b"shared", i + 1, 0) in index.repeated(1).collect()
    assert level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1]]
    assert spark.read.parquet(f"{index.folder}/runs/{index.levels[-1][0]}").count() == 5
    second_batch_plan = plans[1]
    last_compaction_plan = plans[-1]
    assert (
        "LeftAnti" in second_batch_plan
        and "Bucketed: true" in second_batch_plan
        and "Broadcast" not in second_batch_plan
    )
    assert "Exchange" not in last_compaction_plan
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("line_run")
    ]


def test_stale_writer_fails_without_modifying_index(spark, tmp_path):
    writer, stale_writer = (
        LineIndex(spark, str(tmp_path / "index"), buckets=1) for _ in range(2)
    )
    writer.add(hashed_lines(spark, (b"a", 1)), "first")
    with pytest.raises(RuntimeError, match="another job"):
        stale_writer.add(hashed_lines(spark, (b"b", 2)), "second")
    assert LineIndex(spark, str(tmp_path / "index")).batches == ["first"]
