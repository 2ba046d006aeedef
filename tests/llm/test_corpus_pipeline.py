"""End-to-end pipeline tests on a corpus with known defects. The junk texts are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fare_engine.llm.frames import stored
from fare_engine.llm.queries import TOKENIZER_FILE
from fare_engine.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_prose,
    table,
    with_extra_columns,
    random_words,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN = range(600)
JUNK = range(600, 800)
NEAR_COPY = 800
EXACT_COPY = 801
LEAK = 802
FOOTER_DOC_IDS = range(10, 16)


def write_tables(
    spark, data_dir, texts: list, trusted_ids, benchmark_items: list[str]
) -> str:
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(
        spark,
        ((doc_id, 1, 0) for doc_id in trusted_ids),
        "doc_id bigint, quality int, toxic int",
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    table(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_defects(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    footer = random_prose(rng, 18).replace("\n", " ")
    benchmark_item = random_prose(rng, 30)
    clean_texts = [random_prose(rng, rng.randint(100, 200)) for _ in CLEAN]
    texts = [
        f"{text}\n{footer}" if doc_id in FOOTER_DOC_IDS else text
        for doc_id, text in enumerate(clean_texts)
    ]
    texts += [" | ".join(random_words(rng, 80)) for _ in JUNK]
    texts += [
        f"{clean_texts[0]} Ba ko.",
        clean_texts[1],
        f"{random_prose(rng, 63)} {benchmark_item} {random_prose(rng, 54)}",
    ]
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, df, data_dir: stage_inputs.append(df.toPandas()) or stage(
            spark, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts, CLEAN[::2], [benchmark_item])
    ).collect()
    removed_ids = [
        set(before.doc_id) - set(after.doc_id)
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert removed_ids == [set(JUNK), set(), {NEAR_COPY, EXACT_COPY}, {LEAK}]
    for pdf in stage_inputs:
        assert (
            list(pdf.columns) == list(stage_inputs[0].columns)
            and (pdf.n_chars == pdf.text.str.len()).all()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    expected = dict(enumerate(clean_texts)) | {
        FOOTER_DOC_IDS[-1]: texts[FOOTER_DOC_IDS[-1]]
    }
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in encoded} == expected
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids) for row in encoded
    )


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty_tables"), [], [], [])


def test_empty_corpus_produces_no_tokens(spark, empty_tables, tmp_path):
    corpus_pipeline.main(["--data", empty_tables, "--output", str(tmp_path / "tokens")])
    assert (
        spark.read.parquet(str(tmp_path / "tokens"))
        .select("doc_id", "token_ids")
        .collect()
        == []
    )


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, empty_tables):
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(1), 50_000)]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts), (None, "no id")]
    ]
    docs_df = with_extra_columns(
        table(spark, rows * 2, DOCUMENTS_SCHEMA),
        "score",
        "key",
        "n_lines",
        "words",
        "tokens",
    )
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = stored(stage(spark, docs_df, empty_tables))
    assert [row.is_lossless for row in docs_df.collect()] == [True] * len(rows)
