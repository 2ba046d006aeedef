"""Tests for the built-in corpus queries, run on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas
import pytest
from tokenizers import Tokenizer

from fare_engine.llm import queries
from fare_engine.llm.vocabulary import resolve_tokenizer_path
from fare_engine.queries.catalog import sql_of
from tests.comparing import assert_same_rows
from tests.conftest import sample_data_dir


def read(data_dir: str, table_name: str) -> pandas.DataFrame:
    return pandas.read_parquet(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    "query",
    [
        queries.shingle_components,
        queries.repeated_line_removal,
        queries.url_verdicts,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, medium_tables, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{medium_tables}/{table_name}.parquet'"
            )
        expected = connection.sql(sql_of(query))
        actual_df = query(spark, medium_tables)
        expected_types = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out_fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.98),
        (queries.toxicity_scores, "toxic", 4, 2, 0.96),
    ],
)
def test_held_out_accuracy(spark, query, label, folds, held_out_fold, accuracy):
    data_dir = sample_data_dir("sf0.1")
    scored = query(spark, data_dir).toPandas()
    assert sorted(scored.doc_id) == sorted(read(data_dir, "documents").doc_id)
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == held_out_fold for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(read(data_dir, "labels"))
    assert (held_out.predicted == held_out[label]).mean() >= accuracy


def test_token_digests_and_counts_match_reference_tokenizer(spark, small_tables):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    documents = read(small_tables, "documents")
    encodings = tokenizer.encode_batch(list(documents.text), add_special_tokens=False)
    rows = list(
        zip(documents.doc_id, documents.text, (encoding.ids for encoding in encodings))
    )
    assert_same_rows(
        queries.token_round_trip(spark, small_tables),
        [
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
            for doc_id, text, ids in rows
        ],
    )
    assert_same_rows(
        queries.document_token_counts(spark, small_tables),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
            for doc_id, text, ids in rows
        ],
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, medium_tables):
    embeddings = read(medium_tables, "embeddings").set_index("vec_id").embedding
    vectors = np.stack(embeddings).astype(float)
    expected = {
        (query_id, vec_id)
        for query_id in embeddings.index[embeddings.index % 20 == 0]
        for vec_id in pandas.Series(vectors @ embeddings[query_id], embeddings.index)
        .drop(query_id)
        .nlargest(20)
        .index
    }
    actual = (
        queries.nearest_neighbours(spark, medium_tables)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_tables
):
    documents = read(medium_tables, "documents")
    benchmark_items = read(medium_tables, "benchmark").text
    expected = [
        (row.doc_id, any(item in row.text for item in benchmark_items))
        for row in documents.itertuples()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_tables).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
