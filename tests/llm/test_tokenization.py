"""Compare encoding, decoding and token counts with reference tokenizers run on unsplit texts."""

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fare_engine.llm.bpe import ByteLevelBpe
from fare_engine.llm.queries import RANK_FILE, TOKENIZER_FILE
from fare_engine.llm.spans import to_binary_array, flatten_text_bytes
from fare_engine.llm.token_counts import (
    TokenCountCache,
    TokenCounter,
    count_tokens,
    build_frequent_token_cache,
)
from fare_engine.llm.vocabulary import (
    Vocabulary,
    find_pre_token_boundaries,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    random_prose,
    table,
    with_extra_columns,
)

# GPT-2 pre-tokenization regex.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARACTERS = (
    "  \n\t\r'''stlrevaA19.,=-\x00\x1c\x7f\x85\xa0\u1680\u2003\u3000é©€あ٣🛫"
)


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=60)) for _ in range(300)
    ]
    character_runs = [
        character * count for character in "=-.a0 \n" for count in range(1, 70, 3)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        *character_runs,
        random_prose(rng, 100_000),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=12), min_size=1, max_size=3))
def test_splitting_text_preserves_pre_tokens(batch):
    data, offsets = flatten_text_bytes(pa.array(batch))
    pieces = [
        piece.decode()
        for piece in to_binary_array(
            data, find_pre_token_boundaries(data, offsets)
        ).to_pylist()
    ]
    actual, expected = (
        sum((regex.findall(PRETOKENIZER_PATTERN, text) for text in inputs), [])
        for inputs in (pieces, batch)
    )
    assert actual == expected


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, texts, name):
    entries = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    tokenizer = tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    bpe = ByteLevelBpe(spark, resolve_tokenizer_path(name))
    result_df = documents(spark, enumerate(texts)).select(
        "text", bpe.round_trip("text"), bpe.decode(bpe.encode("text"))
    )
    assert "Exchange" not in physical_plan(result_df)
    for text, (ids, decoded_bytes), decoded in result_df.collect():
        assert ids == tokenizer.encode_ordinary(text or "")
        assert decoded_bytes.decode() == decoded == (text or "")


def test_offsets_match_reference_tokenizer(spark, texts):
    tokenizer = Vocabulary.load(resolve_tokenizer_path(RANK_FILE)).tokenizer
    bpe = ByteLevelBpe(spark, resolve_tokenizer_path(RANK_FILE))
    encoded_df = documents(spark, enumerate(texts[:-1])).select(
        "text", bpe.encode_with_offsets("text")
    )
    for text, tokens in encoded_df.collect():
        expected = tokenizer.encode(text or "")
        assert (tokens.ids, list(zip(tokens.starts, tokens.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decode_joins_multibyte_characters_and_replaces_invalid_sequences(spark):
    bpe = ByteLevelBpe(spark, resolve_tokenizer_path(TOKENIZER_FILE))
    ids = (
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
        .encode("a🛫", add_special_tokens=False)
        .ids
    )
    ids_df = table(
        spark,
        [(ids,), (ids[:-1],), ([-1, None, 10**6, 50_256],), (None,)],
        "ids array<int>",
    )
    empty_tokens = [""] * (len(ids) - 3)
    assert ids_df.select(bpe.decode("ids"), bpe.decode_tokens("ids")).collect() == [
        ("a🛫", ["a", *empty_tokens, "", "🛫"]),
        ("a\ufffd", ["a", *empty_tokens, "\ufffd"]),
        ("\ufffd\ufffd\ufffd<|endoftext|>", [*"\ufffd\ufffd\ufffd", "<|endoftext|>"]),
        ("", []),
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        invalid_utf8_df.select(bpe.decode(bpe.encode("text"))).first()[0] == "a\ufffd"
    )
    assert documents(spark, []).select(bpe.round_trip("text")).collect() == []


@pytest.mark.parametrize("sample_documents", [0, 200])
def test_token_counts_match_reference_tokenizer_regardless_of_cache_contents(
    spark, texts, sample_documents
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    documents_df = with_extra_columns(
        documents(spark, ((None, text) for text in texts)), "n_tokens", "lot"
    )
    counts_df = count_tokens(
        documents_df, resolve_tokenizer_path(TOKENIZER_FILE), sample_documents
    )
    assert (
        counts_df.columns == documents_df.columns
        and "Exchange" not in physical_plan(counts_df)
    )
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert [row.n_tokens for row in counts_df.collect()] == expected


def test_encodes_only_pre_tokens_missing_from_both_cache_tiers(spark, monkeypatch):
    vocabulary = Vocabulary.load(resolve_tokenizer_path(TOKENIZER_FILE))
    encoded = []
    counter = TokenCounter(
        vocabulary,
        build_frequent_token_cache(
            documents(spark, [(1, " often often")]), vocabulary, 10
        ),
    )
    original_encode = vocabulary.encode_pieces
    monkeypatch.setattr(
        vocabulary,
        "encode_pieces",
        lambda pieces: encoded.extend(pieces.to_pylist()) or original_encode(pieces),
    )
    for _ in range(2):
        assert counter.count(pa.array([" often seldom seldom"])).to_pylist() == [3]
    assert encoded == [b" seldom"]


def test_cache_never_returns_count_of_colliding_pre_token():
    cache = TokenCountCache(4)
    hashes = np.array([1, 5, 2], np.uint64)
    cache.put(hashes, np.array([7, 8, 300]))
    assert cache.get(hashes).tolist() == [7, 0, 0]


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE)
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        Vocabulary.load(resolve_tokenizer_path("word_bpe_49k.json"))
