"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches and without a shuffle."""

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from fare_engine.llm.batches import (
    make_sliced_arrow_udf,
    flatten_list_array,
    lengths_to_offsets,
    to_list_array,
)
from fare_engine.llm.spans import to_binary_array, flatten_text_bytes
from fare_engine.llm.vocabulary import Vocabulary, find_pre_token_boundaries

# Each distinct pre-token is encoded once per slice, so larger slices reduce repeated work.
_ENCODING_SLICE_BYTES = 4 * 1024**2
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class ByteLevelBpe:
    """Tokenizer for Spark columns, backed by a ``.tiktoken`` rank file or a byte-level ``tokenizers`` JSON file.

    With a rank file, token IDs match tiktoken with the GPT-2 split pattern and no special tokens. Text is never
    truncated. Null strings and lists are treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
    Rows are processed independently, so duplicates are preserved and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.load(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs."""
        return self._apply(
            _encode,
            "array<int>",
            make_valid_utf8(text),
            slice_size=_ENCODING_SLICE_BYTES,
        )

    def encode_with_offsets(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` with ``starts`` and exclusive ``ends`` as zero-based code point offsets.

        If a character's bytes are split across tokens, each token's span includes that character.
        """
        schema = "ids array<int>, starts array<int>, ends array<int>"
        return self._apply(_encode_with_offsets, schema, make_valid_utf8(text))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of token ``ids`` and ``decoded`` bytes."""
        schema = "ids array<int>, decoded binary"
        return self._apply(
            _round_trip, schema, make_valid_utf8(text), slice_size=_ENCODING_SLICE_BYTES
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Null and out-of-vocabulary IDs decode to U+FFFD."""
        return self._apply(_decode, "binary", ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, reassembling characters split across tokens. Truncated characters become U+FFFD."""
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def decode_tokens(self, ids: Column | str) -> Column:
        """Decode each token ID to a string. A split character is assigned to the token that completes it."""
        return self._apply(_decode_tokens, "array<string>", ids)

    def _apply(
        self, func, schema: str, column: Column | str, **slice_options: int
    ) -> Column:
        vocabulary = self._vocabulary
        return make_sliced_arrow_udf(
            lambda values: func(vocabulary.value, values), schema, **slice_options
        )(column)


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    data, text_offsets = flatten_text_bytes(texts)
    boundaries = find_pre_token_boundaries(data, text_offsets)
    pre_tokens = to_binary_array(data, boundaries).dictionary_encode()
    ids, id_offsets = flatten_list_array(
        vocabulary.encode_pieces(pre_tokens.dictionary).take(pre_tokens.indices)
    )
    return to_list_array(ids, id_offsets[np.searchsorted(boundaries, text_offsets)])


def _encode_with_offsets(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    data, text_offsets = flatten_text_bytes(texts)
    ids, offsets = flatten_list_array(_encode(vocabulary, texts))
    cumulative_char_counts = lengths_to_offsets(data & 0xC0 != 0x80)
    text_char_starts = np.repeat(
        cumulative_char_counts[text_offsets[:-1]], np.diff(offsets)
    )
    byte_offsets = lengths_to_offsets(vocabulary.token_lengths[ids])
    starts = cumulative_char_counts[byte_offsets[:-1] + 1] - 1 - text_char_starts
    ends = cumulative_char_counts[byte_offsets[1:]] - text_char_starts
    fields = [
        to_list_array(values.astype(np.int32), offsets)
        for values in (ids, starts, ends)
    ]
    return pa.StructArray.from_arrays(fields, ["ids", "starts", "ends"])


def _round_trip(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    ids = _encode(vocabulary, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode(vocabulary, ids)], ["ids", "decoded"]
    )


def _lookup_token_bytes(
    vocabulary: Vocabulary, id_lists: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    ids = id_lists.flatten()
    is_in_range = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.token_bytes))
    )
    tokens = vocabulary.token_bytes.take(pc.if_else(is_in_range, ids, None)).fill_null(
        _REPLACEMENT_CHAR_BYTES
    )
    return tokens, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.BinaryArray:
    tokens, offsets = _lookup_token_bytes(vocabulary, id_lists)
    data, token_offsets = flatten_text_bytes(tokens)
    return to_binary_array(data, token_offsets[offsets]).cast(pa.binary())


def _decode_tokens(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.ListArray:
    texts = []
    for tokens in to_list_array(*_lookup_token_bytes(vocabulary, id_lists)).to_pylist():
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        texts.append(
            [
                decoder.decode(token, final=position == len(tokens))
                for position, token in enumerate(tokens, 1)
            ]
        )
    return pa.array(texts, pa.list_(pa.string()))
