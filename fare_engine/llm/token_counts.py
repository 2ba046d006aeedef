"""Count tokens without materialising them. Most pre-token counts come from a cache, and no pre-token is shuffled."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length, rand, when

from fare_engine.llm.batches import make_sliced_arrow_udf, segment_sums, iter_slices
from fare_engine.llm.frames import bottom_k_sample
from fare_engine.llm.spans import Spans, to_binary_array, hash_spans, flatten_text_bytes
from fare_engine.llm.vocabulary import Vocabulary, find_pre_token_boundaries

SAMPLE_DOCUMENTS = 4096
# Together with SAMPLE_DOCUMENTS, this caps the text sampled for the broadcast cache at 64 MB.
_MAX_SAMPLED_BYTES = 16 * 1024
_FREQUENT_SLOTS, _CACHE_SLOTS = 2**19, 2**22


class TokenCountCache:
    """A direct-mapped cache from a pre-token's 64-bit hash to its token count, using nine bytes per slot."""

    def __init__(self, num_slots: int):
        self.hashes = np.zeros(num_slots, np.uint64)
        self.lengths = np.zeros(num_slots, np.uint8)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 on a cache miss."""
        slots = self._slots(hashes)
        return self.lengths[slots] * (self.hashes[slots] == hashes)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Cache the lengths that fit in a byte, evicting existing entries. If new entries collide, keep the first."""
        cacheable = np.flatnonzero(lengths <= np.iinfo(np.uint8).max)
        slots, first_indices = np.unique(
            self._slots(hashes[cacheable]), return_index=True
        )
        self.hashes[slots], self.lengths[slots] = (
            hashes[cacheable[first_indices]],
            lengths[cacheable[first_indices]],
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.hashes) - 1)


class TokenCounter:
    """Checks the frequent pre-token cache, then the worker-local cache, and encodes a pre-token only if both miss."""

    def __init__(self, vocabulary: Vocabulary, frequent_cache: TokenCountCache):
        self.vocabulary = vocabulary
        self.frequent = frequent_cache

    @cached_property
    def cache(self) -> TokenCountCache:
        """The worker-local cache, created lazily and reused across tasks as part of the broadcast value."""
        return TokenCountCache(_CACHE_SLOTS)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        data, text_offsets = flatten_text_bytes(texts)
        boundaries = find_pre_token_boundaries(data, text_offsets)
        counts = segment_sums(
            self._lengths(to_binary_array(data, boundaries)),
            np.searchsorted(boundaries, text_offsets),
        )
        # A special token spans several pre-tokens, so the rare texts that contain one are encoded in full.
        for special_token in self.vocabulary.special_strings.values():
            for row in pc.indices_nonzero(
                pc.match_substring(texts, special_token)
            ).to_pylist():
                counts[row] = len(
                    self.vocabulary.tokenizer.encode(
                        texts[row].as_py(), add_special_tokens=False
                    )
                )
        return pa.array(counts)

    def _lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        hashes = _hash_pre_tokens(pre_tokens)
        lengths = self.frequent.get(hashes).astype(np.int64)
        rare_indices = np.flatnonzero(lengths == 0)
        lengths[rare_indices] = self.cache.get(hashes[rare_indices])
        cache_misses = rare_indices[lengths[rare_indices] == 0]
        new_hashes, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_lengths = (
            self.vocabulary.encode_pieces(pre_tokens.take(cache_misses[first_indices]))
            .value_lengths()
            .to_numpy()
        )
        self.cache.put(new_hashes, new_lengths)
        lengths[cache_misses] = new_lengths[inverse]
        return lengths


def count_tokens(
    documents: DataFrame, tokenizer_path: str, sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of the full ``text``.

    No tokens are added and no truncation or padding is applied. A special token in the text counts as one token,
    and null or empty text counts as 0. Duplicate rows are counted independently, and empty input gives empty output.
    The fixed 5 MB broadcast cache is built from at most ``sample_size`` texts, which affects speed but not counts.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    frequent_cache = build_frequent_token_cache(documents, vocabulary, sample_size)
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        TokenCounter(vocabulary, frequent_cache)
    )
    count_udf = make_sliced_arrow_udf(
        lambda texts: broadcast_counter.value.count(texts), "long"
    )
    return documents.withColumn("n_tokens", count_udf(make_valid_utf8("text")))


def build_frequent_token_cache(
    documents: DataFrame, vocabulary: Vocabulary, sample_size: int
) -> TokenCountCache:
    """Cache the token counts of pre-tokens that repeat in a sample. On a slot collision, keep the more frequent."""
    sampling_key = when(octet_length("text") <= _MAX_SAMPLED_BYTES, col("lot"))
    sample_df = bottom_k_sample(
        documents.select("text", rand(0).alias("lot")), sampling_key, sample_size
    )
    texts = sample_df.select(make_valid_utf8("text"))
    batch_counts = []
    for batch in iter_slices(texts.toArrow().column(0).combine_chunks()):
        data, text_offsets = flatten_text_bytes(batch)
        batch_counts.append(
            to_binary_array(
                data, find_pre_token_boundaries(data, text_offsets)
            ).value_counts()
        )
    cache = TokenCountCache(_FREQUENT_SLOTS)
    if batch_counts:
        counts_table = pa.Table.from_struct_array(pa.concat_arrays(batch_counts))
        totals = counts_table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        recurring = totals.filter(pc.greater(totals["counts_sum"], 1)).sort_by(
            [("counts_sum", "descending")]
        )
        pre_tokens = recurring["values"].combine_chunks()
        cache.put(
            _hash_pre_tokens(pre_tokens),
            vocabulary.encode_pieces(pre_tokens).value_lengths().to_numpy(),
        )
    return cache


def _hash_pre_tokens(pre_tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_text_bytes(pre_tokens)
    return hash_spans(data, Spans(offsets[:-1], offsets[1:], np.arange(len(offsets))))
