"""Line-level deduplication: long boilerplate lines shared by many documents are kept in only one of them.

Texts are split on ``\\n``. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Only
128-bit hashes of the keys go into the ``LineIndex``, which tracks each key's document frequency and its keeper
(the document that retains the line).
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    split,
    transform,
)

from fare_engine.llm.batches import (
    make_sliced_arrow_udf,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_list_array,
)
from fare_engine.llm.frames import (
    join_derived_columns,
    document_key,
    scratch_folder,
    scratch_tables,
    temp_column_name,
    stored,
)
from fare_engine.llm.line_index import LineIndex
from fare_engine.llm.spans import WHITESPACE, flatten_text_bytes

MAX_BROADCAST_LINES = 2_000_000


class _LongLines(NamedTuple):
    numbers: np.ndarray
    hashes: pa.BinaryArray
    offsets: np.ndarray


@dataclass(frozen=True)
class LineDeduplicator:
    """Drops lines whose key has at least ``min_characters`` code points and occurs in ``min_documents`` or more.

    A null or empty text counts as one empty line and is returned as an empty string. Texts are never truncated.
    Rows that share a doc_id count as one document and are all returned. A row with a null doc_id isn't counted
    and has all its duplicate lines dropped. Empty input gives empty output.

    Up to ``max_broadcast_lines`` duplicate keys, at 24 bytes each, are broadcast so the texts are rewritten without
    a shuffle. Above that limit, the texts are shuffled once to join them with the line numbers to drop.
    """

    min_characters: int = 40
    min_documents: int = 5
    batches: int = 3
    max_broadcast_lines: int = MAX_BROADCAST_LINES

    def rewrite(
        self,
        documents: DataFrame,
        n_lines_col: str = "n_lines",
        n_dropped_col: str = "n_dropped",
    ) -> DataFrame:
        """Remove duplicate lines from ``text``, and add the original and dropped line counts.

        Each duplicate line is kept in the document with the largest doc_id. The corpus is loaded into a new index
        in ``batches`` descending id ranges. The number of batches does not affect the result.
        """
        spark = documents.sparkSession
        with scratch_folder(spark) as folder:
            index = LineIndex(spark, f"{folder}/index")
            hashed_lines = stored(self._hashed_lines(documents), f"{folder}/lines")
            for batch_id, batch in enumerate(
                _batch_by_descending_id(hashed_lines, self.batches)
            ):
                index.add(batch, str(batch_id))
            return self._rewritten(
                documents, hashed_lines, index, n_lines_col, n_dropped_col
            )

    def drop_boilerplate(self, documents: DataFrame) -> DataFrame:
        """Apply ``rewrite``, then drop its count columns and any documents with no lines left."""
        n_lines_col = temp_column_name("n_lines")
        n_dropped_col = temp_column_name("n_dropped")
        rewritten = self.rewrite(documents, n_lines_col, n_dropped_col)
        return rewritten.where(col(n_dropped_col) < col(n_lines_col)).drop(
            n_lines_col, n_dropped_col
        )

    def rewrite_batch(
        self, documents: DataFrame, index: LineIndex, batch_id: str
    ) -> DataFrame:
        """Add new documents to a persistent index, and ``rewrite`` them against everything indexed so far.

        A line is kept in the first batch that contained it. Earlier batches aren't read or rewritten, and
        replaying a ``batch_id`` does not double-count.
        """
        with scratch_tables(documents.sparkSession) as materialize:
            hashed_lines = materialize(self._hashed_lines(documents))
            index.add(hashed_lines, batch_id)
            return self._rewritten(
                documents, hashed_lines, index, "n_lines", "n_dropped"
            )

    def _hashed_lines(self, documents: DataFrame) -> DataFrame:
        def hash_lines(texts: pa.Array) -> pa.ListArray:
            line_numbers, hashes, offsets = _hash_long_lines(texts, self.min_characters)
            return to_list_array(
                pa.StructArray.from_arrays(
                    [line_numbers, hashes], ["line_no", "line_hash"]
                ),
                offsets,
            )

        hash_udf = make_sliced_arrow_udf(
            hash_lines, "array<struct<line_no: int, line_hash: binary>>"
        )
        keyed = documents.select(document_key().alias("key"), "doc_id", "text")
        return keyed.select("key", "doc_id", inline(hash_udf(col("text"))))

    def _rewritten(
        self,
        documents: DataFrame,
        hashed_lines: DataFrame,
        index: LineIndex,
        n_lines_col: str,
        n_dropped_col: str,
    ) -> DataFrame:
        duplicates = index.repeated(self.min_documents)
        lines_col = temp_column_name("lines")
        dropped_col = temp_column_name("lost")
        if duplicates.count() <= self.max_broadcast_lines:
            annotated = documents.withColumn(
                dropped_col, self._lost_by_lookup(duplicates)
            )
        else:
            annotated = _join_dropped_line_numbers(
                documents, hashed_lines, duplicates, dropped_col
            )
        retained_line_numbers = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        text = array_join(
            transform(retained_line_numbers, lambda line_no: col(lines_col)[line_no]),
            "\n",
        )
        return (
            annotated.withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
            .withColumns(
                {
                    "text": text,
                    n_lines_col: size(lines_col).cast("long"),
                    n_dropped_col: size(dropped_col).cast("long"),
                }
            )
            .drop(lines_col, dropped_col)
        )

    def _lost_by_lookup(self, duplicates: DataFrame) -> Column:
        table = duplicates.select("line_hash", "keeper").toArrow().sort_by("line_hash")
        lookup = (
            _comparable(table["line_hash"].combine_chunks()),
            table["keeper"].to_numpy(),
        )
        broadcast_lookup = duplicates.sparkSession.sparkContext.broadcast(lookup)

        def find_duplicate_lines(texts: pa.Array) -> pa.ListArray:
            (duplicate_hashes, keeper_ids), lines = (
                broadcast_lookup.value,
                _hash_long_lines(texts, self.min_characters),
            )
            starts, ends = (
                duplicate_hashes.searchsorted(_comparable(lines.hashes), side)
                for side in ("left", "right")
            )
            hits = np.flatnonzero(starts < ends)
            entries = pa.StructArray.from_arrays(
                [lines.numbers[hits], keeper_ids[starts[hits]]], ["line_no", "keeper"]
            )
            return to_list_array(entries, np.searchsorted(hits, lines.offsets))

        matches = make_sliced_arrow_udf(
            find_duplicate_lines, "array<struct<line_no: int, keeper: long>>"
        )(col("text"))
        return F.filter(
            matches, lambda line: ~line.keeper.eqNullSafe(col("doc_id"))
        ).line_no


def _join_dropped_line_numbers(
    documents: DataFrame,
    hashed_lines: DataFrame,
    duplicates: DataFrame,
    output_col: str,
) -> DataFrame:
    dropped_lines = stored(
        hashed_lines.join(duplicates, "line_hash")
        .where(~col("keeper").eqNullSafe(col("doc_id")))
        .groupBy("key")
        .agg(collect_set("line_no").alias("line_numbers"))
    )
    empty_array = array().cast("array<int>")
    return join_derived_columns(
        documents,
        document_key(),
        dropped_lines,
        lambda row: {output_col: coalesce(row.line_numbers, empty_array)},
    )


def _hash_long_lines(texts: pa.Array, min_characters: int) -> _LongLines:
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
    keys = pc.ascii_trim(lines.flatten(), WHITESPACE.decode())
    long_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_characters)
    long_keys = (
        keys.take(long_indices).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    line_numbers = (
        long_indices - offsets[offsets_to_segment_ids(offsets)[long_indices]]
    ).astype(np.int32)
    hashes = pa.array(map(xxhash.xxh3_128_digest, long_keys), pa.binary())
    return _LongLines(line_numbers, hashes, np.searchsorted(long_indices, offsets))


def _comparable(hashes: pa.Array) -> np.ndarray:
    return flatten_text_bytes(hashes)[0].view("S16")


def _batch_by_descending_id(lines: DataFrame, num_batches: int) -> list[DataFrame]:
    doc_id = col("doc_id")
    probabilities = [i / num_batches for i in range(num_batches)]
    quantiles = (
        lines.agg(percentile_approx(doc_id, probabilities, 100)).first()[0] or []
    )
    batches = []
    for upper, lower in pairwise(
        [None, *sorted(set(quantiles[1:]), reverse=True), None]
    ):
        batch = lines if upper is None else lines.where(doc_id < upper)
        batches.append(batch if lower is None else batch.where(doc_id >= lower))
    return batches
