"""Benchmark contamination detection using only native Spark functions.

Each benchmark item is indexed over its full length with the widest windows that fit at every alignment, and with
narrow windows that catch truncated or edited copies. Documents are fingerprinted with the same window widths, and
multi-index Hamming search finds all fingerprints within a radius of an item's, without shuffling any text.
Candidate documents are then verified against their items with an exact comparison.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fare_engine.llm import simhash
from fare_engine.llm.frames import (
    join_derived_columns,
    document_key,
    scratch_tables,
    temp_column_name,
    stored,
)
from fare_engine.scaling.sieve import BloomFilter

_BYTES_PER_FINGERPRINT = 8
_BYTES_PER_WINDOW = 64
_BYTES_PER_SHINGLE = 128
# Each shingle is broadcast in its item's array, and as both a key and a value of the lookup table.
_SHINGLE_COPIES = 3
_SHORT_WORD_BYTES = 3
# A text that shares this many consecutive words with an item is always a candidate for it.
_SURE_RUN_WORDS = 20
# Fingerprinting uses on the order of 100 bytes per word, so longer texts are split into sections.
# Must be a multiple of every stride.
_SECTION_WORDS = 16_384


@dataclass(frozen=True)
class BenchmarkDecontaminator:
    """Matches the ``text`` column of documents against benchmark items (item_id, text).

    Text is tokenized into lowercase runs of letters and digits. An item is compared with passages of the same
    word count, or shorter ones at the start or end of a text. The score is the Jaccard similarity of their sets of
    ``shingle_words``-word shingles, weighted by character length to down-weight runs of short function words.
    A passage that meets the threshold is always detected if it is the whole item or a contiguous part of it, or
    contains any 20 consecutive words of it. A more heavily edited passage is detected if any of its 64-bit window
    fingerprints is within Hamming distance ``radius`` of one of the item's.

    Null texts, empty texts and items shorter than a shingle never match. Long texts are not truncated.
    Each document is evaluated on its own text, even if ids are null or duplicated; duplicate items count once.
    Either input may be empty.

    The index is broadcast. It has at most 2**18 keys per width, and the rest of its size is estimated from the data:
    a benchmark that needs more than ``index_bytes`` is split into shards, each with its own pass over the corpus.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    index_bytes: int = 256 * 1024**2

    def __post_init__(self):
        if self.shingle_words <= min(simhash.WINDOW_STRIDES):
            raise ValueError(
                f"shingle_words must be more than {min(simhash.WINDOW_STRIDES)}"
            )

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return doc_id, item_id, and the best passage's similarity and first_word for each document-item match."""
        return self._matches(documents, benchmark).select(
            "key.doc_id", "item_id", "similarity", "first_word"
        )

    def flag(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, the sorted matching ``item_ids``, and their maximum ``similarity`` (null if none)."""
        matches_by_document = (
            self._matches(documents, benchmark)
            .groupBy("key")
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                F.max("similarity").alias("similarity"),
            )
        )
        empty_item_ids = array().cast(matches_by_document.schema["item_ids"].dataType)
        return join_derived_columns(
            documents,
            document_key(),
            stored(matches_by_document),
            lambda match: {
                "contaminated": match.isNotNull(),
                "item_ids": coalesce(match.item_ids, empty_item_ids),
                "similarity": match.similarity,
            },
        )

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Return the uncontaminated rows unchanged. Only rows that pass a Bloom filter go through the anti join."""
        key_column = temp_column_name("key")
        contaminated_keys = self._matches(documents, benchmark).select(
            col("key").alias(key_column)
        )
        bloom_filter = BloomFilter(
            contaminated_keys.select(xxhash64(f"{key_column}.doc_id"))
        )
        id_hash = xxhash64("doc_id")
        false_positives = bloom_filter.possible(documents, id_hash).join(
            contaminated_keys, document_key() == col(key_column), "left_anti"
        )
        return bloom_filter.impossible(documents, id_hash).union(false_positives)

    def _matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        shard_matches = []
        with scratch_tables(documents.sparkSession) as materialize:
            items, shards = self._sharded(materialize(self._items(benchmark)))
            for shard in shards:
                shard_items = items.where(
                    (col("stride") == shard.stride) & (col("shard") == shard.shard)
                )
                candidates = materialize(
                    self._candidates(documents, shard_items, shard)
                )
                shard_matches.append(
                    stored(
                        self._verified(
                            self._suspects(documents, candidates, shard_items),
                            shard_items,
                        )
                    )
                )
        return reduce(DataFrame.unionByName, shard_matches)

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Compute each item's words and shingles, and the stride, widths and offsets of its windows."""
        length, run_length, stride, wide, narrow = map(
            col, ("length", "run", "stride", "wide", "narrow")
        )
        min_run_for_max_stride = (min(simhash.WINDOW_STRIDES) + 1) * simhash.MAX_STRIDE
        # Any ``run_length`` consecutive words of the item contain a narrow window at each alignment.
        narrow_windows = _build_item_windows(
            narrow, spacing=run_length - narrow - stride + 1
        )
        return (
            benchmark.select("item_id", _words().alias("words"))
            .distinct()
            .withColumn("length", size("words"))
            .where(length >= self.shingle_words)
            .withColumn("shingles", array_distinct(self._shingles(lit(0), length)))
            .withColumn(
                "run", least(self._fewest_words(col("shingles")), lit(_SURE_RUN_WORDS))
            )
            .withColumn(
                "stride",
                when(
                    run_length >= min_run_for_max_stride, simhash.MAX_STRIDE
                ).otherwise(1),
            )
            .withColumns(
                {
                    "wide": _max_window_width(length),
                    "narrow": _max_window_width(run_length),
                }
            )
            .withColumn(
                "windows",
                array_union(_build_item_windows(wide, spacing=wide), narrow_windows),
            )
            .withColumn("item", monotonically_increasing_id())
        )

    def _fewest_words(self, shingles: Column) -> Column:
        """Return a lower bound on the word count of a matching excerpt, assuming it has the highest-weight shingles."""
        weights_desc = sort_array(
            transform(shingles, lambda shingle: F.length(shingle)), asc=False
        )
        initial = struct(
            lit(0).alias("taken"),
            lit(0).alias("weight"),
            _total_shingle_length(shingles).alias("total"),
        )

        def accumulate(acc: Column, weight: Column) -> Column:
            updated = acc.withField("taken", acc.taken + 1).withField(
                "weight", acc.weight + weight
            )
            return when(acc.weight / acc.total >= self.min_similarity, acc).otherwise(
                updated
            )

        return (
            aggregate(weights_desc, initial, accumulate).taken + self.shingle_words - 1
        )

    def _sharded(self, items: DataFrame) -> tuple[DataFrame, list[Row]]:
        """Return the items with a shard assigned, and each shard's stride, id, widths and maximum item length."""
        entries_per_window = simhash.BLOCKS * len(
            simhash.block_probe_masks(self.radius)
        )
        window_bytes = size("windows") * (
            entries_per_window * _BYTES_PER_FINGERPRINT + _BYTES_PER_WINDOW
        )
        text_bytes = octet_length(array_join("shingles", ""))
        shingle_bytes = (
            text_bytes * _SHINGLE_COPIES + size("shingles") * _BYTES_PER_SHINGLE
        )
        aggregations = [
            array_union(collect_set("wide"), collect_set("narrow")).alias("widths"),
            F.max("length").alias("longest"),
            F.sum(window_bytes + shingle_bytes).alias("size"),
            count("*").alias("items"),
        ]
        num_shards = 1
        while True:
            sharded_items = items.withColumn(
                "shard", pmod(xxhash64("item"), lit(num_shards))
            )
            shards = (
                sharded_items.groupBy("stride", "shard").agg(*aggregations).collect()
            )
            max_shard_bytes = max(
                (shard.size for shard in shards if shard.items > 1), default=0
            )
            if max_shard_bytes <= self.index_bytes:
                return sharded_items, shards or [
                    Row(
                        stride=1,
                        shard=0,
                        widths=[min(simhash.WINDOW_STRIDES)],
                        longest=0,
                    )
                ]
            num_shards = num_shards * max_shard_bytes // self.index_bytes + 1

    def _candidates(
        self, documents: DataFrame, items: DataFrame, shard: Row
    ) -> DataFrame:
        """Return one row per document key and item with similar windows, with possible start offsets in ``alignments``."""
        tokenized = documents.select(
            document_key().alias("key"), _words().alias("words")
        )
        item_window_hashes = (
            items.withColumn("hashes", _hash_words())
            .select("item", "hashes", inline("windows"))
            .select(
                "item",
                "offset",
                F.slice("hashes", col("offset") + 1, col("width")).alias("hashes"),
            )
        )
        item_windows = stored(
            simhash.with_fingerprints(item_window_hashes, shard.stride, shard.widths)
            .where(col("width") == size("hashes"))
            .select(
                "item", "offset", "width", col("fingerprint").alias("item_fingerprint")
            )
        )
        sections = _split_into_sections(
            tokenized,
            margin=shard.stride
            * ((shard.longest + self.shingle_words) // shard.stride + 1),
        )
        windows = simhash.with_fingerprints(
            sections.withColumn("hashes", _hash_words()), shard.stride, shard.widths
        )
        starts_in_section = (col("start") - col("lead")).between(0, _SECTION_WORDS - 1)
        matched_windows = self._near_windows(
            windows.where(starts_in_section), item_windows
        )
        return (
            matched_windows.join(broadcast(item_windows), ["width", "item_fingerprint"])
            .groupBy("key", "item")
            .agg(
                collect_set(col("skipped") + col("start") - col("offset")).alias(
                    "alignments"
                )
            )
        )

    def _near_windows(self, windows: DataFrame, item_windows: DataFrame) -> DataFrame:
        """Join each window to every item_fingerprint of the same width within the Hamming radius."""
        width = col("width")
        block = col("block")
        blocks = explode(lit(list(range(simhash.BLOCKS))))
        probe_key = simhash.block_key(width, block, col("item_fingerprint")).bitwiseXOR(
            col("variant")
        )
        index = (
            item_windows.withColumn("block", blocks)
            .withColumn("variant", explode(lit(simhash.block_probe_masks(self.radius))))
            .groupBy(probe_key.alias("block_key"))
            .agg(collect_set("item_fingerprint").alias("item_fingerprints"))
        )
        return (
            windows.withColumn("block", blocks)
            .withColumn(
                "block_key", simhash.block_key(width, block, col("fingerprint"))
            )
            .join(broadcast(index), "block_key")
            .withColumn("item_fingerprint", explode("item_fingerprints"))
            .where(
                simhash.is_match(
                    col("fingerprint").bitwiseXOR(col("item_fingerprint")),
                    block,
                    self.radius,
                )
            )
        )

    def _suspects(
        self, documents: DataFrame, candidates: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Return each ``shingle`` and its position (``place``) for candidates with enough overlap to match their item.

        An exact copy of the item has the maximum score, so for texts that contain one, only the first is returned.
        """
        length = col("length")
        item_shingles = col("shingles")
        word_count = size("words")
        copy_start = col("copy")
        bloom_filter = BloomFilter(candidates.select(xxhash64("key.doc_id")))
        padding = self.shingle_words - 1

        def is_exact_copy(start: Column) -> Column:
            return when(
                start >= 0, F.slice("words", start + 1, length) == col("item_words")
            )

        def shares_shingle(start: Column) -> Column:
            begin = greatest(start - padding, lit(0))
            end = least(start + length + padding, word_count)
            return arrays_overlap(self._shingles(begin, end), item_shingles)

        candidate_shingles = when(
            copy_start.isNotNull(), self._shingles(copy_start, copy_start + length)
        ).when(exists("alignments", shares_shingle), self._shingles(lit(0), word_count))
        has_min_overlap = (
            _total_shingle_length(array_intersect("stretch", item_shingles))
            / col("item_weight")
            >= self.min_similarity
        )
        item_details = items.select(
            "item",
            "length",
            "shingles",
            col("words").alias("item_words"),
            _total_shingle_length(item_shingles).alias("item_weight"),
        )
        return (
            bloom_filter.possible(documents, xxhash64("doc_id"))
            .select(document_key().alias("key"), "text")
            .join(candidates, "key")
            .join(broadcast(item_details), "item")
            .withColumn("words", _words())
            .withColumn("copy", array_min(F.filter("alignments", is_exact_copy)))
            .withColumn("stretch", candidate_shingles)
            .select(
                "key",
                "item",
                "copy",
                posexplode(when(has_min_overlap, col("stretch"))).alias(
                    "at", "shingle"
                ),
            )
            .select(
                "key",
                "item",
                (coalesce(copy_start, lit(0)) + col("at")).alias("place"),
                "shingle",
            )
        )

    def _verified(self, candidate_shingles: DataFrame, items: DataFrame) -> DataFrame:
        """Return each candidate's best matching passage, using a sliding window with running sums of shingle weights.

        A shingle that repeats within a passage is counted only at its first occurrence.
        """
        position = col("place")
        shared_weight = col("shared")
        pair_keys = ["key", "item"]
        item_shingles = items.select(
            "item", explode("shingles").alias("shingle"), lit(True).alias("is_wanted")
        )
        item_details = items.select(
            "item",
            "item_id",
            "length",
            _total_shingle_length(col("shingles")).alias("item_weight"),
        )
        prev_position = lag(position).over(
            Window.partitionBy(*pair_keys, "shingle").orderBy(position)
        )
        first_start = greatest(
            prev_position + 1, position + self.shingle_words - col("length")
        )
        weight = F.length("shingle")
        weight_deltas = array(
            struct(first_start.alias("start"), weight.alias("change")),
            struct((position + 1).alias("start"), (-weight).alias("change")),
        )
        cumulative_window = Window.partitionBy(*pair_keys).orderBy("start")
        running_sums = {
            "shared": F.sum(when(col("is_wanted"), col("change")).otherwise(0)).over(
                cumulative_window
            ),
            "passage_weight": F.sum("change").over(cumulative_window),
        }
        similarity = shared_weight / (
            col("passage_weight") + col("item_weight") - shared_weight
        )
        scored_passages = (
            candidate_shingles.repartition(*pair_keys)
            .join(broadcast(item_shingles), ["item", "shingle"], "left")
            .join(broadcast(item_details), "item")
            .withColumn("changes", weight_deltas)
            .select(
                *pair_keys, "item_id", "item_weight", "is_wanted", inline("changes")
            )
            .withColumns(running_sums)
            .withColumns(
                {"first_word": greatest("start", lit(0)), "similarity": similarity}
            )
        )
        earliest_best_start = min_by(
            "first_word", struct(-col("similarity"), "first_word")
        ).alias("first_word")
        best_passages = scored_passages.groupBy("key", "item_id").agg(
            F.max("similarity").alias("similarity"), earliest_best_start
        )
        return best_passages.where(col("similarity") >= self.min_similarity)

    def _shingles(self, start: Column, end: Column) -> Column:
        def build_shingle(position: Column) -> Column:
            return concat_ws(
                " ",
                *(
                    get("words", position + offset)
                    for offset in range(self.shingle_words)
                ),
            )

        return transform(
            sequence(start, greatest(start, end - self.shingle_words)), build_shingle
        )


def _words() -> Column:
    return regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _max_window_width(words: Column) -> Column:
    """Return the largest window width that fits in ``words`` words at every alignment.

    The last word is excluded because its hash may depend on the word after it.
    """
    stride = col("stride")
    valid_stride_counts = F.filter(
        lit(list(simhash.WINDOW_STRIDES)),
        lambda num_strides: (num_strides + 1) * stride <= words,
    )
    return array_max(valid_stride_counts) * stride


def _build_item_windows(width: Column, spacing: Column) -> Column:
    """Build an item's windows of one width at each stride alignment, every ``spacing`` words and at the item's end."""
    stride = col("stride")
    last_start = col("length") - width - 1
    offsets = F.filter(
        sequence(lit(0), last_start),
        lambda start: (start % spacing < stride) | (start > last_start - stride),
    )
    return transform(
        offsets, lambda offset: struct(width.alias("width"), offset.alias("offset"))
    )


def _split_into_sections(texts: DataFrame, margin: int) -> DataFrame:
    """Split each text into sections with up to ``margin`` words of overlap on each side.

    ``lead`` is the length of the left margin, and ``skipped`` is the number of words before that margin.
    """
    start = col("section_start")
    left_margin = least(col("section_start"), lit(margin))
    starts = explode(sequence(lit(0), size("words"), lit(_SECTION_WORDS)))
    words = F.slice(
        "words", start - left_margin + 1, left_margin + _SECTION_WORDS + margin
    )
    return texts.withColumn("section_start", starts).select(
        "key",
        left_margin.alias("lead"),
        (start - left_margin).alias("skipped"),
        words.alias("words"),
    )


def _hash_words() -> Column:
    """Hash each word. Short words are hashed with the next word so frequent function words don't dominate the SimHash."""

    def hash_word(word: Column, position: Column) -> Column:
        return xxhash64(
            word,
            when(octet_length(word) <= _SHORT_WORD_BYTES, get("words", position + 1)),
        )

    return transform("words", hash_word)


def _total_shingle_length(shingles: Column) -> Column:
    return F.length(array_join(shingles, ""))
