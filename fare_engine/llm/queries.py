"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from fare_engine.llm import inputs
from fare_engine.llm.bpe import ByteLevelBpe
from fare_engine.llm.decontamination import BenchmarkDecontaminator
from fare_engine.llm.jaccard.join import find_near_duplicate_groups
from fare_engine.llm.line_dedup import LineDeduplicator
from fare_engine.llm.neighbours.index import PermutationIndex
from fare_engine.llm.quality.classifier import QualityClassifier
from fare_engine.llm.token_counts import count_tokens
from fare_engine.llm.toxicity.classifier import ToxicityClassifier
from fare_engine.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from fare_engine.llm.vocabulary import resolve_tokenizer_path
from fare_engine.llm.warc.pages import archive_pages, read_pages
from fare_engine.session import new_work_folder, create_small_df

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
POSITIVE_THRESHOLD = 0.3
QUERY_ID_STEP = 20
URL_RULES = [
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
]
# Arguments to SQL translate() that lowercase A-Z.
_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and the minimum id in its connected component at 90% similarity."""
    return find_near_duplicate_groups(
        inputs.read_documents(spark, data_dir), words=3, min_similarity=0.9
    )


SHINGLE_COMPONENTS_SQL = rf"""
WITH RECURSIVE
shingled AS (
    SELECT doc_id, list_distinct(list_transform(range(greatest(len(words) - 2, least(len(words), 1))),
        lambda skipped: array_to_string(words[skipped + 1 : skipped + 3], ' '))) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words
        FROM documents)),
holder AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
link AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id FROM holder AS one JOIN holder AS other USING (shingle)
    GROUP BY one_id, other_id, one.size, other.size HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other_id FROM reach JOIN link ON reached = one_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM shingled JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. 20% of the labels are held out for evaluation."""
    documents = inputs.read_documents(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    positive_labels = inputs.read_labels(spark, data_dir).where(
        (col("quality") == 1) & ~is_held_out
    )
    scored_df = QualityClassifier.fit(documents, positive_labels).score(documents)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", _predicted_label()
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and the SHA-256 of its remaining text."""
    deduplicated_df = LineDeduplicator().rewrite(inputs.read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINE_REMOVAL_SQL = rf"""
WITH keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents))),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER holders >= 5 AND doc_id < max(doc_id) OVER holders
        AS is_dropped
    FROM keyed WINDOW holders AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 hashes of its token ids and decoded bytes."""
    bpe = ByteLevelBpe(spark, resolve_tokenizer_path(RANK_FILE))
    encoded_df = inputs.read_documents(spark, data_dir).select(
        "doc_id", bpe.round_trip("text").alias("tokens")
    )
    return encoded_df.select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents for toxicity and flag them using per-language thresholds. 25% of the labels are held out."""
    documents = inputs.read_documents(spark, data_dir)
    is_held_out = _fold_id(4) == 2
    scored_df = ToxicityClassifier.fit(
        documents, inputs.read_labels(spark, data_dir).where(~is_held_out)
    ).score(documents)
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _predicted_label(),
        "threshold",
        "flagged",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest matching rule in ``URL_RULES`` and its verdict for each page. Unmatched URLs are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(inputs.read_crawled_pages(spark, data_dir), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH rules(rule_verdict, rule_host, rule_path) AS (VALUES {", ".join(str(tuple(rule.values())) for rule in URL_RULES)}),
located AS (
    SELECT page_id, translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisits, and read back each record's metadata."""
    archive_dir = new_work_folder(spark, "archives")
    archive_pages(inputs.read_crawled_pages(spark, data_dir), archive_dir)
    return read_pages(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(1, 160, 5),
        lambda first: '{string.ascii_uppercase}234567'[('0b' || bits[first : first + 4])::INT + 1]), '')
        AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits, max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th vec_id, at a recall of about 0.95."""
    vectors = inputs.embeddings(spark, data_dir)
    results, _ = PermutationIndex.build(vectors).search_to_recall(
        vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    )
    return results


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the ``CONTEXT_TOKENS`` context length."""
    token_counts = count_tokens(
        inputs.read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return token_counts.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and the similarity of its best-matching passage."""
    flagged_df = BenchmarkDecontaminator().flag(
        inputs.read_documents(spark, data_dir), inputs.read_benchmark(spark, data_dir)
    )
    return flagged_df.select(
        "doc_id", "contaminated", size("item_ids").alias("n_items"), "similarity"
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _predicted_label() -> Column:
    return (col("score") >= POSITIVE_THRESHOLD).cast("int").alias("predicted")
