"""Write web pages to WARC archives with payload deduplication, and read them back."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    map_from_entries,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from fare_engine.llm.frames import join_derived_columns, stored
from fare_engine.llm.warc.source import read_warc, write_warc
from fare_engine.scaling.sieve import BloomFilter

# The base-32 alphabets of Spark's conv and of RFC 4648.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def archive_pages(
    pages_df: DataFrame, directory: str, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per (page_id, url, html) row, with the UTF-8 encoded html as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id gets a response record and the
    others get revisit records. Rows tied for the largest id are all responses, and a null id sorts lowest.
    Null html becomes an empty payload, a null url or id omits its header, and payloads are never truncated.
    Other columns are ignored, and empty input produces an empty directory. A Bloom filter keeps most unique pages
    out of the shuffle.
    """
    page_id = col("page_id")
    payload = coalesce("html", lit("")).cast("binary")
    captures_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    duplicate_digests_df = stored(
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy(col("sha1").alias("key"))
        .agg(F.max(page_id).alias("page_id"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    bloom_filter = BloomFilter(duplicate_digests_df.select(xxhash64("key")))
    fingerprint = xxhash64("sha1")
    annotated_df = join_derived_columns(
        bloom_filter.possible(captures_df, fingerprint),
        col("sha1"),
        duplicate_digests_df,
        lambda original: {
            "original_id": when(~original.page_id.eqNullSafe(page_id), original.page_id)
        },
    ).unionByName(
        bloom_filter.impossible(captures_df, fingerprint), allowMissingColumns=True
    )
    original_id = col("original_id")
    is_revisit = original_id.isNotNull()
    custom_headers = {
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id,
        "Payload-Length": length("payload"),
    }
    header_entries = [
        struct(lit(name), value.cast("string"))
        for name, value in custom_headers.items()
    ]
    records_df = annotated_df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        col("url").alias("target_uri"),
        lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        concat(lit("sha1:"), _hex_to_base32(col("sha1"))).alias("payload_digest"),
        when(is_revisit, _record_id(original_id)).alias("refers_to"),
        map_from_entries(array(*header_entries)).alias("headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records_df, directory)


def read_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per archived page: page_id, url, record_type, refers_to, payload, payload_bytes and payload_digest.

    For a response, the size and base-32 SHA-1 are computed from the payload. A revisit has no payload, so they
    come from its headers, and ``refers_to`` holds the page_id of the original response.
    """
    headers = col("headers")
    is_response = col("record_type") == "response"
    records_df = read_warc(
        spark, directory, where=col("record_type").isin("response", "revisit")
    )
    declared_bytes = headers["payload-length"].try_cast("long")
    declared_digest = substring_index("payload_digest", ":", -1)
    return records_df.withColumn("sha1", F.sha1("payload")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        when(is_response, col("payload")).alias("payload"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, _hex_to_base32(col("sha1")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )


def _record_id(page_id: Column) -> Column:
    return format_string("<urn:page:%s:%s>", page_id, col("sha1"))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base 32, mapping each group of ten hex digits to eight base-32 digits."""
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
